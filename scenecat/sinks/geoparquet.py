"""GeoParquet 1.1.0 writer that runs on the executors.

Spark's Parquet writer cannot put a ``geo`` key into the file footer, and the
footer must be in the schema when the file is opened, so its content (bbox,
geometry types) has to be known before the first row is written. The writer
therefore works in three steps:

1. A grouped aggregation computes, per output file, its row count, bbox and
   geometry types. It has one row per output file, so it is small by
   construction and is joined back to the rows (AQE broadcasts it).
2. Rows are hash-partitioned by output file and sorted within partitions, so
   every file is written whole by one task; ``mapInArrow`` streams each
   file's rows through a pyarrow writer in row groups of bounded size, to a
   staging name unique to the task attempt, and returns one manifest row per
   file.
3. The driver collects the manifest (one row per file) and moves exactly
   those staged files to their final names, which no earlier write has used.
   Files left by failed or speculative attempts are never in the manifest and
   are dropped with the staging folder, which this run created. The manifest
   is what :mod:`scenecat.sinks.file_log` makes part of a table.

Rows are stored once and shuffled once, by file; footers and file sizes are taken
from narrow columns of the stored copy. Only groups with more rows than a file may
hold are numbered in their order and split.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import geometry as geo
from ..functions import rules
from ..operators.common import global_seq, seq_within, stored_copy
from ..session import filesystem

MANIFEST_SCHEMA = (
    "staged string, part string, file string, rows bigint, xmin double, ymin double, xmax double, ymax double, "
    "geometry_types array<string>, parts map<string,string>, groups array<struct<rows:bigint,first:timestamp,"
    "last:timestamp,xmin:double,ymin:double,xmax:double,ymax:double>>, levels array<struct<level:int,rows:bigint>>"
)
# Columns whose range is kept per row group: a time, and the edges of the bounding box.
LEVEL_ENDS = "level_ends"
TIMES = ("datetime", "content_start")
EDGES = {"xmin": "min", "ymin": "min", "xmax": "max", "ymax": "max"}
# Rows with long JSON texts are written once this much of them has gathered in a task's memory.
ROW_GROUP_BYTES = 64 << 20


def geo_metadata(bbox: Sequence[float] | None, types: Sequence[str]) -> dict:
    """The ``geo`` footer value for one file."""
    column = {
        "encoding": "WKB",
        "geometry_types": list(types),
        "covering": {"bbox": {"xmin": ["bbox", "xmin"], "ymin": ["bbox", "ymin"],
                              "xmax": ["bbox", "xmax"], "ymax": ["bbox", "ymax"]}},
    }
    if bbox is not None:
        column["bbox"] = list(bbox)
    return {"version": rules.GEOPARQUET_VERSION, "primary_column": "geometry", "columns": {"geometry": column}}


def _nullable_type(t: pa.DataType) -> pa.DataType:
    if pa.types.is_struct(t):
        return pa.struct([pa.field(f.name, _nullable_type(f.type), True) for f in t])
    if pa.types.is_large_list(t):
        return pa.large_list(pa.field(t.value_field.name, _nullable_type(t.value_type), True))
    if pa.types.is_list(t):
        return pa.list_(pa.field(t.value_field.name, _nullable_type(t.value_type), True))
    if pa.types.is_map(t):
        return pa.map_(t.key_type, pa.field(t.item_field.name, _nullable_type(t.item_type), True))
    return t


def _nullable(schema: pa.Schema) -> pa.Schema:
    """The schema with every field, nested ones included, nullable."""
    return pa.schema([pa.field(f.name, _nullable_type(f.type), True) for f in schema])


def group_ranges(meta: pq.FileMetaData) -> list[dict]:
    """Rows, first and last time and bounding box of each row group of a footer; null where it doesn't say."""
    places = {meta.schema.column(i).path: i for i in range(meta.num_columns)}
    time = next((places[t] for t in TIMES if t in places), None)
    out = []
    for g in range(meta.num_row_groups):
        group = meta.row_group(g)

        def value(place: int | None, side: str):
            known = None if place is None else group.column(place).statistics
            return getattr(known, side) if known is not None and known.has_min_max else None

        out.append({"rows": group.num_rows, "first": value(time, "min"), "last": value(time, "max")}
                   | {e: value(places.get(f"bbox.{e}"), side) for e, side in EDGES.items()})
    return out


def _writer_fn(staging: str, part_cols: Sequence[str], drop_cols: Sequence[str],
               row_group_rows: int, extra_metadata: dict[str, str], keep_columns: dict | None,
               keep_by: str | None, run_id: str, level: str | None):
    """The function ``mapInArrow`` runs: write each file's rows, yield manifest rows."""
    stat_cols = ("_f_rows", "_f_xmin", "_f_ymin", "_f_xmax", "_f_ymax", "_f_types", "_f_key", "_f_part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(staging)
        fs.create_dir(root, recursive=True)
        state = {"key": None, "file_key": None, "writer": None, "buffer": [], "buffered": 0, "bytes": 0, "path": None, "meta": None,
                 "rows": 0, "columns": None}
        out_rows: list[dict] = []

        def flush(final: bool = False):
            if state["buffer"] and (final or state["buffered"] >= row_group_rows or state["bytes"] >= ROW_GROUP_BYTES):
                table = pa.concat_tables(state["buffer"])
                fitting = table.num_rows * ROW_GROUP_BYTES // max(1, table.nbytes)
                state["writer"].write_table(table, row_group_size=max(1, min(row_group_rows, fitting)))
                state["buffer"], state["buffered"], state["bytes"] = [], 0, 0

        def close():
            if state["writer"] is None:
                return
            flush(final=True)
            if level:
                state["writer"].add_key_value_metadata({LEVEL_ENDS: json.dumps(state["ends"])})
                rows = [0, *state["ends"].values()]
                state["meta"]["levels"] = [{"level": int(k), "rows": b - a} for k, a, b in zip(state["ends"], rows, rows[1:])]
            state["writer"].close()
            state["meta"]["groups"] = group_ranges(state["footers"][0])
            out_rows.append(state["meta"])
            state["writer"] = None

        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column("_f_key").to_pylist()
            if level:
                keys = list(zip(keys, batch.column(level).to_pylist()))
            start = 0
            while start < batch.num_rows:
                key = keys[start]
                end = start
                while end < batch.num_rows and keys[end] == key:
                    end += 1
                piece = batch.slice(start, end - start)
                if level and state["writer"] is not None and key != state["key"]:
                    flush(final=True)  # a row group never goes on into the next level
                file_key = key[0] if level else key
                if file_key != state["file_key"]:
                    close()
                    first = piece.slice(0, 1).to_pylist()[0]
                    types = list(first["_f_types"] or [])
                    bbox = None
                    if first["_f_xmin"] is not None:
                        bbox = [first["_f_xmin"], first["_f_ymin"], first["_f_xmax"], first["_f_ymax"]]
                    names = [n for n in piece.schema.names
                             if n not in stat_cols and n not in drop_cols and n not in part_cols]
                    if keep_columns is not None and keep_by is not None:
                        wanted = keep_columns.get(first[keep_by])
                        if wanted is not None:
                            names = [n for n in names if n in wanted]
                    state["columns"] = names
                    schema = _nullable(piece.select(names).schema)
                    meta = {b"geo": json.dumps(geo_metadata(bbox, types)).encode()}
                    for k, v in extra_metadata.items():
                        meta[k.encode()] = v.encode()
                    schema = schema.with_metadata(meta)
                    name = f"{uuid.uuid4().hex}.parquet"
                    path = f"{root.rstrip('/')}/{name}"
                    state["footers"] = []
                    state["writer"] = pq.ParquetWriter(path, schema, filesystem=fs, compression="zstd",
                                                       write_statistics=True, metadata_collector=state["footers"])
                    parts = {c: str(first[c]) for c in part_cols}
                    rel = "/".join(f"{c}={parts[c]}" for c in part_cols)
                    fname = f"part-{int(first['_f_part']):05d}-{run_id}.parquet"
                    state["meta"] = {
                        "staged": f"{staging.rstrip('/')}/{name}",
                        "part": rel, "file": f"{rel}/{fname}" if rel else fname,
                        "rows": int(first["_f_rows"]),
                        "xmin": first["_f_xmin"], "ymin": first["_f_ymin"],
                        "xmax": first["_f_xmax"], "ymax": first["_f_ymax"],
                        "geometry_types": types, "parts": list(parts.items()),
                    }
                    state["file_key"], state["ends"], state["rows"] = file_key, {}, 0
                state["key"] = key
                state["rows"] += piece.num_rows
                if level:
                    state["ends"][str(key[1])] = state["rows"]
                state["buffer"].append(
                    pa.Table.from_batches([piece.select(state["columns"])]).cast(state["writer"].schema))
                state["buffered"] += piece.num_rows
                state["bytes"] += piece.nbytes
                flush()
                start = end
        close()
        if out_rows:
            ranges = pa.struct([("rows", pa.int64()), ("first", pa.timestamp("us", "UTC")), ("last", pa.timestamp("us", "UTC")),
                                *((e, pa.float64()) for e in EDGES)])
            yield pa.RecordBatch.from_pylist(out_rows, schema=pa.schema([
                ("staged", pa.string()), ("part", pa.string()), ("file", pa.string()), ("rows", pa.int64()),
                ("xmin", pa.float64()), ("ymin", pa.float64()), ("xmax", pa.float64()), ("ymax", pa.float64()),
                ("geometry_types", pa.list_(pa.string())),
                ("parts", pa.map_(pa.string(), pa.string())), ("groups", pa.list_(ranges)),
                ("levels", pa.list_(pa.struct([("level", pa.int32()), ("rows", pa.int64())]))),
            ]))

    return run


def write_geoparquet(df: DataFrame, out_dir: str, part_cols: Sequence[str] = (),
                     order: Sequence = (), row_group_rows: int = 100_000,
                     max_file_rows: int = 1_000_000, split_key: str = "id",
                     extra_metadata: dict[str, str] | None = None,
                     keep_columns: dict[str, Sequence[str]] | None = None,
                     keep_by: str | None = None, level: str | None = None) -> list[dict]:
    """Write ``df`` (with ``geometry`` WKB, ``bbox`` and ``geometry_type``) as GeoParquet files.

    Returns the manifest: one dict per written file with its path, rows,
    columns, footer bbox, geometry types and ranges per row group. ``part_cols`` become hive-style folders;
    ``keep_columns`` optionally narrows each file's columns by the value of
    ``keep_by``. Files hold at most ``max_file_rows`` rows and, read by name, continue
    ``order`` (without one, the order of ``split_key``). Files that are there already stay.

    ``level`` names a column (int, first in ``order``) that isn't written: a row group ends where it
    changes, and each file's footer has a JSON object ``level_ends`` of the row at which each value ends.
    """
    spark = df.sparkSession
    run_id = uuid.uuid4().hex[:12]
    staging = os.path.join(out_dir, f"_staging-{run_id}")
    group = list(part_cols)
    base = df
    if "geometry_type" not in base.columns:
        base = base.withColumn("geometry_type", F.lit(None).cast("string"))
    order = list(order) or [F.col(split_key)]
    tagged = with_file_numbers(stored_copy(base), group, order, max_file_rows)
    keys_ = group + ["_f_part"]
    stats = tagged.groupBy(*keys_).agg(
        F.count(F.lit(1)).alias("_f_rows"),
        F.min("bbox.xmin").alias("_f_xmin"), F.min("bbox.ymin").alias("_f_ymin"),
        F.max("bbox.xmax").alias("_f_xmax"), F.max("bbox.ymax").alias("_f_ymax"),
        geo.types_in_id_order(F.collect_set("geometry_type")).alias("_f_types"))
    # one row per file, so broadcast it; a shuffled join here could be split by skew handling
    # and would scatter one file's rows over tasks
    withstats = tagged.join(F.broadcast(stats), keys_, "inner")
    file_key = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in keys_])
    withstats = withstats.withColumn("_f_key", file_key)
    ordered = (withstats.repartition(*[F.col(c) for c in keys_])
               .sortWithinPartitions("_f_key", *order))
    fn = _writer_fn(staging, group, ["geometry_type", *([level] if level else [])], row_group_rows, extra_metadata or {},
                    {k: set(v) for k, v in keep_columns.items()} if keep_columns else None, keep_by, run_id, level)
    manifest = [r.asDict(recursive=True) for r in ordered.mapInArrow(fn, MANIFEST_SCHEMA).collect()]
    _move(manifest, out_dir, staging)

    written = set().union(*keep_columns.values()) if keep_columns else set(df.columns)
    columns = StructType([f for f in df.schema if f.name in written.difference(part_cols, ["geometry_type", level])]).json()
    return [m | {"path": f"{out_dir.rstrip('/')}/{m['file']}", "columns": columns} for m in manifest]


def with_file_numbers(rows: DataFrame, group: list[str], order: list, max_file_rows: int) -> DataFrame:
    """``rows`` with ``_f_part``, the number of their file within the group; only groups too large for one file are put in order."""
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_file_rows).drop("_n")
    large = sizes.collect()
    whole = rows.withColumn("_f_part", F.lit(0))
    if not large:
        return whole
    number = F.floor((F.col("_f_seq") - 1) / F.lit(max_file_rows)).cast("int")
    if not group:
        return global_seq(rows, order, "_f_seq").withColumn("_f_part", number).drop("_f_seq")
    split = F.broadcast(rows.sparkSession.createDataFrame(large, sizes.schema))
    numbered = seq_within(rows.join(split, group, "left_semi"), group, order, "_f_seq").withColumn("_f_part", number).drop("_f_seq")
    return whole.join(split, group, "left_anti").unionByName(numbered)


def _move(manifest: list[dict], out_dir: str, staging: str) -> None:
    """Move the manifest's files to their places; drop the staging folder, which this run made."""
    fs, stage_root = filesystem(staging)
    for m in manifest:
        _, target = filesystem(f"{out_dir}/{m['file']}")
        fs.create_dir(os.path.dirname(target), recursive=True)
        fs.move(filesystem(m.pop("staged"))[1], target)
    if fs.get_file_info(stage_root).type == pafs.FileType.Directory:
        fs.delete_dir(stage_root)


def read_geo_footer(path: str) -> dict:
    """Parse one file's footer: readability, ``geo`` presence and its main fields."""
    out = {"path": path, "readable": False, "has_geo": False, "version": None, "primary_column": None,
           "encoding": None, "geometry_types": None, "xmin": None, "ymin": None, "xmax": None, "ymax": None,
           "rows": None}
    try:
        fs, p = filesystem(path)
        with fs.open_input_file(p) as f:
            meta = pq.ParquetFile(f).metadata
        out["readable"] = True
        out["rows"] = meta.num_rows
        kv = meta.metadata or {}
        raw = kv.get(b"geo")
        if raw is None:
            return out
        out["has_geo"] = True
        g = json.loads(raw)
        out["version"] = g.get("version")
        out["primary_column"] = g.get("primary_column")
        col = (g.get("columns") or {}).get(out["primary_column"] or "", {})
        out["encoding"] = col.get("encoding")
        out["geometry_types"] = col.get("geometry_types")
        bbox = col.get("bbox")
        if bbox and len(bbox) == 4:
            out["xmin"], out["ymin"], out["xmax"], out["ymax"] = (float(b) for b in bbox)
    except (OSError, ValueError, pa.ArrowException):
        pass
    return out
