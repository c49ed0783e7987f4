"""Overview files: published items written coarse to fine, so that a file's first rows show its whole extent thinly.

Grid k splits longitudes and latitudes into 2**k parts each. In every cell of every grid one item is chosen, its first
row as published. The first row of a coarse cell is also the first of the finer cell it lies in, so the items chosen up
to grid k are exactly one for each of its cells. An item's level is the coarsest grid that chose it. Row groups end where
levels end, and a file's footer says where that is, so coarse levels are read without the rest.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import geometry, rules
from ..operators.common import seq_within
from ..operators.stac import MISSION_COLUMNS
from ..session import filesystem, new_work_dir
from ..sinks import file_log
from ..sinks.geoparquet import LEVEL_ENDS, write_geoparquet
from .publish import ITEM_PARTS, STAC_GEOPARQUET_KEY, published_folder, read_items

FINEST = 8
LEVELS = "mission string, bucket string, month string, level int, items bigint"


def cell_of(box: str = "bbox") -> Column:
    """The cell of the finest grid that holds the centre of a box; null for a null box."""
    def place(low: str, high: str, start: float, width: float) -> Column:
        at = F.floor(((F.col(f"{box}.{low}") + F.col(f"{box}.{high}")) / 2 - start) / width * 2**FINEST)
        return F.greatest(F.lit(0), F.least(F.lit(2**FINEST - 1), at)).cast("int")

    return F.when(F.col(box).isNotNull(), F.struct(place("xmin", "xmax", -180.0, 360.0).alias("x"), place("ymin", "ymax", -90.0, 180.0).alias("y")))


def with_level(items: DataFrame, row: str, parts: tuple[str, ...] = ITEM_PARTS) -> DataFrame:
    """``items`` with ``level``: 0 to 8, or 9 for the rest. ``row`` names a column that tells rows apart and orders them.

    Only the rows chosen in the finest grid, at most 65,536 of a file, take part in the choice for coarser ones.
    """
    finest = items.where("bbox IS NOT NULL").groupBy(*parts, cell_of().alias("cell")).agg(F.min(row).alias(row))
    coarser = lambda axis: F.shiftright(F.col(f"cell.{axis}"), 1)
    chosen = grid = finest.select("*", F.lit(FINEST).alias("level"))
    for level in reversed(range(FINEST)):
        grid = grid.groupBy(*parts, F.struct(coarser("x").alias("x"), coarser("y").alias("y")).alias("cell")).agg(F.min(row).alias(row)).withColumn("level", F.lit(level))
        chosen = chosen.unionByName(grid)
    levels = chosen.groupBy(row).agg(F.min("level").alias("level"))
    return items.join(levels, row, "left").fillna(FINEST + 1, ["level"])


def write_overview(spark: SparkSession, published: str, out_dir: str) -> DataFrame:
    """Write the published items again below ``out_dir`` in level order; items per output and level, and where each begins."""
    items = read_items(spark, published).drop("dataset")
    items = items.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_row"))
    leveled = with_level(items, "_row").withColumn("geometry_type", geometry.wkb_type("geometry"))
    manifest = write_geoparquet(
        leveled.drop("_row"), out_dir, ITEM_PARTS, order=[F.col("level"), F.col("cdse:id")], level="level",
        extra_metadata={STAC_GEOPARQUET_KEY: json.dumps({"version": rules.STAC_GEOPARQUET_VERSION})},
        keep_columns={m: list(c) for m, c in MISSION_COLUMNS.items()}, keep_by="mission")
    file_log.commit(spark, out_dir, manifest)
    found = spark.createDataFrame([(*(dict(f["parts"])[p] for p in ITEM_PARTS), g["level"], g["rows"]) for f in manifest for g in f["levels"]], LEVELS)
    before = Window.partitionBy(*ITEM_PARTS).orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    return (found.groupBy(*ITEM_PARTS, "level").agg(F.sum("items").alias("items"))
            .withColumn("first_row", F.coalesce(F.sum("items").over(before), F.lit(0)).cast("bigint")))


def coarse_items(spark: SparkSession, out_dir: str, level: int, columns: str = "id string") -> DataFrame:
    """Some columns of the items up to ``level``, reading only the row groups that hold them."""
    names = [c.split()[0] for c in columns.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, at = filesystem(path)
                with fs.open_input_file(at) as source:
                    file = pq.ParquetFile(source)
                    ends = json.loads(file.metadata.metadata[LEVEL_ENDS.encode()])
                    wanted, group, rows = max((end for k, end in ends.items() if int(k) <= level), default=0), 0, 0
                    while rows < wanted:
                        yield from file.read_row_group(group, names).to_batches()
                        rows, group = rows + file.metadata.row_group(group).num_rows, group + 1

    files = file_log.files(spark, out_dir).select(F.concat(F.lit(f"{out_dir}/"), "file").alias("path"))
    return files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, columns)


def write_overview_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published monthly files written coarse to fine, with the items and first row of each level."""
    return write_overview(spark, published_folder(spark, tables_dir), new_work_dir(spark, "overview"))


def layout_level_of_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level and place of every published item in the coarse-to-fine order of its file."""
    items = read_items(spark, published_folder(spark, tables_dir)).select("dataset", "month", "bbox", F.col("cdse:id").alias("item"))
    leveled = with_level(items.withColumn("_row", F.struct("item", "_metadata.file_path", "_metadata.row_index")), "_row", ("dataset", "month"))
    return seq_within(leveled.select("dataset", "month", "item", "level", "_row"), ["dataset", "month"], [F.col("level"), F.col("_row")]).drop("_row")
