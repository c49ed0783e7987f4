"""Jobs over written outputs: GeoParquet files, day partitions, monthly items, footers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lines import kept_rows
from ..operators.snapshots import store_snapshot
from ..session import new_work_dir, prepare
from ..sinks import store
from ..sources import records as rec
from ..sources import tables
from .backfill import mission_type_map
from .build import built_rows, raw_with_geometry, stored_columns
from .sync import ranked_files

MANIFEST_COLUMNS = "path string, rows bigint, geometry_types array<string>, xmin double, ymin double, " \
                   "xmax double, ymax double"


def manifest_frame(spark: SparkSession, manifest: list[dict]) -> DataFrame:
    """The small per-file manifest of a GeoParquet write as a DataFrame."""
    rows = [(m["path"], m["rows"], m["geometry_types"], m["xmin"], m["ymin"], m["xmax"], m["ymax"])
            for m in manifest]
    return spark.createDataFrame(rows, MANIFEST_COLUMNS)


def write_geoparquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw rows of every built day as GeoParquet; one row per written file."""
    prepare(spark)
    raw = store.materialise(spark, built_rows(spark, tables_dir, drop_prelaunch=True), "raw-rows")
    records = rec.latest_records(tables.odata_pages(spark, tables_dir))
    types = mission_type_map(records)
    manifest = store.write_days(stored_columns(raw, types), new_work_dir(spark, "geoparquet"), types)
    return manifest_frame(spark, manifest)


def stored_days(spark: SparkSession, store_dir: str) -> DataFrame:
    """(mission, platform, day, generation, rows) of every stored day, read back."""
    return store.read_days(spark, store_dir).groupBy("mission", "platform", "day").agg(
        F.max("generation").alias("generation"), F.count(F.lit(1)).alias("rows"))


def replace_days(spark: SparkSession, store_dir: str, new_raw: DataFrame, day_set: DataFrame,
                 types: dict) -> None:
    """Replace the stored days in ``day_set`` with ``new_raw``; days without new rows are removed."""
    empty = day_set.join(new_raw.select("platform", "day").distinct(), ["platform", "day"], "left_anti")
    store.write_days(stored_columns(new_raw, types), store_dir, types, empty)


def write_day_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a store from each day's older generation, then replace the days that have a newer one.

    Days whose newest listed file holds no lines become empty and are removed.
    Returns every stored day read back with its row count and source generation.
    """
    prepare(spark)
    rows = tables.catalog_rows(spark, tables_dir)
    listing = tables.read_table(spark, tables_dir, "csv_listing")
    # read for the column types and for both generations: stored once, pages are parsed once
    records = store.materialise(spark, rec.latest_records(tables.odata_pages(spark, tables_dir)), "records")
    types = mission_type_map(records)
    ranked = ranked_files(rows)
    last = ranked.groupBy("platform", "day").agg(F.max("rank").alias("rank"))
    first_keys = ranked.join(last, ["platform", "day", "rank"]).select("source_key")
    store_dir = new_work_dir(spark, "raw-store")
    initial = raw_with_geometry(kept_rows(rows.join(first_keys, "source_key", "left_semi"), newest=False), records)
    store.write_days(stored_columns(initial, types), store_dir, types)
    newer = ranked.filter(F.col("rank") == 1).join(last.filter(F.col("rank") > 1), ["platform", "day"], "left_semi")
    from ..operators.files import parsed_keys

    listed = parsed_keys(listing).filter(F.col("generation").isNotNull())
    latest_listed = listed.groupBy("platform", "day").agg(F.max("generation").alias("generation"))
    stored_gen = ranked.groupBy("platform", "day").agg(F.max("generation").alias("_g"))
    header_only = (latest_listed.join(stored_gen, ["platform", "day"])
                   .filter(F.col("generation") > F.col("_g")).select("platform", "day"))
    day_set = newer.select("platform", "day").unionByName(header_only).distinct()
    new_raw = raw_with_geometry(kept_rows(rows.join(newer.select("source_key"), "source_key", "left_semi"),
                                          newest=False), records)
    replace_days(spark, store_dir, new_raw, day_set, types)
    return stored_days(spark, store_dir)


def write_monthly_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write STAC items per mission, bucket and month and return the item counts read back."""
    from .publish import run_publish

    return run_publish(spark, tables_dir, new_work_dir(spark, "items"))


def scan_geo_footers_of(spark: SparkSession, root: str) -> DataFrame:
    """Footer fields of every Parquet file below ``root``; unreadable files are reported, not removed."""
    f = store.footers(store.list_files(spark, root))
    return f.select("path", "readable", "has_geo", "version", "primary_column", "encoding", "geometry_types",
                    "xmin", "ymin", "xmax", "ymax")


def audit_store(spark: SparkSession, store_dir: str, expected: DataFrame, fail: bool = True) -> DataFrame:
    """Read-back check of a store against expected day row counts; raises on a mismatch unless told otherwise."""
    result = store.audit(spark, store_dir, expected)
    if fail:
        bad = result.filter(F.col("status") != "ok").count()
        if bad:
            raise RuntimeError(f"{bad} partitions do not match what was written")
    return result


def snapshot_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows rebuilt from the stored rows of each day's newest built artifact."""
    from ..operators.files import newest_tags

    rows = tables.catalog_rows(spark, tables_dir)
    tags = tables.read_table(spark, tables_dir, "registry_tags")
    records = rec.latest_records(tables.odata_pages(spark, tables_dir))
    ranked = ranked_files(rows)
    kept_tags = newest_tags(tags)
    full = kept_tags.filter(F.col("generation").isNotNull()).join(
        ranked, ["platform", "day", "generation"]).select("source_key")
    short = kept_tags.filter(F.col("generation").isNull()).join(
        ranked.filter(F.col("rank") == 1), ["platform", "day"]).select("source_key")
    chosen = full.unionByName(short).distinct()
    raw = raw_with_geometry(kept_rows(rows.join(chosen, "source_key", "left_semi"), newest=False,
                                      exclusions={}), records)
    return store_snapshot(raw)
