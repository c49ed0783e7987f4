"""Publish: STAC GeoParquet per mission, bucket and month.

Items of all missions are projected in one pass and written in one pass:
rows are hash-partitioned by output file and each file is written whole by
one task, with its exact bbox and geometry types in the footer and only its
mission's columns. Months of busy datasets are split over several files
(see :mod:`scenecat.sinks.geoparquet`), so no month becomes one task.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators.stac import MISSION_COLUMNS, items_of
from ..session import new_work_dir, prepare
from ..sinks import file_log, store
from ..sinks.geoparquet import write_geoparquet
from ..sources import tables
from .build import rows_built_from, without_failed_days

ITEM_PARTS = ("mission", "bucket", "month")
STAC_GEOPARQUET_KEY = "stac-geoparquet"


def publishable_items(raw: DataFrame) -> DataFrame:
    """Items of raw rows, tagged with the file's day, platform and month, and the product name."""
    r = raw.withColumnRenamed("platform", "file_platform").withColumnRenamed("name", "_name")
    r = r.withColumn("name", F.col("_name"))
    items = items_of(r, keep=("file_platform", "day", "_name", "geometry_type"))
    return items.withColumn("month", F.concat(F.substring("day", 1, 4), F.lit("-"), F.substring("day", 5, 2)))


def item_order() -> list:
    """Canonical order inside an output: days in (day, platform) order, then start, name, id."""
    return [F.col("day").asc(), F.col("file_platform").asc(), F.col("datetime").asc_nulls_last(),
            F.coalesce(F.col("_name"), F.lit("")).asc(), F.col("cdse:id").asc()]


def write_items(items: DataFrame, out_dir: str, months: Sequence[str] | None = None) -> list[dict]:
    """Write items per (mission, bucket, month); combinations in scope that became empty have no output any more."""
    if months:
        items = items.filter(F.col("month").isin(list(months)))
    before = file_log.files(items.sparkSession, out_dir).select("part", F.col("parts")["month"].alias("month")).distinct()
    return replace_items(items, out_dir, [r.part for r in before.collect() if not months or r.month in months])


def replace_items(items: DataFrame, out_dir: str, parts: Sequence[str]) -> list[dict]:
    """Write ``items`` per (mission, bucket, month) in place of the outputs ``parts``; all others stay."""
    meta = {STAC_GEOPARQUET_KEY: json.dumps({"version": rules.STAC_GEOPARQUET_VERSION})}
    manifest = write_geoparquet(items, out_dir, part_cols=ITEM_PARTS, order=item_order(),
                                split_key="cdse:id", extra_metadata=meta,
                                keep_columns={m: list(c) for m, c in MISSION_COLUMNS.items()},
                                keep_by="mission")
    file_log.commit(items.sparkSession, out_dir, manifest, parts)
    return manifest


def read_items(spark: SparkSession, out_dir: str, datasets: Sequence[str] | None = None, start: str | None = None,
               end: str | None = None, box: Sequence[float] | None = None) -> DataFrame:
    """Published items of some datasets (default all), with ``dataset``; a window or box only saves reading.

    Files are chosen by the times and boxes that their row groups span, not by their month, so
    items filed under another month than they were sensed in are found too.
    """
    files = file_log.files(spark, out_dir).where(file_log.able_to_hold(start, end, box))
    if datasets is not None:
        files = files.where(F.concat_ws("-", F.col("parts")["mission"], F.col("parts")["bucket"]).isin(list(datasets)))
    return file_log.read(out_dir, files).withColumn("dataset", F.concat_ws("-", "mission", "bucket"))


def output_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Items per written output read back from the file footers."""
    f = store.footers(store.live_files(spark, out_dir))
    return (f.withColumn("mission", F.regexp_extract("path", r"/mission=([^/]+)/", 1))
            .withColumn("bucket", F.regexp_extract("path", r"/bucket=([^/]+)/", 1))
            .withColumn("month", F.regexp_extract("path", r"/month=([^/]+)/", 1))
            .groupBy("mission", "bucket", "month").agg(F.sum("rows").alias("items")))


def run_publish(spark: SparkSession, tables_dir: str, out_dir: str,
                months: Sequence[str] | None = None) -> DataFrame:
    """Publish the newest built rows of every platform-day; returns items per output read back."""
    return publish_lines(spark, tables.catalog_rows(spark, tables_dir), tables.odata_pages(spark, tables_dir), out_dir, months)


def publish_lines(spark: SparkSession, lines: DataFrame, pages: DataFrame, out_dir: str,
                  months: Sequence[str] | None = None) -> DataFrame:
    """Publish what catalogue ``lines`` and saved response ``pages`` hold; returns items per output read back."""
    prepare(spark)
    # items read the raw columns many times over; stored once, they aren't computed anew for each
    raw = store.materialise(spark, rows_built_from(lines, pages), "raw-rows")
    items = publishable_items(without_failed_days(raw))
    manifest = write_items(items, out_dir, months)
    expected = {}
    for m in manifest:
        k = tuple(dict(m["parts"]).get(c) for c in ITEM_PARTS)
        expected[k] = expected.get(k, 0) + m["rows"]
    counts = output_counts(spark, out_dir)
    got = {(r["mission"], r["bucket"], r["month"]): r["items"] for r in counts.collect()}
    bad = [k for k, v in expected.items() if got.get(k) != v]
    if bad:
        raise RuntimeError(f"outputs read back with other row counts: {bad[:5]}")
    return counts.select("mission", "bucket", "month", F.col("items").cast("bigint").alias("items"))


_FOLDERS: dict[tuple, str] = {}


def published_folder(spark: SparkSession, tables_dir: str) -> str:
    """A folder with the published items of the tables, written once per session and state of the tables' files."""
    key = _state(spark, tables_dir)
    if key not in _FOLDERS:
        publish(spark, tables_dir)
    return _FOLDERS[key]


def _state(spark: SparkSession, tables_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, *(tables.stored_files(spark, tables_dir, name) for name in ("catalog_rows", "odata_pages")))


def publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every month of a tables folder into a fresh output folder, which later searches of the session read."""
    key, folder = _state(spark, tables_dir), new_work_dir(spark, "published")
    counts = run_publish(spark, tables_dir, folder)
    _FOLDERS[key] = folder
    return counts
