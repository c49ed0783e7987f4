"""The raw product store: day partitions, their manifest and read-back checks.

Layout: ``<store>/mission=<m>/platform=<p>/day=<d>/part-NNNNN.parquet``
(GeoParquet, one or more files per day), a log that says which of these files
count (see :mod:`scenecat.sinks.file_log`) and ``<store>/_manifest/`` (Parquet,
one row per built day). Each day's files hold the day's source key and
generation as columns, so a reader always knows which catalogue file a day
was built from.
"""

from __future__ import annotations

import os

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys
from ..plans.build import mission_layout
from ..session import filesystem, new_work_dir
from . import file_log
from .geoparquet import read_geo_footer, write_geoparquet

DAY_PARTS = ("mission", "platform", "day")
MANIFEST = "_manifest"
FOOTER_SCHEMA = (
    "path string, readable boolean, has_geo boolean, version string, primary_column string, "
    "encoding string, geometry_types array<string>, xmin double, ymin double, xmax double, ymax double, "
    "rows bigint"
)


def materialise(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Cuts the lineage, so later actions see exactly this result even if the
    inputs change or executors are lost, and nothing is recomputed.
    """
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def canonical_order() -> list:
    """Within-day order: start time (nulls last), then name (null as empty), then id."""
    return [F.col("content_start").asc_nulls_last(), F.coalesce(F.col("name"), F.lit("")).asc(),
            F.col("id").asc()]


def write_days(wide: DataFrame, store_dir: str, types: dict | None = None, emptied: DataFrame | None = None) -> list[dict]:
    """Replace the days present in ``wide`` with its rows, and leave ``emptied`` days (platform, day) without any, at once.

    With ``types``, a mission's files have the columns of its own attributes only.
    """
    manifest = write_geoparquet(wide, store_dir, part_cols=DAY_PARTS, order=canonical_order(),
                                keep_columns=mission_layout(types) if types else None, keep_by="mission")
    gone = [] if emptied is None else emptied.select(keys.mission_of("platform").alias("mission"), "platform", "day").collect()
    if manifest or gone:
        file_log.commit(wide.sparkSession, store_dir, manifest, ["/".join(f"{c}={r[c]}" for c in DAY_PARTS) for r in gone])
    return manifest


def list_files(spark: SparkSession, root: str, suffix: str = ".parquet") -> DataFrame:
    """Paths of the data files below ``root`` (listing only; file contents are not read)."""
    fs, local = filesystem(root)
    if fs.get_file_info(local).type != pafs.FileType.Directory:
        return spark.createDataFrame([], "path string")
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .option("pathGlobFilter", f"*{suffix}").load(root).select("path"))
    return df.filter(~F.col("path").contains("/_"))


def live_files(spark: SparkSession, table: str) -> DataFrame:
    """Paths of the files that make up a stored table now."""
    return file_log.files(spark, table).select(F.concat(F.lit(f"{table}/"), "file").alias("path"))


def footers(files: DataFrame) -> DataFrame:
    """One row per file with its footer fields (see :func:`read_geo_footer`); files are spread over tasks."""
    def read(batches):
        for pdf in batches:
            yield pd.DataFrame([read_geo_footer(p) for p in pdf["path"]])
    return files.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism)).mapInPandas(
        read, FOOTER_SCHEMA)


def audit(spark: SparkSession, store_dir: str, expected: DataFrame) -> DataFrame:
    """Compare expected rows per (platform, day) with the row counts and footers read back."""
    f = footers(live_files(spark, store_dir))
    f = (f.withColumn("platform", F.regexp_extract("path", r"/platform=([^/]+)/", 1))
         .withColumn("day", F.regexp_extract("path", r"/day=([^/]+)/", 1)))
    found = f.groupBy("platform", "day").agg(
        F.sum(F.coalesce("rows", F.lit(0))).alias("found"),
        F.min((F.col("readable") & F.col("has_geo") & F.col("version").isNotNull()).cast("int")).alias("_ok"))
    j = expected.select("platform", "day", F.col("rows").alias("expected")).join(found, ["platform", "day"], "left")
    footer_ok = F.coalesce(F.col("_ok") == 1, F.lit(False))
    found_rows = F.coalesce(F.col("found"), F.lit(0)).cast("bigint")
    return j.select("platform", "day", "expected", found_rows.alias("found"), footer_ok.alias("footer_ok"),
                    F.when((found_rows == F.col("expected")) & footer_ok, "ok").otherwise("mismatch").alias("status"))


def record_manifest(spark: SparkSession, status: DataFrame, store_dir: str, batch_id: int = 0) -> None:
    """Record day status rows in the store's manifest under ``batch_id``.

    Rewriting the same batch id replaces its entries, so replaying a batch
    never duplicates a day.
    """
    path = os.path.join(store_dir, MANIFEST, f"batch_id={int(batch_id)}")
    status.write.mode("overwrite").parquet(path)


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The store's manifest, or None when nothing was built yet."""
    path = os.path.join(store_dir, MANIFEST)
    fs, local = filesystem(path)
    if fs.get_file_info(local).type != pafs.FileType.Directory:
        return None
    return spark.read.option("basePath", path).parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def read_days(spark: SparkSession, store_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Stored raw rows of some days (platform, day) or of all, columns matched by name across missions."""
    chosen = file_log.files(spark, store_dir)
    if days is not None:
        day = chosen.select("*", F.col("parts")["platform"].alias("platform"), F.col("parts")["day"].alias("day"))
        chosen = day.join(days.select("platform", "day").distinct(), ["platform", "day"], "left_semi")
    return file_log.read(store_dir, chosen)
