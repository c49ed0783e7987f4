"""Catalogue lines: first line per Id, exclusions, newest files, validation.

Scale notes. The newest file of a platform-day is chosen on the table of
distinct file keys (one row per file), then applied to the lines with a
semi-join; the lines are never shuffled by day, which matters because one day
can hold a tenth of all lines. The first line of each Id is a grouped
``min(struct(line_no, ...))`` keyed by (Id, file). Lines are dealt out by Id
before that, which spreads even the largest day over all reducers and is what the
join with records needs too, so lines are shuffled once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys, timestamps
from ..sources import tables
from ..sources.tables import CATALOG_COLUMNS
from .common import with_file_parts

TIME_COLUMNS = ("IngestionDate", "ContentDate_Start", "ContentDate_End", "ModificationDate")


def first_line_per_id(rows: DataFrame) -> DataFrame:
    """Drop lines without Id, then keep the first line (smallest line_no) of each Id per file."""
    others = [c for c in rows.columns if c not in ("source_key", "Id", "line_no")]
    return (rows.filter(F.col("Id").isNotNull())
            .repartition("Id").groupBy("Id", "source_key")
            .agg(F.min(F.struct("line_no", *others)).alias("r"))
            .select("source_key", "Id", "r.*"))


def with_mission(df: DataFrame) -> DataFrame:
    """Add ``mission`` from ``platform``."""
    return df.withColumn("mission", keys.mission_of("platform"))


def drop_excluded(rows: DataFrame, exclusions=None, name_col: str = "Name") -> DataFrame:
    """Drop lines whose name matches an exclusion pattern of their mission."""
    cols = rows.columns
    df = rows if "platform" in cols else with_file_parts(rows)
    df = df.withColumn("_mission", keys.mission_of("platform"))
    out = df.filter(~keys.excluded_name(name_col, "_mission", exclusions)).drop("_mission")
    return out.select(*cols)


def catalogue_files(rows: DataFrame) -> DataFrame:
    """One row per catalogue file: source_key, platform, day, generation."""
    # conditions on the parts would be moved before distinct() and parse the key of every line; they stay behind an explode
    return with_file_parts(rows.select("source_key").distinct().select(F.explode(F.array("source_key")).alias("source_key")))


def newest_files(rows: DataFrame, drop_prelaunch: bool = False, launch_days=None) -> DataFrame:
    """The file with the greatest generation of each platform-day."""
    files = catalogue_files(rows).filter(F.col("generation").isNotNull())
    if drop_prelaunch:
        files = files.filter(keys.on_or_after_launch("platform", "day", launch_days))
    return (files.groupBy("platform", "day")
            .agg(F.max_by("source_key", "generation").alias("source_key"),
                 F.max("generation").alias("generation")))


def kept_rows(rows: DataFrame, newest: bool = True, drop_prelaunch: bool = False,
              exclusions=None, launch_days=None) -> DataFrame:
    """Lines a day is built from: (newest file,) first line per Id, exclusions dropped.

    Adds platform, day, generation and mission.
    """
    if newest:
        chosen = newest_files(rows, drop_prelaunch, launch_days).select("source_key")
        rows = rows.join(chosen, "source_key", "left_semi")
    elif drop_prelaunch:
        files = catalogue_files(rows).filter(keys.on_or_after_launch("platform", "day", launch_days))
        rows = rows.join(files.select("source_key"), "source_key", "left_semi")
    first = with_file_parts(first_line_per_id(rows))
    first = with_mission(first)
    return first.filter(~keys.excluded_name("Name", "mission", exclusions))


def dedup_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of each non-null Id within each catalogue file."""
    rows = tables.catalog_rows(spark, tables_dir)
    return first_line_per_id(rows).select("source_key", "Id", "line_no", *CATALOG_COLUMNS[1:])


def exclude_products(spark: SparkSession, tables_dir: str, exclusions=None) -> DataFrame:
    """Catalogue lines less products whose name matches an exclusion pattern of their mission."""
    rows = tables.catalog_rows(spark, tables_dir).select("source_key", "line_no", "Id", "Name")
    return drop_excluded(rows, exclusions)


def day_checks(rows: DataFrame, exclusions=None, launch_days=None) -> DataFrame:
    """Per catalogue file: line counts by kind of defect, and whether the day is pre-launch."""
    parsed = with_mission(with_file_parts(rows)).filter(F.col("generation").isNotNull())
    per_file = parsed.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("Id").isNull()).alias("null_ids"))
    first = with_mission(with_file_parts(first_line_per_id(rows))).filter(F.col("generation").isNotNull())
    excluded = keys.excluded_name("Name", "mission", exclusions)
    bad_time = F.lit(False)
    for c in TIME_COLUMNS:
        bad_time = bad_time | timestamps.is_bad_time(c)
    bad_length = F.col("ContentLength").isNotNull() & ~F.trim("ContentLength").rlike(r"^[+-]?\d+$")
    per_first = first.groupBy("source_key", "platform", "day", "generation").agg(
        F.count(F.lit(1)).alias("firsts"),
        F.count_if(excluded).alias("excluded"),
        F.count_if(~excluded & bad_time).alias("bad_times"),
        F.count_if(~excluded & bad_length).alias("bad_lengths"))
    files = with_file_parts(per_file).join(
        per_first.drop("platform", "day", "generation"), "source_key", "left")
    return files.select(
        "source_key", "platform", "day", "generation", "lines", "null_ids",
        (F.col("lines") - F.col("null_ids") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeated_ids"),
        F.coalesce(F.col("excluded"), F.lit(0)).alias("excluded"),
        F.coalesce(F.col("bad_times"), F.lit(0)).alias("bad_times"),
        F.coalesce(F.col("bad_lengths"), F.lit(0)).alias("bad_lengths"),
        (~keys.on_or_after_launch("platform", "day", launch_days)).alias("prelaunch"))


def validate_catalog_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre-build check of every catalogue file: defect counts and pre-launch flag."""
    return day_checks(tables.catalog_rows(spark, tables_dir))
