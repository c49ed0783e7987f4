"""Jobs over file keys and built-day tags: which days exist, which are built,
which generation is newest, which files to read.

These tables have one row per catalogue file or built day, orders of magnitude
smaller than the catalogue lines. They are still handled as DataFrames so that
joins against line-level data stay inside one Spark plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys, rules
from ..sources import tables
from ..sources.listing import catalogue_objects
from .common import global_seq


def parsed_values(df: DataFrame, value_col: str, stem: F.Column) -> DataFrame:
    """Rows of ``df`` whose stem parses, with platform, day, generation, day_tag, relpath."""
    parts = keys.parse_stem(stem)
    out = df.withColumn("_p", parts).filter(F.col("_p").isNotNull())
    platform = F.col("_p.platform")
    day = F.col("_p.day")
    generation = F.col("_p.generation")
    return (out.withColumn("platform", platform).withColumn("day", day)
            .withColumn("generation", generation)
            .withColumn("day_tag", F.concat_ws("_", platform, day))
            .withColumn("relpath", F.when(generation.isNotNull(), F.concat(
                platform, F.lit("/"), F.substring(day, 1, 4), F.lit("/"), F.substring(day, 5, 2),
                F.lit("/"), stem, F.lit(".parquet"))))
            .drop("_p"))


def parsed_keys(listing: DataFrame) -> DataFrame:
    """csv_listing rows whose key parses (full or short stem)."""
    return parsed_values(listing, "key", keys.key_stem("key"))


def parsed_tags(tags: DataFrame) -> DataFrame:
    """registry_tags rows whose tag parses (full or short form)."""
    return parsed_values(tags, "tag", F.col("tag"))


def parse_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse listing keys and registry tags into platform, day, generation, day tag and path."""
    listing = tables.read_table(spark, tables_dir, "csv_listing")
    tags = tables.read_table(spark, tables_dir, "registry_tags")
    cols = ["source", "value", "platform", "day", "generation", "day_tag", "relpath"]
    a = parsed_keys(listing).select(F.lit("key").alias("source"), F.col("key").alias("value"), *cols[2:])
    b = parsed_tags(tags).select(F.lit("tag").alias("source"), F.col("tag").alias("value"), *cols[2:])
    return a.unionByName(b)


def launched(df: DataFrame, launch_days=None) -> DataFrame:
    """Rows whose (platform, day) is on or after the platform's launch day."""
    return df.filter(keys.on_or_after_launch("platform", "day", launch_days))


def drop_before_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing keys that parse, less those dated before their platform's launch."""
    listing = tables.read_table(spark, tables_dir, "csv_listing")
    return launched(parsed_keys(listing)).select("key", "platform", "day")


def select_files(listing: DataFrame, platform: str, years: Sequence[str] | None = None,
                 recent_days: int | None = None, as_of: str | None = None,
                 file: str | None = None, launch_days=None) -> DataFrame:
    """Catalogue files of one platform for a sync run, grouped by ``year``.

    ``recent_days`` counts back from an explicit ``as_of`` date (inclusive);
    nothing reads the clock.
    """
    df = launched(parsed_keys(listing).filter(F.col("generation").isNotNull()), launch_days)
    df = df.filter(F.col("platform") == platform)
    if years:
        df = df.filter(F.substring("day", 1, 4).isin(list(years)))
    if recent_days is not None:
        if as_of is None:
            raise ValueError("recent_days needs an explicit as_of date")
        first = F.date_format(F.date_sub(F.to_date(F.lit(as_of)), recent_days - 1), "yyyyMMdd")
        df = df.filter(F.col("day") >= first)
    if file is not None:
        df = df.filter(F.col("key") == file)
    return df.select("key", "platform", "day", "generation", F.substring("day", 1, 4).alias("year"))


def select_partitions(spark: SparkSession, tables_dir: str, platform: str = "S1A",
                      years: Sequence[str] | None = None, recent_days: int | None = None,
                      as_of: str | None = None, file: str | None = None) -> DataFrame:
    """Listing keys of one platform restricted by years, recent days or one file."""
    listing = tables.read_table(spark, tables_dir, "csv_listing")
    return select_files(listing, platform, years, recent_days, as_of, file)


def newest_tags(tags: DataFrame) -> DataFrame:
    """Per (platform, day) the tag of highest rank; a short tag outranks any generation."""
    parsed = parsed_tags(tags).withColumn(
        "_rank", F.coalesce(F.col("generation"), F.lit(rules.SHORT_TAG_RANK)))
    return (parsed.groupBy("platform", "day")
            .agg(F.max_by(F.struct("tag", "generation"), F.col("_rank")).alias("t"))
            .select("platform", "day", F.col("t.tag").alias("tag"),
                    F.col("t.generation").alias("generation")))


def latest_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest built tag of each platform-day, numbered in (day, platform) order."""
    tags = tables.read_table(spark, tables_dir, "registry_tags")
    return global_seq(newest_tags(tags), [F.col("day").asc(), F.col("platform").asc()])


def built_days(tags: DataFrame) -> DataFrame:
    """(platform, day) of every tag that parses, full or short form."""
    return parsed_tags(tags).select("platform", "day").distinct()


def missing_files(listing: DataFrame, tags: DataFrame, order: str = "oldest") -> DataFrame:
    """Listed catalogue files whose platform-day has no built artifact, ranked by (day, key)."""
    entries = parsed_keys(catalogue_objects(listing)).filter(F.col("generation").isNotNull())
    todo = entries.join(built_days(tags), ["platform", "day"], "left_anti")
    if order == "newest":
        ordering = [F.col("day").desc(), F.col("key").desc()]
    elif order == "oldest":
        ordering = [F.col("day").asc(), F.col("key").asc()]
    else:
        raise ValueError(f"order must be 'oldest' or 'newest', not {order!r}")
    ranked = global_seq(todo.select("key", "platform", "day", "generation"), ordering, "rank")
    return ranked


def missing_partitions(spark: SparkSession, tables_dir: str, order: str = "oldest") -> DataFrame:
    """The backfill work list: listed files whose day was never built."""
    listing = tables.read_table(spark, tables_dir, "csv_listing")
    tags = tables.read_table(spark, tables_dir, "registry_tags")
    return missing_files(listing, tags, order)


def months_to_publish(tags: DataFrame, year: str | None = None, month: str | None = None,
                      start: str | None = None, changed_days: Sequence[str] | None = None,
                      as_of: str | None = None) -> DataFrame:
    """Months with built days, filtered, narrowed to changed months plus the current and previous."""
    days = newest_tags(tags).withColumn(
        "month", F.concat(F.substring("day", 1, 4), F.lit("-"), F.substring("day", 5, 2)))
    if year is not None:
        days = days.filter(F.substring("month", 1, 4) == str(year))
    if month is not None:
        days = days.filter(F.substring("month", 6, 2) == f"{int(month):02d}")
    if start is not None:
        days = days.filter(F.col("month") >= start)
    months = days.groupBy("month").agg(F.count(F.lit(1)).alias("days"))
    if changed_days is not None:
        wanted = {f"{d[:4]}-{d[4:6]}" for d in changed_days}
        if as_of is not None:
            base = F.to_date(F.lit(as_of))
            this_month = F.date_format(base, "yyyy-MM")
            last_month = F.date_format(F.add_months(base, -1), "yyyy-MM")
            keep = F.col("month").isin(sorted(wanted)) | (F.col("month") == this_month) | (
                F.col("month") == last_month)
        else:
            keep = F.col("month").isin(sorted(wanted))
        months = months.filter(keep)
    return months


def plan_months(spark: SparkSession, tables_dir: str, year: str | None = None,
                month: str | None = None, start: str | None = None,
                changed_days: Sequence[str] | None = None, as_of: str | None = None) -> DataFrame:
    """Months to publish from the built days, with optional filters and change narrowing."""
    tags = tables.read_table(spark, tables_dir, "registry_tags")
    return months_to_publish(tags, year, month, start, changed_days, as_of)
