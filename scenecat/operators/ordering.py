"""Row order of built days and months, schema-evolving unions, and the build manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules, values
from ..sources import records as rec
from ..sources import tables
from . import attributes
from .common import seq_within
from .lines import kept_rows, newest_files
from .products import raw_rows


def month_of(day_col: str = "day") -> F.Column:
    return F.concat(F.substring(day_col, 1, 4), F.lit("-"), F.substring(day_col, 5, 2))


def canonical_order_of(raw: DataFrame) -> DataFrame:
    """1-based position of each row within its month in canonical order.

    Days in (day, platform) order; within a day by start time (nulls last),
    name (null as empty), then Id. Computed as a global range-partitioned
    sort, so a large month is spread over many tasks.
    """
    r = raw.withColumn("month", month_of())
    order = [F.col("day").asc(), F.col("platform").asc(), F.col("content_start").asc_nulls_last(),
             F.coalesce(F.col("name"), F.lit("")).asc(), F.col("id").asc()]
    return seq_within(r, ["month"], order)


def canonical_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical position of every kept row of the newest files within its month."""
    rows = tables.catalog_rows(spark, tables_dir)
    pages = tables.odata_pages(spark, tables_dir)
    raw = raw_rows(kept_rows(rows, newest=True), rec.latest_records(pages))
    return canonical_order_of(raw.select("platform", "day", "id", "name", "content_start")).select(
        "month", "platform", "day", F.col("id").alias("Id"), "seq")


def union_long(kept: DataFrame, entries: DataFrame) -> DataFrame:
    """Long form of the union of per-day raw tables whose attribute types are inferred per day.

    One row per input row and union column: the union type of the column
    (the per-day type when all days agree, else string) and the row's value
    as text, null where its day lacks the column. ``entries`` are named
    attribute entries with ``platform``, ``day`` and ``Id``. The column list
    is metadata (bounded by the attribute vocabulary) and is exploded per row.
    """
    day_types = attributes.attribute_types(entries, group=("platform", "day"))
    col_types = day_types.groupBy("column").agg(F.collect_set("type").alias("_ts")).select(
        "column", F.when(F.size("_ts") == 1, F.col("_ts")[0]).otherwise(F.lit("string")).alias("type"))
    typed = entries.join(day_types.withColumnRenamed("attribute", "name"), ["platform", "day", "name"])
    value = values.typed_text("value", "kind", F.col("type"))
    vals = typed.select("platform", "day", F.col("Id").alias("id"), "column", value.alias("value"))
    names = sorted(r["column"] for r in col_types.select("column").collect())
    if not names:
        return vals.select("platform", "day", "id", "column", F.lit(None).cast("string").alias("type"), "value")
    cells = kept.select("platform", "day", F.col("Id").alias("id"),
                        F.explode(F.array(*[F.lit(n) for n in names])).alias("column"))
    return (cells.join(col_types, "column").join(vals, ["platform", "day", "id", "column"], "left")
            .select("platform", "day", "id", "column", "type", "value"))


def union_evolving_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute values of the union of per-day raw tables, with the union's column types."""
    from ..sinks import store

    rows = tables.catalog_rows(spark, tables_dir)
    pages = tables.odata_pages(spark, tables_dir)
    # both are read several times over: stored once, pages and lines are parsed once
    kept = store.materialise(spark, kept_rows(rows, newest=True).select("platform", "day", "Id"), "kept-lines")
    matched = kept.join(rec.latest_records(pages).select("Id", "Attributes"), "Id")
    entries = store.materialise(spark, rec.attribute_entries(matched, "platform", "day", "Id"), "attribute-entries")
    return union_long(kept, entries)


def union_column_order(columns: list[str]) -> list[str]:
    """Fixed raw columns first in their order, then the rest sorted, then geometry and bbox."""
    fixed = [c for c in rules.FIXED_NAMES if c in columns]
    tail = [c for c in rules.GEOMETRY_COLUMNS if c in columns]
    rest = sorted(c for c in columns if c not in fixed and c not in tail)
    return fixed + rest + tail


def union_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union two raw tables by column name; columns typed differently become string."""
    ta = dict(a.dtypes)
    tb = dict(b.dtypes)
    for c in set(ta) & set(tb):
        if ta[c] != tb[c]:
            a = a.withColumn(c, F.col(c).cast("string"))
            b = b.withColumn(c, F.col(c).cast("string"))
    u = a.unionByName(b, allowMissingColumns=True)
    return u.select(*union_column_order(u.columns))


def manifest_of(rows: DataFrame, records: DataFrame, listing: DataFrame, exclusions=None) -> DataFrame:
    """Per built day: rows, found, missing, source key, generation, listing checksum and relpath."""
    files = newest_files(rows, drop_prelaunch=True)
    kept = kept_rows(rows.join(files.select("source_key"), "source_key", "left_semi"), newest=False,
                     exclusions=exclusions)
    found = kept.join(records.select("Id", F.lit(True).alias("_f")), "Id", "left")
    per_day = found.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_f").isNotNull()).alias("found"))
    j = files.join(per_day, "source_key", "left").join(
        listing.select(F.col("key").alias("source_key"), "md5", "last_modified"), "source_key", "left")
    rows_ = F.coalesce(F.col("rows"), F.lit(0))
    found_ = F.coalesce(F.col("found"), F.lit(0))
    return j.select("platform", "day", "source_key", "generation", rows_.alias("rows"), found_.alias("found"),
                    (rows_ - found_).alias("missing"), "md5", "last_modified",
                    F.regexp_replace("source_key", r"\.csv$", ".parquet").alias("relpath"))


def partition_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build manifest of every platform-day's newest file."""
    rows = tables.catalog_rows(spark, tables_dir)
    records = rec.latest_records(tables.odata_pages(spark, tables_dir))
    listing = tables.read_table(spark, tables_dir, "csv_listing")
    return manifest_of(rows, records, listing)


def month_totals(manifest: DataFrame) -> DataFrame:
    """Rows and input files per month of a build manifest."""
    return manifest.withColumn("month", month_of()).groupBy("month").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
