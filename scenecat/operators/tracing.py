"""Where products are: the fate of every product ever seen, and today's product for each name on an old list.

Both jobs join by product id or by name, and bring each side down to one row per key before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys
from ..sources import records as rec
from ..sources import tables
from .common import with_file_parts
from .inventory import published_items
from .lines import kept_rows, newest_files
from .products import raw_rows
from .stac import item_id

# Names of optical scenes: what is sensed (two groups) stays the same when a scene is processed again.
REPROCESSED_NAME = r"^(S2[A-Z]_MSIL\d[A-Z]_\d{8}T\d{6})_N\d{4}_(R\d{3}_T[0-9A-Z]{5})_\d{8}T\d{6}\.SAFE$"
NOT_PUBLISHED = ("excluded", "prelaunch", "failed")


def fates(lines: DataFrame, records: DataFrame, items: DataFrame, failed: DataFrame, exclusions=None, launch_days=None) -> DataFrame:
    """What became of every product id in catalogue ``lines`` or ``records``, the first that applies.

    ``published``; ``excluded`` by its name, ``prelaunch`` or ``failed`` if a platform-day's newest file lists it so;
    ``withdrawn`` if only older files list it; ``unlisted`` if only a record has it. ``failed`` holds the source_key
    of files whose day can't be built. ``files`` names the monthly files of ``items`` that hold the product.
    """
    listed = (lines.where("Id IS NOT NULL").groupBy("source_key", "Id").agg(F.min(F.struct("line_no", "Name")).alias("first"))
              .select("source_key", "Id", "first.Name"))
    listed = with_file_parts(listed).where("platform IS NOT NULL")
    newest = newest_files(lines).select("source_key", F.lit(True).alias("_newest"))
    listed = (listed.join(newest, "source_key", "left")
              .join(failed.select("source_key").distinct().withColumn("_failed", F.lit(True)), "source_key", "left"))
    reasons = (keys.excluded_name("Name", keys.mission_of("platform"), exclusions),
               ~keys.on_or_after_launch("platform", "day", launch_days), F.col("_failed"))
    in_newest = lambda reason: F.coalesce(F.col("_newest") & reason, F.lit(False))
    seen = listed.select(F.col("Id").alias("product_id"), "source_key", F.lit(None).cast("string").alias("file"),
                         *(in_newest(r).alias(name) for name, r in zip(NOT_PUBLISHED, reasons)))
    nothing = [F.lit(False).alias(name) for name in NOT_PUBLISHED]
    known = records.where("Id IS NOT NULL").select("Id", F.lit(None).cast("string"), F.lit(None).cast("string"), *nothing)
    held = items.select("`cdse:id`", F.lit(None).cast("string"), F.concat_ws("/", "dataset", "month"), *nothing)
    products = seen.union(known).union(held).groupBy("product_id").agg(
        F.max("source_key").alias("source_key"), F.sort_array(F.collect_set("file")).alias("files"), *(F.max(n).alias(n) for n in NOT_PUBLISHED))
    fate = F.coalesce(F.when(F.size("files") > 0, F.lit("published")), *(F.when(F.col(n), F.lit(n)) for n in NOT_PUBLISHED),
                      F.when(F.col("source_key").isNotNull(), F.lit("withdrawn")), F.lit("unlisted"))
    return products.select("product_id", fate.alias("fate"), "files", "source_key")


def trace_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product ever listed or recorded, the published files that hold it, or why none does."""
    lines = tables.catalog_rows(spark, tables_dir)
    records = rec.latest_records(tables.odata_pages(spark, tables_dir))
    failed = raw_rows(kept_rows(lines), records).where("bad_time").select("source_key")
    return fates(lines, records.select("Id"), published_items(spark, tables_dir), failed)


def scene_of(name: Column) -> Column:
    """What a product shows, equal for all processings of a scene; any other name stands for a scene of its own."""
    again = name.rlike(REPROCESSED_NAME)
    part = lambda group: F.regexp_extract(name, REPROCESSED_NAME, group)
    return F.struct(F.when(again, part(1)).otherwise(name).alias("sensed"), F.when(again, part(2)).otherwise("").alias("place"))


def named_items(items: DataFrame, kept: DataFrame, records: DataFrame) -> DataFrame:
    """``items`` as product_id, name and href. Items have names without their ending; lines and records give it back."""
    recorded = records.select("Id", F.col("Name").alias("_recorded"), F.lit(True).alias("_found"))
    names = (kept.select("Id", "Name").join(recorded, "Id", "left")
             .select(F.col("Id").alias("product_id"), F.when(F.col("_found"), F.col("_recorded")).otherwise(F.col("Name")).alias("name"))
             .where("name IS NOT NULL").distinct())
    held = items.select(F.col("`cdse:id`").alias("product_id"), "id", F.col("assets.product.href").alias("href"))
    return held.join(names.withColumn("id", item_id("name")), ["product_id", "id"]).select("product_id", "name", "href")


def resolve(asked: DataFrame, archive: DataFrame) -> DataFrame:
    """For each distinct ``name`` asked for, the greatest name that the archive has of the same scene, its newest processing.

    ``archive`` has product_id, name and href. Of several products with that name the smallest id is given.
    """
    wanted = asked.select("name").where("name IS NOT NULL").distinct()
    held = archive.groupBy("name").agg(F.min(F.struct("product_id", F.col("href").isNull().alias("unplaced"), "href")).alias("product"))
    newest = (held.groupBy(scene_of(F.col("name")).alias("scene"))
              .agg(F.max_by(F.struct("name", "product"), "name").alias("last"), F.collect_set("name").alias("names")))
    found = wanted.withColumn("scene", scene_of(F.col("name"))).join(newest, "scene", "left")
    return found.select("name", F.coalesce(F.array_contains("names", F.col("name")), F.lit(False)).alias("listed"),
                        F.col("last.name").alias("current_name"), "last.product.product_id", "last.product.href")


def resolve_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archive holds today for each name in the saved snapshot: the product, another processing, or nothing."""
    kept = kept_rows(tables.catalog_rows(spark, tables_dir).select("source_key", "line_no", "Id", "Name"), drop_prelaunch=True)
    records = rec.latest_names(tables.odata_pages(spark, tables_dir))
    asked = tables.read_table(spark, tables_dir, "id_snapshot").select(F.col("Name").alias("name"))
    return resolve(asked, named_items(published_items(spark, tables_dir), kept, records))
