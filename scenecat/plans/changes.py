"""What changed between two states of the published items, written so that a copy kept elsewhere can follow.

Items are compared by a digest of all their columns, so only keys and digests are shuffled. Applying an export
to the older state gives exactly the newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lines import catalogue_files
from ..session import new_work_dir
from ..sinks import file_log, store
from ..sources import tables
from .publish import publish_lines, published_folder, read_items

KEY = ["dataset", "month", "product_id"]
JSON_TEXTS = ("cdse:attributes", "cdse:assets", "cdse:locations")


def digest(items: DataFrame) -> Column:
    """Digest of a row: an absent column counts as null, and JSON texts count by value, not by spelling."""
    def value(name: str) -> Column:
        given = F.col(f"`{name}`")
        return F.coalesce(F.to_json(F.try_parse_json(given)), given) if name in JSON_TEXTS else given

    row = F.struct(*(value(c).alias(c) for c in sorted(items.columns)))
    return F.sha2(F.to_json(row, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)


def changed_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """(dataset, month, product_id) whose items differ between two states, with ``op``: insert, delete or update.

    Several items of one id in a file are compared as a whole, whatever their order.
    """
    def side(items: DataFrame, before: int) -> DataFrame:
        return items.select("dataset", "month", F.col("`cdse:id`").alias("product_id"), digest(items).alias("digest"),
                            F.lit(before).alias("old"), F.lit(1 - before).alias("new"))

    rows = side(old, 1).union(side(new, 0)).groupBy(*KEY, "digest").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    products = rows.groupBy(*KEY).agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.max(F.col("old") != F.col("new")).alias("differs"))
    op = F.when(F.col("old") == 0, "insert").when(F.col("new") == 0, "delete").otherwise("update")
    return products.where("differs").select(*KEY, op.alias("op"))


def replaced_items(spark: SparkSession, published: str, since: int) -> tuple[DataFrame, DataFrame]:
    """Items in files that left the folder ``published`` after its log entry ``since``, and in those that came; all others are unchanged."""
    before, now = file_log.files(spark, published, since), file_log.files(spark, published)
    only = lambda files, others: file_log.read(published, files.join(others.select("file"), "file", "left_anti")).withColumn(
        "dataset", F.concat_ws("-", "mission", "bucket"))
    return only(before, now), only(now, before)


def export(old: DataFrame, new: DataFrame, out_dir: str) -> DataFrame:
    """Write the changes from ``old`` to ``new`` below ``out_dir``: ``items`` with all columns, and ``deletions``; returns all changes."""
    changes = store.materialise(old.sparkSession, changed_products(old, new), "changes")
    keyed = new.withColumn("product_id", F.col("`cdse:id`"))
    items = keyed.join(changes.where("op <> 'delete'"), KEY, "left_semi").drop("product_id")
    items.repartitionByRange("dataset", "month", "`cdse:id`").write.partitionBy("dataset", "month").parquet(f"{out_dir}/items")
    changes.where("op <> 'insert'").select(*KEY).write.parquet(f"{out_dir}/deletions")
    return changes


def follow(old: DataFrame, exported: str) -> DataFrame:
    """The state after the changes in ``exported``, from the state before them."""
    spark = old.sparkSession
    gone = spark.read.parquet(f"{exported}/deletions")
    kept = old.withColumn("product_id", F.col("`cdse:id`")).join(gone, KEY, "left_anti").drop("product_id")
    return kept.unionByName(spark.read.schema(old.schema).parquet(f"{exported}/items"), allowMissingColumns=True)


def export_changes(spark: SparkSession, tables_dir: str, generation: str = "20260601", fetched: str = "2026-11-01") -> DataFrame:
    """Changes from the archive as catalogue files up to ``generation`` and records fetched before ``fetched`` made it, to today's."""
    lines, pages = tables.catalog_rows(spark, tables_dir), tables.odata_pages(spark, tables_dir)
    then = catalogue_files(lines).where(F.col("generation") <= generation)
    before = new_work_dir(spark, "published-before")
    publish_lines(spark, lines.join(then, "source_key", "left_semi"), pages.where(F.col("fetched_at") < F.to_timestamp(F.lit(fetched))), before)
    return export(read_items(spark, before), read_items(spark, published_folder(spark, tables_dir)), new_work_dir(spark, "changes"))
