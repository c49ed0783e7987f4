"""Index of the published bucket: inventory, file lists, collection document and views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inventory
from ..session import new_work_dir, prepare
from ..sources import tables


def build_index_of(spark: SparkSession, objects: DataFrame, info: DataFrame, items: DataFrame,
                   out_dir: str, base_url: str = inventory.DEFAULT_BASE_URL) -> DataFrame:
    """Write the file lists and collection document, register the views; return the inventory."""
    inventory.export_manifests(inventory.manifest_rows(objects, base_url), out_dir)
    inventory.register_views(spark, objects, items, base_url)
    collections = inventory.describe(inventory.rollup(inventory.collection_stats(items)), info)
    collections.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "collections"))
    return inventory.inventory_of(objects, base_url)


def build_index(spark: SparkSession, tables_dir: str, base_url: str = inventory.DEFAULT_BASE_URL) -> DataFrame:
    """Dataset inventory of the published bucket, with its side outputs written to a fresh folder."""
    prepare(spark)
    objects = tables.read_table(spark, tables_dir, "bucket_objects")
    info = tables.read_table(spark, tables_dir, "collection_info")
    items = inventory.published_items(spark, tables_dir)
    return build_index_of(spark, objects, info, items, new_work_dir(spark, "index"), base_url)
