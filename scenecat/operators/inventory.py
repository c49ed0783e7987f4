"""Inventory of the published bucket and summaries of published items.

Everything here runs over object listings (one row per object) or over item
aggregates (one row per file and collection), so it is cheap; it is still
expressed as Spark jobs so that it composes with the publishing plan and
scales with the number of files.
"""

from __future__ import annotations

import os

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules, timestamps
from ..session import filesystem
from ..sources import tables

MONTHLY_KEY = r"^([^/]+)\.parquet/(\d{4}-\d{2})\.parquet$"
# Default public address of the published bucket; every job takes its own.
DEFAULT_BASE_URL = "https://data.example.org/catalogue"
# Upstream STAC service whose collections the known ids refer to.
DEFAULT_STAC_BASE = "https://stac.example.org/v1"


def monthly_files(objects: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Listing rows that are monthly files, with dataset id, month, url and unquoted etag."""
    base = base_url.rstrip("/")
    m = objects.filter(F.col("Key").rlike(MONTHLY_KEY))
    return m.select(
        F.regexp_extract("Key", MONTHLY_KEY, 1).alias("dataset_id"),
        F.regexp_extract("Key", MONTHLY_KEY, 2).alias("month"),
        F.concat(F.lit(base + "/"), F.col("Key")).alias("url"),
        F.col("Size").alias("size"),
        F.regexp_replace(F.regexp_replace("ETag", '^"', ""), '"$', "").alias("etag"),
        F.col("LastModified").alias("last_modified_ts"),
        F.date_format("LastModified", "yyyy-MM-dd'T'HH:mm:ssxxx").alias("last_modified"))


def inventory_of(objects: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per published dataset: months, file count, bytes and folder URL."""
    base = base_url.rstrip("/")
    f = monthly_files(objects, base_url)
    g = f.groupBy("dataset_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("files"), F.sum("size").cast("bigint").alias("bytes"))
    did = F.col("dataset_id")
    return g.select(
        F.regexp_replace(did, "-", "_").alias("name"),
        F.regexp_extract(did, r"^(.*)-[^-]*$", 1).alias("mission"),
        F.regexp_extract(did, r"-([^-]*)$", 1).alias("collection"),
        "first_month", "last_month", "files", "bytes",
        F.concat(F.lit(base + "/"), did, F.lit(".parquet/")).alias("folder"))


def dataset_inventory(spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Published datasets from the bucket listing, ignoring objects that are not monthly files."""
    return inventory_of(tables.read_table(spark, tables_dir, "bucket_objects"), base_url)


def manifest_rows(objects: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Monthly files numbered in (dataset, month) order, for the URL list and TSV."""
    from .common import global_seq

    f = monthly_files(objects, base_url)
    ranked = global_seq(f, [F.col("dataset_id").asc(), F.col("month").asc()])
    return ranked.select("seq", "url", "size", "etag", "last_modified")


def export_manifests(rows: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write ``files.txt`` (one URL per line) and ``files.tsv`` (with a header) in seq order.

    Each is written by Spark as a single ordered part (the list has one line
    per published file) and renamed to its final name.
    """
    ordered = rows.orderBy("seq")
    txt_dir = os.path.join(out_dir, "_files_txt")
    tsv_dir = os.path.join(out_dir, "_files_tsv")
    ordered.select("url").coalesce(1).write.mode("overwrite").text(txt_dir)
    (ordered.select("url", F.col("size").cast("string").alias("size"), "etag", "last_modified")
     .coalesce(1).write.mode("overwrite").option("sep", "\t").option("header", "true")
     .option("quote", "").option("emptyValue", "").csv(tsv_dir))
    return _single(txt_dir, os.path.join(out_dir, "files.txt")), _single(tsv_dir, os.path.join(out_dir, "files.tsv"))


def _single(folder: str, target: str) -> str:
    """Move the one part file Spark wrote in ``folder`` to ``target``; drop the folder."""
    fs, root = filesystem(folder)
    parts = [i for i in fs.get_file_info(pafs.FileSelector(root)) if i.base_name.startswith("part-")]
    _, dst = filesystem(target)
    if parts:
        fs.move(parts[0].path, dst)
    else:
        with fs.open_output_stream(dst):
            pass
    fs.delete_dir(root)
    return target


def export_file_manifests(spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """URL list and TSV of the published monthly files; returns the listed rows."""
    from ..session import new_work_dir

    rows = manifest_rows(tables.read_table(spark, tables_dir, "bucket_objects"), base_url)
    export_manifests(rows, new_work_dir(spark, "file-lists"))
    return rows


def files_table(objects: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The ``files`` table: one row per monthly file."""
    f = monthly_files(objects, base_url)
    return f.select(F.regexp_replace("dataset_id", "-", "_").alias("dataset"), "month", "url",
                    F.col("size").alias("bytes"), "etag", F.col("last_modified_ts").alias("last_modified"))


def register_views(spark: SparkSession, objects: DataFrame, items: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Register ``datasets``, ``files`` and one view per dataset over its published ``items``; return the files table.

    A view reads its dataset's files only, and a filter on ``month`` those of that month. The dataset
    names come from a small aggregated listing.
    """
    files = files_table(objects, base_url)
    files.createOrReplaceTempView("files")
    datasets = inventory_of(objects, base_url)
    datasets.createOrReplaceTempView("datasets")
    for d in datasets.select("name", "mission", "collection").collect():
        items.where((F.col("mission") == d.mission) & (F.col("bucket") == d.collection)).createOrReplaceTempView(f"`{d.name}`")
    return files


def register_dataset_views(spark: SparkSession, tables_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One view per published dataset plus ``datasets`` and ``files``; returns ``files``."""
    return register_views(spark, tables.read_table(spark, tables_dir, "bucket_objects"), published_items(spark, tables_dir), base_url)


def collection_stats(items: DataFrame) -> DataFrame:
    """Items and first/last item time per (dataset, month, collection)."""
    fmt = timestamps.ISO_MICROS_Z
    g = items.filter(F.col("collection").isNotNull()).groupBy("dataset", "month", "collection").agg(
        F.count(F.lit(1)).alias("items"), F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    return g.select("dataset", "month", "collection", "items",
                    F.date_format("_first", fmt).alias("first"), F.date_format("_last", fmt).alias("last"))


def rollup(stats: DataFrame) -> DataFrame:
    """Per collection: total items, time extent and dataset → sorted distinct months."""
    per_ds = stats.groupBy("collection", "dataset").agg(F.sort_array(F.collect_set("month")).alias("months"))
    files = per_ds.groupBy("collection").agg(
        F.map_from_entries(F.collect_list(F.struct("dataset", "months"))).alias("files"))
    totals = stats.groupBy("collection").agg(
        F.sum("items").alias("items"), F.min("first").alias("first"), F.max("last").alias("last"))
    spatial = F.array(*[F.lit(v) for v in (-180.0, -90.0, 180.0, 90.0)])
    return totals.join(files, "collection").select("collection", "items", "first", "last", "files",
                                                   spatial.alias("spatial"))


def describe(rolled: DataFrame, info: DataFrame, stac_base: str = DEFAULT_STAC_BASE) -> DataFrame:
    """Descriptive fields for known collections; generated ones for the others."""
    known = F.col("collection").isin(*rules.KNOWN_COLLECTIONS)
    j = rolled.join(info.select(
        "collection", F.col("title").alias("i_title"), F.col("description").alias("i_description"),
        F.col("keywords").alias("i_keywords"), F.col("license").alias("i_license"),
        F.col("providers").alias("i_providers"), F.lit(True).alias("_stored")), "collection", "left")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    c = F.col("collection")
    mission = F.regexp_extract(c, r"^(.*)-[^-]*$", 1)
    kind = F.regexp_extract(c, r"-([^-]*)$", 1)
    gen_title = F.concat(F.regexp_replace(mission, "^sentinel", "Sentinel"), F.lit(" "), F.upper(kind))
    gen_desc = F.concat(gen_title, F.lit(
        " products from the CDSE catalogue. CDSE's STAC API has no collection for these product types, "
        "so this one is named after the folder."))
    title = F.when(known, F.when(stored, F.col("i_title")).otherwise(c)).otherwise(gen_title)
    desc = F.when(known, F.when(stored, F.col("i_description")).otherwise(
        F.concat(F.lit("CDSE's STAC collection "), c, F.lit(".")))).otherwise(gen_desc)
    return j.select(
        "collection", title.alias("title"), desc.alias("description"),
        F.when(known, F.col("i_keywords")).alias("keywords"),
        F.when(known, F.col("i_license")).otherwise(F.lit("other")).alias("license"),
        F.when(known, F.col("i_providers")).alias("providers"),
        F.when(known, F.concat(F.lit(stac_base.rstrip("/") + "/collections/"), c)).alias("link"),
        "items")


def published_items(spark: SparkSession, tables_dir: str, **choice) -> DataFrame:
    """Published items of the tables, tagged with dataset and month; ``choice`` is that of :func:`read_items`."""
    from ..plans.build import built_rows
    from ..plans.publish import publishable_items, published_folder, read_items

    items = read_items(spark, published_folder(spark, tables_dir), **choice)
    if "id" in items.columns:
        return items
    nothing = publishable_items(built_rows(spark, tables_dir)).where(F.lit(False))
    return nothing.withColumn("dataset", F.concat_ws("-", "mission", "bucket"))


def file_collection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item count and first/last item time per published file and collection."""
    return collection_stats(published_items(spark, tables_dir))


def collection_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: items, time extent and the months each dataset holds it."""
    return rollup(collection_stats(published_items(spark, tables_dir)))


def describe_collections(spark: SparkSession, tables_dir: str,
                         stac_base: str = DEFAULT_STAC_BASE) -> DataFrame:
    """Collection descriptions for every published collection."""
    info = tables.read_table(spark, tables_dir, "collection_info")
    return describe(rollup(collection_stats(published_items(spark, tables_dir))), info, stac_base)
