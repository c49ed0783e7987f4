"""Joining catalogue lines to product records and building raw product rows.

A raw row is one product of one built day: the 21 fixed columns (from the
record when one exists, else from the CSV line alone), the typed attribute
columns and the footprint. The join of lines to records is an equi-join on
``Id``; records are reduced to one row per Id first, so the join is
one-to-one per line. Both sides are large at scale, so it is left to the
planner (sort-merge or, when AQE measures a small side, broadcast).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules, text, timestamps
from ..sources import records as rec
from ..sources import tables
from .lines import first_line_per_id, kept_rows
from .common import with_file_parts

def record_side(records: DataFrame) -> DataFrame:
    """Record columns renamed with an ``r_`` prefix, ready to join on ``Id``."""
    return records.select(
        "Id",
        F.lit(True).alias("r_found"),
        F.col("Name").alias("r_name"),
        F.col("ContentType").alias("r_content_type"),
        F.col("ContentLength").alias("r_content_length"),
        F.col("ContentDate.Start").alias("r_start"),
        F.col("ContentDate.End").alias("r_end"),
        F.col("OriginDate").alias("r_origin"),
        F.col("PublicationDate").alias("r_publication"),
        F.col("ModificationDate").alias("r_modification"),
        F.col("EvictionDate").alias("r_eviction"),
        F.col("Online").alias("r_online"),
        F.col("S3Path").alias("r_s3_path"),
        F.col("Checksum").alias("r_checksum"),
        F.col("Attributes").alias("r_attributes"),
        F.col("Assets").alias("r_assets"),
        F.col("Locations").alias("r_locations"),
        F.col("GeoFootprint").alias("r_geojson"),
        F.col("Footprint").alias("r_wkt"),
        F.col("page_id").alias("r_page_id"),
    )


def _record_integer(c) -> F.Column:
    v = F.col(c)
    return F.when(F.trim(v).rlike(r"^[+-]?\d+$"), F.trim(v).try_cast("bigint"))


def raw_columns(joined: DataFrame) -> DataFrame:
    """Project kept lines joined to ``record_side`` onto the fixed raw columns.

    Keeps the line's file parts, ``Bbox``, the record's footprint texts and
    adds ``bad_time``: a non-blank time the raw row uses does not parse.
    """
    found = F.coalesce(F.col("r_found"), F.lit(False))
    algo = F.upper(F.coalesce(F.col("Checksum_Algorithm"), F.lit("")))

    def both(matched, unmatched):
        return F.when(found, matched).otherwise(unmatched)

    # each time is parsed once, for its column and for the check of bad times
    line_times = ("IngestionDate", "ContentDate_Start", "ContentDate_End", "ModificationDate")
    record_times = ("r_start", "r_end", "r_origin", "r_publication", "r_modification", "r_eviction")
    joined = joined.withColumns({f"_{c}": timestamps.parse_iso(c) for c in line_times + record_times})

    def p(name: str) -> F.Column:
        return F.col(f"_{name}")

    def any_bad(names: tuple[str, ...]) -> F.Column:
        return reduce(F.Column.__or__, (p(c).isNull() & ~timestamps.is_blank(c) for c in names))

    cols = {
        "id": F.col("Id"),
        "name": both(F.col("r_name"), F.col("Name")),
        "odata_found": found,
        "content_start": both(p("r_start"), p("ContentDate_Start")),
        "content_end": both(p("r_end"), p("ContentDate_End")),
        "content_type": both(F.col("r_content_type"), F.lit(None).cast("string")),
        "content_length": both(_record_integer("r_content_length"), text.integer_or_null("ContentLength")),
        "ingestion_date": p("IngestionDate"),
        "origin_date": both(p("r_origin"), F.lit(None).cast("timestamp")),
        "publication_date": both(p("r_publication"), F.lit(None).cast("timestamp")),
        "modification_date": both(p("r_modification"), p("ModificationDate")),
        "eviction_date": both(p("r_eviction"), F.lit(None).cast("timestamp")),
        "online": both(rec.online_flag("r_online"), F.lit(None).cast("boolean")),
        "s3_path": text.s3_uri(both(F.coalesce(text.non_empty("r_s3_path"), F.col("S3Path")), F.col("S3Path"))),
        "checksum_md5": both(text.checksum_of("r_checksum", "MD5"),
                             F.when(algo == "MD5", F.col("Checksum_Value"))),
        "checksum_blake3": both(text.checksum_of("r_checksum", "BLAKE3"),
                                F.when(algo == "BLAKE3", F.col("Checksum_Value"))),
        "quicklook_url": both(text.quicklook_of("r_assets"), F.lit(None).cast("string")),
        "checksum_json": both(text.checksum_list_json("r_checksum"), F.lit(None).cast("string")),
        "attributes_json": both(F.col("r_attributes"), F.lit(None).cast("string")),
        "assets_json": both(F.col("r_assets"), F.lit(None).cast("string")),
        "locations_json": both(F.col("r_locations"), F.lit(None).cast("string")),
    }
    return joined.select(
        "source_key", "platform", "day", "generation", "mission", "line_no",
        *[v.alias(k) for k, v in cols.items()],
        "Bbox", F.col("r_geojson").alias("geojson"), F.col("r_wkt").alias("wkt"),
        F.col("r_page_id").alias("page_id"),
        both(any_bad(("IngestionDate", *record_times)), any_bad(line_times)).alias("bad_time"),
    )


def raw_rows(kept: DataFrame, records: DataFrame) -> DataFrame:
    """Raw fixed columns for every kept line, from its record or from the CSV alone."""
    joined = kept.join(record_side(records), "Id", "left")
    return raw_columns(joined)


def build_inputs(spark: SparkSession, tables_dir: str, drop_prelaunch: bool = False,
                 exclusions=None):
    """(kept lines of the newest files, newest records) of one tables folder."""
    rows = tables.catalog_rows(spark, tables_dir)
    pages = tables.odata_pages(spark, tables_dir)
    kept = kept_rows(rows, newest=True, drop_prelaunch=drop_prelaunch, exclusions=exclusions)
    return kept, rec.latest_records(pages)


def enrich_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept line of every file, left-joined to its record on Id."""
    rows = tables.catalog_rows(spark, tables_dir)
    pages = tables.odata_pages(spark, tables_dir)
    kept = kept_rows(rows, newest=False)
    r = rec.latest_records(pages).select(
        "Id", F.col("Name").alias("record_name"), F.col("ModificationDate").alias("record_modified"),
        F.lit(True).alias("_m"))
    return kept.join(r, "Id", "left").select(
        "source_key", "Id", "line_no", F.coalesce("_m", F.lit(False)).alias("matched"),
        "record_name", "record_modified")


def two_pass_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match lines to the day's bulk records first, then to id lookups of well-formed ids."""
    rows = tables.catalog_rows(spark, tables_dir)
    pages = tables.odata_pages(spark, tables_dir)
    kept = kept_rows(rows, newest=False)
    copies = rec.record_copies(pages)
    start = timestamps.parse_iso(F.col("ContentDate.Start"))
    day_copies = (copies.filter(F.col("kind") == "day")
                  .withColumn("platform", F.substring_index("Name", "_", 1))
                  .withColumn("day", F.date_format(start, "yyyyMMdd"))
                  .filter(F.col("Name").contains("_") & F.col("day").isNotNull())
                  .select("Id", "platform", "day", "page_id", "fetched_at", "position"))
    day_best = rec.newest_copies(day_copies, keys=("Id", "platform", "day")).select(
        "Id", "platform", "day", F.col("page_id").alias("day_page"))
    all_best = rec.newest_copies(copies.select("Id", "page_id", "fetched_at", "position")).select(
        "Id", F.col("page_id").alias("ids_page"))
    j = (kept.select("source_key", "Id", "platform", "day")
         .join(day_best, ["Id", "platform", "day"], "left")
         .join(all_best, "Id", "left"))
    well_formed = F.col("Id").rlike(rules.UUID_PATTERN)
    by_ids = well_formed & F.col("ids_page").isNotNull()
    matched_by = (F.when(F.col("day_page").isNotNull(), "day").when(by_ids, "ids").otherwise("missing"))
    page = F.when(F.col("day_page").isNotNull(), F.col("day_page")).when(by_ids, F.col("ids_page"))
    return j.select("source_key", "Id", matched_by.alias("matched_by"), page.alias("page_id"))


def scan_product_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product record per Id from the saved response pages, newest copy winning."""
    return rec.product_records(tables.odata_pages(spark, tables_dir))


def normalize_storage_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full s3:// URIs of listed records' storage paths, falling back to the CSV path."""
    rows = tables.catalog_rows(spark, tables_dir)
    pages = tables.odata_pages(spark, tables_dir)
    firsts = with_file_parts(first_line_per_id(rows.select("source_key", "Id", "line_no", "S3Path")))
    csv_path = firsts.groupBy("Id").agg(
        F.max_by("S3Path", F.struct("generation", "day", "source_key")).alias("csv_path"))
    r = rec.latest_records(pages).select("Id", "S3Path")
    j = r.join(csv_path, "Id")
    path = F.coalesce(text.non_empty("S3Path"), F.col("csv_path"))
    return j.select("Id", path.alias("path"), text.s3_uri(path).alias("uri"))


def extract_checksums_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First MD5 and BLAKE3 checksums and the first quicklook link of each record."""
    r = rec.latest_records(tables.odata_pages(spark, tables_dir))
    return r.select(
        "Id",
        text.checksum_of("Checksum", "MD5").alias("checksum_md5"),
        text.checksum_of("Checksum", "BLAKE3").alias("checksum_blake3"),
        text.quicklook_of("Assets").alias("quicklook_url"),
        text.checksum_list_json("Checksum").alias("checksum_json"))


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four catalogue time texts of every line parsed to UTC, with a count of bad ones."""
    rows = tables.catalog_rows(spark, tables_dir)
    cols = {"ingestion_date": "IngestionDate", "content_start": "ContentDate_Start",
            "content_end": "ContentDate_End", "modification_date": "ModificationDate"}
    bad = F.lit(0)
    for c in cols.values():
        bad = bad + timestamps.is_bad_time(c).cast("int")
    return rows.select("source_key", "line_no",
                       *[timestamps.parse_iso(v).alias(k) for k, v in cols.items()],
                       bad.cast("int").alias("bad"))


def canonical_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modification times of catalogue lines and snapshot rows floored to milliseconds."""
    rows = tables.catalog_rows(spark, tables_dir)
    snap = tables.read_table(spark, tables_dir, "id_snapshot")
    a = rows.select(F.lit("csv").alias("source"),
                    F.concat_ws("#", "source_key", F.col("line_no").cast("string")).alias("ref"),
                    F.col("ModificationDate").alias("raw"))
    b = snap.select(F.lit("snapshot").alias("source"),
                    F.concat(F.col("platform"), F.lit("/"), F.col("day"), F.lit("/"),
                             F.coalesce(F.col("Name"), F.lit(""))).alias("ref"),
                    F.col("ModificationDate").alias("raw"))
    u = a.unionByName(b)
    return u.select("source", "ref", "raw", timestamps.canonical_text("raw").alias("text"),
                    timestamps.epoch_millis("raw").alias("ms"))


FLATTEN_COLUMNS = ("source_key", "id", "name", "odata_found", "content_start", "content_end",
                   "content_type", "content_length", "ingestion_date", "origin_date",
                   "publication_date", "modification_date", "eviction_date", "online", "s3_path",
                   "checksum_md5", "checksum_blake3", "quicklook_url", "checksum_json",
                   "attributes_json", "assets_json", "locations_json")
FALLBACK_COLUMNS = ("source_key", "id", "name", "odata_found", "content_start", "content_end",
                    "content_length", "ingestion_date", "modification_date", "s3_path",
                    "checksum_md5", "checksum_blake3")


def flatten_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fixed columns of every kept line of the newest files that has a record."""
    kept, records = build_inputs(spark, tables_dir)
    raw = raw_columns(kept.join(record_side(records), "Id", "inner"))
    return raw.select(*FLATTEN_COLUMNS)


def fallback_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows built from the CSV alone for kept lines that have no record."""
    kept, records = build_inputs(spark, tables_dir)
    unmatched = kept.join(records.select("Id"), "Id", "left_anti")
    side = record_side(records)
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in side.schema.fields if f.name != "Id"]
    raw = raw_columns(unmatched.select("*", *nulls))
    return raw.select(*FALLBACK_COLUMNS)
