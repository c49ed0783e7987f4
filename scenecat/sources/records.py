"""Product records from saved API response pages.

Each page body is a JSON object whose ``value`` array holds product records.
Pages are parsed once with an explicit schema (no inference pass). Nested
sub-documents are declared as text, which makes the JSON reader hand them
back as compact JSON: whitespace in the page never reaches a value, and the
sub-documents can be stored verbatim or parsed again with narrower schemas.

The newest copy of a record wins: copies are ordered by (fetched_at, page_id,
position in the page) and the winner is chosen with ``max_by`` in a grouped
aggregation. Copies are dealt out by key before that: the aggregation sorts its
rows, and a task that reads pages holds far more text than one that gets a share
of the keys, so that sorting there would go to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import values

RECORD_FIELDS = (
    ("Id", "string"),
    ("Name", "string"),
    ("ContentType", "string"),
    ("ContentLength", "string"),
    ("OriginDate", "string"),
    ("PublicationDate", "string"),
    ("ModificationDate", "string"),
    ("Online", "string"),
    ("EvictionDate", "string"),
    ("S3Path", "string"),
    ("Checksum", "string"),
    ("ContentDate", "struct<Start:string,End:string>"),
    ("Footprint", "string"),
    ("GeoFootprint", "string"),
    ("Attributes", "string"),
    ("Assets", "string"),
    ("Locations", "string"),
)
RECORD_NAMES = tuple(n for n, _ in RECORD_FIELDS)
PAGE_SCHEMA = "struct<value:array<struct<{}>>>".format(
    ",".join(f"{n}:{t}" for n, t in RECORD_FIELDS))
CHECKSUM_LIST = "array<struct<Value:string,Algorithm:string>>"
ASSET_LIST = "array<struct<Type:string,DownloadLink:string>>"


def spread_for_parsing(pages: DataFrame) -> DataFrame:
    """Spread pages over all cores when the scan yields fewer splits than cores.

    JSON parsing is CPU-bound; a table stored as a few large row groups would
    otherwise be parsed by a few tasks. Large inputs already arrive in many
    splits and are left alone, so they pay no extra exchange.
    """
    if pages.isStreaming:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def record_copies(pages: DataFrame) -> DataFrame:
    """One row per record copy: page columns, ``position`` in the page and the record fields."""
    parsed = spread_for_parsing(pages).select(
        "page_id", "fetched_at", "kind",
        F.posexplode(F.from_json("body", PAGE_SCHEMA)["value"]).alias("position", "r"))
    return parsed.select("page_id", "fetched_at", "kind", "position",
                         *[F.col("r")[n].alias(n) for n in RECORD_NAMES])


def newest_copies(copies: DataFrame, keys=("Id",)) -> DataFrame:
    """The newest copy per key (by fetched_at, page_id, position) plus ``copies``."""
    cols = [c for c in copies.columns if c not in keys]
    return (copies.filter(F.col("Id").isNotNull())
            .repartition("Id").groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id", "position")).alias("r"),
                 F.count(F.lit(1)).alias("copies"))
            .select(*keys, *[F.col("r")[c].alias(c) for c in cols], "copies"))


def latest_records(pages: DataFrame) -> DataFrame:
    """One row per distinct non-null Id: its newest copy over all pages."""
    return newest_copies(record_copies(pages))


def latest_names(pages: DataFrame) -> DataFrame:
    """Id and Name of :func:`latest_records`; the rest of a record is long and isn't shuffled with them."""
    return newest_copies(record_copies(pages).select("Id", "Name", "fetched_at", "page_id", "position")).select("Id", "Name")


def online_flag(col) -> F.Column:
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.when(c == "true", True).when(c == "false", False)


def attribute_entries(records: DataFrame, *keep: str) -> DataFrame:
    """One row per named attribute of each record, the last entry of a name winning.

    Columns: ``keep`` columns, ``name``, ``value`` (text), ``kind`` (JSON kind
    of the value) and ``declared`` (ValueType). Unnamed entries are dropped.
    The last-entry choice is a per-row array operation, not a shuffle.
    """
    entries = F.transform(F.from_json("Attributes", "array<string>"), values.attribute_struct)
    named = F.filter(entries, lambda a: a["name"].isNotNull() & (a["name"] != ""))

    def last_of_each(found: F.Column) -> F.Column:
        names = F.reverse(F.transform(found, lambda a: a["name"]))
        return values.once(names, lambda back: F.filter(found, lambda a, i: F.array_position(back, a["name"]) == F.size(back) - i))

    exploded = records.select(*keep, F.explode(values.once(named, last_of_each)).alias("x"))
    return exploded.select(*keep, F.col("x.*"))


def attribute_count(col="Attributes") -> F.Column:
    """Number of attribute entries of a record, 0 when absent."""
    arr = F.from_json(col, "array<string>")
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def product_records(pages: DataFrame) -> DataFrame:
    """The scan_product_json view of :func:`latest_records`."""
    rec = latest_records(pages)
    geo_present = F.col("GeoFootprint").isNotNull()
    return rec.select(
        "Id", "Name",
        F.col("ContentLength").try_cast("bigint").alias("ContentLength"),
        "ModificationDate", "S3Path",
        online_flag("Online").alias("Online"),
        "page_id",
        F.col("position").cast("int").alias("position"),
        "copies",
        attribute_count().alias("attributes"),
        F.when(geo_present, "GeoFootprint")
        .when(F.col("Footprint").isNotNull(), "Footprint").alias("footprint_kind"),
    )
