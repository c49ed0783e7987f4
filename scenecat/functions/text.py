"""Text helpers: storage URIs, checksums and assets of product records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHECKSUM_LIST = "array<struct<Value:string,Algorithm:string>>"
ASSET_LIST = "array<struct<Type:string,DownloadLink:string>>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def s3_uri(path) -> Column:
    """A full ``s3://`` URI from a storage path with or without scheme or leading slash."""
    p = _col(path)
    return (F.when(p.isNull() | (p == ""), F.lit(None).cast("string"))
            .when(p.startswith("s3://"), p)
            .when(p.startswith("/"), F.concat(F.lit("s3:/"), p))
            .otherwise(F.concat(F.lit("s3://"), p)))


def non_empty(c) -> Column:
    """The value, or null when it is null or the empty string."""
    v = _col(c)
    return F.when(v != "", v)


def checksum_of(checksum_json, algorithm: str) -> Column:
    """Value of the first checksum entry whose algorithm, upper-cased, equals ``algorithm``."""
    entries = F.from_json(_col(checksum_json), CHECKSUM_LIST)
    hit = F.filter(entries, lambda e: F.upper(e["Algorithm"]) == algorithm)
    return F.get(hit, 0)["Value"]


def quicklook_of(assets_json) -> Column:
    """Download link of the first asset of type exactly ``QUICKLOOK``."""
    entries = F.from_json(_col(assets_json), ASSET_LIST)
    hit = F.filter(entries, lambda e: e["Type"] == "QUICKLOOK")
    return F.get(hit, 0)["DownloadLink"]


def checksum_list_json(checksum_json) -> Column:
    """The checksum list as compact JSON, ``[]`` when absent."""
    return F.coalesce(_col(checksum_json), F.lit("[]"))


def integer_or_null(text) -> Column:
    """A decimal integer text as bigint, else null (``NA``, empty, fractions)."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))
