"""Object listings of the catalogue bucket, and checksum checks of fetched files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from . import tables


def catalogue_objects(listing: DataFrame, platforms: Sequence[str] | None = None) -> DataFrame:
    """Listing rows that are catalogue CSVs under a chosen platform's prefix."""
    chosen = list(platforms or rules.PLATFORMS)
    prefix_ok = F.lit(False)
    for p in chosen:
        prefix_ok = prefix_ok | F.col("key").startswith(f"{p}/")
    return (listing.filter(prefix_ok & F.col("key").endswith(".csv"))
            .withColumn("platform", F.substring_index("key", "/", 1)))


def scan_object_listing(spark: SparkSession, tables_dir: str,
                        platforms: Sequence[str] | None = None) -> DataFrame:
    """Catalogue CSV objects under known platform prefixes with checksum, size and mtime."""
    listing = tables.read_table(spark, tables_dir, "csv_listing")
    return catalogue_objects(listing, platforms).select("key", "platform", "md5", "size", "last_modified")


def file_digests(spark: SparkSession, files_dir: str) -> DataFrame:
    """Relative key, size and lower-case hex MD5 of every file below ``files_dir``.

    The digest is computed by Spark's built-in ``md5`` over the file content,
    one file per row, spread over the cluster by the binary file source.
    """
    root = files_dir.rstrip("/")
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
          .load(root))
    # keys are paths relative to the folder
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(root.split("://")[-1]) + "/", "")
    return df.select(rel.alias("key"), F.col("length").alias("bytes"), F.md5("content").alias("actual_md5"))


def _escape(s: str) -> str:
    import re

    return re.escape(s)


def checksum_status(listing: DataFrame, digests: DataFrame) -> DataFrame:
    """Compare fetched files with the digests their listing publishes.

    ``unchecked`` when no digest is listed, ``ok`` when it matches ignoring
    case, ``mismatch`` otherwise, ``absent`` when a listed key has no file.
    """
    j = listing.select("key", F.col("md5").alias("listed_md5")).join(digests.select("key", "actual_md5"), "key", "left")
    status = (F.when(F.col("actual_md5").isNull(), "absent")
              .when(F.col("listed_md5").isNull(), "unchecked")
              .when(F.lower("listed_md5") == F.lower("actual_md5"), "ok")
              .otherwise("mismatch"))
    return j.select("key", "listed_md5", "actual_md5", status.alias("status"))
