"""Reading the saved input tables.

Each input is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reads are
lazy: column pruning and filters of the calling job reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import prepare

CATALOG_COLUMNS = (
    "Id", "Name", "ContentLength", "IngestionDate", "ContentDate_Start", "ContentDate_End",
    "ModificationDate", "Checksum_Algorithm", "Checksum_Value", "S3Path", "Bbox",
)


# Tasks sort their share of the records and lines, whose texts take six times the bytes that are shuffled for them or
# more. Shares of Spark's usual size would be sorted on disk; a session's own choice stays.
SHARE, SHARE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one input table."""
    prepare(spark)
    spark.conf.set(SHARE, spark.conf.get(SHARE, SHARE_BYTES))
    return spark.read.parquet(table_path(tables_dir, name))


def stored_files(spark: SparkSession, tables_dir: str, name: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and time of change of each file of an input table."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    out = []
    while found.hasNext():
        f = found.next()
        out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the daily catalogue files: source_key, line_no and 11 text columns."""
    return read_table(spark, tables_dir, "catalog_rows")


def odata_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved product API response pages."""
    return read_table(spark, tables_dir, "odata_pages")
