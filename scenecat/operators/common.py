"""Small building blocks shared by the catalogue jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import keys
from ..session import new_work_dir


def with_file_parts(df: DataFrame, key_col: str = "source_key") -> DataFrame:
    """Add ``platform``, ``day`` and ``generation`` parsed from a catalogue key."""
    parts = keys.parse_key(key_col)
    return (df.withColumn("_parts", parts)
            .withColumn("platform", F.col("_parts.platform"))
            .withColumn("day", F.col("_parts.day"))
            .withColumn("generation", F.col("_parts.generation"))
            .drop("_parts"))


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` written to a folder of its own and read back, so that reading it twice doesn't compute it twice."""
    path = new_work_dir(df.sparkSession, "stored") + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def global_seq(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add a 1-based position of each row in a total order, without one-task windows.

    The rows are range-partitioned, sorted on ``order`` and stored with their
    task and place in it; offsets are the running sum of the tasks' row counts,
    taken from that stored copy. Taken from the plan instead, another run of the
    sort could deal the rows differently and no longer fit the counts. The offset
    table has one row per task. The order should be total (end with a unique key)
    for the result to be deterministic.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "ordered")
    path = f"{folder}/rows"
    # the sort first samples its input, which would otherwise be computed twice
    df = stored_copy(df)
    (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
     .withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_least"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_pid", (F.coalesce(before, F.lit(0)) - F.col("_least") + F.lit(1)).alias("_off"))
    # joined otherwise, the rows would be shuffled again for it
    return (stored.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_mid"))
            .select(*df.columns, name))


def seq_within(df: DataFrame, group: list[str], order: list[Column], name: str = "seq") -> DataFrame:
    """1-based position within each group, without putting a group in one task.

    A global position over (group, order) minus the group's first position.
    Large groups are spread over many range partitions, unlike a window
    partitioned by the group.
    """
    g = global_seq(df, [F.col(c).asc() for c in group] + order, "_g")
    first = g.groupBy(*group).agg(F.min("_g").alias("_first"))
    return (g.join(first, group).withColumn(name, F.col("_g") - F.col("_first") + F.lit(1))
            .drop("_g", "_first"))


SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """Text of a reference SQL statement kept beside the operators (``sql/<name>.sql``)."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
