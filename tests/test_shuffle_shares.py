"""How much of a large table one task gets to sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from scenecat.sources import tables


def test_tasks_get_shares_that_fit_in_memory(spark, sf0001):
    tables.odata_pages(spark, sf0001)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rows = spark.range(1_000_000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text"))
        shares = rows.repartition("id").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert shares > 6  # about one for each of the four cores, if shares had Spark's usual size
