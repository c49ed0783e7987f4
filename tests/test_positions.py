"""Positions in a total order, over enough data for several sort tasks."""

from pyspark.sql import functions as F

from scenecat.operators.common import global_seq, seq_within


def test_positions_of_wide_rows(spark):
    n = 300_000
    rows = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("payload"))
    out = global_seq(rows, [F.col("k")]).agg(
        F.count(F.lit(1)), F.countDistinct("seq"), F.sum((F.col("seq") != F.col("k") + 1).cast("int"))).first()
    assert tuple(out) == (n, n, 0)


def test_positions_within_uneven_groups(spark):
    n = 100_000
    rows = spark.range(n).select(F.when(F.col("id") % 10 == 0, "few").otherwise("many").alias("g"), "id", F.sha2(F.col("id").cast("string"), 512).alias("payload"))
    out = seq_within(rows, ["g"], [F.col("id")]).groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("seq").alias("d"), F.max("seq").alias("m")).collect()
    assert {r.g: (r.n, r.d, r.m) for r in out} == {"few": (10_000,) * 3, "many": (90_000,) * 3}
