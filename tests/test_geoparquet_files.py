"""Order of rows over the files of one partition."""

import glob
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scenecat.sinks.geoparquet import with_file_numbers, write_geoparquet


def test_split_partitions_continue_the_order(spark):
    rows = spark.range(95).select(
        F.concat(F.lit("p"), F.lpad(((F.col("id") * 37) % 95).cast("string"), 2, "0")).alias("id"),
        F.when(F.col("id") < 60, "a").otherwise("b").alias("day"), F.lit(None).cast("binary").alias("geometry"),
        F.lit(None).cast("struct<xmin:double,ymin:double,xmax:double,ymax:double>").alias("bbox"))
    out = tempfile.mkdtemp()
    manifest = write_geoparquet(rows, out, part_cols=["day"], order=[F.col("id").desc()], max_file_rows=25)
    assert sorted(m["rows"] for m in manifest) == [10, 10, 25, 25, 25]
    for day in "ab":
        ids = [i for f in sorted(glob.glob(f"{out}/day={day}/*.parquet")) for i in pq.ParquetFile(f).read().column("id").to_pylist()]
        assert ids == sorted((r["id"] for r in rows.filter(F.col("day") == day).collect()), reverse=True)


def test_rows_of_groups_that_fit_in_a_file_are_not_numbered(spark):
    rows = spark.range(40).select(F.col("id").cast("string").alias("id"), (F.col("id") % 4).alias("day"))
    numbered = with_file_numbers(rows, ["day"], [F.col("id")], max_file_rows=10)
    assert {r._f_part for r in numbered.collect()} == {0}
    assert "Exchange" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_long_texts_end_a_row_group_early(spark):
    rows = spark.range(0, 12_000, 1, 1).select(
        F.col("id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 160).alias("text"), F.lit(None).cast("binary").alias("geometry"),
        F.lit(None).cast("struct<xmin:double,ymin:double,xmax:double,ymax:double>").alias("bbox"))
    found, = write_geoparquet(rows, tempfile.mkdtemp())
    assert len(found["groups"]) > 1 and sum(g["rows"] for g in found["groups"]) == 12_000
