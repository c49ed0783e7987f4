"""Key parsing, newest generations, first lines and exclusions."""

from pyspark.sql import functions as F

from scenecat.functions import keys
from scenecat.operators import files, lines


def test_parse_stem(spark):
    df = spark.createDataFrame([("S1A_20240101_COPERNICUS_catalogue_20260901",), ("S2B_20240615",),
                                ("latest",), ("S1A_2024",), ("S1A_20240101_COPERNICUS_catalogue_20260901_rebuild-3",),
                                ("s1a_20240101",)], "t string")
    got = [r[0] for r in df.select(keys.parse_stem("t")).collect()]
    assert tuple(got[0]) == ("S1A", "20240101", "20260901")
    assert tuple(got[1]) == ("S2B", "20240615", None)
    assert got[2:] == [None, None, None, None]


def test_key_stem_any_case_suffix(spark):
    df = spark.createDataFrame([("S1A/2024/01/S1A_20240101_COPERNICUS_catalogue_20260901.CSV",)], "k string")
    assert df.select(keys.key_stem("k")).first()[0] == "S1A_20240101_COPERNICUS_catalogue_20260901"


def test_newest_tag_short_form_wins(spark):
    tags = spark.createDataFrame([
        ("S1A_20240101_COPERNICUS_catalogue_20260601",), ("S1A_20240101_COPERNICUS_catalogue_20260901",),
        ("S1A_20240101",), ("S1A_20240102_COPERNICUS_catalogue_20251115",), ("latest",)], "tag string")
    got = {(r["platform"], r["day"]): r["tag"] for r in files.newest_tags(tags).collect()}
    assert got == {("S1A", "20240101"): "S1A_20240101", ("S1A", "20240102"): "S1A_20240102_COPERNICUS_catalogue_20251115"}


def _rows(spark, data):
    cols = ("source_key string, line_no bigint, Id string, Name string, ContentLength string, "
            "IngestionDate string, ContentDate_Start string, ContentDate_End string, ModificationDate string, "
            "Checksum_Algorithm string, Checksum_Value string, S3Path string, Bbox string")
    full = [(k, n, i, name) + (None,) * 9 for k, n, i, name in data]
    return spark.createDataFrame(full, cols)


def test_first_line_per_id_and_exclusions(spark):
    k1 = "S1A/2024/01/S1A_20240101_COPERNICUS_catalogue_20260601.csv"
    k2 = "S1A/2024/01/S1A_20240101_COPERNICUS_catalogue_20260901.csv"
    rows = _rows(spark, [
        (k1, 1, "a", "A1"), (k1, 2, "a", "A2"), (k1, 3, None, "X"), (k1, 4, "b", "S1A_X_CARD_BS"),
        (k1, 4, "b", "S1A_X_CARD_BS"), (k2, 1, "a", "A3"), (k2, 2, "c", None), (k2, 3, "A", "upper"),
    ])
    first = {(r["source_key"], r["Id"]): r["line_no"] for r in lines.first_line_per_id(rows).collect()}
    assert first == {(k1, "a"): 1, (k1, "b"): 4, (k2, "a"): 1, (k2, "c"): 2, (k2, "A"): 3}
    kept = lines.kept_rows(rows, newest=True)
    assert sorted(r["Id"] for r in kept.collect()) == ["A", "a", "c"]
    all_files = lines.kept_rows(rows, newest=False)
    assert sorted((r["source_key"][-12:-4], r["Id"]) for r in all_files.collect()) == [
        ("20260601", "a"), ("20260901", "A"), ("20260901", "a"), ("20260901", "c")]


def test_launch_filter(spark):
    df = spark.createDataFrame([("S1C", "20241204"), ("S1C", "20241205"), ("S2A", "20150101"), ("S9Z", "1")],
                               "platform string, day string")
    got = [tuple(r) for r in df.filter(keys.on_or_after_launch("platform", "day")).collect()]
    assert got == [("S1C", "20241205"), ("S2A", "20150101"), ("S9Z", "1")]


def test_global_seq_is_dense_and_ordered(spark):
    from scenecat.operators.common import global_seq

    df = spark.range(0, 1000).withColumn("k", (F.col("id") * 7919) % 1000)
    out = global_seq(df.repartition(7), [F.col("k").asc()]).collect()
    assert sorted(r["seq"] for r in out) == list(range(1, 1001))
    assert all(r["seq"] == r["k"] + 1 for r in out)
