"""Accepted time texts, and scene statistics over reprocessed products (all rows are made up)."""

import datetime as dt

from scenecat.functions.timestamps import parse_iso
from scenecat.operators.search import revisits, scenes_per_tile_year


def test_only_iso_times_parse(spark):
    good = ["2024-01-01 10:00:00.000", "20240101T010203", "2024-01-01T10", "2024-01-01T10:00", "\t2024-01-01\n", "20240101T010203.5Z"]
    bad = ["20240101T1010", "2024-01-01T10:00.5", "2024-01-01T10.5", "2024-02-30T10:00:00", "N/A", "now", "2024"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", parse_iso("t").alias("v")).collect()
    assert {r.t for r in rows if r.v is not None} == set(good)


def test_reprocessed_scenes_count_once(spark):
    day = lambda d: dt.datetime(2024, 5, d, 10)
    rows = [("a_N0400", "T1", "S2MSI2A", day(1), 5.0), ("a_N0510", "T1", "S2MSI2A", day(1), 6.0), ("a", "T1", "S2MSI1C", day(1), 5.0),
            ("b_N0510", "T1", "S2MSI2A", day(6), 2.0), ("c_N0510", "T1", "S2MSI2A", day(9), 80.0), ("d_N0510", "T2", "S2MSI2A", day(9), None)]
    items = spark.createDataFrame(rows, "id string, `grid:code` string, `product:type` string, datetime timestamp, `eo:cloud_cover` double")
    assert [tuple(r) for r in scenes_per_tile_year(items).collect()] == [("T1", 2024, 2)]
    assert [(r.id, r.days) for r in revisits(items).collect()] == [("b_N0510", 5.0)]
