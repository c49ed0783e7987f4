"""Timestamp parsing, canonical versions and number rendering."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scenecat.functions import timestamps, values

CASES = [
    ("2024-01-01 10:00:00.000", datetime(2024, 1, 1, 10, 0)),
    ("20240101T010203", datetime(2024, 1, 1, 1, 2, 3)),
    ("2024-03-01T10:00:00.386999+01:00", datetime(2024, 3, 1, 9, 0, 0, 386999)),
    ("2024-01-01T00:00:00.1234567Z", datetime(2024, 1, 1, 0, 0, 0, 123456)),
    ("9999-12-31T23:59:59.999999Z", datetime(9999, 12, 31, 23, 59, 59, 999999)),
    ("  2024-01-01T10:00:00  ", datetime(2024, 1, 1, 10, 0)),
    ("2024-01-01", datetime(2024, 1, 1)),
]
BAD = ["2024-02-30T10:00:00", "N/A", "2024-1-5T3:4:5", "now", "2024"]


def test_parse_iso(spark):
    rows = [(v,) for v, _ in CASES] + [(v,) for v in BAD] + [("",), (None,), ("   ",)]
    df = spark.createDataFrame(rows, "v string")
    got = {r["v"]: (r["ts"], r["bad"]) for r in df.select(
        "v", timestamps.parse_iso("v").alias("ts"), timestamps.is_bad_time("v").alias("bad")).collect()}
    for v, want in CASES:
        assert got[v] == (want, False), v
    for v in BAD:
        assert got[v] == (None, True), v
    assert got[""] == (None, False) and got[None] == (None, False) and got["   "] == (None, False)


def test_canonical_text_and_millis(spark):
    df = spark.createDataFrame([("2024-01-01T10:00:00.38",), ("2024-01-01T10:00:00.386999Z",), ("N/A",), (None,),
                                ("1969-12-31T23:59:59.9995Z",)], "v string")
    got = [tuple(r) for r in df.select(timestamps.canonical_text("v"), timestamps.epoch_millis("v")).collect()]
    assert got[0] == ("2024-01-01T10:00:00.380", 1704103200380)
    assert got[1] == ("2024-01-01T10:00:00.386", 1704103200386)
    assert got[2] == ("N/A", None)
    assert got[3] == (None, None)
    assert got[4] == ("1969-12-31T23:59:59.999", -1)  # floored, not truncated toward zero


# attribute values carry at most a dozen significant digits; Java 17's double text
# is not always the shortest form for 17-digit doubles, so those are left out
@settings(max_examples=25, deadline=None)
@given(st.lists(st.builds(lambda m, e: round(m, 6) * 10.0 ** e,
                          st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.integers(-8, 10)),
                min_size=1, max_size=40))
def test_format_double_matches_repr(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "d double")
    got = [r[0] for r in df.select(values.format_double("d")).collect()]
    assert got == [repr(x) for x in xs]


def test_typed_attribute_values(spark):
    # made-up attribute entries covering each JSON kind and type
    raw = ['{"Name":"a","Value":3.7,"ValueType":"Integer"}', '{"Name":"a","Value":"42","ValueType":"Integer"}',
           '{"Name":"a","Value":"n/a","ValueType":"Integer"}', '{"Name":"b","Value":"True","ValueType":"Boolean"}',
           '{"Name":"b","Value":"yes","ValueType":"Boolean"}', '{"Name":"c","Value":12345678.5,"ValueType":"String"}',
           '{"Name":"d","Value":null,"ValueType":"Double"}']
    types = ["bigint", "bigint", "bigint", "boolean", "boolean", "string", "double"]
    df = spark.createDataFrame(list(zip(raw, types)), "e string, t string").withColumn(
        "a", values.attribute_struct("e"))
    got = [r[0] for r in df.select(values.typed_text("a.value", "a.kind", F.col("t"))).collect()]
    assert got == ["3", "42", None, "true", "false", "12345678.5", None]
