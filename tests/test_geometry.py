"""Footprint parsing, bounds and WKB."""

from scenecat.functions import geometry as geo


def _shapes(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return df.select(fn("t").alias("s")).withColumn("b", geo.bounds("s")).withColumn("w", geo.to_wkb("s")).collect()


def test_wkt_polygon_multipolygon_empty_and_bad(spark):
    texts = ["POLYGON((1 2,1 4,3 4,3 2,1 2))",
             "MULTIPOLYGON (((170 0, 180 0, 180 5, 170 5, 170 0)), ((-180 0, -170 0, -170 5, -180 5, -180 0)))",
             "POLYGON EMPTY", "POLYGON((1 2,3 4))", "garbage", None]
    out = _shapes(spark, texts, geo.from_wkt)
    assert out[0]["s"]["type"] == "Polygon" and tuple(out[0]["b"]) == (1.0, 2.0, 3.0, 4.0)
    assert out[1]["s"]["type"] == "MultiPolygon" and tuple(out[1]["b"]) == (-180.0, 0.0, 180.0, 5.0)
    assert out[2]["s"]["type"] == "Polygon" and out[2]["b"] is None
    assert [r["s"] for r in out[3:]] == [None, None, None]
    name, coords = geo.read_wkb(bytes(out[1]["w"]))
    assert name == "MultiPolygon" and coords[1][0][0] == [-180.0, 0.0]


def test_geojson_and_wrapper(spark):
    gj = '{"type":"Polygon","coordinates":[[[128.6, -63.9],[131.2,-64.2],[131.4,-62.4],[128.6,-63.9]]]}'
    out = _shapes(spark, [gj, '{"type":"Polygon","coordinates":[]}', '{}'], geo.from_geojson)
    assert tuple(out[0]["b"]) == (128.6, -64.2, 131.4, -62.4)
    assert out[1]["s"] is not None and out[1]["b"] is None
    assert out[2]["s"] is None
    df = spark.createDataFrame([("geography'SRID=4326;POLYGON ((1 1, 2 1, 2 2, 1 1))'",)], "t string")
    assert df.select(geo.strip_wkt_wrapper("t")).first()[0] == "POLYGON ((1 1, 2 1, 2 2, 1 1))"


def test_wkb_layout():
    wkb = geo.wkb_of("Polygon", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]])
    assert wkb[:9] == b"\x01\x03\x00\x00\x00\x01\x00\x00\x00"
    assert geo.read_wkb(wkb) == ("Polygon", [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]])
