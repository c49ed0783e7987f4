"""Coverage by footprint, processing reports and product history on small inputs made up here."""

from datetime import datetime, timedelta

import pytest
from scenecat.functions.areas import centres_in, shared_part
from scenecat.functions.geometry import wkb_of
from scenecat.operators import coverage, reports


def box(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_shared_part_leaves_holes_out_and_adds_parts():
    assert shared_part([[box(0, 0, 4, 4), box(1, 1, 2, 2)]], (0, 0, 2, 2)) == pytest.approx(0.75)
    assert shared_part([[box(0, 0, 1, 1)], [box(1, 0, 2, 1)]], (0.5, 0, 1.5, 1)) == pytest.approx(1)
    assert shared_part([[[[0, 0], [2, 0], [0, 2], [0, 0]]]], (0, 0, 2, 2)) == pytest.approx(0.5)
    assert shared_part([[box(5, 5, 6, 6)]], (0, 0, 2, 2)) == 0


def test_centres_on_edges_count_and_holes_do_not():
    assert centres_in([box(0.5, 0.5, 2.4, 1.5)]) == {(0, 0), (1, 0), (0, 1), (1, 1)}
    assert centres_in([box(0, 0, 3, 3), box(1.2, 1.2, 1.8, 1.8)]) == {(x, y) for x in range(3) for y in range(3)} - {(1, 1)}
    assert centres_in([[[-2, -2], [0, -2], [-2, 0], [-2, -2]]]) == {(-2, -2), (-1, -2), (-2, -1)}
    assert centres_in([box(0.6, 0.6, 0.9, 0.9)]) == set()


def test_density_and_clearest(spark):
    day = datetime(2024, 5, 1)
    shape = wkb_of("Polygon", [[box(0, 0, 1, 1)]])
    rows = [("a", day, 20.0, None, shape), ("b", day + timedelta(hours=1), 5.0, None, shape),
            ("c", day + timedelta(days=1), 5.0, day, shape), ("d", day + timedelta(days=1), 5.0, None, shape),
            ("e", day, None, None, shape), ("f", None, 1.0, None, shape), ("g", day, 1.0, None, None)]
    items = spark.createDataFrame(rows, "`cdse:id` string, datetime timestamp, `eo:cloud_cover` double, "
                                        "`processing:datetime` timestamp, geometry binary").selectExpr("*", "'x' AS dataset")
    assert [tuple(r) for r in coverage.density(items).collect()] == [("x", "2024-05", 0, 0, 5, 2)]
    best = coverage.clearest(items, 0.5).collect()
    assert {(r.lon, r.lat) for r in best} == {(0.0, 0.0), (0.5, 0.0), (0.0, 0.5), (0.5, 0.5)}
    assert {(r.product_id, r.cloud_cover, r.candidates) for r in best} == {("c", 5.0, 4)}


def test_newest_processing(spark):
    t = datetime(2024, 5, 1)
    rows = [("p3", "i", "02", t, "s2a", "L2A", t, None), ("p1", "i", "02", t, "s2a", "L2A", t, None), ("p2", "i", "03", None, "s2a", "L2A", t, None),
            ("p4", "i", None, None, None, "L2A", t, None), ("p5", "i", None, None, None, "L2A", t, None)]
    items = spark.createDataFrame(rows, "`cdse:id` string, id string, `processing:version` string, `processing:datetime` timestamp, "
                                        "platform string, `product:type` string, datetime timestamp, `grid:code` string")
    got = {r.product_id: (r.version, r.processings, r.replaced) for r in reports.newest_processing(items).collect()}
    assert got == {"p1": ("02", 3, ["p2", "p3"]), "p4": (None, 1, []), "p5": (None, 1, [])}


def test_delivery_times_have_exact_quantiles(spark):
    end = datetime(2024, 1, 31, 12)
    rows = [("c", end, end, end + timedelta(hours=h, seconds=h), "PT3H") for h in range(1, 21)]
    rows += [("m", end, end, datetime(2024, 2, 29, 12), "P1M"), ("m", end, end, datetime(2024, 2, 29, 12, 1), "P1M"), ("m", end, end, None, None)]
    items = spark.createDataFrame(rows, "collection string, datetime timestamp, end_datetime timestamp, published timestamp, `product:timeliness` string")
    got = {r.collection: r for r in reports.delivery_times(items).collect()}
    c, m = got["c"], got["m"]
    assert (c.items, c.promised, c.late) == (20, 20, 18)
    assert (c.median_hours, c.p95_hours) == (pytest.approx(10 + 10 / 3600), pytest.approx(19 + 19 / 3600))
    assert (m.items, m.promised, m.late) == (2, 2, 1)
