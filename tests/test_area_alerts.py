"""Alerts for areas over a stream of response pages made up here, stopped and started again."""

import json
from datetime import datetime, timedelta

from scenecat.sinks import file_log
from scenecat.streaming import alerts

START = datetime(2024, 5, 1)


def record(product, name, kind="S2MSI2A", x=0):
    ring = [[x, 0], [x + 2, 0], [x + 2, 2], [x, 2], [x, 0]]
    return {"Id": product, "Name": name, "GeoFootprint": {"type": "Polygon", "coordinates": [ring]},
            "Attributes": [{"Name": "productType", "Value": "OLD", "ValueType": "String"}, {"Name": "productType", "Value": kind, "ValueType": "String"}]}


def test_each_product_is_told_once_and_keeps_its_first_copy(spark, tmp_path):
    incoming, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    asked = [("west", 1.0, 1.0, 3.0, 3.0, "S2MSI2A"), ("wide", -20.0, -20.0, 20.0, 20.0, "S2")]

    def arrive(page, hour, *records):
        row = [(page, START + timedelta(hours=hour), "ids", json.dumps({"value": records}))]
        spark.createDataFrame(row, alerts.PAGE).coalesce(1).write.mode("append").parquet(incoming)

    arrive(2, 2, record("a", "second"), record("b", "far", x=5), record("c", "radar", kind="IW_GRDH"), record(None, "none"))
    arrive(3, 3, record("a", "third"), record("edge", "touches", x=3))
    alerts.watch(spark, incoming, asked, out, checkpoint, max_files=1)
    told = lambda: file_log.read(f"{out}/alerts", file_log.files(spark, f"{out}/alerts")).select(alerts.KEY).collect()
    before = sorted(map(tuple, told()))
    assert before == [("west", "a"), ("wide", "a"), ("wide", "b"), ("wide", "edge")]
    arrive(1, 1, record("a", "first"), record("b", "elsewhere", x=100), record("d", "new", x=2))
    for _ in range(2):
        alerts.watch(spark, incoming, asked, out, checkpoint)
    assert sorted(map(tuple, told())) == sorted(before + [("west", "d"), ("wide", "d")])
    got = {(r.subscription, r.product_id): (r.name, (r.seen - START) // timedelta(hours=1)) for r in alerts.found(spark, out).collect()}
    assert got == {("west", "a"): ("first", 1), ("wide", "a"): ("first", 1), ("wide", "b"): ("far", 2), ("wide", "edge"): ("touches", 3),
                   ("west", "d"): ("new", 1), ("wide", "d"): ("new", 1)}
