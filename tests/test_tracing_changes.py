"""Fates and current names of products, changes between states, measurements and passes, on small rows made up here."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from scenecat.functions.geometry import wkb_of
from scenecat.operators import coverage, search, tracing
from scenecat.plans import changes
from scenecat.plans.build import without_failed_days

OLD, NEW = "20260601", "20260901"


def key(platform, day, generation):
    return f"{platform}/{day[:4]}/{day[4:6]}/{platform}_{day}_COPERNICUS_catalogue_{generation}.csv"


def test_each_product_has_the_first_fate_that_applies(spark):
    late, early, launch, broken = key("S1A", "20240501", NEW), key("S1A", "20240501", OLD), key("S1A", "20130101", OLD), key("S2A", "20240501", OLD)
    rows = [(late, 1, "held", "a"), (late, 2, "card", "x_CARD_BS"), (late, 3, "twice", "x_CARD_BS"), (late, 4, "twice", "b"), (late, 5, None, "c"),
            (early, 1, "gone", "d"), (early, 2, "held", "a"), (launch, 1, "test", "e"), (broken, 1, "odd", None), ("notes.csv", 1, "stray", "f")]
    lines = spark.createDataFrame(rows, "source_key string, line_no bigint, Id string, Name string")
    records = spark.createDataFrame([("held",), ("stray",), ("HELD",), (None,)], "Id string")
    items = spark.createDataFrame([("held", "sentinel-1-grd", "2024-05"), ("held", "sentinel-1-grd", "2024-04")], "`cdse:id` string, dataset string, month string")
    got = {r.product_id: (r.fate, r.files, r.source_key) for r in tracing.fates(lines, records, items, spark.createDataFrame([(broken,)], "source_key string")).collect()}
    assert got == {
        "held": ("published", ["sentinel-1-grd/2024-04", "sentinel-1-grd/2024-05"], late), "card": ("excluded", [], late),
        "twice": ("excluded", [], late), "gone": ("withdrawn", [], early),
        "test": ("prelaunch", [], launch), "odd": ("failed", [], broken), "stray": ("unlisted", [], None), "HELD": ("unlisted", [], None)}


def test_old_names_lead_to_the_newest_processing(spark):
    scene = "S2A_MSIL2A_20240501T101031_N{}_R022_T32UQD_{}T000000.SAFE".format
    old, mid, new = scene("0400", "20240501"), scene("0510", "20240601"), scene("0511", "20240701")
    asked = spark.createDataFrame([(old,), (old,), (new,), ("S1A_X.SAFE",), ("S1A_Y.SAFE",), (None,)], "name string")
    archive = spark.createDataFrame([("2", mid, "s3://m"), ("9", new, "s3://n"), ("8", new, None), ("8", new, "s3://k"), ("1", "S1A_X.SAFE", None)],
                                    "product_id string, name string, href string")
    got = {tuple(r) for r in tracing.resolve(asked, archive).collect()}
    assert got == {(old, False, new, "8", "s3://k"), (new, True, new, "8", "s3://k"),
                   ("S1A_X.SAFE", True, "S1A_X.SAFE", "1", None), ("S1A_Y.SAFE", False, None, None, None)}


ITEM = "dataset string, month string, `cdse:id` string, `cdse:attributes` string, updated timestamp, cover double"


def test_applying_changes_gives_the_newer_state(spark, tmp_path):
    t = datetime(2024, 5, 1, microsecond=1)
    same = ("d", "2024-05", "same", '{"a": 1, "b": [1, 2]}', t, None)
    old = [same, ("d", "2024-05", "gone", None, t, 1.0), ("d", "2024-05", "moved", "{}", t, 1.0), ("d", "2024-05", "late", "{}", t, 1.0),
           ("d", "2024-05", "two", "{}", t, 1.0), ("d", "2024-05", "two", "{}", t, 2.0), ("d", "2024-05", "broken", "{a", t, 2.0)]
    new = [(*same[:3], '{"b":[1,2],"a":1}', t, None), ("d", "2024-06", "moved", "{}", t, 1.0), ("d", "2024-05", "late", "{}", t + timedelta(microseconds=1), 1.0),
           ("d", "2024-05", "two", "{}", t, 2.0), ("d", "2024-05", "two", "{}", t, 2.0), ("d", "2024-05", "broken", "{a", t, 2.0), ("e", "2024-05", "new", None, None, None)]
    before, after = spark.createDataFrame(old, ITEM), spark.createDataFrame(new, ITEM)
    got = {(r.dataset, r.month, r.product_id): r.op for r in changes.export(before, after, str(tmp_path / "out")).collect()}
    assert got == {("d", "2024-05", "gone"): "delete", ("d", "2024-05", "moved"): "delete", ("d", "2024-06", "moved"): "insert",
                   ("d", "2024-05", "late"): "update", ("d", "2024-05", "two"): "update", ("e", "2024-05", "new"): "insert"}
    followed = changes.follow(before, str(tmp_path / "out"))
    assert changes.changed_products(followed, after).isEmpty()
    assert followed.count() == len(new)


def test_measurements_meet_the_scene_nearest_in_time(spark):
    dice, start = random.Random(5), datetime(2024, 5, 1)
    hours = lambda n: start + timedelta(hours=n)
    scenes = []
    for i in range(60):
        x, y, w = dice.randint(-3, 3), dice.randint(-3, 3), dice.randint(1, 3)
        ring = [[x, y], [x + w, y], [x + w, y + w], [x, y + w], [x, y]]
        scenes.append((f"p{i:02}", hours(dice.randint(0, 200)), hours(dice.randint(300, 302)) if i % 3 else None, (x, y, x + w, y + w), bytearray(wkb_of("Polygon", [[ring]]))))
    scenes += [("undated", None, None, (-3, -3, 3, 3), scenes[0][4]), ("nowhere", start, None, None, None)]
    items = spark.createDataFrame(scenes, "`cdse:id` string, datetime timestamp, `processing:datetime` timestamp, "
                                          "bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>, geometry binary".replace("double", "int")).withColumn(
        "bbox", F.col("bbox").cast("struct<xmin:double,ymin:double,xmax:double,ymax:double>"))
    asked = [(n, float(dice.randint(-4, 4)) + dice.choice([0.0, 0.5]), float(dice.randint(-4, 4)), hours(dice.randint(0, 200))) for n in range(150)]
    asked += [asked[0], (200, None, 1.0, start), (201, 1.0, 1.0, None)]
    measured = spark.createDataFrame(asked, "n int, lon double, lat double, time timestamp")

    def nearest(lon, lat, time):
        if lon is None or time is None:
            return None, None
        fits = [(abs(t - time), t, -p.timestamp() if p else 0, i, t - time) for i, t, p, box, _ in scenes
                if t and box and box[0] <= lon <= box[2] and box[1] <= lat <= box[3] and abs(t - time) <= timedelta(hours=24)]
        return (min(fits)[3], min(fits)[4].total_seconds() / 3600) if fits else (None, None)

    got = sorted((tuple(r) for r in coverage.nearest_scenes(measured, items).select("n", "product_id", "delta_hours").collect()), key=str)
    assert got == sorted(((n, *nearest(*rest)) for n, *rest in asked), key=str)
    assert sum(r[1] is not None for r in got) > 20


def test_slices_of_one_flight_are_one_pass(spark):
    first, later = datetime(2024, 5, 1, 6), datetime(2024, 5, 13, 6)
    rows = [(7, "ascending", "IW", f"s{i}", t + timedelta(seconds=25 * i)) for t in (first, later) for i in range(3)]
    rows += [(7, "ascending", "IW", "none", None), (8, "ascending", "IW", "other", later)]
    items = spark.createDataFrame(rows, "`sat:relative_orbit` int, `sat:orbit_state` string, `sar:instrument_mode` string, id string, datetime timestamp")
    got = search.stacked(items).where("relative_orbit = 7").orderBy("position").collect()
    assert [r["pass"] for r in got] == [1, 1, 1, 2, 2, 2]
    assert [r.days_since_previous for r in got] == [None] * 3 + [pytest.approx(12.0)] * 3


def test_one_unreadable_time_keeps_its_whole_day_out(spark):
    raw = spark.createDataFrame([("day1", "a", False), ("day1", "b", True), ("day2", "c", False)], "source_key string, id string, bad_time boolean")
    assert [r.id for r in without_failed_days(raw).collect()] == ["c"]
