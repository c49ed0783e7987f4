"""Snapshot diffs and item queries against brute-force versions."""

import random
from datetime import datetime, timedelta

from scenecat.operators import search

SNAP = "Name string, ModificationDate string, day string, platform string, year string"


def _items(spark, rows):
    schema = ("`cdse:id` string, id string, datetime timestamp, "
              "bbox struct<xmin:double,ymin:double,xmax:double,ymax:double>")
    return spark.createDataFrame(rows, schema)


def test_colocate_equals_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2024, 1, 1)

    def make(prefix, n):
        out = []
        for i in range(n):
            x, y = rnd.uniform(-180, 170), rnd.uniform(-80, 70)
            w, h = rnd.choice([0.5, 3, 15, 60]), rnd.choice([0.5, 3, 15])
            out.append((f"{prefix}{i}", f"{prefix}{i}", base + timedelta(hours=rnd.uniform(0, 240)),
                        (x, y, min(x + w, 180.0), min(y + h, 90.0))))
        out.append((f"{prefix}edge", f"{prefix}edge", base, (0.0, 0.0, 10.0, 10.0)))
        return out

    left, right = make("L", 120), make("R", 120)
    right.append(("Rtouch", "Rtouch", base, (10.0, 0.0, 20.0, 10.0)))  # touches, must not match
    got = {(r["left_cdse_id"], r["right_cdse_id"]) for r in search.colocate(
        _items(spark, left), _items(spark, right), 24.0).collect()}
    want = set()
    for lk, _, lt, lb in left:
        for rk, _, rt, rb in right:
            if (lb[0] < rb[2] and lb[2] > rb[0] and lb[1] < rb[3] and lb[3] > rb[1]
                    and abs((rt - lt).total_seconds()) <= 24 * 3600):
                want.add((lk, rk))
    assert got == want
    assert search.colocate(_items(spark, left), _items(spark, right), 24.0).count() == len(want)


def test_gaps_equal_brute_force(spark):
    rnd = random.Random(3)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        s = base + timedelta(hours=rnd.uniform(0, 24 * 60))
        rows.append((f"k{i}", "p1" if i % 3 else "p2", "grd", s, s + timedelta(minutes=rnd.uniform(1, 300))))
    df = spark.createDataFrame(rows, "`cdse:id` string, platform string, bucket string, "
                                     "start_datetime timestamp, end_datetime timestamp")
    got = sorted((r["platform"], r["gap_start"], r["gap_end"]) for r in search.gaps(df, 24.0).collect())
    want = []
    for p in ("p1", "p2"):
        ordered = sorted((r for r in rows if r[1] == p), key=lambda r: (r[3], r[0]))
        prev = None
        for r in ordered:
            if prev is not None and r[3] > prev and (r[3] - prev).total_seconds() > 24 * 3600:
                want.append((p, prev, r[3]))
            prev = r[4] if prev is None else max(prev, r[4])
    assert got == sorted(want)
