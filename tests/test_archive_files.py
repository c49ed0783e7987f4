"""Logged tables, overview levels and the daily update of an archive, on small inputs made up here."""

import os
import subprocess
import sys
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from scenecat.operators import coverage, inventory
from scenecat.plans import archive, overview, publish
from scenecat.session import filesystem
from scenecat.sinks import file_log
from scenecat.sinks.geoparquet import write_geoparquet
from scenecat.sources import records as rec

BOX = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"


def written(spark, table, rows):
    """Write (day, id, datetime, x) rows, with a box of one degree at (x, 0), as files that no entry lists yet."""
    df = spark.createDataFrame([(d, i, t, None, (x, 0.0, x + 1, 1.0)) for d, i, t, x in rows], f"day string, id string, datetime timestamp, geometry binary, bbox {BOX}")
    return write_geoparquet(df, table, ["day"])


def held(spark, table, **kind):
    return {r.id for r in file_log.read(table, file_log.files(spark, table, **kind)).select("id").collect()}


def test_readers_follow_the_last_complete_entry(spark, tmp_path):
    table, t = str(tmp_path), datetime(2024, 5, 1)
    file_log.commit(spark, table, written(spark, table, [("1", "a", t, 0.0), ("2", "b", t, 0.0)]))
    stopped = written(spark, table, [("1", "c", t, 0.0)])
    assert held(spark, table) == {"a", "b"}
    os.makedirs(f"{table}/_log/00000002")  # an entry that was never finished
    assert held(spark, table) == {"a", "b"}
    file_log.commit(spark, table, stopped, emptied=["day=2"])
    assert held(spark, table) == {"c"} and held(spark, table, entry=1) == {"a", "b"}
    file_log.commit(spark, table, [], emptied=["day=1"])
    assert file_log.files(spark, table).isEmpty() and "id" in file_log.read(table, file_log.files(spark, table)).columns


def test_searches_open_files_by_what_they_hold(spark, tmp_path):
    table = str(tmp_path)
    rows = [("202405", "a", datetime(2024, 5, 1), 0.0), ("202405", "late", datetime(2023, 6, 1), 50.0), ("202406", "b", datetime(2024, 6, 9), 0.0), ("202407", "c", None, 0.0)]
    file_log.commit(spark, table, written(spark, table, rows))
    parts = lambda **k: {r.part for r in file_log.files(spark, table).where(file_log.able_to_hold(**k)).collect()}
    assert "day=202405" in parts(start="2023-06-01", end="2023-06-02") and "day=202406" not in parts(start="2023-06-01", end="2023-06-02")
    assert "day=202406" not in parts(box=(40, 0, 60, 1)) and "day=202405" in parts(box=(40, 0, 60, 1))


@pytest.mark.parametrize("setting", ["", ".config('spark.checkpoint.dir', 'file:{0}')"])
def test_any_checkpoint_folder_will_do(setting, tmp_path):
    code = ("from pyspark.sql import SparkSession; from scenecat.session import new_work_dir, filesystem\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')" + setting.format(tmp_path) + ".getOrCreate()\n"
            "p = new_work_dir(s, 'x'); s.range(3).write.parquet(p + '/t'); fs, at = filesystem(p + '/t')\n"
            "assert p.startswith('/') and fs.get_file_info(at + '/_SUCCESS').is_file\n")
    subprocess.run([sys.executable, "-c", code], check=True, cwd=tmp_path, env=os.environ | {"PYTHONPATH": os.getcwd()})
    assert not os.path.exists(tmp_path / "file:") and filesystem("file:///a/b")[1] == filesystem("file:/a/b")[1] == "/a/b"


def test_views_return_the_rows_of_their_dataset(spark):
    objects = spark.createDataFrame([("sentinel-1-grd.parquet/2024-05.parquet", 5, '"e"', datetime(2024, 6, 1)), ("sentinel-2-l1c.parquet/2024-05.parquet", 5, None, datetime(2024, 6, 1))],
                                    "Key string, Size long, ETag string, LastModified timestamp")
    items = spark.createDataFrame([("sentinel-1", "grd", "2024-05", "a"), ("sentinel-1", "slc", "2024-05", "b")], "mission string, bucket string, month string, id string")
    assert inventory.register_views(spark, objects, items).count() == 2
    assert [r.id for r in spark.sql("SELECT id FROM sentinel_1_grd WHERE month = '2024-05'").collect()] == ["a"]
    assert spark.table("sentinel_2_l1c").isEmpty() and spark.table("datasets").count() == 2


def test_last_day_of_a_month_counts_once(spark):
    from scenecat.functions.geometry import wkb_of

    shape = wkb_of("Polygon", [[[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]])
    items = spark.createDataFrame([("x", datetime(2024, 5, d), shape) for d in (1, 30, 31, 31)], "dataset string, datetime timestamp, geometry binary")
    assert [(r.products, r.days) for r in coverage.density(items).collect()] == [(4, 3)]


def test_each_level_has_one_item_per_cell(spark):
    draw = spark.range(3000).select("id", F.lit("m").alias("file"), (F.rand(1) ** 3 * 360 - 180).alias("x"), (F.rand(2) * 180 - 90).alias("y"))
    box = F.when(F.col("id") % 50 > 0, F.struct(*(F.col(c).alias(n) for c, n in (("x", "xmin"), ("y", "ymin"), ("x", "xmax"), ("y", "ymax")))))
    found = overview.with_level(draw.withColumn("bbox", box), "id", ("file",)).collect()
    for k in range(9):
        cell = lambda r: (min(int((r.x + 180) / 360 * 2**k), 2**k - 1), min(int((r.y + 90) / 180 * 2**k), 2**k - 1))
        upto = [cell(r) for r in found if r.level <= k]
        assert len(upto) == len(set(upto)) and set(upto) == {cell(r) for r in found if r.bbox}
    assert all(r.level == 9 for r in found if r.bbox is None) and len(found) == 3000


LINE = ("source_key string, line_no bigint, Id string, Name string, ContentLength string, IngestionDate string, ContentDate_Start string, "
        "ContentDate_End string, ModificationDate string, Checksum_Algorithm string, Checksum_Value string, S3Path string, Bbox string")


def lines(spark, files):
    """Catalogue lines of (day, generation) files that list (id, modified) products."""
    rows = [(f"S2A/{d[:4]}/{d[4:6]}/S2A_{d}_COPERNICUS_catalogue_{g}.csv", n, i, None if i == "nameless" else f"S2A_MSIL1C_{i}", "5", m, f"{d[:4]}-{d[4:6]}-{d[6:]}T10:00:00", None, m,
             None, None, None, "POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))") for (d, g), products in files.items() for n, (i, m) in enumerate(products)]
    return spark.createDataFrame(rows, LINE)


def test_archive_updates_changed_days_only_and_recovers(spark, monkeypatch):
    root, early, late = tempfile.mkdtemp(), "2024-06-01T00:00:00", "2024-07-01T00:00:00"
    records = rec.latest_records(spark.createDataFrame([], "page_id bigint, fetched_at timestamp, kind string, body string"))
    listing = spark.createDataFrame([], "key string")
    files = {("20240501", "20240601"): [("a", early), ("b", early), ("nameless", early)], ("20240601", "20240601"): [("c", early)], ("20240701", "20240601"): [("d", early)]}
    actions = lambda df: {r.month: (r["items"], r.action) for r in df.collect()}
    assert actions(archive.update(spark, root, lines(spark, files), listing, records)) == {"2024-05": (3, "created"), "2024-06": (1, "created"), "2024-07": (1, "created")}

    files |= {("20240501", "20240801"): [("a", early), ("b", late), ("e", late), ("nameless", early)], ("20240701", "20240801"): [("d", "2024-13-01T00:00:00")]}
    emptied = spark.createDataFrame([("S2A/2024/06/S2A_20240601_COPERNICUS_catalogue_20240801.csv",)], "key string")
    before = {r.file for r in file_log.files(spark, f"{root}/days").collect()}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):  # between days and months
        m.setattr(archive, "publish_months", stop)
        archive.update(spark, root, lines(spark, files), emptied, records)
    assert publish.read_items(spark, f"{root}/months").count() == 5
    expected = {"2024-05": (4, "rewritten"), "2024-06": (0, "removed"), "2024-07": (1, "kept")}
    assert actions(archive.update(spark, root, lines(spark, files), emptied, records)) == expected
    after = {r.file for r in file_log.files(spark, f"{root}/days").collect()}
    assert [f.split("/")[2] for f in before & after] == ["day=20240701"]  # the failed day keeps its file
    assert {r.Name for r in archive.read_snapshot(spark, root).where("day = '20240501'").collect()} == {"S2A_MSIL1C_a", "S2A_MSIL1C_b", None}  # held back

    del files["20240701", "20240801"]
    archive.update(spark, root, lines(spark, files), emptied, records)
    states = [file_log.entries(f"{root}/{t}") for t in ("days", "months", "snapshot")]
    assert {a for _, a in actions(archive.update(spark, root, lines(spark, files), emptied, records)).values()} == {"kept"}
    assert states == [file_log.entries(f"{root}/{t}") for t in ("days", "months", "snapshot")]
