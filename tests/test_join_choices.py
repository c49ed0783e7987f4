"""Tables that are small as files but large in memory must not be sent whole to every task."""

from __future__ import annotations

import random

import pandas as pd

from scenecat.llm import metric_tree
from scenecat.llm.common import Stored
from scenecat.operators import lines
from scenecat.plans.build import without_failed_days
from scenecat.session import new_work_dir
from scenecat.sources import records
from scenecat.sources.tables import CATALOG_COLUMNS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_reckon_with_compressed_files(spark):
    rnd = random.Random(1)
    path = new_work_dir(spark, "compressed") + "/t"
    spark.createDataFrame(pd.DataFrame({"id": range(200), "body": [rnd.randbytes(5_000).hex() for _ in range(200)]})).write.parquet(path)
    pages = spark.read.parquet(path)
    assert "BroadcastHashJoin" not in plan(pages.join(pages.withColumnRenamed("body", "other"), "id"))


def test_pages_of_vectors_are_not_broadcast(spark):
    vectors = spark.createDataFrame([(i, [i % 7, i % 11]) for i in range(60)], "vec_id long, v array<long>")
    found = plan(metric_tree.top_k(vectors, vectors, Stored(spark, "t"), k=3, pivots=3, page_rows=20))
    assert "SortMergeJoin [page" in found and "BroadcastHashJoin [page" not in found


def test_a_batch_of_saved_pages_fits_in_a_task(spark):
    largest_page = 600_000
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) * largest_page < 200_000_000


def test_raw_rows_are_not_shuffled_to_leave_out_failed_days(spark):
    path = new_work_dir(spark, "raw") + "/t"
    spark.createDataFrame(pd.DataFrame({"source_key": [f"f{i % 9}" for i in range(900)], "bad_time": [i % 9 == 0 for i in range(900)],
                                        "text": [random.Random(i).randbytes(2_000).hex() for i in range(900)]})).write.parquet(path)
    kept = without_failed_days(spark.read.parquet(path))
    assert "SortMergeJoin" not in plan(kept) and kept.count() == 800


def test_attributes_are_parsed_once(spark):
    # made-up attributes, one name given twice
    given = '[{"Name":"a","Value":1,"ValueType":"Integer"},{"Name":"b","Value":"x","ValueType":"String"},{"Name":"a","Value":2.5,"ValueType":"Double"},{"Value":3}]'
    found = records.attribute_entries(spark.createDataFrame([("p", given), ("q", None)], "Id string, Attributes string"), "Id")
    assert [tuple(r) for r in found.collect()] == [("p", "b", "x", "string", "String"), ("p", "a", "2.5", "number", "Double")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("StructField(Name,") <= 1


def saved_pages(spark):
    """Two made-up response pages, the later with a newer copy of one record."""
    bodies = ['{"value":[{"Id":"p","Name":"old","Attributes":[]},{"Id":"q","Name":"q"}]}', '{"value":[{"Id":"p","Name":"new","Attributes":[]}]}']
    return spark.createDataFrame([(i, f"2026-01-0{i}", "ids", b) for i, b in enumerate(bodies, 1)], "page_id long, fetched_at string, kind string, body string")


def catalogue_lines(spark):
    """Made-up lines of two generations of a day; one id comes twice in a file."""
    key = "S1A/2024/05/S1A_20240513_COPERNICUS_catalogue_{}.csv"
    given = [(key.format(g), n, i, f"{i}{n}", *[None] * (len(CATALOG_COLUMNS) - 2)) for g, n, i in (("20251115", 1, "p"), ("20260601", 1, "p"), ("20260601", 2, "p"), ("20260601", 3, "q"))]
    return spark.createDataFrame(given, "source_key string, line_no long, " + ", ".join(f"{c} string" for c in CATALOG_COLUMNS))


def test_records_are_sorted_after_the_shuffle_only(spark):
    found = records.latest_records(saved_pages(spark))
    assert "Sort" in plan(found) and "Sort" not in plan(found).split("Exchange", 1)[1]
    assert sorted((r.Id, r.Name, r.copies) for r in found.collect()) == [("p", "new", 2), ("q", "q", 1)]


def test_lines_are_shuffled_once_for_the_join_with_records(spark):
    first = lines.first_line_per_id(catalogue_lines(spark))
    joined = first.join(records.latest_records(saved_pages(spark)).select("Id", "copies").hint("merge"), "Id", "left")
    assert plan(joined).count("Exchange hashpartitioning") == 2
    assert sorted((r.source_key[-12:-4], r.line_no, r.Id, r.copies) for r in joined.collect()) == [
        ("20251115", 1, "p", 2), ("20260601", 1, "p", 2), ("20260601", 3, "q", 1)]


def test_names_are_found_without_shuffling_whole_records(spark):
    found = records.latest_names(saved_pages(spark))
    assert "Attributes" not in plan(found).split("Exchange", 1)[0]
    assert sorted(tuple(r) for r in found.collect()) == [("p", "new"), ("q", "q")]


def test_file_keys_are_parsed_once_per_file(spark):
    files = lines.catalogue_files(catalogue_lines(spark)).where("generation > '20260101'")
    optimized = files._jdf.queryExecution().optimizedPlan().toString()
    assert "COPERNICUS" not in optimized.split("Aggregate", 1)[1]
    assert [(r.platform, r.day, r.generation) for r in files.collect()] == [("S1A", "20240513", "20260601")]
