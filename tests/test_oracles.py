"""Queries compared with reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from scenecat.operators import files, inventory, lines
from scenecat.operators.common import reference_sql
from scenecat.sources import listing

TABLES = ("catalog_rows", "csv_listing", "registry_tags", "bucket_objects")
CASES = [
    ("first_line_per_id", lines.dedup_catalog_rows),
    ("lines_without_excluded_names", lines.exclude_products),
    ("parsed_keys_and_tags", files.parse_partition_keys),
    ("newest_built_tags", files.latest_generation),
    ("published_datasets", inventory.dataset_inventory),
    ("catalogue_objects", listing.scan_object_listing),
    ("launched_keys", files.drop_before_launch),
]


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("sql_name,job", CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, sql_name, job, scale):
    d = os.path.join(data_root, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = con.execute(reference_sql(sql_name)).fetchall()
    df = job(spark, d)
    got = [tuple(r) for r in df.collect()]
    assert _norm(got) == _norm(want)
