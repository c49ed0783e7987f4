"""Streaming sync: apply each arriving catalogue generation as a correction.

Each micro-batch stores its lines under its batch id, so that a batch replayed
after a restart rewrites its own part and nothing else. It then corrects the days
it brings files for, and only these, from all files that arrived for them: the
newest generation wins whatever the arrival order, a file older than the two
newest changes nothing, and no arrival is dropped for lateness (there is no
watermark). Days are written first, then the snapshot of the platform-years
concerned, which needs the names and times of their lines only. After every batch
the snapshot is what one batch sync over the files so far would give.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.common import with_file_parts
from ..operators.snapshots import diff, new_state
from ..plans.backfill import mission_type_map
from ..plans.sync import committed, correct_days, days_of
from ..session import prepare
from ..sinks import snapshots as snapshot_store
from ..sinks import store
from ..sources import records as rec
from ..sources import tables
from .ingest import LINE_SCHEMA, line_stream

ARRIVED_SCHEMA = LINE_SCHEMA + ", day string, batch_id long, platform string, year string"
CHECKED_SCHEMA = "platform string, day string, failed boolean, batch_id long"
YEAR = ["platform", "year"]


def sync_batch(spark: SparkSession, tables_dir: str, work_dir: str, store_dir: str,
               snapshot_dir: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the streaming sync."""
    arrived_dir, checked_dir = os.path.join(work_dir, "arrived"), os.path.join(work_dir, "checked-days")

    @cache
    def records_and_types() -> tuple[DataFrame, dict]:
        records = store.materialise(spark, rec.latest_records(tables.odata_pages(spark, tables_dir)), "records")
        return records, mission_type_map(records)

    def run(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={int(batch_id)}"
        (with_file_parts(batch).drop("generation").withColumn("year", F.substring("day", 1, 4))
         .write.mode("overwrite").partitionBy(*YEAR).parquet(os.path.join(arrived_dir, part)))
        arrived = spark.read.schema(ARRIVED_SCHEMA).parquet(arrived_dir)
        days = store.materialise(spark, arrived.filter((F.col("batch_id") == batch_id) & F.col("day").isNotNull())
                                 .select(*YEAR, "day").distinct(), "touched-days")
        if days.isEmpty():
            return
        lines = arrived.join(days, [*YEAR, "day"], "left_semi").drop("day", "batch_id", *YEAR)
        _, bad = correct_days(spark, lines, *records_and_types(), store_dir)
        (days.select("platform", "day").join(bad.withColumn("failed", F.lit(True)), ["platform", "day"], "left")
         .fillna(False, ["failed"]).write.mode("overwrite").parquet(os.path.join(checked_dir, part)))

        years = days.select(*YEAR).distinct()
        names = arrived.join(years, YEAR, "left_semi").select("source_key", "line_no", "Id", "Name", "ModificationDate")
        state = store.materialise(spark, new_state(names), "new-state")
        start = tables.read_table(spark, tables_dir, "id_snapshot").join(years, YEAR, "left_semi")
        failed = (spark.read.schema(CHECKED_SCHEMA).parquet(checked_dir).groupBy("platform", "day")
                  .agg(F.max_by("failed", "batch_id").alias("failed")).filter("failed"))
        bad_days = failed.join(days_of(diff(start, state)), ["platform", "day"], "left_semi")
        snapshot_store.save_snapshot(committed(start, state, bad_days), snapshot_dir)
    return run


def run_sync_stream(spark: SparkSession, incoming: str, tables_dir: str, work_dir: str, checkpoint: str,
                    max_files: int = 1000) -> DataFrame:
    """Process every arrived file (``availableNow``), resuming from ``checkpoint``; return the snapshot.

    Platform-years that no file has arrived for keep the rows of ``id_snapshot``.
    """
    prepare(spark)
    snapshot_dir = os.path.join(work_dir, "snapshot")
    q = (line_stream(spark, incoming, max_files).writeStream
         .foreachBatch(sync_batch(spark, tables_dir, work_dir, os.path.join(work_dir, "raw-store"), snapshot_dir))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    start = tables.read_table(spark, tables_dir, "id_snapshot")
    arrived = spark.read.schema(ARRIVED_SCHEMA).parquet(os.path.join(work_dir, "arrived")).select(*YEAR).distinct()
    return (snapshot_store.read_snapshot(spark, snapshot_dir)
            .unionByName(start.join(arrived, YEAR, "left_anti").select(*snapshot_store.SNAPSHOT_COLUMNS)))
