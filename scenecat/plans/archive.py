"""The scheduled run on a lasting archive: bring days to the newest catalogue, then publish their months again.

An archive is a folder with three logged tables (see :mod:`scenecat.sinks.file_log`): ``days``, the raw rows of every
platform-day; ``months``, the published items; and ``snapshot``, the names and times of the catalogue files that the
days were last brought to. A run changes them in this order. Wherever it stops, readers see each table in its last
complete state, and since the snapshot comes last, the next run finds the same days changed and does them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry, keys, timestamps
from ..operators.files import launched, parsed_keys
from ..operators.lines import catalogue_files, kept_rows
from ..operators.ordering import month_of, union_by_name
from ..operators.snapshots import SNAPSHOT_COLUMNS, snapshot_rows
from ..session import prepare
from ..sinks import file_log, store
from ..sinks.snapshots import SNAPSHOT_SCHEMA
from .backfill import mission_type_map
from .build import raw_with_geometry, stored_columns
from .publish import ITEM_PARTS, publishable_items, replace_items

DAY, YEAR = ["platform", "day"], ["platform", "year"]


def newest_generations(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Per launched platform-day its newest generation among catalogue files and listed keys; ``source_key`` is null if it has no lines."""
    held = catalogue_files(rows).select(*DAY, "generation", "source_key")
    listed = parsed_keys(listing).select(*DAY, "generation", F.lit(None).cast("string").alias("source_key"))
    newest = held.unionByName(listed).where("generation IS NOT NULL").groupBy(*DAY).agg(F.max(F.struct("generation", "source_key")).alias("n"))
    return launched(newest.select(*DAY, "n.*"))


def read_snapshot(spark: SparkSession, archive: str) -> DataFrame:
    """Names and times that the archive's days were last brought to."""
    found = file_log.files(spark, f"{archive}/snapshot")
    return spark.createDataFrame([], SNAPSHOT_SCHEMA) if found.isEmpty() else file_log.read(f"{archive}/snapshot", found).select(*SNAPSHOT_COLUMNS)


def changed_days(snapshot: DataFrame, state: DataFrame, newest: DataFrame, stored: DataFrame) -> DataFrame:
    """Days of ``newest`` whose pairs of name and time differ between snapshot and new state, or that have rows but aren't stored."""
    pair = [*DAY, "Name", "ModificationDate"]
    pairs = lambda df, side: df.select(pair).dropna().distinct().withColumn(side, F.lit(True))
    differ = pairs(snapshot, "_old").join(pairs(state, "_new"), pair, "full").where("_old IS NULL OR _new IS NULL")
    return differ.select(DAY).union(state.select(DAY).join(stored, DAY, "left_anti")).distinct().join(newest, DAY, "left_semi")


def bring_up(spark: SparkSession, archive: str, lines: DataFrame, changed: DataFrame, records: DataFrame) -> DataFrame:
    """Bring the ``changed`` days to ``lines`` (all lines they are to hold); returns those that failed and so stay as stored.

    A stored row stays exactly as it is if a line has its id, name and time. All other lines are built anew.
    """
    days = f"{archive}/days"
    stored, same = store.read_days(spark, days, changed), lines.limit(0).select(*DAY, "Id")
    if "id" in stored.columns:
        known = stored.select(*DAY, F.col("id").alias("Id"), F.col("name").alias("_name"), timestamps.ts_millis("modification_date").alias("_ms"))
        same = lines.join(known, [*DAY, "Id"]).where(
            F.col("Name").eqNullSafe(F.col("_name")) & timestamps.epoch_millis("ModificationDate").eqNullSafe(F.col("_ms"))).select(*DAY, "Id")
    same = store.materialise(spark, same, "unchanged-rows")
    built = store.materialise(spark, raw_with_geometry(lines.join(same, [*DAY, "Id"], "left_anti"), records), "built-rows")
    failed = store.materialise(spark, built.where("bad_time").select(DAY).distinct(), "failed-days")
    good = changed.join(failed, DAY, "left_anti")
    wide = stored_columns(built.join(good, DAY, "left_semi"), mission_type_map(records))
    if "id" in stored.columns:
        kept = stored.join(same.withColumnRenamed("Id", "id"), [*DAY, "id"], "left_semi").join(good, DAY, "left_semi")
        wide = union_by_name(kept.withColumn("geometry_type", geometry.wkb_type("geometry")), wide)
    store.write_days(wide, days, emptied=good.join(lines, DAY, "left_anti"))
    return failed


def publish_months(spark: SparkSession, archive: str, scope: DataFrame) -> None:
    """Publish the months in ``scope`` (mission, month) again from the stored days; outputs left without items go."""
    days = file_log.files(spark, f"{archive}/days")
    part = lambda name: F.col("parts")[name].alias(name)
    chosen = days.select("*", part("mission"), month_of(F.col("parts")["day"]).alias("month")).join(scope, ["mission", "month"], "left_semi")
    before = file_log.files(spark, f"{archive}/months").select("part", part("mission"), part("month")).join(scope, ["mission", "month"], "left_semi")
    raw, parts = file_log.read(f"{archive}/days", chosen), [r.part for r in before.select("part").distinct().collect()]
    if raw.columns:  # else no day was ever stored
        replace_items(publishable_items(raw.withColumn("geometry_type", geometry.wkb_type("geometry"))), f"{archive}/months", parts)


def save_snapshot(spark: SparkSession, archive: str, state: DataFrame, newest: DataFrame, years: DataFrame) -> None:
    """Make ``state`` the snapshot of the platform-years in ``years``; days that the catalogue no longer has keep their rows."""
    table, run = f"{archive}/snapshot", uuid.uuid4().hex[:12]
    gone = read_snapshot(spark, archive).join(newest, DAY, "left_anti")
    rows = state.select(*SNAPSHOT_COLUMNS).unionByName(gone).join(years, YEAR, "left_semi").withColumn("run", F.lit(run))
    rows.repartitionByRange(*YEAR, "day", "Name").sortWithinPartitions(*YEAR, "day").write.mode("append").partitionBy(*YEAR, "run").parquet(table)
    parts = {r: f"platform={r.platform}/year={r.year}" for r in years.collect()}
    held = {tuple(r) for r in rows.select(*YEAR).distinct().collect()}
    columns = rows.drop(*YEAR, "run").schema.json()
    file_log.commit(spark, table, [{"part": p, "file": f"{p}/run={run}", "parts": r.asDict(), "columns": columns} for r, p in parts.items() if tuple(r) in held], parts.values())


def write_index(spark: SparkSession, archive: str) -> None:
    """Write the inventory of published datasets and the list of their files beside the archive's tables, per state of ``months``."""
    files = file_log.files(spark, f"{archive}/months").select(
        F.concat_ws("-", F.col("parts")["mission"], F.col("parts")["bucket"]).alias("dataset"), F.col("parts")["month"].alias("month"), "file", "rows")
    target = f"{archive}/index/{max(file_log.entries(f'{archive}/months')):08d}"
    files.orderBy("dataset", "month", "file").coalesce(1).write.mode("overwrite").option("sep", "\t").option("header", True).csv(f"{target}/files")
    (files.groupBy("dataset").agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("files"), F.sum("rows").alias("items"))
     .coalesce(1).write.mode("overwrite").json(f"{target}/datasets"))


def outputs(spark: SparkSession, archive: str) -> DataFrame:
    """Items per published (mission, bucket, month)."""
    return (file_log.files(spark, f"{archive}/months").groupBy(*(F.col("parts")[p].alias(p) for p in ITEM_PARTS))
            .agg(F.sum("rows").cast("bigint").alias("items")))


def update(spark: SparkSession, archive: str, rows: DataFrame, listing: DataFrame, records: DataFrame, first_load: bool = False) -> DataFrame:
    """One run over catalogue lines, the object listing and product records; what became of each monthly output.

    Per (mission, bucket, month): ``items`` now, and whether the output was ``created``, ``removed``, ``rewritten`` or
    ``kept``. A day that fails keeps its stored rows and stops no other day, but its platform-year's snapshot isn't saved,
    so that its days are compared again; ``first_load`` saves it all the same. A run without changes writes nothing.
    """
    prepare(spark)
    newest = store.materialise(spark, newest_generations(rows, listing), "newest-files")
    lines = store.materialise(spark, kept_rows(rows.join(newest, "source_key", "left_semi"), newest=False), "newest-lines")
    state = snapshot_rows(lines)
    stored = file_log.files(spark, f"{archive}/days").select(*(F.col("parts")[c].alias(c) for c in DAY)).distinct()
    changed = store.materialise(spark, changed_days(read_snapshot(spark, archive), state, newest, stored), "changed-days")
    before = store.materialise(spark, outputs(spark, archive), "outputs-before")
    scope = spark.createDataFrame([], "mission string, month string")
    if not changed.isEmpty():
        failed = bring_up(spark, archive, lines.join(changed, DAY, "left_semi"), changed, records)
        scope = store.materialise(spark, changed.join(failed, DAY, "left_anti").select(keys.mission_of("platform").alias("mission"), month_of().alias("month")).distinct(), "months")
        if not scope.isEmpty():
            publish_months(spark, archive, scope)
        if file_log.entries(f"{archive}/months"):
            write_index(spark, archive)
        years = lambda df: df.select("platform", F.substring("day", 1, 4).alias("year")).distinct()
        save_snapshot(spark, archive, state, newest, years(changed) if first_load else years(changed).join(years(failed), YEAR, "left_anti"))
    after = outputs(spark, archive).withColumnRenamed("items", "now")
    both = before.join(after, list(ITEM_PARTS), "full").join(scope.withColumn("again", F.lit(True)), ["mission", "month"], "left")
    action = F.when(F.col("items").isNull(), "created").when(F.col("now").isNull(), "removed").when(F.col("again"), "rewritten").otherwise("kept")
    return both.select(*ITEM_PARTS, F.coalesce("now", F.lit(0)).cast("bigint").alias("items"), action.alias("action"))
