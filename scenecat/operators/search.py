"""Queries over published items: volumes, coverage gaps, cross-mission pairs, searches.

Scale notes.

* Coverage gaps need a running maximum of end times in start order, per
  platform. A window over a whole platform would put a third of the archive
  in one task, so the running maximum is computed in two levels: within
  hourly buckets (many small windows), and across buckets on the per-bucket
  maxima (one row per platform-hour). The two are combined per item.
* Cross-mission pairs are a band join in space and time. Both sides are
  exploded to the grid cells their boxes cover; the left side keeps its time
  bin and the right side is copied to its bin and the two neighbours, so an
  equi-join on (cell, bin) finds every candidate pair and a pair is emitted
  only in the one cell that holds the lower-left corner of the overlap and
  the one bin of the left item. No pair is produced twice and there is no
  cross product. AQE splits skewed (cell, bin) keys.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .inventory import published_items


def volume(items: DataFrame) -> DataFrame:
    """Products and bytes per collection and month of sensing time (UTC)."""
    size = F.col("assets.product.`file:size`")
    dated = items.filter(F.col("datetime").isNotNull()).withColumn("_m", F.date_format("datetime", "yyyy-MM"))
    return dated.groupBy("collection", F.col("_m").alias("month")).agg(
        F.count(F.lit(1)).alias("products"), F.sum(size).alias("bytes"),
        F.count_if(size.isNull()).alias("unknown_size"))


def volume_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and bytes per collection and month of sensing."""
    return volume(published_items(spark, tables_dir))


def gaps(items: DataFrame, min_gap_hours: float = 24.0, bucket: str = "hour") -> DataFrame:
    """Spans longer than ``min_gap_hours`` in which a platform sensed nothing."""
    s = items.filter(F.col("platform").isNotNull() & (F.col("bucket") != "aux")
                     & F.col("start_datetime").isNotNull() & F.col("end_datetime").isNotNull())
    s = s.select("platform", F.col("start_datetime").alias("s"), F.col("end_datetime").alias("e"),
                 F.col("cdse:id").alias("k"), F.date_trunc(bucket, "start_datetime").alias("b"))
    within = Window.partitionBy("platform", "b").orderBy("s", "k").rowsBetween(Window.unboundedPreceding, -1)
    local = s.withColumn("_local", F.max("e").over(within))
    per_bucket = s.groupBy("platform", "b").agg(F.max("e").alias("_bmax"))
    before = Window.partitionBy("platform").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.max("_bmax").over(before)).select("platform", "b", "_carry")
    j = local.join(carry, ["platform", "b"])
    prev = F.greatest(F.col("_local"), F.col("_carry"))
    hours = (F.unix_micros("s") - F.unix_micros(prev)) / F.lit(3_600_000_000.0)
    out = j.withColumn("_prev", prev).withColumn("hours", hours)
    return out.filter(F.col("_prev").isNotNull() & (F.col("s") > F.col("_prev"))
                      & (F.col("hours") > F.lit(min_gap_hours))).select(
        "platform", F.col("_prev").alias("gap_start"), F.col("s").alias("gap_end"), "hours")


def coverage_gaps(spark: SparkSession, tables_dir: str, min_gap_hours: float = 24.0) -> DataFrame:
    """Spans longer than a bound (default 24 hours) in which a platform sensed nothing."""
    return gaps(published_items(spark, tables_dir), min_gap_hours)


def grid_cells(cell_deg: float) -> Column:
    """Grid cells (cx, cy) covered by an item's bbox."""
    x0 = F.floor(F.col("bbox.xmin") / cell_deg).cast("int")
    x1 = F.floor(F.col("bbox.xmax") / cell_deg).cast("int")
    y0 = F.floor(F.col("bbox.ymin") / cell_deg).cast("int")
    y1 = F.floor(F.col("bbox.ymax") / cell_deg).cast("int")
    return F.flatten(F.transform(F.sequence(x0, x1), lambda cx: F.transform(
        F.sequence(y0, y1), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def colocate(left: DataFrame, right: DataFrame, max_delta_hours: float = 24.0,
             cell_deg: float = 10.0) -> DataFrame:
    """Pairs of items whose boxes overlap with positive area and whose times differ by at most the bound."""
    delta_us = int(max_delta_hours * 3_600_000_000)

    def prep(df: DataFrame, prefix: str) -> DataFrame:
        d = df.filter(F.col("bbox").isNotNull() & F.col("datetime").isNotNull())
        return d.select(F.col("cdse:id").alias(f"{prefix}_cdse_id"), F.col("id").alias(f"{prefix}_id"),
                        F.col("bbox").alias(f"{prefix}_bbox"), F.col("datetime").alias(f"{prefix}_t"),
                        F.explode(grid_cells(cell_deg)).alias("cell"),
                        F.floor(F.unix_micros("datetime") / F.lit(delta_us)).cast("bigint").alias("tbin"))

    lt = prep(left, "left")
    rt = prep(right, "right").withColumn(
        "tbin", F.explode(F.array(F.col("tbin") - 1, F.col("tbin"), F.col("tbin") + 1)))
    j = lt.join(rt, ["cell", "tbin"])
    lb, rb = F.col("left_bbox"), F.col("right_bbox")
    ox1 = F.greatest(lb["xmin"], rb["xmin"])
    oy1 = F.greatest(lb["ymin"], rb["ymin"])
    ox2 = F.least(lb["xmax"], rb["xmax"])
    oy2 = F.least(lb["ymax"], rb["ymax"])
    dt = F.unix_micros("right_t") - F.unix_micros("left_t")
    own_cell = (F.floor(ox1 / cell_deg).cast("int") == F.col("cell.cx")) & (
        F.floor(oy1 / cell_deg).cast("int") == F.col("cell.cy"))
    own_bin = F.floor(F.unix_micros("left_t") / F.lit(delta_us)).cast("bigint") == F.col("tbin")
    keep = ((lb["xmin"] < rb["xmax"]) & (lb["xmax"] > rb["xmin"]) & (lb["ymin"] < rb["ymax"])
            & (lb["ymax"] > rb["ymin"]) & (F.abs(dt) <= F.lit(delta_us)) & own_cell & own_bin)
    return j.filter(keep).select(
        "left_cdse_id", "right_cdse_id", "left_id", "right_id",
        (dt / F.lit(3_600_000_000.0)).alias("delta_hours"),
        ox1.alias("ox1"), oy1.alias("oy1"), ox2.alias("ox2"), oy2.alias("oy2"))


def colocate_missions(spark: SparkSession, tables_dir: str, left: str = "sentinel-1-grd",
                      right: str = "sentinel-2-l2a", max_delta_hours: float = 24.0) -> DataFrame:
    """Scenes of two datasets whose footprints overlap within a time bound of each other."""
    items = published_items(spark, tables_dir, datasets=[left, right])
    return colocate(items.filter(F.col("dataset") == left), items.filter(F.col("dataset") == right),
                    max_delta_hours)


def search(items: DataFrame, start: str, end: str, box: Sequence[float],
           max_cloud: float | None = None) -> DataFrame:
    """Items sensed in [start, end) whose bbox strictly overlaps ``box``."""
    xmin, ymin, xmax, ymax = box
    cond = ((F.col("datetime") >= F.to_timestamp(F.lit(start))) & (F.col("datetime") < F.to_timestamp(F.lit(end)))
            & (F.col("bbox.xmin") < xmax) & (F.col("bbox.xmax") > xmin)
            & (F.col("bbox.ymin") < ymax) & (F.col("bbox.ymax") > ymin))
    if max_cloud is not None:
        cond = cond & (F.col("`eo:cloud_cover`") < max_cloud)
    return items.filter(cond)


def one_per_acquisition(items: DataFrame, product_type: str = "S2MSI2A") -> DataFrame:
    """Items of one product type, each tile and sensing time once: the product with the last id (the newest processing)."""
    own = items.filter((F.col("`product:type`") == product_type) & F.col("`grid:code`").isNotNull() & F.col("datetime").isNotNull())
    return (own.groupBy("`grid:code`", "datetime").agg(F.max(F.struct("id", "`eo:cloud_cover`")).alias("_last"))
            .select("`grid:code`", "datetime", "_last.*"))


def scenes_per_tile_year(items: DataFrame, max_cloud: float = 10.0) -> DataFrame:
    """Acquisitions under a cloud bound per tile and year, most first; reprocessed copies count once."""
    clear = one_per_acquisition(items).filter(F.col("`eo:cloud_cover`") < max_cloud)
    return (clear.groupBy(F.col("`grid:code`").alias("tile"), F.year("datetime").alias("year"))
            .count().orderBy(F.desc("count"), "tile", "year"))


def search_space_time(spark: SparkSession, tables_dir: str, dataset: str = "sentinel-1-grd",
                      start: str = "2024-05-01", end: str = "2024-06-01",
                      box: Sequence[float] = (-10.0, 35.0, 30.0, 60.0)) -> DataFrame:
    """Items of one dataset sensed in [start, end) whose bbox strictly overlaps ``box``."""
    items = published_items(spark, tables_dir, datasets=[dataset], start=start, end=end, box=box)
    return search(items, start, end, box).select(
        "id", "collection", "datetime", F.col("bbox.xmin").alias("xmin"), F.col("bbox.ymin").alias("ymin"),
        F.col("bbox.xmax").alias("xmax"), F.col("bbox.ymax").alias("ymax"),
        F.col("assets.product.href").alias("href"))


def search_low_cloud(spark: SparkSession, tables_dir: str, start: str = "2023-01-01",
                     end: str = "2026-01-01", box: Sequence[float] = (-180.0, -90.0, 180.0, 90.0),
                     max_cloud: float = 20.0) -> DataFrame:
    """Optical items in a time window and box whose cloud cover is below a bound (null never matches)."""
    items = published_items(spark, tables_dir, start=start, end=end, box=box).filter(F.col("mission") == "sentinel-2")
    return search(items, start, end, box, max_cloud).select(
        "id", "collection", "datetime", F.col("`eo:cloud_cover`").alias("cloud_cover"))


def tile_year_counts(spark: SparkSession, tables_dir: str, max_cloud: float = 10.0) -> DataFrame:
    """Sentinel-2 scenes under a cloud bound per tile and year."""
    items = published_items(spark, tables_dir).filter(F.col("mission") == "sentinel-2")
    return scenes_per_tile_year(items, max_cloud)


def find_product(spark: SparkSession, tables_dir: str, product_id: str | None = None) -> DataFrame:
    """An item by id, reading first only the month its name implies, then every month on a miss.

    Without an id, looks up every item by its own id (a self-check of the month rule).
    """
    items = published_items(spark, tables_dir)
    if product_id is None:
        return items.select("id", "month", "collection", "datetime")
    sensed = re.search(r"_(\d{4})(\d{2})\d{2}T", product_id)
    month = f"{sensed[1]}-{sensed[2]}" if sensed else None
    hit = items.filter((F.col("month") == month) & (F.col("id") == product_id)) if month else None
    if hit is None or hit.isEmpty():
        hit = items.filter(F.col("id") == product_id)
    return hit.select("id", "month", "collection", "datetime")


def count_and_preview(spark: SparkSession, tables_dir: str, months: Sequence[str] | None = None,
                      after: str = "2023-01-01", n: int = 10) -> DataFrame:
    """Item counts per month over the chosen months, and the first ``n`` items after a date (a preview)."""
    items = published_items(spark, tables_dir)
    if months:
        items = items.filter(F.col("month").isin(list(months)))
    counts = items.groupBy("month").agg(F.count(F.lit(1)).alias("items"))
    preview = (items.filter(F.col("datetime") >= F.to_timestamp(F.lit(after)))
               .orderBy("datetime", "id").limit(n).select("id", "datetime", "month"))
    return counts.join(preview.groupBy("month").agg(F.collect_list("id").alias("preview")), "month", "left")


def export_subset(spark: SparkSession, tables_dir: str, columns: Sequence[str] = ("id", "collection", "datetime", "bbox"),
                  predicate: str = "collection IS NOT NULL", out_dir: str | None = None) -> DataFrame:
    """Copy chosen rows and columns of the items to new Parquet files; return what was written."""
    from ..session import new_work_dir

    items = published_items(spark, tables_dir)
    path = out_dir or new_work_dir(spark, "subset")
    items.filter(F.expr(predicate)).select(*[F.col(f"`{c}`") for c in columns]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def revisits(items: DataFrame, max_cloud: float = 10.0) -> DataFrame:
    """Time between successive clear scenes of each tile."""
    clear = one_per_acquisition(items).filter(F.col("`eo:cloud_cover`") < max_cloud)
    w = Window.partitionBy("`grid:code`").orderBy("datetime", "id")
    prev = F.lag("datetime").over(w)
    out = clear.select(F.col("`grid:code`").alias("tile"), "id", "datetime", prev.alias("previous"))
    return out.filter(F.col("previous").isNotNull()).withColumn(
        "days", (F.unix_micros("datetime") - F.unix_micros("previous")) / F.lit(86_400_000_000.0))


def cloud_free_revisits(spark: SparkSession, tables_dir: str, max_cloud: float = 10.0) -> DataFrame:
    """Revisit intervals of clear Sentinel-2 scenes per tile."""
    return revisits(published_items(spark, tables_dir).filter(F.col("mission") == "sentinel-2"), max_cloud)


def baseline_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquisitions reprocessed with another processing version than their previous processing."""
    items = published_items(spark, tables_dir).filter(F.col("datetime").isNotNull())
    key = [F.col("platform"), F.col("`product:type`"), F.col("`grid:code`"), F.col("datetime")]
    w = Window.partitionBy(*key).orderBy(F.col("`processing:datetime`").asc_nulls_first(), "id")
    prev = F.lag("`processing:version`").over(w)
    out = items.select("platform", F.col("`product:type`").alias("product_type"), F.col("`grid:code`").alias("tile"),
                       "datetime", "id", F.col("`processing:version`").alias("version"), prev.alias("previous_version"))
    return out.filter(F.col("previous_version").isNotNull() & (F.col("version") != F.col("previous_version")))


def insar_stacks(spark: SparkSession, tables_dir: str, box: Sequence[float] = (-180.0, -90.0, 180.0, 90.0),
                 relative_orbit: int | None = None) -> DataFrame:
    """Time-ordered SLC scenes per (relative orbit, direction, mode) over a box, with the gap to the previous pass."""
    items = published_items(spark, tables_dir, datasets=["sentinel-1-slc"], box=box)
    xmin, ymin, xmax, ymax = box
    items = items.filter((F.col("bbox.xmin") < xmax) & (F.col("bbox.xmax") > xmin)
                         & (F.col("bbox.ymin") < ymax) & (F.col("bbox.ymax") > ymin))
    if relative_orbit is not None:
        items = items.filter(F.col("`sat:relative_orbit`") == relative_orbit)
    return stacked(items)


def stacked(items: DataFrame, same_pass_hours: float = 1.0) -> DataFrame:
    """Dated scenes per (relative orbit, direction, mode) in time order, with their pass and the days since the pass before.

    A pass is a run of scenes with less than ``same_pass_hours`` from one to the next: slices of one flight over the track.
    """
    track = ["relative_orbit", "orbit_state", "mode"]
    scenes = items.where("datetime IS NOT NULL").select(
        F.col("`sat:relative_orbit`").alias("relative_orbit"), F.col("`sat:orbit_state`").alias("orbit_state"),
        F.col("`sar:instrument_mode`").alias("mode"), "id", "datetime", F.unix_micros("datetime").alias("_t"))
    w = Window.partitionBy(*track).orderBy("datetime", "id")
    begins = F.coalesce(F.col("_t") - F.lag("_t").over(w) >= F.lit(int(same_pass_hours * 3_600_000_000)), F.lit(True))
    numbered = scenes.select("*", F.row_number().over(w).alias("position"), begins.cast("int").alias("_begins"))
    numbered = numbered.withColumn("pass", F.sum("_begins").over(w))
    of_pass = lambda back: F.min("_t").over(Window.partitionBy(*track).orderBy("pass").rangeBetween(-back, -back))
    return numbered.select(*track, "id", "datetime", "position", "pass",
                           ((of_pass(0) - of_pass(1)) / F.lit(86_400_000_000.0)).alias("days_since_previous"))
