"""Reports on processing: the newest product of each acquisition, and delivery times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import keys
from .inventory import published_items

# ISO 8601 durations that items state, in months and hours.
DURATIONS = {"PT3H": (0, 3), "PT12H": (0, 12), "PT24H": (0, 24), "PT48H": (0, 48), "P1M": (1, 0)}


def newest_processing(items: DataFrame) -> DataFrame:
    """One row per acquisition for its newest processing, with the ids of the products it replaces.

    An acquisition is a platform's product of one type, start time and tile. Items without
    platform, type or time stand alone.
    """
    item = items.select(F.col("`cdse:id`").alias("product_id"), "id", F.col("`processing:version`").alias("version"),
                        F.col("`processing:datetime`").alias("processed"), "platform", F.col("`product:type`").alias("kind"),
                        "datetime", F.col("`grid:code`").alias("tile"))
    alone = F.when(F.col("platform").isNull() | F.col("kind").isNull() | F.col("datetime").isNull(), F.col("product_id"))
    groups = item.groupBy("platform", "kind", "datetime", "tile", alone.alias("_alone")).agg(
        F.max(F.struct("processed", "version")).alias("last"),
        F.sort_array(F.collect_list(F.struct("product_id", "id", "version", "processed"))).alias("all"))
    newest = F.get(F.filter("all", lambda x: x.processed.eqNullSafe(F.col("last.processed")) & x.version.eqNullSafe(F.col("last.version"))), F.lit(0))
    return groups.withColumn("newest", newest).select(
        "newest.product_id", "newest.id", "newest.version", F.size("all").cast("bigint").alias("processings"),
        F.transform(F.filter("all", lambda x: x.product_id != F.col("newest.product_id")), lambda x: x.product_id).alias("replaced"))


def latest_processing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product per acquisition, so that statistics don't count reprocessed scenes twice."""
    return newest_processing(published_items(spark, tables_dir))


def delivery_times(items: DataFrame) -> DataFrame:
    """Hours from sensing to publication per collection and month, and products later than they state.

    Quantiles are exact: running counts over the minutes of delay find the minute that holds
    each, and only that minute's delays are ranked. No task sorts the items of a whole month.
    """
    group = ["collection", "month"]
    duration = F.col("`product:timeliness`")
    months = keys.literal_lookup({d: str(m) for d, (m, _) in DURATIONS.items()}, duration).cast("int")
    hours = keys.literal_lookup({d: str(h) for d, (_, h) in DURATIONS.items()}, duration).cast("int")
    due = F.col("end_datetime") + F.make_ym_interval(F.lit(0), months) + F.make_dt_interval(F.lit(0), hours)
    delay = F.unix_micros("published") - F.unix_micros("end_datetime")
    timed = items.where("datetime IS NOT NULL AND end_datetime IS NOT NULL AND published IS NOT NULL").select(
        "collection", F.date_format("datetime", "yyyy-MM").alias("month"), delay.alias("delay"),
        F.floor(delay / 60_000_000).alias("minute"), duration.isNotNull().alias("promised"), (F.col("published") > due).alias("late"))
    delays = timed.groupBy(*group, "minute", "delay").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("promised").alias("promised"), F.count_if("late").alias("late"))

    minutes = delays.groupBy(*group, "minute").agg(*(F.sum(c).alias(c) for c in ("n", "promised", "late")))
    so_far = Window.partitionBy(*group).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    running = minutes.withColumns({"upto": F.sum("n").over(so_far), "items": F.sum("n").over(Window.partitionBy(*group))})
    ranks = F.array(*(F.struct(F.lit(p).alias("percent"), F.ceil(F.col("items") * p / 100).alias("rank")) for p in (50, 95)))
    holds = (running.withColumn("q", F.explode(ranks)).where("q.rank <= upto AND q.rank > upto - n")
             .select(*group, "minute", "q.percent", (F.col("q.rank") - F.col("upto") + F.col("n")).alias("rank")))
    in_minute = Window.partitionBy(*group, "minute", "percent").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    reached = (delays.select(*group, "minute", "delay", "n").join(holds, [*group, "minute"])
               .withColumn("upto", F.sum("n").over(in_minute)).where("upto >= rank"))
    hour = F.lit(3_600_000_000.0)
    quantiles = reached.groupBy(*group).agg((F.min(F.when(F.col("percent") == 50, F.col("delay"))) / hour).alias("median_hours"),
                                            (F.min(F.when(F.col("percent") == 95, F.col("delay"))) / hour).alias("p95_hours"))
    totals = minutes.groupBy(*group).agg(F.sum("n").alias("items"), F.sum("promised").alias("promised"), F.sum("late").alias("late"))
    return totals.join(quantiles, group).select(*group, "items", "median_hours", "p95_hours", "promised", "late")


def timeliness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long products take from sensing to publication, and how many miss their stated timeliness."""
    return delivery_times(published_items(spark, tables_dir))
