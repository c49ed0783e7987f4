"""Where the archive has images: density maps, mosaics and areas of interest, by true footprint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import areas
from .inventory import published_items
from .search import grid_cells

# Example areas: id, xmin, ymin, xmax, ymax.
AREAS = (("a", 13.0, 52.3, 13.8, 52.7), ("b", 2.0, 48.6, 2.7, 49.0),
         ("c", -58.8, -34.8, -58.0, -34.4), ("d", 150.8, -34.1, 151.6, -33.7))


def density(items: DataFrame) -> DataFrame:
    """Products and days per dataset, month and one-degree cell whose centre their footprint covers.

    The days of a month are bits of one number, so that partial sums stay small.
    """
    seen = items.where("datetime IS NOT NULL AND geometry IS NOT NULL").select(
        "dataset", "datetime", F.explode(areas.degree_cells("geometry")).alias("cell"))
    return (seen.groupBy("dataset", F.date_format("datetime", "yyyy-MM").alias("month"), "cell.lon", "cell.lat")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth("datetime")))).cast("bigint").alias("days")))


def coverage_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each part of the world was sensed, per dataset and month."""
    return density(published_items(spark, tables_dir))


def clearest(items: DataFrame, size: float = 0.25) -> DataFrame:
    """The least cloudy item per month and cell of ``size`` degrees that its footprint covers as a whole.

    Among equals the latest scene wins, then its latest processing, then the smallest id.
    """
    usable = items.where("datetime IS NOT NULL AND `eo:cloud_cover` IS NOT NULL AND geometry IS NOT NULL")
    first = F.struct(F.col("`eo:cloud_cover`").alias("cloud_cover"), (-F.unix_micros("datetime")).alias("sensed"),
                     F.coalesce(-F.unix_micros("`processing:datetime`"), F.lit(2**63 - 1)).alias("processed"),
                     F.col("`cdse:id`").alias("product_id"))
    cells = usable.select(F.date_format("datetime", "yyyy-MM").alias("month"), first.alias("item"),
                          F.explode(areas.whole_cells("geometry", F.lit(float(size)))).alias("cell"))
    best = cells.groupBy("month", "cell").agg(F.min("item").alias("item"), F.count(F.lit(1)).alias("candidates"))
    return best.select("month", (F.col("cell.col") * F.lit(float(size))).alias("lon"), (F.col("cell.row") * F.lit(float(size))).alias("lat"),
                       "item.product_id", "item.cloud_cover", "candidates")


def clearest_scene_per_cell(spark: SparkSession, tables_dir: str, dataset: str = "sentinel-2-l2a",
                            size: float = 0.25) -> DataFrame:
    """The least cloudy scene for every grid cell and month, as the basis of a cloud-free mosaic."""
    return clearest(published_items(spark, tables_dir).where(F.col("dataset") == dataset), size)


def products_over(spark: SparkSession, published: str, boxes: Sequence[tuple] = AREAS, start: str = "2023-01-01",
                  end: str = "2026-01-01", datasets: Sequence[str] | None = None, cell: float = 10.0) -> DataFrame:
    """Items in the folder ``published`` over each area, sensed in [start, end), with the part of the area they cover.

    Only files that can hold such items are read. Areas and items meet on the grid
    cell that holds the lower left corner of what their boxes share, so each pair comes once.
    """
    from ..plans.publish import read_items

    around = [min(b[1] for b in boxes), min(b[2] for b in boxes), max(b[3] for b in boxes), max(b[4] for b in boxes)]
    items = read_items(spark, published, datasets, start, end, around)
    items = items.where((F.col("datetime") >= F.to_timestamp(F.lit(start))) & (F.col("datetime") < F.to_timestamp(F.lit(end)))
                        & F.col("bbox").isNotNull())
    found = items.select(F.col("`cdse:id`").alias("product_id"), F.concat_ws("-", "mission", "bucket").alias("dataset"), "datetime",
                         F.col("assets.product.href").alias("href"), "geometry", "bbox", F.explode(grid_cells(cell)).alias("cell"))
    asked = spark.createDataFrame(list(boxes), "area string, xmin double, ymin double, xmax double, ymax double")
    asked = (asked.withColumn("bbox", F.struct("xmin", "ymin", "xmax", "ymax")).withColumn("cell", F.explode(grid_cells(cell))).drop("bbox"))
    corner = F.struct(F.floor(F.greatest("xmin", "bbox.xmin") / cell).cast("int").alias("cx"),
                      F.floor(F.greatest("ymin", "bbox.ymin") / cell).cast("int").alias("cy"))
    # the areas came as a list, so they are few; items stay where they were read
    near = found.join(F.broadcast(asked), "cell").where((F.col("bbox.xmin") < F.col("xmax")) & (F.col("bbox.xmax") > F.col("xmin"))
                                           & (F.col("bbox.ymin") < F.col("ymax")) & (F.col("bbox.ymax") > F.col("ymin")) & (F.col("cell") == corner))
    return (near.withColumn("covered", areas.covered_part("geometry", "xmin", "ymin", "xmax", "ymax")).where("covered > 0")
            .select("area", "product_id", "dataset", "datetime", "href", "covered"))


def search_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the tables' published products over each of the example areas."""
    from ..plans.publish import published_folder

    return products_over(spark, published_folder(spark, tables_dir))


def nearest_scenes(measured: DataFrame, items: DataFrame, max_delta_hours: float = 24.0, cell: float = 1.0) -> DataFrame:
    """Each measurement (``lon``, ``lat``, ``time`` and any other columns) with the item sensed nearest in time over its place.

    Among equally near items the earlier wins, then the latest processing, then the smallest id. Measurements
    without place, time or item keep null ``product_id`` and ``delta_hours``. Footprints are tested once per place,
    however often it was measured; ``cell`` degrees, best near the size of a scene, is the grid on which places and items meet.
    """
    place, reach = ["lon", "lat"], int(max_delta_hours * 3_600_000_000)
    cell_of = F.struct(F.floor(F.col("lon") / cell).cast("int").alias("cx"), F.floor(F.col("lat") / cell).cast("int").alias("cy"))
    places = measured.select(*place).dropna().distinct().withColumn("cell", cell_of)
    scenes = items.where("datetime IS NOT NULL AND bbox IS NOT NULL").select(
        F.col("`cdse:id`").alias("product_id"), F.unix_micros("datetime").alias("sensed"), F.unix_micros("`processing:datetime`").alias("processed"),
        "geometry", "bbox", F.explode(grid_cells(cell)).alias("cell"))
    over = (places.join(scenes, "cell").where("lon BETWEEN bbox.xmin AND bbox.xmax AND lat BETWEEN bbox.ymin AND bbox.ymax")
            .where(areas.holds_point("geometry", "lon", "lat")))
    # an item within reach of a measurement lies in the same span of time or in one beside it
    span = lambda micros: F.floor(micros / F.lit(reach)).cast("bigint")
    near = over.select(*place, "product_id", "sensed", "processed", F.explode(F.sequence(span(F.col("sensed")) - 1, span(F.col("sensed")) + 1)).alias("span"))
    asked = measured.select(*place, "time").dropna().distinct().withColumn("span", span(F.unix_micros("time")))
    away = F.col("sensed") - F.unix_micros("time")
    first = F.struct(F.abs(away).alias("distance"), "sensed", F.coalesce(-F.col("processed"), F.lit(2**63 - 1)).alias("age"), "product_id")
    best = asked.join(near, [*place, "span"]).where(F.abs(away) <= reach).groupBy(*place, "time").agg(F.min(first).alias("_scene"))
    hours = (F.col("_scene.sensed") - F.unix_micros("time")) / F.lit(3_600_000_000.0)
    return (measured.join(best, [*place, "time"], "left")
            .select(*(measured[c] for c in measured.columns), F.col("_scene.product_id").alias("product_id"), hours.alias("delta_hours")))


def match_measurements(measured: DataFrame, tables_dir: str, dataset: str = "sentinel-2-l2a", max_delta_hours: float = 24.0) -> DataFrame:
    """:func:`nearest_scenes` among the tables' published items of a dataset, reading only files near the measurements."""
    reach = F.make_dt_interval(hours=F.lit(0), secs=F.lit(max_delta_hours * 3600 + 1))
    bounds = [f(c).alias(f"{n}_{c}") for c in ("lon", "lat") for n, f in (("min", F.min), ("max", F.max))]
    around = measured.agg((F.min("time") - reach).cast("string").alias("start"), (F.max("time") + reach).cast("string").alias("end"), *bounds).first()
    # a little wider, since a place on the edge of a scene counts
    box = None if around.min_lon is None or around.min_lat is None else (around.min_lon - 1e-6, around.min_lat - 1e-6, around.max_lon + 1e-6, around.max_lat + 1e-6)
    items = published_items(measured.sparkSession, tables_dir, datasets=[dataset], start=around.start, end=around.end, box=box)
    return nearest_scenes(measured, items, max_delta_hours)
