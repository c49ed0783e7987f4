"""Footprints of raw rows, their WKB and bbox columns, and geo extents.

The footprint of a matched row is its record's GeoJSON, else its record's
WKT, else the CSV line's bounding-box polygon; an unmatched row has only the
CSV box. Extents are plain grouped min/max aggregations with map-side
partial aggregation, so a day of any size reduces to one row per map task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as geo
from ..functions import keys
from ..functions.values import once
from .products import build_inputs, raw_rows


def with_shape(raw: DataFrame) -> DataFrame:
    """Add ``shape`` and ``footprint_source`` to raw rows (from geojson, wkt, Bbox)."""
    found = F.col("odata_found")
    gj = F.when(found & F.col("geojson").isNotNull(), geo.from_geojson("geojson"))
    wk = F.when(found & F.col("wkt").isNotNull() & (F.col("wkt") != ""),
                geo.from_wkt(geo.strip_wkt_wrapper("wkt")))
    bb = F.when(F.col("Bbox").isNotNull() & (F.trim("Bbox") != ""), geo.from_wkt("Bbox"))
    # texts after the first that parses aren't looked at
    def told(source: str):
        return lambda s: F.when(s.isNotNull(), F.struct(s.alias("shape"), F.lit(source).alias("source")))

    chosen = F.coalesce(once(gj, told("geojson")), once(wk, told("wkt")), once(bb, told("bbox")))
    return (raw.withColumn("_chosen", chosen)
            .withColumns({"shape": F.col("_chosen.shape"), "footprint_source": F.col("_chosen.source")}).drop("_chosen"))


def with_geometry(raw: DataFrame) -> DataFrame:
    """Add ``geometry`` (WKB), ``bbox`` and ``geometry_type`` from the resolved shape."""
    shaped = raw if "shape" in raw.columns else with_shape(raw)
    return (shaped.withColumn("geometry", geo.to_wkb("shape"))
            .withColumn("bbox", geo.bounds("shape"))
            .withColumn("geometry_type", F.col("shape.type")))


def resolve_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen footprint of every kept line: its source, type, emptiness and bounds."""
    kept, records = build_inputs(spark, tables_dir)
    shaped = with_shape(raw_rows(kept, records))
    b = geo.bounds("shape")
    return shaped.select(
        "source_key", F.col("id").alias("Id"), F.col("footprint_source").alias("source"),
        F.col("shape.type").alias("geom_type"),
        F.when(F.col("shape").isNotNull(), geo.is_empty("shape")).alias("empty"),
        b["xmin"].alias("xmin"), b["ymin"].alias("ymin"), b["xmax"].alias("xmax"), b["ymax"].alias("ymax"))


def add_geometry_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WKB geometry and planar bbox struct of every kept line."""
    kept, records = build_inputs(spark, tables_dir)
    g = with_geometry(raw_rows(kept, records))
    return g.select("source_key", F.col("id").alias("Id"), "geometry", "bbox")


def extent_columns(group_rows: DataFrame, group: list[str]) -> DataFrame:
    """Per group: rows, bbox min/max and distinct geometry types in type-id order."""
    return (group_rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("bbox.xmin").alias("xmin"), F.min("bbox.ymin").alias("ymin"),
        F.max("bbox.xmax").alias("xmax"), F.max("bbox.ymax").alias("ymax"),
        F.collect_set("geometry_type").alias("_types"))
        .withColumn("geometry_types", geo.types_in_id_order("_types")).drop("_types"))


def geo_extent_of(raw: DataFrame) -> DataFrame:
    """Per (platform, day): row count, overall bbox and geometry types."""
    shaped = with_shape(raw).withColumn("bbox", geo.bounds("shape")).withColumn(
        "geometry_type", F.col("shape.type"))
    return extent_columns(shaped, ["platform", "day"]).select(
        "platform", "day", "rows", "xmin", "ymin", "xmax", "ymax", "geometry_types")


def geo_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each built day's bounding box and geometry types."""
    kept, records = build_inputs(spark, tables_dir)
    return geo_extent_of(raw_rows(kept, records))


def combine_extents(days: DataFrame) -> DataFrame:
    """Per (mission, month): union of day extents, types sorted alphabetically."""
    d = (days.withColumn("mission", keys.mission_of("platform"))
         .withColumn("month", F.concat(F.substring("day", 1, 4), F.lit("-"), F.substring("day", 5, 2))))
    return (d.groupBy("mission", "month").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("geometry_types")))).alias("geometry_types")))


def combine_geo_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One combined geo footer value per mission and month from the day extents."""
    return combine_extents(geo_extent(spark, tables_dir))
