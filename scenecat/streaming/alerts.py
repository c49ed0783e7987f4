"""Tell subscribers of an area about new products over it, once each, as product records arrive.

The stream keeps the first matching copy of every (subscription, product) as keyed state, so no batch reads
earlier pages again. Each batch adds what it changed to ``first`` and the products not yet told about to
``alerts``. Both are logged tables (see :mod:`scenecat.sinks.file_log`): a batch that runs again after a stop
replaces its own part, so nothing is told twice or lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import areas
from ..operators.coverage import AREAS
from ..operators.footprints import with_geometry
from ..operators.search import grid_cells
from ..operators.stac import product_type_of
from ..session import prepare
from ..sinks import file_log, store
from ..sources import records as rec

PAGE = "page_id bigint, fetched_at timestamp, kind string, body string"
KEY = ["subscription", "product_id"]
# Example subscriptions: id, xmin, ymin, xmax, ymax, start of the product type.
SUBSCRIPTIONS = tuple((*area, kind) for area, kind in zip(AREAS, ("S2MSI2A", "S2MSI2A", "IW_GRDH", "IW_GRDH")))


def matches(pages: DataFrame, subscriptions: Sequence[tuple], cell: float = 10.0) -> DataFrame:
    """Record copies on ``pages`` that a subscription asks for: of its product type, with a footprint over its box."""
    copies = rec.record_copies(pages).where("Id IS NOT NULL").select(
        F.col("Id").alias("product_id"), F.struct("fetched_at", "page_id", "position", F.col("Name").alias("name")).alias("copy"),
        product_type_of(F.col("Attributes")).alias("type"), F.lit(True).alias("odata_found"), F.col("GeoFootprint").alias("geojson"),
        F.col("Footprint").alias("wkt"), F.lit(None).cast("string").alias("Bbox"))
    asked = pages.sparkSession.createDataFrame(list(subscriptions), "subscription string, xmin double, ymin double, xmax double, ymax double, wanted string")
    asked = asked.withColumn("bbox", F.struct("xmin", "ymin", "xmax", "ymax")).withColumn("cell", F.explode(grid_cells(cell))).drop("bbox")
    corner = F.struct(F.floor(F.greatest("xmin", "bbox.xmin") / cell).cast("int").alias("cx"),
                      F.floor(F.greatest("ymin", "bbox.ymin") / cell).cast("int").alias("cy"))
    placed = with_geometry(copies.where("type IS NOT NULL")).where("bbox IS NOT NULL").withColumn("cell", F.explode(grid_cells(cell)))
    near = placed.join(asked, "cell").where(F.col("type").startswith(F.col("wanted")) & (F.col("cell") == corner) & (F.col("bbox.xmin") < F.col("xmax"))
                                            & (F.col("bbox.xmax") > F.col("xmin")) & (F.col("bbox.ymin") < F.col("ymax")) & (F.col("bbox.ymax") > F.col("ymin")))
    return near.where(areas.covered_part("geometry", "xmin", "ymin", "xmax", "ymax") > 1e-9).select(*KEY, "copy")


def put(rows: DataFrame, table: str, part: str) -> None:
    """Make ``rows`` the rows of one part of a logged table."""
    name = f"{part}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{table}/{name}")
    file_log.commit(rows.sparkSession, table, [{"part": part, "file": name, "parts": {}, "columns": rows.schema.json()}])


def watch(spark: SparkSession, incoming: str, subscriptions: Sequence[tuple], out_dir: str, checkpoint: str, max_files: int = 1000) -> None:
    """Take in all pages that have arrived in the folder ``incoming``, going on from ``checkpoint``."""
    prepare(spark)

    def tell(batch: DataFrame, number: int) -> None:
        part = f"batch-{number:08d}"
        changed = store.materialise(batch.sparkSession, batch, "matches")
        put(changed, f"{out_dir}/first", part)
        told = file_log.read(f"{out_dir}/alerts", file_log.files(batch.sparkSession, f"{out_dir}/alerts").where(F.col("part") != part))
        put(changed.join(told.select(KEY), KEY, "left_anti") if told.columns else changed, f"{out_dir}/alerts", part)

    pages = spark.readStream.schema(PAGE).option("maxFilesPerTrigger", max_files).parquet(incoming)
    first = matches(pages, subscriptions).groupBy(*KEY).agg(F.min("copy").alias("copy"))
    (first.writeStream.outputMode("update").foreachBatch(tell).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def found(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every product found for a subscription so far, with name and time of its first matching copy."""
    rows = file_log.read(f"{out_dir}/first", file_log.files(spark, f"{out_dir}/first"))
    if not rows.columns:
        return spark.createDataFrame([], "subscription string, product_id string, name string, seen timestamp")
    # a later batch can only bring an earlier copy
    return rows.groupBy(*KEY).agg(F.min("copy").alias("copy")).select(*KEY, "copy.name", F.col("copy.fetched_at").alias("seen"))
