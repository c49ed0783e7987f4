"""Session settings and shared working folders.

Every job calls :func:`prepare` on the session it is given. The settings are
runtime SQL options only, so they can be applied to a session that someone
else built (a notebook, a cluster launcher, a test).
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyarrow import fs as pafs
from pyspark.sql import SparkSession

# Options every job relies on: UTC wall clock, microsecond timestamps at rest,
# adaptive execution for runtime join and partition decisions, and a
# partition-overwrite mode that only replaces the partitions a write touches.
SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # saved pages and catalogue lines take 10 to 20 times their file size in memory; taken for
    # their file size, tables of a gigabyte would be broadcast
    "spark.sql.sources.fileCompressionFactor": "20",
    # a saved page can take half a megabyte, and a task holds a whole batch of rows at once
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # partition folders such as day=20240101 hold text keys, not numbers
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    The few Python functions that run on executors (WKB encoding, the
    GeoParquet writer, footer readers) live in this package; a zip of it is
    added with ``addPyFile`` so every executor can import it.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="scenecat-pkg-")
    archive = os.path.join(staging, "scenecat.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join("scenecat", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_OPTIONS` to ``spark``, ship the package, return the session."""
    for key, value in SESSION_OPTIONS.items():
        spark.conf.set(key, value)
    ship_package(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that stage files, keep streaming progress or cut lineage put their
    folders under it. On a cluster it must be set (to storage every executor
    sees). In local mode an unset value is filled with a fresh private folder,
    which is what tests and single-machine runs want.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        root = tempfile.mkdtemp(prefix="scenecat-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return _as_spark_sees_it(spark, root)


def _as_spark_sees_it(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark takes it for; local paths stay plain where local files are the default."""
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    given = jvm.org.apache.hadoop.fs.Path(path)
    full = given.getFileSystem(conf).makeQualified(given).toString()
    local = jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).getScheme() == "file"
    return full.removeprefix("file:") if local else full


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a path as Spark writes it, and the path there; works on executors too."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), os.path.abspath(path)
    return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under :func:`shared_root` for one run of one job."""
    path = os.path.join(shared_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
