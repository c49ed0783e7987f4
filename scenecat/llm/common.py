"""Helpers shared by the text operators: tables, intermediate results, Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, prepare

#: A word is a run of characters other than these: space, tab, newline, vertical tab, form feed, return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, on a session prepared for this library."""
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


class Stored:
    """Intermediate tables of one run, kept in the shared folder.

    ``keep`` writes a DataFrame and reads it back, so that lost executors cost no
    more than the step at hand, and has Spark drop the step's shuffle files as soon
    as the table is written. ``drop`` removes a table of this run that no later step
    needs. Other paths are never touched.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root, self.count, self.paths = spark, new_work_dir(spark, label), 0, {}

    def keep(self, df: DataFrame, *partition_by: str) -> DataFrame:
        path = f"{self.root}/{self.count}"
        self.count += 1
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(out)] = (path, out)
        return out

    def drop(self, *tables: DataFrame) -> None:
        for df in tables:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(df))[0])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def parts_for(df: DataFrame, text: str, part_bytes: int) -> int:
    """Number of parts of about ``part_bytes`` that the texts of ``df`` fill (1 at least)."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + total // part_bytes


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary Arrow column as (bytes, offsets), null being empty; nothing is copied if it holds no null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else pa.binary()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) and not pa.types.is_large_binary(column.type) else b"")
    column = column.cast(kind)
    width = np.int64 if kind == pa.large_binary() else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width, len(column) + 1, column.offset * np.dtype(width).itemsize).astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... n-1 for each n of ``lengths``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


class SpanHashes:
    """64-bit hashes of any stretches of a byte array, each in constant time.

    Equal stretches have equal hashes wherever they lie. Different ones differ, but for
    a chance of about 2**-64 for each pair.
    """

    _values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    _step, _back = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        own = type(self)
        if len(own._powers) <= len(data):
            size = 1 << len(data).bit_length()
            for name, base in (("_powers", own._step), ("_inverse", own._back)):
                table = np.full(size, base)
                table[0] = 1
                setattr(own, name, np.multiply.accumulate(table))
        self.before = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(own._values[data] * own._powers[:len(data)], out=self.before[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.before[ends] - self.before[starts]) * self._inverse[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


#: Whether a byte is one of the spaces that part words.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def slices(offsets: np.ndarray, most: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """(first, last) of runs of texts of at most about ``most`` bytes, each at least one text."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


class Words:
    """The words of some texts.

    ``text`` has them parted by one space each, so a sequence of words has the same bytes
    wherever it lies; word i is ``text[starts[i]:ends[i]]`` and began at ``origin[i]`` of the
    given bytes. ``at`` has each text's first word, and at its end the number of words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        word = ~IS_SPACE[data]
        first = np.append(True, ~word[:-1])[:len(word)]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        self.origin = np.flatnonzero(word & first)
        keep = word | ~first
        keep[1:] |= word[:-1]
        self.text = np.where(word, data, np.uint8(32))[keep]
        moved = np.append(0, np.cumsum(keep))
        self.starts = moved[self.origin]
        self.ends = moved[np.flatnonzero(word & np.append(first[1:] | ~word[1:], True)[:len(word)])] + 1
        self.at = np.searchsorted(self.origin, offsets)
