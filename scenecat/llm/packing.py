"""Packing of documents into training sequences with little padding (best-fit decreasing)."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import runs, table
from .tokens import encoded_slices, tokenizer_path

#: Ids that are packed together: more fill windows no better, fewer leave more windows open at the end.
POOL_IDS = 8_000_000


class OpenWindows:
    """Windows by remaining capacity, under a segment tree that finds the tightest fit in log(size) steps."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)  # windows below each node
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (room, window) of the tightest window with room for ``length``, if any."""
        node = length + self.leaves
        while not self.tree[node]:  # up to the next subtree on the right that has windows
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the right end of its level
                return None
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece (1 to ``size`` long) its window, counted from 0, and its place in it."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = lengths == size
    n = int(full.sum())
    window[full] = np.arange(n)
    rest = np.flatnonzero(~full)
    rest = rest[np.argsort(-lengths[rest], kind="stable")]
    is_open = OpenWindows(size)
    for i, length in zip(rest.tolist(), lengths[rest].tolist()):
        room, at = is_open.take(length) or (size, n)
        n = max(n, at + 1)
        window[i], offset[i] = at, size - room
        is_open.put(room - length, at)
    return window, offset


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, with_ids: bool = True) -> DataFrame:
    """Places the ids of all ``docs`` (doc_id, text) in sequences of at most ``size`` ids.

    A document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone. One
    longer than ``size`` is first cut into full windows, and each remainder then goes to the
    open window that it fills best. Returns one row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` if ``with_ids``. Other columns are left out; repeated rows are packed
    each. Each task packs its own documents, so nothing is shuffled.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, used, pool, held = TaskContext.get().partitionId() << 40, 0, [], 0

        def placed() -> pa.RecordBatch:
            nonlocal used
            doc_ids = pa.concat_arrays([x[0] for x in pool])
            ids, lengths = np.concatenate([x[1] for x in pool]).astype("<u4"), np.concatenate([x[2] for x in pool])
            pieces = -(-lengths // size)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            start = runs(pieces) * size
            length = np.minimum(size, lengths[doc] - start)
            window, offset = best_fit(length, size)
            begins = (np.cumsum(lengths) - lengths)[doc] + start
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), (begins + length).tolist())]
            out = {"doc_id": doc_ids.take(pa.array(doc)), "start": start, "length": length, "ids_crc32": pa.array(crcs, pa.int64()),
                   "doc_tokens": lengths[doc], "sequence_id": part + used + window, "offset": offset}
            if with_ids:
                out["ids"] = pa.ListArray.from_arrays(np.append(begins, len(ids)).astype(np.int32), ids.astype(np.int32))
            used += int(window.max()) + 1
            return pa.RecordBatch.from_pydict(out)

        for batch in batches:
            for first, ids, lengths in encoded_slices(batch.column("text"), tokenizer, end_id):
                pool.append((batch.column("doc_id").slice(first, len(lengths)), ids, lengths))
                held += len(ids)
                if held >= POOL_IDS:
                    yield placed()
                    pool, held = [], 0
        if pool:
            yield placed()

    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(packed, columns + ", ids array<int>" * with_ids))


def sequences(pieces: DataFrame, pad_id: int, size: int = 2048) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and ``ids``, padded to ``size`` unless their length is a power of two."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.flatten(F.transform(parts, lambda p: p.ids))
    n = F.size("ids")
    missing = F.when(n.bitwiseAND(n - 1) == 0, 0).otherwise(size - n)
    return (pieces.groupBy("sequence_id").agg(ids.alias("ids"))
            .withColumn("ids", F.concat("ids", F.array_repeat(F.lit(pad_id), missing))))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack(table(spark, tables, "documents"), tokenizer_path("word_bpe_49k.json"), 1, with_ids=False)
