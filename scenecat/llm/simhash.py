"""Near-duplicate documents by SimHash fingerprints, compared as bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import Stored, Words, slices, table, utf8
from .components import components

BITS = 64
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """The SimHash (uint64) of each text: a bit is set if over half of its shingles' XXH64 have it."""
    words = Words(_LOWER[data], offsets)
    starts, ends, at, text = words.starts, words.ends, words.at, words.text
    n_words = np.diff(at)
    n = np.where(n_words, np.maximum(1, n_words - shingle + 1), 0)
    out, whole = np.zeros(len(n), np.uint64), text.tobytes()
    has = np.flatnonzero(n)
    if not len(has):
        return out
    begins = np.cumsum(n[has]) - n[has]
    i = np.repeat(at[has] - begins, n[has]) + np.arange(n.sum())
    to = ends[np.minimum(i + shingle, np.repeat(at[has + 1], n[has])) - 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(whole[a:b], 42) for a, b in zip(starts[i].tolist(), to.tolist())), np.uint64, len(i))
    counts = np.zeros((len(has), BITS), np.int64)
    for k in range(8):  # eight bits at a time bound the memory
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8)[:, k:k + 1], axis=1, bitorder="little")
        counts[:, 8 * k:8 * k + 8] = np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
    out[has] = np.packbits(2 * counts > n[has, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit k of all prints as row k, 64 prints to a number, with a spare number at the end."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    out = np.zeros((BITS, 8 * (len(prints) // 64 + 2)), np.uint8)
    out[:, :packed.shape[1]] = packed
    return out.view(np.uint64)


def near(planes: np.ndarray, n: int, shift: int, most: int) -> np.ndarray:
    """Positions i with at most ``most`` (up to 3) differing bits between prints i and i + shift.

    Two carry-save counters add up the planes' differences for 64 pairs at once, and a
    third mask keeps those that went over; once all did, the rest of the planes is left.
    """
    size = (n - shift + 63) // 64
    word, bit = divmod(shift, 64)
    ones, twos, over = (np.zeros(size, np.uint64) for _ in range(3))
    for k, plane in enumerate(planes):
        other = plane[word:word + size]
        if bit:
            other = (other >> np.uint64(bit)) | (plane[word + 1:word + 1 + size] << np.uint64(64 - bit))
        differs = plane[:size] ^ other
        carry = ones & differs
        ones ^= differs
        over |= twos & carry
        twos ^= carry
        if k % 8 == 7 and (over == ~np.uint64(0)).all():
            return np.zeros(0, np.int64)
    if most < 3:
        over |= twos & ones if most == 2 else twos if most == 1 else twos | ones
    return np.flatnonzero(np.unpackbits((~over).view(np.uint8), bitorder="little")[:n - shift])


def _linked(prints: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """For prints sorted by group: the position of a linked print of the same group that stands for each one's links."""
    n = len(prints)
    root = np.arange(n)
    cuts = np.flatnonzero(np.diff(group)) + 1
    sizes = np.diff(np.concatenate([[0], cuts, [n]]))
    longest, planes = int(sizes.max()), _planes(prints)
    for shift in range(1, longest):
        i = near(planes, n, shift, most)
        i = i[group[i] == group[i + shift]]
        i = i[root[i] != root[i + shift]]
        for a, b in zip(i.tolist(), (i + shift).tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
    return root


def links(prints: np.ndarray, keys: np.ndarray, most: int, small: int = 32, large: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of prints (sorted by ``keys``) whose links connect all that lie within ``most`` bits under one key."""
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
    sizes = np.diff(cuts)
    few = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= small), sizes))
    if len(few):
        root = _linked(prints[few], keys[few], most)
        yield few, few[root]
    for k in np.flatnonzero(sizes > small):
        own = np.arange(cuts[k], cuts[k + 1])
        if len(own) <= large:
            yield own, own[_linked(prints[own], keys[own], most)]
            continue
        for band in range(most + 1):  # among most + 1 bands of the bits, one holds no difference
            part = np.uint64(0xFFFFFFFFFFFFFFFF >> (BITS - BITS // (most + 1)))
            sub = (prints[own] >> np.uint64(band * (BITS // (most + 1)))) & part
            order = np.argsort(sub, kind="stable")
            if (sub == sub[0]).all():
                yield own, own[_linked(prints[own], keys[own], most)]
                break
            for a, b in links(prints[own[order]], sub[order], most, small, len(own)):
                yield own[order[a]], own[order[b]]


def near_duplicates(docs: DataFrame, run: Stored, shingle: int = 3, most: int = 3) -> DataFrame:
    """Fingerprint and component of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Words are parted by ASCII spaces, A-Z count as a-z. Documents link if their prints
    differ in at most ``most`` bits (3 or fewer), and ``component_id`` is the smallest doc_id
    that links lead to. A text without words (null, empty) has the print zero and links
    like any other. Equal prints are compared once. A null doc_id is nobody's
    component. Other columns are left out.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for first, last in slices(offsets):
                found = fingerprints(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], shingle)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), pa.array(found.view(np.int64))], ["doc_id", "print"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def linked(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            for a, b in links(rows[1].view(np.uint64), rows[0], most) if len(rows[0]) else ():
                differ = a != b
                if differ.any():
                    yield pa.RecordBatch.from_arrays([pa.array(rows[2][a[differ]]), pa.array(rows[2][b[differ]])], ["a", "b"])

        for batch in batches:
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, rows)] if held else rows
            cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0  # the last key may go on
            if cut:
                yield from linked([x[:cut] for x in held])
                held = [x[cut:] for x in held]
        if held:
            yield from linked(held)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    printed = run.keep(docs.mapInArrow(prints, "doc_id long, print long"))
    distinct = run.keep(printed.groupBy("print").agg(F.min("doc_id").alias("doc_id")))
    # of five bands, two at least hold none of up to three differences: each pair of bands is a key
    bands = [(k * 13, 13 if k < 4 else 12) for k in range(5)]
    band = lambda at, width: F.shiftrightunsigned("print", at).bitwiseAND(F.lit((1 << width) - 1))
    keys = [F.shiftleft(F.lit(n).cast("long"), 40) + F.shiftleft(band(*a), 13) + band(*b) for n, (a, b) in enumerate(combinations(bands, 2))]
    by_key = distinct.where("doc_id IS NOT NULL").select(F.explode(F.array(*keys)).alias("key"), "print", "doc_id")
    found = by_key.repartition("key").sortWithinPartitions("key").mapInArrow(compared, "a long, b long")
    groups = components(found, run).withColumnRenamed("node", "doc_id")
    named = distinct.join(groups, "doc_id", "left").select("print", F.coalesce("component", "doc_id").alias("component_id"))
    return printed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, tables, "documents"), Stored(spark, "simhash"))
