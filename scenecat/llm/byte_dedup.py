"""Removal of byte strings that an earlier document has too.

Every window of bytes has a smallest hash among the shorter stretches in it, and equal
windows have the same one. These few values are exchanged first; only windows whose
value stands in several documents are compared themselves, by their own hashes. Exact
copies of whole texts are told by their digest before that and take no part in it.
Documents are dealt to parts in the order of doc_id, so an earlier part's window is
always an earlier document's.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SpanHashes, Stored, parts_for, slices, table, utf8
from .hash_sets import among, doc_ids, lowest, packed, unpacked

STRETCH = 24


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    held = 1
    while 2 * held <= width:
        values, held = np.minimum(values[:-held], values[held:]), 2 * held
    return np.minimum(values[:len(values) - (width - held)], values[width - held:]) if held < width else values


def _windows(part: pa.Table, size: int, is_copy: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, SpanHashes]]:
    """For runs of texts: the first and last, where windows begin, their texts, each one's smallest stretch hash, all hashes.

    Texts for which ``is_copy`` holds have no windows.
    """
    data, offsets = utf8(part.column("text"))
    for first, last in slices(offsets):
        own, ends = data[offsets[first]:offsets[last]], offsets[first + 1:last + 1] - offsets[first]
        hashes, n = SpanHashes(own), len(own) - size + 1
        if n < 1:
            yield first, last, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), hashes
            continue
        at = np.arange(len(own) - STRETCH + 1)
        least = _smallest(hashes.of(at, at + STRETCH), size - STRETCH + 1)
        crossing = np.zeros(len(own) + 1, np.int32)  # windows that a text's end cuts
        np.add.at(crossing, np.maximum(0, ends - size + 1), 1)
        np.add.at(crossing, ends, -1)
        begin = np.flatnonzero(np.cumsum(crossing)[:n] == 0)
        owner = np.repeat(np.arange(first, last), np.diff(np.searchsorted(begin, np.append(0, ends))))
        own_text = ~is_copy[owner]
        begin, owner = begin[own_text], owner[own_text]
        yield first, last, begin, owner, least[begin], hashes


def _heads(values: np.ndarray) -> np.ndarray:
    """Where another value than the one before begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def remove_repeated_bytes(docs: DataFrame, run: Stored, window: int = 50, part_bytes: int = 8_000_000) -> DataFrame:
    """What ``docs`` (doc_id, text) keep after each string of ``window`` bytes that a smaller doc_id has too is removed.

    Overlapping strings count, all are judged on the texts as given, and none crosses texts.
    Returns ``doc_id``, ``kept`` (binary: a cut may part a character), ``n_bytes``, ``n_removed`` and
    ``n_spans``, the number of removed runs. A null text is empty. Rows of one doc_id don't
    count against each other, and a null doc_id comes last. Other columns are left out.
    ``window`` must be over 24. ``part_bytes`` bounds a task's texts, as far as doc_ids are
    spread evenly over the bytes.
    """
    parts = parts_for(docs, "text", part_bytes)
    bits = max(0, math.ceil(math.log2(parts)))
    short = np.uint64(64 - bits)
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << short if bits else np.zeros(0, np.uint64)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bounds = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 100_000)).first()[0] or []
    before = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))) if bounds else F.array(F.lit(0)), lambda b: b < F.col("doc_id")))
    dealt = docs.withColumn("_part", F.when(F.col("doc_id").isNull(), len(bounds) + 1).otherwise(before))

    def cuts(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])

    def number(part: pa.Table) -> int:
        return part.column("_part")[0].as_py()

    def copies_in(part: pa.Table, found: pa.Table) -> np.ndarray:
        """Which texts an earlier document has whole. Only rows that share their doc_id are told apart by their digests."""
        lists = found.column("copies").drop_null().combine_chunks()
        known = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2) if len(lists) else np.zeros((0, 2), np.int64)
        ids = doc_ids(part)
        out, (every, n) = among(ids, np.unique(known[:, 0])), np.unique(ids, return_counts=True)
        rows = np.flatnonzero(out & among(ids, every[n > 1]))
        pairs = set(map(tuple, known.tolist())) if len(rows) else ()
        for row in rows.tolist():
            text = part.column("text")[row].as_py()
            out[row] = text is not None and (int(ids[row]), int(hashlib.sha256(text.encode()).hexdigest()[:15], 16)) in pairs
        return out

    def probes(part: pa.Table, found: pa.Table) -> pa.Table:
        if not part.num_rows:
            return packed({"hashes": np.zeros(0, np.uint64)}, cuts(np.zeros(0, np.uint64)), _part=0)
        ids, values, owners = doc_ids(part), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, _, _, owner, least, _ in _windows(part, window, copies_in(part, found)):
            heads = np.union1d(_heads(least), _heads(owner))
            values.append(least[heads])
            owners.append(ids[owner[heads]])
        values, owners = np.concatenate(values), np.concatenate(owners)
        every, least_doc = lowest(values, owners)
        shared = np.unique(values[least_doc[np.searchsorted(every, values)] < owners])
        # the lowest bit tells whether several documents of the part have the value
        every = (every & ~np.uint64(1)) | among(every, shared).astype(np.uint64)
        return packed({"hashes": every}, cuts(every), _part=number(part))

    def met(bucket: pa.Table) -> pa.Table:
        own = unpacked(bucket.column("hashes"), np.uint64)
        plain = [np.unique(x >> np.uint64(1)) for x in own]
        every = np.sort(np.concatenate(plain))
        several = np.union1d(every[1:][every[1:] == every[:-1]], np.concatenate([x[(x & np.uint64(1)) == 1] for x in own]) >> np.uint64(1))
        return pa.table({"_part": bucket.column("_part"), "hits": pa.array([x[among(x, several)].tobytes() for x in plain], pa.binary())})

    def compared(part: pa.Table, found: pa.Table, hits: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: the first and last, and the begins, hashes and texts of the windows that hold a hit."""
        for first, last, begin, owner, least, hashes in _windows(part, window, copies_in(part, found)):
            heads = _heads(least)
            hit = np.repeat(among(least[heads] >> np.uint64(1), hits), np.diff(np.append(heads, len(least))))
            begin = begin[hit]
            yield first, last, begin, hashes.of(begin, begin + window), owner[hit]

    def joined(column: pa.ChunkedArray) -> np.ndarray:
        return np.sort(np.concatenate([np.zeros(0, np.uint64), *unpacked(column.drop_null(), np.uint64)]))

    def candidates(part: pa.Table, found: pa.Table) -> pa.Table:
        hits = joined(found.column("hits"))
        some = [h for *_, h, _ in compared(part, found, hits)] if part.num_rows and len(hits) else []
        hashes = np.unique(np.concatenate([np.zeros(0, np.uint64), *some]))
        return packed({"hashes": hashes}, cuts(hashes), _part=number(part) if part.num_rows else 0)

    def earlier(bucket: pa.Table) -> pa.Table:
        """For each part, the windows that a part before it has."""
        order = np.argsort(bucket.column("_part").to_numpy(), kind="stable")
        own = unpacked(bucket.column("hashes").take(pa.array(order)), np.uint64)
        every, least = lowest(np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own]))
        out = [x[least[np.searchsorted(every, x)] < k].tobytes() for k, x in enumerate(own)]
        return pa.table({"_part": bucket.column("_part").take(pa.array(order)), "earlier": pa.array(out, pa.binary())})

    def cleaned(part: pa.Table, found: pa.Table) -> pa.Table:
        if not part.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "kept": pa.array([], pa.binary())} | {c: pa.array([], pa.int64()) for c in ("n_bytes", "n_removed", "n_spans")})
        hits, elsewhere = joined(found.column("hits")), joined(found.column("earlier"))
        data, offsets = utf8(part.column("text"))
        ids, runs_ = doc_ids(part), list(compared(part, found, hits))
        every, least = lowest(np.concatenate([r[3] for r in runs_]), ids[np.concatenate([r[4] for r in runs_])])
        whole = copies_in(part, found) & (np.diff(offsets) >= window)
        kept, removed, spans = [], [], []
        for first, last, begin, hashes, owner in runs_:
            base, size = offsets[first], offsets[last] - offsets[first]
            begin = begin[among(hashes, elsewhere) | (least[np.searchsorted(every, hashes)] < ids[owner])]
            change = np.zeros(size + 1, np.int32)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + window, -1)
            copied = first + np.flatnonzero(whole[first:last])
            np.add.at(change, offsets[copied] - base, 1)
            np.add.at(change, offsets[copied + 1] - base, -1)
            gone = np.cumsum(change[:-1]) > 0
            ends = offsets[first:last + 1] - base
            starts = gone & np.append(True, ~gone[:-1])[:size]
            inner = ends[:-1][ends[:-1] < size]
            starts[inner] |= gone[inner]
            total = lambda flags: np.append(0, np.cumsum(flags))[ends]
            kept.append(pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(total(~gone).astype(np.int32)), pa.py_buffer(data[base:offsets[last]][~gone])]))
            removed.append(np.diff(total(gone)))
            spans.append(np.diff(total(starts)))
        return pa.table({"doc_id": part.column("doc_id"), "kept": pa.chunked_array(kept), "n_bytes": np.diff(offsets),
                         "n_removed": np.concatenate(removed), "n_spans": np.concatenate(spans)})

    sets = "bucket int, _part int, hashes binary"
    digests = run.keep(dealt.where("doc_id IS NOT NULL AND text IS NOT NULL").select("_part", "doc_id", F.sha2("text", 256).alias("digest")))
    short_digest = F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = run.keep(digests.join(firsts, "digest").where("doc_id > first")
                      .groupBy("_part").agg(F.flatten(F.collect_list(F.array("doc_id", short_digest))).alias("copies")))
    probed = dealt.groupBy("_part").cogroup(copies.groupBy("_part")).applyInArrow(probes, sets)
    hits = run.keep(probed.groupBy("bucket").applyInArrow(met, "_part int, hits binary")).unionByName(copies, allowMissingColumns=True)
    sent = dealt.groupBy("_part").cogroup(hits.groupBy("_part")).applyInArrow(candidates, sets)
    known = run.keep(sent.groupBy("bucket").applyInArrow(earlier, "_part int, earlier binary"))
    both = hits.unionByName(known, allowMissingColumns=True)
    return (dealt.groupBy("_part").cogroup(both.groupBy("_part"))
            .applyInArrow(cleaned, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of the kept bytes of every document."""
    kept = remove_repeated_bytes(table(spark, tables, "documents"), Stored(spark, "bytes"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
