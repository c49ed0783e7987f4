"""Removal of passages that an earlier document has too, found by fixed-block anchors.

The index holds the non-overlapping blocks of half a window of every document, and every
rolling stretch of that length probes it: a window that two documents share has a whole
block of the one, wherever it begins in the other. Around such hits only, whole windows
are compared, which extends the hits to the full repeats. Probes travel as sorted short
hashes packed by hash range, and each part of the corpus gets back what concerns it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE_CLASS, SpanHashes, Stored, Words, parts_for, slices, table, utf8
from .hash_sets import among, doc_ids, lowest, packed, unpacked

def _windows(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words]]:
    """For runs of texts: the first text, the words where windows of ``size`` words begin, the windows' hashes, the words."""
    for first, last in slices(offsets):
        words = Words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        stop = np.repeat(words.at[1:], np.diff(words.at))
        begin = np.flatnonzero(np.arange(len(stop)) + size <= stop)
        yield first, begin, SpanHashes(words.text).of(words.starts[begin], words.ends[begin + size - 1]), words


def _owner(words: Words, begin: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.at, begin, "right") - 1


def remove_repeats(docs: DataFrame, run: Stored, window: int = 50, part_bytes: int = 16_000_000) -> DataFrame:
    """``docs`` without the words that an earlier document has in the same passage of ``window`` words.

    A word goes if any ``window`` consecutive words around it also stand in a document with a
    smaller doc_id; this is judged on the texts as given. Words are parted by ASCII spaces.
    ``text`` keeps the other words and the spaces after them; ``n_words`` and ``n_removed``
    (long) are added and replace columns of these names; all else stays. Null texts stay
    null, shorter texts whole. Rows of one doc_id don't count against each other, and a
    null doc_id comes last.

    Texts are dealt by doc_id to parts of about ``part_bytes``, which bounds a task's memory;
    the number of packed messages is the square of the number of parts, so larger parts
    suit very large corpora.
    """
    half = window // 2
    parts = parts_for(docs, "text", part_bytes)
    bits = max(0, math.ceil(math.log2(parts)))  # hash ranges, of about two parts' size
    short = np.uint64(32 - bits)
    edges = np.arange((1 << bits) + 1).astype(object) * 2**32
    in_part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("_part")

    def probes(part: pa.Table) -> pa.Table:
        data, offsets = utf8(part.column("text"))
        ids, hashes, docs_of, blocks = doc_ids(part), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, begin, found, words in _windows(data, offsets, half):
            owner = _owner(words, begin)
            hashes.append(found >> short)
            docs_of.append(ids[first + owner])
            blocks.append(hashes[-1][(begin - words.at[owner]) % half == 0])
        hashes, docs_of, blocks = np.concatenate(hashes), np.concatenate(docs_of), np.unique(np.concatenate(blocks))
        order = np.argsort(hashes, kind="stable")
        hashes, docs_of = hashes[order], docs_of[order]
        again = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
        shared = np.unique(hashes[1:][again[1:] & (docs_of[1:] != docs_of[:-1])])
        number, out = part.column("_part")[0].as_py(), {}
        for name, values in (("probes", hashes[~again]), ("shared", shared), ("blocks", blocks)):
            out[name] = np.split(values.astype(np.uint32), np.searchsorted(values, edges[1:-1].astype(np.uint64)))
        return pa.table({"bucket": pa.array(range(1 << bits), pa.int32()), "_part": pa.array([number] * (1 << bits), pa.int32())}
                        | {k: pa.array([x.tobytes() for x in v], pa.binary()) for k, v in out.items()})

    def hits(bucket: pa.Table) -> pa.Table:
        """The probes of each part that meet a block and stand in more than one document."""
        own = unpacked(bucket.column("probes"), np.uint32)
        every = np.sort(np.concatenate(own))
        many = np.union1d(every[1:][every[1:] == every[:-1]], np.concatenate(unpacked(bucket.column("shared"), np.uint32)))
        many = np.intersect1d(many, np.concatenate(unpacked(bucket.column("blocks"), np.uint32)))
        top = np.uint64(bucket.column("bucket")[0].as_py() << 32)
        return pa.table({"_part": bucket.column("_part"), "hits": pa.array([(x[among(x, many)].astype(np.uint64) + top).tobytes() for x in own], pa.binary())})

    def candidates(part: pa.Table, found: pa.Table) -> pa.Table:
        """Hashes of the windows that hold a hit, each with its smallest document of the part."""
        anchors = np.sort(np.concatenate([*unpacked(found.column("hits"), np.uint64), np.zeros(0, np.uint64)]))
        hashes, docs_of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        if part.num_rows and len(anchors):
            data, offsets = utf8(part.column("text"))
            ids = doc_ids(part)
            for first, begin, stretches, words in _windows(data, offsets, half):
                hit = np.zeros(len(words.starts) + 2, np.int64)
                hit[begin[among(stretches >> short, anchors)] + 1] = 1
                hit = np.cumsum(hit)
                stop = np.repeat(words.at[1:], np.diff(words.at))
                whole = np.flatnonzero(np.arange(len(stop)) + window <= stop)
                whole = whole[hit[whole + window - half + 1] > hit[whole]]
                if len(whole):
                    hashes.append(SpanHashes(words.text).of(words.starts[whole], words.ends[whole + window - 1]))
                    docs_of.append(ids[first + _owner(words, whole)])
        hashes, docs_of = lowest(np.concatenate(hashes), np.concatenate(docs_of))
        cuts = np.append(np.searchsorted(hashes >> short, edges[:-1].astype(np.uint64)), len(hashes))
        return packed({"hashes": hashes, "docs": docs_of}, cuts, _part=part.column("_part")[0].as_py() if part.num_rows else 0)

    def earlier(bucket: pa.Table) -> pa.Table:
        """For each part, the windows that a smaller document of another part has."""
        own, owners = unpacked(bucket.column("hashes"), np.uint64), unpacked(bucket.column("docs"), np.int64)
        every, least = lowest(np.concatenate(own), np.concatenate(owners))
        return pa.table({"_part": bucket.column("_part"), "earlier": pa.array([h[least[np.searchsorted(every, h)] < d].tobytes() for h, d in zip(own, owners)], pa.binary())})

    def cleaned(part: pa.Table, found: pa.Table) -> pa.Table:
        elsewhere = np.sort(np.concatenate([*unpacked(found.column("earlier"), np.uint64), np.zeros(0, np.uint64)]))
        data, offsets = utf8(part.column("text"))
        ids, spans = doc_ids(part), list(_windows(data, offsets, window))
        every, least = lowest(np.concatenate([np.zeros(0, np.uint64), *(s[2] for s in spans)]), np.concatenate([ids[:0], *(ids[s[0] + _owner(s[3], s[1])] for s in spans)]))
        texts, n_words, n_removed = [], [], []
        for first, begin, hashes, words in spans:
            repeated = among(hashes, elsewhere) | (least[np.searchsorted(every, hashes)] < ids[first + _owner(words, begin)])
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, begin[repeated], 1)
            np.add.at(change, begin[repeated] + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            last = first + len(words.at) - 1
            size, base = offsets[last] - offsets[first], offsets[first]
            # a removed word goes with the spaces up to the next word or the text's end
            stop = np.append(words.origin[1:], size)
            final = words.at[1:][np.diff(words.at) > 0] - 1
            stop[final] = (offsets[first + 1:last + 1] - base)[np.diff(words.at) > 0]
            cover = np.zeros(size + 1, np.int8)
            np.add.at(cover, words.origin[gone], 1)
            np.add.at(cover, stop[gone], -1)
            keep = np.cumsum(cover[:-1], dtype=np.int8) == 0
            ends = np.append(0, np.cumsum(keep))[offsets[first:last + 1] - base]
            texts.append(pa.Array.from_buffers(pa.string(), last - first, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[base:offsets[last]][keep])]))
            n_words.append(np.diff(words.at))
            n_removed.append(np.diff(np.append(0, np.cumsum(gone))[words.at]))
        text = pa.chunked_array(texts, pa.string()).combine_chunks()
        if part.column("text").null_count:
            text = pa.compute.if_else(part.column("text").combine_chunks().is_valid(), text, None)
        part = part.set_column(part.column_names.index("text"), "text", text).drop_columns(["_part"])
        return part.append_column("n_words", pa.array(np.concatenate(n_words))).append_column("n_removed", pa.array(np.concatenate(n_removed)))

    docs = docs.drop("_part", "n_words", "n_removed").withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    dealt = docs.select("doc_id", "text", in_part)
    probed = dealt.groupBy("_part").applyInArrow(probes, "bucket int, _part int, probes binary, shared binary, blocks binary")
    met = run.keep(probed.groupBy("bucket").applyInArrow(hits, "_part int, hits binary"))
    windows = (dealt.groupBy("_part").cogroup(met.groupBy("_part"))
               .applyInArrow(candidates, "bucket int, _part int, hashes binary, docs binary"))
    known = run.keep(windows.groupBy("bucket").applyInArrow(earlier, "_part int, earlier binary"))
    run.drop(met)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return (docs.withColumn("_part", in_part).groupBy("_part").cogroup(known.groupBy("_part"))
            .applyInArrow(cleaned, f"{fields}, n_words long, n_removed long"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    kept = remove_repeats(table(spark, tables, "documents").select("doc_id", "text"), Stored(spark, "repeats"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE_CLASS + "+"), "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256"))
