"""Ranked search: each query's best documents by BM25 in whole numbers, with exact counts of the whole corpus.

Documents are read once per block of queries and kept as postings of the queries' terms. In a
block of documents, a query's documents are grouped by the set of its terms that they hold, a mask
of bits. No document of a group can score more than the sum of its terms' highest parts in the
block, so groups are looked at from the highest such sum down, until it is below the last place of
the query's best list so far. Every task hands on its own best list, and the lists are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import SpanHashes, Stored, slices, table, utf8
from .hash_sets import LAST, among

#: Bytes of terms: letters, digits and all beyond ASCII; and each byte with A-Z lowered.
IN_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BLOCK_SCHEMA = "docs binary, sizes binary, terms array<int>, counts array<int>, at binary, tf binary, filled long, n_terms long"
#: A score is a whole number of thousandths of a term's weight in millionths; the length of a document counts for 90 %.
UNIT, LENGTH_SHARE = 1_000_000_000, 90


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of some texts in turn, and where each text's begin (and the last's end)."""
    inside = IN_TERM[data]
    first = np.append(True, ~inside[:-1])[:len(data)]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & first)
    ends = np.flatnonzero(inside & np.append(first[1:] | ~inside[1:], True)[:len(data)]) + 1
    return SpanHashes(LOWER[data]).of(starts, ends), np.searchsorted(starts, offsets)


def postings(batches: Iterator[pa.RecordBatch], known: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of about ``most`` bytes of text with the postings of the terms ``known`` (sorted hashes)."""
    docs, sizes, pairs, held = [], [], [], 0

    def block() -> pa.RecordBatch:
        all_sizes = np.concatenate(sizes)
        codes, tf = np.unique(np.concatenate(pairs), return_counts=True)  # term, then document
        terms, counts = np.unique(codes >> 32, return_counts=True)
        numbers = {"docs": np.concatenate(docs), "sizes": all_sizes, "at": (codes & 0xFFFFFFFF).astype(np.int32), "tf": tf.astype(np.int32)}
        return pa.RecordBatch.from_pydict({k: pa.array([v.tobytes()], pa.binary()) for k, v in numbers.items()} | {
            "terms": pa.array([terms.astype(np.int32)], pa.list_(pa.int32())), "counts": pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
            "filled": pa.array([int((all_sizes > 0).sum())]), "n_terms": pa.array([int(all_sizes.sum())])}).select(
                [f.split()[0] for f in BLOCK_SCHEMA.split(", ")])

    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        ids = batch.column("doc_id").fill_null(int(LAST)).to_numpy(zero_copy_only=False)
        for first, last in slices(offsets):
            hashes, begins = terms_of(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            hit = np.flatnonzero(among(hashes, known))
            doc = np.searchsorted(begins, hit, "right") - 1 + sum(map(len, docs))
            pairs.append(np.searchsorted(known, hashes[hit]) << 32 | doc)
            docs.append(ids[first:last])
            sizes.append(np.diff(begins))
            held += int(offsets[last] - offsets[first])
            if held >= most:
                yield block()
                docs, sizes, pairs, held = [], [], [], 0
    if docs:
        yield block()


def _masks(docs_of: list[np.ndarray], n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sets of terms that documents hold (sets x terms, as bits), and each document's set."""
    held = np.zeros((len(docs_of), n_docs), bool)
    for row, docs in zip(held, docs_of):
        row[docs] = True
    groups, example = np.zeros(n_docs, np.int64), np.zeros(1, np.int64)
    bits = np.packbits(held, axis=0, bitorder="little")
    for first in range(0, len(bits), 4):  # 32 terms at a time, joined to the groups so far
        word = np.zeros(n_docs, np.int64)
        for i, part in enumerate(bits[first:first + 4]):
            word |= part.astype(np.int64) << (8 * i)
        _, example, groups = np.unique(groups << 32 | word, return_index=True, return_inverse=True)
    return held[:, example].T, groups


class BestLists:
    """Each query's highest scores so far. Of equal scores the smaller document id is better."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, filled: int, n_terms: int, k: int):
        self.queries, self.weights, self.filled, self.n_terms, self.k = queries, weights, filled, n_terms, k
        self.scores = [np.zeros(0, np.int64)] * len(queries)
        self.docs = [np.zeros(0, np.int64)] * len(queries)

    def add(self, block: dict) -> None:
        """Takes in one block of documents."""
        docs, sizes = np.frombuffer(block["docs"], np.int64), np.frombuffer(block["sizes"], np.int64)
        at, tf = np.frombuffer(block["at"], np.int32), np.frombuffer(block["tf"], np.int32).astype(np.int64)
        terms, ends = np.array(block["terms"], np.int64), np.cumsum(block["counts"])
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * self.filled // max(1, self.n_terms)
        parts = self.weights[np.repeat(terms, block["counts"])] * (UNIT * tf // (1000 * tf + 8 * length[at]))
        highest = np.maximum.reduceat(parts, ends - block["counts"]) if len(terms) else parts
        for query, wanted in enumerate(self.queries):
            own = np.flatnonzero(among(terms, wanted))
            own = own[highest[own] > 0]
            if len(own):
                spans = [slice(int(ends[i]) - block["counts"][i], int(ends[i])) for i in own]
                self._search(query, docs, [at[s] for s in spans], [parts[s] for s in spans], highest[own])

    def _search(self, query: int, docs: np.ndarray, docs_of: list[np.ndarray], parts: list[np.ndarray], highest: np.ndarray) -> None:
        masks, group = _masks(docs_of, len(docs))
        bounds = masks @ highest
        order = np.argsort(-bounds, kind="stable")
        members = np.argsort(np.argsort(order)[group], kind="stable")  # documents, by their group's bound
        ends, first, step = np.cumsum(np.bincount(group)[order]), 0, 0
        while step < len(order) and bounds[order[step]] > 0 and not (
                len(self.scores[query]) == self.k and bounds[order[step]] < self.scores[query][-1]):
            step = max(step + 1, int(np.searchsorted(ends, first + 8 * self.k)))  # some groups at a time
            chosen = np.sort(members[first:ends[step - 1]])
            scores = np.zeros(len(chosen), np.int64)
            for places, part in zip(docs_of, parts):
                found = np.minimum(np.searchsorted(places, chosen), len(places) - 1)
                scores += np.where(places[found] == chosen, part[found], 0)
            self._keep(query, scores, docs[chosen])
            first = ends[step - 1]

    def _keep(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.append(self.scores[query], scores[scores > 0]), np.append(self.docs[query], docs[scores > 0])
        best = np.lexsort((docs, -scores))[:self.k]
        self.scores[query], self.docs[query] = scores[best], docs[best]


def search(docs: DataFrame, queries: DataFrame, run: Stored, k: int = 10, block_bytes: int = 16_000_000, query_bytes: int = 16_000_000) -> DataFrame:
    """The ``k`` best documents (doc_id, text) of each query (item_id, text): ``item_id``, ``rank``, ``doc_id``, ``score``.

    All queries are put to all documents, about ``query_bytes`` of them at a time. Rows that share an item_id are one
    query. A null or empty text has no terms: such a query finds nothing, such a document isn't found and doesn't count.
    Only scores above 0 count; of equal ones the smaller doc_id is first, null last. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").where("text IS NOT NULL")
    parts = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes
    found = [_search(docs, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow(), run, k, block_bytes) for part in range(parts)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    for key in (["item_id", F.pmod("task", F.lit(1000))], ["item_id"]):  # first among some tasks, then among all
        best = best.withColumn("rank", F.row_number().over(order.partitionBy(*key))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, queries: pa.Table, run: Stored, k: int, block_bytes: int) -> DataFrame:
    hashes, begins = terms_of(*utf8(queries.column("text")))
    items: dict = {}
    for item, first, last in zip(queries.column("item_id").to_pylist(), begins[:-1], begins[1:]):
        items.setdefault(item, []).append(hashes[first:last])
    known, context = np.unique(hashes), docs.sparkSession.sparkContext
    terms = context.broadcast(known)
    blocks = run.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
                      .mapInArrow(lambda batches: postings(batches, terms.value, block_bytes), BLOCK_SCHEMA))
    filled, n_terms = blocks.agg(F.coalesce(F.sum("filled"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    counted = blocks.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts").alias("df")).toArrow()
    holding[counted.column("terms").to_numpy()] = counted.column("df").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    names = list(items)
    asked = context.broadcast(([np.searchsorted(known, np.unique(np.concatenate(h))) for h in items.values()], weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = BestLists(*asked.value, filled, n_terms, k)
        for batch in batches:
            for row in range(batch.num_rows):
                lists.add(batch.slice(row, 1).to_pylist()[0])
        sizes = [len(s) for s in lists.scores]
        if sum(sizes):
            ids = np.concatenate(lists.docs)
            yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), "doc_id": pa.array(ids, mask=ids == LAST),
                                              "score": np.concatenate(lists.scores), "task": np.full(len(ids), TaskContext.get().partitionId(), np.int32)})

    known_as = docs.sparkSession.createDataFrame(pa.table({"query": pa.array(range(len(names)), pa.int32()), "item_id": pa.array(names, queries.schema.field("item_id").type)}))
    return run.keep(blocks.mapInArrow(best, "query int, doc_id long, score long, task int")).join(F.broadcast(known_as), "query").drop("query")


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, tables, "documents"), table(spark, tables, "benchmark"), Stored(spark, "ranked"))
