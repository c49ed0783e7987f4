"""Exact top-k search by inner product in paged M-trees.

With one more component that brings every vector to the length of the longest, the
largest inner product is the smallest distance, so a metric tree finds it exactly. The
corpus is parted around a bounded sample of pivots into pages, each an M-tree: leaves
with a routing vector, a covering radius and the distances to their parents. A search
opens leaves best first; the stored distances and the triangle inequality rule out
leaves and entries without computing their distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import Stored, table

PAGE = "page string, ids binary, vectors binary, to_route binary, starts binary, routes binary, radii binary, to_pivot binary"


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(0.0, longest - np.einsum("ij,ij->i", vectors, vectors)))
    return np.column_stack([vectors, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T))


def build_page(page: str, ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, leaf: int = 64) -> dict:
    """One page over lifted ``vectors``: about ``leaf`` entries hang on each routing vector."""
    routes = vectors[np.linspace(0, len(ids) - 1, 1 + len(ids) // leaf).astype(int)]
    distance = _distances(vectors, routes)
    own = distance.argmin(1)
    order = np.argsort(own, kind="stable")
    used = np.unique(own)
    to_route = distance[np.arange(len(ids)), own][order]
    starts = np.append(np.searchsorted(own[order], used), len(ids))
    radii = np.maximum.reduceat(to_route, starts[:-1])
    values = {"ids": ids[order], "vectors": vectors[order], "to_route": to_route, "starts": starts, "routes": routes[used], "radii": radii, "to_pivot": _distances(routes[used], pivot[None])[:, 0]}
    return {"page": page} | {k: np.ascontiguousarray(v).tobytes() for k, v in values.items()}


class Page:
    def __init__(self, row: dict, pivot: np.ndarray):
        read = lambda k, kind=np.float64: np.frombuffer(row[k], kind)
        self.pivot, self.ids, self.starts = pivot, read("ids", np.int64), read("starts", np.int64)
        self.vectors, self.routes = (read(k).reshape(-1, len(pivot)) for k in ("vectors", "routes"))
        self.to_route, self.radii, self.to_pivot = read("to_route"), read("radii"), read("to_pivot")

    def search(self, own: int, query: np.ndarray, k: int, worst: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best entries for ``query`` that score ``worst`` at least, without ``own``."""
        slack = 1e-6 * (1 + longest ** 0.5)
        norm = float(query @ query)
        reach = lambda score: max(0.0, norm + longest - 2 * score) ** 0.5 + slack
        ids, scores, limit = np.zeros(0, np.int64), np.zeros(0), reach(worst)
        pivot_distance = float(np.linalg.norm(query - self.pivot))
        queue = [(low, i, -1.0) for i, low in enumerate((np.abs(pivot_distance - self.to_pivot) - self.radii).tolist()) if low <= limit]
        heapq.heapify(queue)
        while queue and queue[0][0] <= limit:
            _, i, distance = heapq.heappop(queue)
            if distance < 0:  # so far only the stored distance bounded it
                distance = float(np.linalg.norm(query - self.routes[i]))
                heapq.heappush(queue, (distance - float(self.radii[i]), i, distance))
                continue
            entries = slice(self.starts[i], self.starts[i + 1])
            near = self.starts[i] + np.flatnonzero(np.abs(distance - self.to_route[entries]) <= limit)
            near = near[self.ids[near] != own]
            ids = np.append(ids, self.ids[near])
            scores = np.append(scores, self.vectors[near, :-1] @ query[:-1])  # whole numbers below 2**53: exact
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                limit = min(limit, reach(scores[-1]))
        return ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, run: Stored, k: int = 10, pivots: int = 64, page_rows: int = 4096) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``v``, an array of whole numbers (long); shorter arrays count as
    filled with zeros. Ties go to the smaller vec_id; a query with fewer partners gets all. Rows
    with a null id or vector must be left out before. Pages hold about ``page_rows`` vectors even if
    many are alike. Raises ValueError if a squared length reaches 2**53, beyond which scores
    would not be exact. ``pivots`` bounds what is kept in the driver and sent to all tasks.
    """
    size = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest, width = vectors.agg(F.max(size), F.max(F.size("v"))).first()
    schema = "query_id long, vec_id long, score long"
    if longest is None:
        return run.spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if longest >= 2**53:
        raise ValueError("vectors are too long for exact scores")

    def matrix(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), width))
        for i, v in enumerate(column):
            out[i, :len(v)] = v
        return out

    sample = vectors.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(pivots).toPandas()
    centres = _lifted(matrix(sample["v"]), longest)

    def assigned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            distance = _distances(_lifted(matrix(f["v"]), longest), centres)
            yield f.assign(pivot=distance.argmin(1).astype(np.int32), distance=distance.min(1))

    near = run.keep(vectors.select("vec_id", "v").mapInPandas(assigned, "vec_id long, v array<long>, pivot int, distance double"))
    counts = {r.pivot: r for r in near.groupBy("pivot").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius")).collect()}
    shares = {p: 1 + r.n // page_rows for p, r in counts.items()}
    share = F.element_at(F.create_map(*(F.lit(x) for p in shares.items() for x in p)), F.col("pivot"))
    in_page = F.concat_ws("-", "pivot", F.pmod(F.xxhash64("vec_id"), share))

    def built(key: tuple, f: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([build_page(key[0], f["vec_id"].to_numpy(np.int64), _lifted(matrix(f["v"]), longest), centres[int(key[0].split("-")[0])])])

    pages = run.keep(near.withColumn("page", in_page).groupBy("page").applyInPandas(built, PAGE))
    blocks = 1 + queries.count() // 1024

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for row in f.to_dict("records"):
                page, found = Page(row, centres[int(row["page"].split("-")[0])]), []
                for q in row["queries"]:
                    vector = np.zeros(width + 1)
                    vector[:len(q["v"])] = q["v"][:width]
                    ids, scores = page.search(q["vec_id"], vector, k, q["worst"], longest)
                    found.append(pd.DataFrame({"query_id": q["vec_id"], "vec_id": ids, "score": scores.astype(np.int64)}))
                yield pd.concat(found)

    def search(asked: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
        packed = asked.groupBy("page", block).agg(F.collect_list(F.struct("vec_id", "v", "worst")).alias("queries"))
        # many pages may be asked for each query, which the size of the query table doesn't tell: without the hint, it could be broadcast
        return packed.hint("merge").join(pages, "page").mapInPandas(searched, schema)

    def further(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The pages beyond the first that may hold a better entry than the worst so far."""
        for f in frames:
            vectors_ = np.column_stack([matrix(f["v"].map(lambda v: v[:width])), np.zeros(len(f))])
            distance = _distances(vectors_, centres)
            limit = np.sqrt(np.maximum(0.0, (vectors_ * vectors_).sum(1) + longest - 2 * f["worst"].to_numpy())) + 1e-6 * (1 + longest ** 0.5)
            for p, r in counts.items():
                own = f[distance[:, p] - r.radius <= limit]
                for s in range(shares[p]):
                    yield own.assign(page=f"{p}-{s}")[lambda x: x["page"] != x["first"]].drop(columns="first")

    lowest = -float(longest) - 1
    asked = queries.select("vec_id", "v").mapInPandas(assigned, "vec_id long, v array<long>, pivot int, distance double")
    first = run.keep(asked.select("vec_id", "v", in_page.alias("page"), F.lit(lowest).alias("worst")))
    home = run.keep(search(first))
    worst = home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("bound"))
    rest = (first.join(worst, F.col("vec_id") == F.col("query_id"), "left")
            .select("vec_id", "v", F.coalesce("bound", "worst").alias("worst"), F.col("page").alias("first"))
            .mapInPandas(further, "vec_id long, v array<long>, worst double, page string"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return home.union(search(rest)).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest scores of every hundredth embedding against all others, components being floor(1024 * x)."""
    given = table(spark, tables, "embeddings").select(F.col("vec_id").cast("long"), "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    run = Stored(spark, "nearest")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    vectors = run.keep(given.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite).select("vec_id", whole.alias("v")))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), run)
