"""A Merkle manifest of a dataset: one root for all rows, and a witness for each that proves it.

Rows are hashed to leaves. Every ``tree`` (a source, say) has its own tree of its leaves in
order, in which three neighbours at a time become their parent; the trees' roots, in order, are
the leaves of one more tree, whose root stands for the dataset. A row's witness lists for each
level the siblings to the left and to the right, so anyone who has the row can compute the root.

Leaves are appended one after another. A leaf's witness grows whenever siblings of a subtree
that holds it become complete. Leaves lie in aligned blocks of 3**levels, each the whole of some
subtree, so blocks are worked on apart; their roots are then appended in the same way,
block by block, until each tree has one node. No task holds more than a block of any tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.common import global_seq
from .common import Stored, table

WIDTH = 3
#: Height of a block: 6561 leaves.
LEVELS = 8
PATH = "array<struct<left:string,right:string>>"
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(columns: Sequence[str | Column]) -> Column:
    """Hex SHA-256 of some values: each as its length in bytes, a colon and its text, or a dash if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def root_of(leaf_hash: str | Column, path: str | Column) -> Column:
    """The root that a leaf and the siblings of its witness give."""
    start = F.col(leaf_hash) if isinstance(leaf_hash, str) else leaf_hash
    return F.aggregate(path, start, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def siblings(path: str) -> Column:
    """The digests in a witness, one after another, from the leaf's level up."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), "")


class OpenSubtrees:
    """The unfinished subtrees of a block of some height, and the witnesses of its leaves so far."""

    def __init__(self, levels: int):
        self.levels, self.runs = levels, [[] for _ in range(levels + 1)]
        self.paths: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.paths.append([])
        self._add(0, digest, len(self.paths) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        self.runs[level].append((digest, first))
        if len(self.runs[level]) == WIDTH and level < self.levels:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [d for d, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.paths)]
        for i, ((_, first), end) in enumerate(zip(run, ends)):
            known = "".join(digests[:i]), "".join(digests[i + 1:])
            for path in self.paths[first:end]:
                path.append(known)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def close(self, whole_tree: bool) -> str:
        """The block's root. A block that is the whole tree ends where one node is left, any other at its full height."""
        for level in range(self.levels):
            alone = len(self.runs[level]) == 1 and not any(self.runs[level + 1:])
            if whole_tree and alone:
                return self.runs[level][0][0]
            if self.runs[level]:
                self._complete(level)
        return self.runs[self.levels][0][0]


def _grow(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Rows of whole blocks in order, with their witness within the block; a block's first row also has its root."""
    held: pa.Table | None = None

    def blocks(rows: pa.Table, ends: np.ndarray) -> Iterator[pa.RecordBatch]:
        n, digests = rows.column("n").to_numpy(), rows.column("digest").to_pylist()
        left, right, sizes, tops, first = [], [], [], [None] * len(digests), 0
        for end in ends.tolist():
            open_ = OpenSubtrees(levels)
            for digest in digests[first:end]:
                open_.append(digest)
            tops[first] = open_.close(n[first] <= WIDTH**levels)
            for path in open_.paths:
                sizes.append(len(path))
                left.extend(a for a, _ in path)
                right.extend(b for _, b in path)
            first = end
        runs = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        path = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), runs)
        yield from rows.append_column("path", path).append_column("top", pa.array(tops, pa.string())).combine_chunks().to_batches()

    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        tree, block = rows.column("tree").to_numpy(), rows.column("pos").to_numpy() // WIDTH**levels
        ends = np.flatnonzero((np.diff(tree) != 0) | (np.diff(block) != 0)) + 1
        held = rows
        if len(ends):
            yield from blocks(rows.slice(0, ends[-1]), ends)
            held = rows.slice(ends[-1])
    if held is not None and held.num_rows:
        yield from blocks(held, np.array([held.num_rows]))


def witnesses(nodes: DataFrame, run: Stored, levels: int = LEVELS) -> DataFrame:
    """Witnesses of the nodes of some trees: ``nodes`` with ``path``, ``subroot`` and ``root``.

    ``nodes`` has ``tree`` (0, 1, ... in the trees' order), ``n`` (nodes of that tree), ``pos`` (0 to n-1),
    ``digest`` and any other columns.
    """
    size = WIDTH**levels
    block = F.floor(F.col("pos") / size).cast("long")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in nodes.schema)}, path {PATH}, top string"
    grown = run.keep(nodes.repartition("tree", block).sortWithinPartitions("tree", "pos").mapInArrow(lambda batches: _grow(batches, levels), schema))
    tops = grown.where("top IS NOT NULL").select("tree", F.ceil(F.col("n") / size).cast("long").alias("n"), block.alias("pos"), F.col("top").alias("digest"))
    trees, taller = tops.agg(F.count_distinct("tree"), F.coalesce(F.max("n"), F.lit(0)) > 1).first()
    if taller:
        above = witnesses(tops, run, levels).select("tree", F.col("pos").alias("block"), F.col("path").alias("rest"), "subroot", "root")
    elif trees > 1:
        above = witnesses(tops.select(F.lit(0).cast("long").alias("tree"), F.lit(trees).alias("n"), F.col("tree").alias("pos"), "digest"), run, levels)
        above = above.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("path").alias("rest"), F.col("digest").alias("subroot"), "root")
    else:
        above = tops.select("tree", F.col("pos").alias("block"), F.array().cast(PATH).alias("rest"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    return (grown.withColumn("block", block).join(above, ["tree", "block"])
            .select(*nodes.columns, F.concat("path", "rest").alias("path"), "subroot", "root"))


def manifest(leaves: DataFrame, run: Stored, tree: str = "source", order: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """``leaves`` with the witness ``path`` of each row, the ``subroot`` of its tree and the ``root`` of all.

    ``leaves`` has a column ``leaf``; one tree per value of ``tree`` (null is one, before all others; the others go by
    their bytes), each ordered by ``order``, nulls first, and by ``leaf`` where that is equal. Repeated rows are leaves
    of their own. An empty table gives an empty result. Columns named ``path``, ``subroot`` or ``root`` are replaced.
    """
    leaves = leaves.drop("path", "subroot", "root")
    given = [f"c{i}" for i in range(len(leaves.columns))]
    name = dict(zip(leaves.columns, given))
    stored = run.keep(leaves.toDF(*given))
    placed = global_seq(stored, [F.col(name[c]).asc_nulls_first() for c in (tree, order, "leaf")], "place")
    trees = placed.groupBy(F.col(name[tree]).alias("key")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = run.keep(global_seq(trees, [F.col("first")], "tree"))
    nodes = placed.join(trees, F.col(name[tree]).eqNullSafe(F.col("key"))).select(
        *given, (F.col("tree") - 1).alias("tree"), "n", (F.col("place") - F.col("first")).alias("pos"), F.col(name["leaf"]).alias("digest"))
    found = witnesses(nodes, run, levels)
    return found.select(*[F.col(g).alias(c) for c, g in name.items()], "path", "subroot", "root")


def verified_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all documents, tried out: line ends are deleted from half of the texts, which their witnesses must show."""
    docs, run = table(spark, tables, "documents"), Stored(spark, "manifest")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", leaf(DOCUMENT).alias("leaf"), leaf([*DOCUMENT[:-1], altered]).alias("found_leaf"))
    proven = manifest(leaves, run).withColumn("folded_root", root_of("found_leaf", "path"))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings("path"), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
