"""Ranked search, the dataset manifest and language identification against plain Python versions."""

import collections
import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from scenecat.llm import language_id, manifest_tree, ranked_search
from scenecat.llm.common import Stored

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWERED = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(LOWERED) for t in TERM.findall(text or "")]


def some_words(seed, n):
    """Made-up text in which few words are frequent and most are rare."""
    draw = np.random.default_rng(seed)
    return " ".join(f"W{int(x)}é" if x % 3 else f"w{int(x)}" for x in np.minimum(draw.zipf(1.3, n), 400))


DOCS = [(i, some_words(i, 5 + 37 * i % 300)) for i in range(1, 150)] + [
    (200, None), (201, ""), (202, "- !"), (203, some_words(3, 116)), (204, some_words(9, 4000)), (205, "w3 " * 500), (206, "İ w3")]


def ranking(docs, items, k):
    counts = {d: collections.Counter(terms(t)) for d, t in docs}
    sizes = {d: c.total() for d, c in counts.items()}
    filled, n_terms = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    holding, out = collections.Counter(w for c in counts.values() for w in c), []
    for item, text in items:
        scored = []
        for d, c in counts.items():
            length = 10 + 90 * sizes[d] * filled // n_terms
            parts = [math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in set(terms(text)) if c[w]]
            if sum(parts) > 0:
                scored.append((-sum(parts), d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes, query_bytes", [(16_000_000, 16_000_000), (3000, 700)])
def test_ranked_search_finds_the_best_documents(spark, block_bytes, query_bytes):
    items = [(1, "W1é w3 w3 unseen"), (2, some_words(77, 300)), (3, None), (4, "?"), (5, some_words(5, 20)), (6, "w3")]
    docs = spark.createDataFrame([(d, t, 1) for d, t in DOCS], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = ranked_search.search(docs, queries, Stored(spark, "t"), 4, block_bytes, query_bytes)
    assert sorted(map(tuple, got.collect())) == ranking(DOCS, items, 4)


def test_ranked_search_of_nothing(spark):
    docs, queries = spark.createDataFrame(DOCS[:9], "doc_id long, text string"), spark.createDataFrame([(1, "w3")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), queries, Stored(spark, "t")).count() == 0
    assert ranked_search.search(docs, queries.limit(0), Stored(spark, "t")).count() == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root, and for each leaf the runs it lies in, as siblings to the left and right."""
    nodes, below, paths = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 3)
        for i in range(len(nodes)):
            run = i // 3 * 3
            for leaf in below[i]:
                paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        below = [sum(below[i:i + 3], []) for i in starts]
        nodes = [digest("".join(nodes[i:i + 3])) for i in starts]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_every_row_has_its_witness(spark, levels):
    sizes = {None: 1, "": 3, "b": 41, "a": 27, "é": 4, "z": 9}
    rows = [(k, i, f"{digest(f'{k}{i}')}", "kept") for k, n in sizes.items() for i in range(n)] + [("b", None, digest("none"), "kept"), ("b", 7, digest("b7"), "kept")]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, root string").repartition(3)
    groups = collections.defaultdict(list)
    for source, i, leaf, _ in rows:
        groups[source].append((i is not None, i or 0, leaf))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for *_, leaf in sorted(groups[s])]) for s in order}
    root, upper = tree([trees[s][0] for s in order])
    expected = sorted((str(s), leaf, trees[s][0], root, path + upper[i]) for i, s in enumerate(order)
                      for (*_, leaf), path in zip(sorted(groups[s]), trees[s][1]))
    found = manifest_tree.manifest(leaves, Stored(spark, "t"), levels=levels).withColumn("again", manifest_tree.root_of("leaf", "path")).collect()
    assert sorted((str(r.source), r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found) == expected
    assert {r.again for r in found} == {root}


def test_leaves_tell_null_from_empty_and_a_lone_row_is_the_root(spark):
    rows = spark.createDataFrame([(1, None, "é\n"), (2, "", "x")], "doc_id long, source string, text string")
    leaves = rows.withColumn("leaf", manifest_tree.leaf(["doc_id", "source", "text"]))
    assert [r.leaf for r in leaves.orderBy("doc_id").collect()] == [digest("1:1-3:é\n"), digest("1:20:1:x")]
    lone = manifest_tree.manifest(leaves.where("doc_id = 1"), Stored(spark, "t")).first()
    assert (lone.path, lone.subroot, lone.root) == ([], lone.leaf, lone.leaf)
    assert manifest_tree.manifest(leaves.limit(0), Stored(spark, "t")).count() == 0


def test_languages_of_texts_not_learned_from(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("score", F.lit("replaced"))
    own = language_id.held_out()
    found = language_id.identify(docs.where(own), language_id.learn(docs.where(~own)))
    right, n = found.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")).first()
    assert right >= 0.98 * n > 100 and found.where("score NOT BETWEEN 0 AND 1").isEmpty()


def test_languages_of_odd_texts(spark):
    learned = spark.createDataFrame([("the cat and the dog " * 9, "en"), ("der hund und die katze " * 9, "de"), ("x", None), (None, "fr")], "text string, lang string")
    model = language_id.learn(learned)
    texts = [(1, None), (2, ""), (3, "12 !"), (4, "Der Hund"), (5, "THE dog " * 200_000), (6, "ж"), (7, "Der Hund")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 8)] == ["und", "und", "und", "de", "en", "de", "de"]
    assert got[1].score == got[6].score == 0 and got[5].score > 0.9
    unlabelled = language_id.identify(docs, language_id.learn(learned.limit(0)))
    assert {(r.lang_pred, r.score) for r in unlabelled.collect()} == {("und", 0.0)}


def test_more_than_64_languages_fit_the_filters(spark):
    names = [f"{i:03d}" for i in range(70)]
    # made-up languages, each with an alphabet of its own
    text = {n: " ".join("".join(chr(0x4E00 + 20 * i + (j * k) % 20) for k in range(5)) for j in range(40)) for i, n in enumerate(names)}
    rows = spark.createDataFrame([(t + " " + t, n) for n, t in text.items()], "text string, lang string")
    assert language_id.identify(rows, language_id.learn(rows)).where("lang_pred != lang").isEmpty()
