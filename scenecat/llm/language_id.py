"""Language identification by Bloom filters of n-grams, one filter per language.

The filters are kept sliced by bit: row r of the model has bit r of every language's
filter, one language per bit of the row. The rows that an n-gram hashes to, ANDed, are
the languages that contain it. A text's language is the one that contains most of its
n-grams, less those expected by chance from how full its filter is.

An n-gram is three or four characters of a lower-cased word, its ends marked. It belongs
to a language if it occurs at least :data:`LEAST` times in the texts learned from, and at
least a tenth as often there, by share, as in the language where it is most common.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import slices, table, utf8

SIZES = (3, 4)
LEAST = 2
#: Rows of the filters, and rows that one n-gram sets.
ROWS, HASHES = 2**20, 3
#: Learning takes whole texts, chosen by a hash of their text, of about so many bytes per language.
SAMPLE_BYTES = 4_000_000
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def grams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size of n-grams: the hashes of those of all texts in turn, and where each text's begin (and the last's end)."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.cumsum([1] + [len(t) + 1 for t in lowered])
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    for size in SIZES:
        n = len(codes) - size + 1
        inside = functools.reduce(np.logical_and, (letter[i:n + i] for i in range(1, size - 1))) if n > 0 else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        hashes = np.full(len(at), size, np.uint64)
        for i in range(size):
            hashes = (hashes ^ codes[at + i]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        yield hashes, np.searchsorted(at + 1, starts)


def _rows(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield ((hashes >> np.uint64(21 * i)) & np.uint64(ROWS - 1)).astype(np.int64)


@dataclass
class LanguageModel:
    """``masks[row, k]`` has the bits of languages 64k to 64k+63; at most 8 MB per 64 languages."""

    languages: list[str]
    masks: np.ndarray

    def bits(self, masks: np.ndarray, language: int) -> np.ndarray:
        return ((masks[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)).astype(np.uint8)

    @functools.cached_property
    def by_chance(self) -> np.ndarray:
        """Per language, the share of foreign n-grams that its filter seems to contain."""
        return np.array([self.bits(self.masks, i).mean() ** HASHES for i in range(len(self.languages))])

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Share of each text's n-grams in each language (texts x languages), and the texts' numbers of n-grams."""
        hits, total = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for hashes, begins in grams(texts):
            held = functools.reduce(np.bitwise_and, (self.masks[rows] for rows in _rows(hashes)))
            total += np.diff(begins)
            for i in range(len(self.languages)):
                hits[:, i] += np.diff(np.append(0, np.cumsum(self.bits(held, i), dtype=np.int64))[begins])
        least = np.maximum(total, 1)[:, None]
        return np.clip((hits / least - self.by_chance) / (1 - self.by_chance + 1e-12), 0, 1), total


def learn(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """A model of the languages in ``docs`` (text, lang), from about ``sample_bytes`` of each; rows with a null are left out.

    Languages with less text are learned from all of it. Without labelled texts, the model knows no language.
    """
    docs = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r.size for r in docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((ROWS, 1), np.uint64))
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame([(n, i, min(1.0, sample_bytes / max(1, sizes[n]))) for i, n in enumerate(languages)],
                                              "lang string, language int, part double"))
    chosen = docs.join(known, "lang").where(F.pmod(F.xxhash64("text"), F.lit(2**20)) < F.col("part") * 2**20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("language").to_numpy()
            for first, last in slices(utf8(batch.column("text"))[1]):
                for language in np.unique(own[first:last]):
                    texts = [t for t, k in zip(batch.column("text").slice(first, last - first).to_pylist(), own[first:last]) if k == language]
                    for hashes, _ in grams(texts):
                        found, n = np.unique(hashes, return_counts=True)
                        yield pa.RecordBatch.from_pydict({"language": np.full(len(found), language, np.int32), "gram": found.view(np.int64), "n": n})

    counts = chosen.select("language", "text").mapInArrow(count, "language int, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    of_gram = counts.join(F.broadcast(totals), "language").groupBy("gram").agg(
        F.max(share).alias("most"), F.collect_list(F.struct("language", "n", share.alias("share"))).alias("of"))
    own = of_gram.select("gram", "most", F.explode("of").alias("o")).where((F.col("o.n") >= LEAST) & (F.col("o.share") >= F.col("most") / 10))
    row = F.explode(F.array(*[F.shiftrightunsigned("gram", 21 * i).bitwiseAND(ROWS - 1) for i in range(HASHES)])).alias("row")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("language") % 64)
    sliced = (own.select("o.language", row).groupBy("row", F.floor(F.col("language") / 64).cast("int").alias("word"))
              .agg(F.bit_or(bit).alias("mask")).toArrow())
    masks = np.zeros((ROWS, (len(languages) + 63) // 64), np.uint64)
    masks[sliced.column("row").to_numpy(), sliced.column("word").to_numpy()] = sliced.column("mask").to_numpy().view(np.uint64)
    return LanguageModel(languages, masks)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: the language of each whole text and the share of its n-grams in it.

    A null text, one without a letter, or any text under a model of no language is ``und`` with score 0. Of equally
    good languages the first by name wins. Columns named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, last in slices(utf8(batch.column("text"))[1]):
                part = batch.slice(first, last - first)
                shares, n = model.shares([t or "" for t in part.column("text").to_pylist()])
                unknown = (n == 0) | (not model.languages)
                best = np.where(unknown, len(names) - 1, shares.argmax(1) if model.languages else 0)
                score = np.where(unknown, 0.0, shares.max(1, initial=0.0))
                columns = dict(zip(part.schema.names, part.columns)) | {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(score)}
                yield pa.RecordBatch.from_pydict({k: v for k, v in columns.items() if k in kept or k in ("lang_pred", "score")})

    rest = docs.drop("lang_pred", "score")
    kept = set(rest.columns)
    schema = rest.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rest.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of all documents, by a checksum of their id, that models are tested on and never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model of the labelled documents that aren't held out."""
    docs = table(spark, tables, "documents")
    model = learn(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
