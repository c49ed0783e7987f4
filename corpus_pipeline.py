"""From raw documents to packed training sequences.

``run`` applies the :data:`STAGES` to the table ``documents`` one after another. Every
stage works on all documents that the one before it kept, and its result is stored in
the folder that ``spark.checkpoint.dir`` names, so lost executors never cost more than a
stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenecat.llm import packing, quality_rules, simhash, substring_dedup
from scenecat.llm.common import Stored, table
from scenecat.llm.tokens import tokenizer_path


def guarded(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text and one column ``rest`` for all others, so that none of them meets a name an operator uses."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("rest")] if others else []))


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`guarded` put away, in their order."""
    return docs.select(*(F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return restored(quality_rules.ledger(guarded(docs)).where(quality_rules.passes("v1")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One row of each near-duplicate group (three-word shingles, three bits): the one with the smallest id.

    Rows count by their id and text, so an id may repeat or be null; null ids come last.
    """
    run, key = Stored(spark, "simhash"), F.xxhash64("doc_id", "text").alias("_key")
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), run, shingle=3, most=3)
    rows = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("_n"))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_key", "_n")
    first = run.keep(rows.join(docs.select(key, "doc_id").distinct(), "_key").groupBy("component_id").agg(F.min(order).alias("first")).select("first._key", "first._n"))
    kept = docs.select(F.struct("*").alias("row"), key).join(first, "_key")
    if first.where("_n > 1").isEmpty():
        return kept.select("row.*")
    equal = kept.where("_n > 1").groupBy("_key").agg(F.min("row").alias("row"))
    return kept.where("_n = 1").select("row.*").unionByName(equal.select("row.*"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier one has; those that keep no word go."""
    cleaned = restored(substring_dedup.remove_repeats(guarded(docs), Stored(spark, "repeats")).where("n_words > n_removed"), docs.columns)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents with their ids and places in sequences of 2048."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs, stored = table(spark, tables, "documents"), Stored(spark, "corpus")
    for _, stage in STAGES:
        docs = stored.keep(stage(spark, docs, tables))
    return docs
