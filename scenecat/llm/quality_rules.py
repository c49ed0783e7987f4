"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and
one bit per failed rule, so that policies (named, versioned sets of rules) and
their ablations are bit operations on the ledger; texts aren't read again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACE_CLASS, table

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclamations")


@dataclass(frozen=True)
class Rule:
    """``fails`` tells from the measurements (by name) whether a document breaks the rule."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


#: The position of a rule is its bit in the ledger: add new rules at the end.
RULES = (
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("exclamations", lambda m: 10 * m("n_exclamations") > 3 * m("n_words")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 15 * m("n_words"))),
)
#: Rules that each version of the policy enforces.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "exclamations", "word_length"),
}


def mask(*names: str) -> int:
    """The ledger bits of the named rules."""
    known = [r.name for r in RULES]
    return sum(1 << known.index(n) for n in set(names))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, where lambda functions inside ``then`` don't compute the value anew for each element."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in ``words``."""
    def covered(at: Column) -> Column:
        state = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(at, state, lambda s, i: F.struct(i.alias("last"), (s.n + F.least(F.lit(3), i - s.last)).alias("n")), lambda s: s.n)

    def repeated(w: Column) -> Column:
        return _with(F.array_sort(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))), among_sorted)

    def among_sorted(s: Column) -> Column:
        same = lambda x, k: F.coalesce(x.h == F.get(s, k).h, F.lit(False))
        kept = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return covered(F.array_sort(F.transform(kept, lambda x: x.i)))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_with(words, repeated))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` of the :data:`MEASURES` (long) of each whole text; a null text is empty."""
    t = F.coalesce(F.col(text), F.lit(""))
    without = lambda chars: F.length(F.translate(t, chars, ""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(t, SPACE_CLASS + "+"), "")
    values = {
        "n_words": F.size("_words"), "word_chars": without(" \t\n\x0b\x0c\r"), "n_symbols": F.length(t) - without(SYMBOLS),
        "n_lines": F.size("_lines"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeat_words(F.col("_words")), "n_exclamations": F.length(t) - without("!"),
    }
    return (docs.withColumns({"_words": words, "_lines": lines})
            .withColumn("measures", F.struct(*(values[m].cast("long").alias(m) for m in MEASURES)))
            .drop("_words", "_lines"))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``measures`` and ``failed_bits`` (long): bit k is set if the document breaks ``RULES[k]``.

    One row per input row, repeated rows included; other columns stay as they are. A
    null or empty text has no words and so breaks ``few_words``.
    """
    measured = measure(docs, text)
    bits = [F.when(r.fails(lambda m: F.col("measures")[m]), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, r in enumerate(RULES)]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measured.withColumn("failed_bits", total)


def passes(policy: str) -> Column:
    """Whether a row of a ledger breaks none of the rules of ``policy``."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask(*POLICIES[policy]))) == 0


def ablations(kept_ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of ``policy``: documents that break it, and those that only it rejects."""
    enforced = mask(*POLICIES[policy])
    per_bits = (kept_ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(enforced)).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    counts = [F.struct(F.lit(name).alias("rule"),
                       F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(mask(name))) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                       F.coalesce(F.sum(F.when(F.col("bits") == mask(name), F.col("n"))), F.lit(0)).alias("n_only_this"))
              for name in POLICIES[policy]]
    return per_bits.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def document_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and verdict of every document under the base rules and under policy ``v1``."""
    done = ledger(table(spark, tables, "documents").select("doc_id", "text"))
    m = lambda name: F.col("measures")[name].alias(name)
    return done.select(
        "doc_id", m("n_words"), m("word_chars"), m("n_symbols"), m("n_dup_lines"), m("n_repeat_words"),
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed_bits")
