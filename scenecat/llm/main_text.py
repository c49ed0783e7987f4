"""Main text of web pages: the contiguous region whose words outweigh its tags most."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import table

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*>""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements within a line; any other begins a new block.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold a part of a page; those below also count if a class, an id or a role tells their purpose.
PARTS = frozenset("title nav header footer aside form menu dialog button article main".split())
GROUPS = frozenset("div section ul ol table p span".split())
#: Parts that aren't main text, known before any page is seen, and words that name such parts in classes and ids.
ASIDE = frozenset("title nav header footer aside form menu dialog button".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header menu nav navbar navigation newsletter notice popup promo related share sidebar social sponsor sponsored subscribe widget".split())
LABELS = frozenset(("article", "main"))
#: Never main text. A header can hold the headline, and a form or a group named after an aside part the whole page.
NEVER = ASIDE - {"header", "form"} | {"article.comment"}


def _part(tag: str, rest: str) -> str | None:
    """The name under which a part of a page is known, or None for other elements."""
    if tag in PARTS and (tag != "article" or not rest):
        return tag
    words = {w for m in _NAMED.findall(rest) for w in re.split(r"[^a-z0-9]+", "".join(m).lower()) if w}
    if tag == "article":
        return "article.comment" if "comment" in words else tag
    if words:
        told = sorted(words & ASIDE_WORDS)
        return f"{tag}.{told[0]}" if told else f"{tag}.{min(words)}"
    return None


def _is_aside(part: str) -> bool:
    return part in ASIDE or part.split(".")[-1] in ASIDE_WORDS


def _in_inset(parts: tuple[str, ...]) -> bool:
    """Whether something within these parts is surely aside, such as an advert or a notice inside an article."""
    inner = len(parts) - next((k for k, p in enumerate(reversed(parts)) if p in LABELS), 0)
    marked = bool(LABELS & set(parts))
    return bool(NEVER & set(parts)) or marked and any(_is_aside(p) and p.split(".")[-1] != "header" for p in parts[inner:])


def tokens(page: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """(tag, text, parts) in page order: a tag with no text or a text with no tag, and the parts around it."""
    inside: list[tuple[str, str | None]] = []
    at = 0
    for m in _TOKENS.finditer(page):
        around = tuple(p for _, p in inside if p)
        if m.start() > at:
            yield "", page[at:m.start()], around
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in PARTS or tag in GROUPS and tag not in ("p", "span"):
            if not m["end"] and not m["rest"].endswith("/"):
                inside.append((tag, _part(tag, m["rest"])))
            elif any(t == tag for t, _ in inside):
                while inside.pop()[0] != tag:
                    pass
        yield tag, "", around
    if at < len(page):
        yield "", page[at:], tuple(p for _, p in inside if p)


def learn(pages: Iterable[str]) -> dict[str, float]:
    """Weights of a word in each part, and of each tag (``<tag``), from pages that mark their text as article or main.

    A part weighs the log odds of its words lying in the marked text; parts known to be
    something else start with a hundred words outside it. Insets of an article are not its text.
    """
    words, tags = Counter(), Counter()
    for page in pages:
        found = list(tokens(page))
        if not any(LABELS & set(parts) for _, _, parts in found):
            continue
        for tag, text, parts in found:
            marked = bool(LABELS & set(parts)) and not _in_inset(parts)
            if tag:
                tags[tag, marked] += 1
            for part in set(parts) - LABELS:
                words[part, marked] += len(text.split())
    names = {p for p, _ in words} | ASIDE
    odds = lambda c, k, prior: math.log((c[k, True] + 1) / (c[k, False] + 1 + prior))
    weights = {p: max(-3.0, min(1.0, odds(words, p, 100 * _is_aside(p)))) for p in names}
    return weights | {f"<{t}": -0.02 - 0.2 * tags[t, False] / (tags[t, True] + tags[t, False]) for t in {t for t, _ in tags}}


def extract(page: str | None, weights: dict[str, float]) -> str:
    """The main text, one line per block; empty if no region outweighs its tags.

    Words and tags of aside parts count nothing, so that an inset neither parts the text around it nor enters it.
    """
    found, scores = list(tokens(page or "")), []
    for tag, text, parts in found:
        known = {p: weights.get(p, -3.0 if _is_aside(p) else 1.0) for p in parts if p not in LABELS}
        aside = _in_inset(parts) or any(_is_aside(p) and w < 0 for p, w in known.items())
        scores.append(0.0 if aside else weights.get(f"<{tag}", -0.1) if tag else len(text.split()) * min([1.0, *known.values()]))
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    blocks = [[]]
    for (tag, text, _), score in zip(found[slice(*region)], scores[slice(*region)]):
        if tag and tag not in INLINE:
            blocks.append([])
        elif tag == "br":
            blocks[-1].append(" ")
        elif score > 0:
            blocks[-1].append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def main_text(pages: DataFrame, sample: int = 500) -> DataFrame:
    """``pages`` (with page_id and html) with their main text in ``text``; null and empty pages give an empty one.

    Weights come from at most ``sample`` pages, picked by a hash of page_id; pages that mark
    no article add nothing to them. A column ``text`` is replaced, all others stay.
    """
    filled = pages.where("html IS NOT NULL")
    chosen = [r.page_id for r in filled.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample).collect()]
    weights = learn(r.html for r in filled.select("html").where(F.col("page_id").isin(chosen)).limit(sample).collect())

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: extract(page, weights))

    return pages.withColumn("text", text("html"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, with its length."""
    return main_text(table(spark, tables, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
