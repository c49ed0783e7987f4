"""Column expressions over catalogue keys, tags, platforms and product names.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_stem(key) -> Column:
    """Last path segment of an object key, less a final ``.csv`` in any case."""
    return F.regexp_replace(F.element_at(F.split(_col(key), "/"), -1), r"(?i)\.csv$", "")


def parse_stem(stem) -> Column:
    """``struct(platform, day, generation)`` of a file stem or artifact tag.

    The full form ``<P>_<YYYYMMDD>_COPERNICUS_catalogue_<YYYYMMDD>`` gives all
    three; the short form ``<P>_<YYYYMMDD>`` gives a null generation; any other
    text gives a null struct.
    """
    s = _col(stem)
    full = s.rlike(rules.FULL_STEM)
    short = s.rlike(rules.SHORT_STEM)
    platform = F.when(full, F.regexp_extract(s, rules.FULL_STEM, 1)).otherwise(
        F.regexp_extract(s, rules.SHORT_STEM, 1))
    day = F.when(full, F.regexp_extract(s, rules.FULL_STEM, 2)).otherwise(
        F.regexp_extract(s, rules.SHORT_STEM, 2))
    generation = F.when(full, F.regexp_extract(s, rules.FULL_STEM, 3))
    return F.when(full | short, F.struct(
        platform.alias("platform"), day.alias("day"), generation.alias("generation")))


def parse_key(key) -> Column:
    """:func:`parse_stem` of :func:`key_stem` of a catalogue object key."""
    return parse_stem(key_stem(key))


def mission_of(platform) -> Column:
    """``sentinel-<digit>`` from a platform code; ``sentinel-5p`` for S5P."""
    p = _col(platform)
    digit = F.substring(p, 2, 1)
    return F.when(p.isNotNull(), F.concat(
        F.lit("sentinel-"), digit, F.when(digit == "5", F.lit("p")).otherwise(F.lit(""))))


def mission_of_name(name) -> Column:
    """Mission from a product name's first two characters (S1, S2, S3, S5)."""
    n = _col(name)
    prefix = F.substring(n, 1, 2)
    return (F.when(prefix == "S1", "sentinel-1").when(prefix == "S2", "sentinel-2")
            .when(prefix == "S3", "sentinel-3").when(prefix == "S5", "sentinel-5p"))


def _literal_map(values: Mapping[str, str]) -> Column:
    items = []
    for k, v in values.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def launch_day(platform, launch_days: Mapping[str, str] | None = None) -> Column:
    """Launch day of a platform as YYYYMMDD text, null when it has none."""
    days = rules.LAUNCH_DAYS if launch_days is None else launch_days
    if not days:
        return F.lit(None).cast("string")
    return F.try_element_at(_literal_map(days), _col(platform))


def on_or_after_launch(platform, day, launch_days: Mapping[str, str] | None = None) -> Column:
    """True when ``day`` is not before the platform's launch day (text order).

    Platforms without a launch day always pass.
    """
    return _col(day) >= F.coalesce(launch_day(platform, launch_days), F.lit(""))


def excluded_name(name, mission, exclusions: Mapping[str, Sequence[str]] | None = None) -> Column:
    """True when the product name matches an exclusion pattern of its mission.

    A null name is read as the empty string; the search is unanchored and
    case-sensitive.
    """
    patterns = rules.DEFAULT_EXCLUSIONS if exclusions is None else exclusions
    n = F.coalesce(_col(name), F.lit(""))
    m = _col(mission)
    out = F.lit(False)
    for mission_name, pats in patterns.items():
        for pat in pats:
            out = out | ((m == F.lit(mission_name)) & n.rlike(pat))
    return F.coalesce(out, F.lit(False))


def literal_lookup(values: Mapping[str, str], key) -> Column:
    """Null-safe lookup of ``key`` in a literal map."""
    return F.try_element_at(_literal_map(values), _col(key))
