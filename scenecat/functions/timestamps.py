"""ISO-8601 parsing and canonical modification times, as Spark expressions.

Spark's own cast accepts texts that are not ISO date-times (``now``, ``2024``)
and rejects some that are (``20240101T010203``), so the text is first matched
against an explicit ISO shape, rebuilt in one fixed layout and then parsed with
a strict pattern. An impossible calendar date (``2024-02-30``) fails the strict
parse. No offset means UTC; digits past the microsecond are cut.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date (extended or basic), then optionally one separator character and a
# time (hh[:mm[:ss]] or hhmmss), a fraction only after seconds, then an optional
# Z or +hh:mm offset.
ISO_SHAPE = (
    r"^(\d{4}-\d{2}-\d{2}|\d{8})"
    r"(?:.(\d{2}(?::\d{2}(?::\d{2})?)?|\d{6})(?:(?<=:\d{2}:\d{2}|\d{6})\.(\d+))?)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)
# The usual spelling, which a plain cast reads the same way; only other texts need the steps below.
USUAL_SHAPE = r"^[12]\d{3}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?Z?$"
CANONICAL_MS = "yyyy-MM-dd'T'HH:mm:ss.SSS"
ISO_MICROS_Z = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(value) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(_col(value), r"^\s+|\s+$", "")


def is_blank(value) -> Column:
    """True for null or white-space-only text."""
    v = _col(value)
    return v.isNull() | (trimmed(v) == "")


def parse_iso(value) -> Column:
    """UTC timestamp of an ISO-8601 text, null when blank or unparseable."""
    v = _col(value)
    return F.when(v.rlike(USUAL_SHAPE), v.try_cast("timestamp")).otherwise(_parse_any(v))


def _parse_any(value) -> Column:
    s = trimmed(value)
    ok = s.rlike(ISO_SHAPE)
    date = F.regexp_replace(F.regexp_extract(s, ISO_SHAPE, 1), "-", "")
    clock = F.rpad(F.regexp_replace(F.regexp_extract(s, ISO_SHAPE, 2), ":", ""), 6, "0")
    frac = F.rpad(F.substring(F.regexp_extract(s, ISO_SHAPE, 3), 1, 6), 6, "0")
    offset = F.regexp_extract(s, ISO_SHAPE, 4)
    text = F.concat(
        F.substring(date, 1, 4), F.lit("-"), F.substring(date, 5, 2), F.lit("-"),
        F.substring(date, 7, 2), F.lit(" "), F.substring(clock, 1, 2), F.lit(":"),
        F.substring(clock, 3, 2), F.lit(":"), F.substring(clock, 5, 2), F.lit("."), frac)
    local = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = F.when(
        offset.rlike(r"^[+-]"),
        sign * (F.substring(offset, 2, 2).cast("int") * 3600 + F.substring(offset, 5, 2).cast("int") * 60),
    ).otherwise(F.lit(0))
    utc = F.timestamp_micros(F.unix_micros(local) - offset_seconds.cast("bigint") * F.lit(1_000_000))
    return F.when(ok, utc)


def is_bad_time(value) -> Column:
    """True when a value is present (not blank) but does not parse."""
    return parse_iso(value).isNull() & ~is_blank(value)


def canonical_text(value) -> Column:
    """Modification time floored to ms as ``YYYY-MM-DDTHH:MM:SS.mmm``.

    An unparseable non-blank value is kept as it is; blank gives null.
    """
    v = _col(value)
    ts = parse_iso(v)
    return F.when(is_blank(v), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.date_format(ts, CANONICAL_MS), v))


def epoch_millis(value) -> Column:
    """Milliseconds since the epoch, floored; null when blank or unparseable."""
    return ts_millis(parse_iso(value))


def ts_millis(ts) -> Column:
    """Milliseconds since the epoch of a timestamp column, floored."""
    return F.unix_millis(F.date_trunc("millisecond", _col(ts)))


def iso_micros_z(ts) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffffZ`` text of a UTC timestamp."""
    return F.date_format(_col(ts), ISO_MICROS_Z)
