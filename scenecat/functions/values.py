"""Typed attribute values and number rendering, as Spark expressions.

Product records carry attributes as ``{Name, Value, ValueType}`` objects whose
``Value`` is a JSON string, number, boolean or null. The record parser keeps
each attribute as compact JSON text; :func:`attribute_struct` reads it into
``(name, value_text, value_kind)`` where ``value_kind`` is the JSON kind of the
value (``string``, ``number``, ``boolean``, ``null``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import timestamps

ATTRIBUTE_ELEMENT = "struct<Name:string,Value:string,ValueType:string>"
_INTEGER_TEXT = r"^[+-]?\d+$"
_KIND_PATTERN = r'"Value":(.)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often ``then`` uses it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def value_kind(first: Column) -> Column:
    """JSON kind of a value that starts with the character ``first``; empty if there is no value."""
    return (F.when(first == '"', "string").when(first == "n", "null")
            .when(first.isin("t", "f"), "boolean").when(first == "", "null")
            .otherwise("number"))


def attribute_struct(raw_element) -> Column:
    """``struct(name, value, kind, declared)`` from one compact attribute object, which is parsed once."""
    raw = _col(raw_element)
    read = F.struct(F.from_json(raw, ATTRIBUTE_ELEMENT).alias("parsed"), F.regexp_extract(raw, _KIND_PATTERN, 1).alias("first"))
    return once(read, lambda r: F.struct(
        r["parsed"]["Name"].alias("name"),
        r["parsed"]["Value"].alias("value"),
        value_kind(r["first"]).alias("kind"),
        r["parsed"]["ValueType"].alias("declared"),
    ))


def named(name: str):
    """Predicate on an attribute struct: its name equals ``name``."""
    return lambda a: a["name"] == name


def format_double(d) -> Column:
    """Shortest round-trip decimal text of a double, as Python's ``repr``.

    Java's text uses an exponent from 1e7 up and below 1e-3; Python's only
    from 1e16 up and below 1e-4, so the middle range is rewritten in plain
    decimal form and the exponent form is respelt (``1e-05``, ``1.5e+16``).
    """
    x = _col(d)
    java = x.cast("string")
    has_exp = java.contains("E")
    mantissa = F.regexp_extract(java, r"^(-?[0-9.]+)E", 1)
    exponent = F.regexp_extract(java, r"E(-?\d+)$", 1).cast("int")
    plain = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,20)").cast("string"), r"0+$", ""), r"\.$", ".0")
    mant = F.regexp_replace(mantissa, r"\.0$", "")
    exp_text = F.concat(
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exponent) < 10, F.lpad(F.abs(exponent).cast("string"), 2, "0"))
        .otherwise(F.abs(exponent).cast("string")))
    sci = F.concat(mant, F.lit("e"), exp_text)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .when(~has_exp, java)
            .when((exponent >= -4) & (exponent < 16), plain)
            .otherwise(sci))


def json_spelling(value, kind) -> Column:
    """Text of a value as JSON writes it: numbers in shortest decimal form."""
    v = _col(value)
    k = _col(kind)
    is_float = v.rlike(r"[.eE]")
    return F.when((k == "number") & is_float, format_double(v.cast("double"))).otherwise(v)


def as_bigint(value, kind) -> Column:
    """Integer value: integer text or a JSON number truncated toward zero."""
    v = _col(value)
    k = _col(kind)
    number = F.when(v.rlike(_INTEGER_TEXT), v.try_cast("bigint")).otherwise(
        v.try_cast("double").try_cast("bigint"))
    text = F.when(F.trim(v).rlike(_INTEGER_TEXT), F.trim(v).try_cast("bigint"))
    return F.when(k == "number", number).when(k == "string", text)


def as_double(value, kind) -> Column:
    """Double value of a JSON number or numeric text, else null."""
    v = _col(value)
    k = _col(kind)
    return F.when(k.isin("number", "string"), F.trim(v).try_cast("double"))


def as_boolean(value, kind) -> Column:
    """True only for JSON true or text equal to ``true`` in any case."""
    v = _col(value)
    k = _col(kind)
    return F.when(k == "null", F.lit(None).cast("boolean")).otherwise(F.lower(v) == "true")


def as_timestamp(value, kind) -> Column:
    """UTC timestamp of ISO text, else null."""
    return F.when(_col(kind) == "string", timestamps.parse_iso(value))


def typed_text(value, kind, type_name) -> Column:
    """The typed value of an attribute rendered as text, null when it fails."""
    t = _col(type_name) if not isinstance(type_name, str) else F.lit(type_name)
    return (F.when(_col(kind) == "null", F.lit(None).cast("string"))
            .when(t == "bigint", as_bigint(value, kind).cast("string"))
            .when(t == "double", format_double(as_double(value, kind)))
            .when(t == "timestamp", timestamps.iso_micros_z(as_timestamp(value, kind)))
            .when(t == "boolean", as_boolean(value, kind).cast("string"))
            .otherwise(json_spelling(value, kind)))


def typed_value(value, kind, type_name: str) -> Column:
    """The typed value of an attribute as a column of ``type_name``."""
    if type_name == "bigint":
        out = as_bigint(value, kind)
    elif type_name == "double":
        out = as_double(value, kind)
    elif type_name == "timestamp":
        out = as_timestamp(value, kind)
    elif type_name == "boolean":
        out = as_boolean(value, kind)
    else:
        out = json_spelling(value, kind)
    return F.when(_col(kind) != "null", out).cast(type_name)
