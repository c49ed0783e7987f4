"""Footprints as Spark values: parsing, bounds and WKB.

A shape is ``struct(type, coords)``: ``type`` is the geometry type name
(``Polygon``, ``MultiPolygon``, ...) and ``coords`` holds the vertices as
``array<array<array<array<double>>>>`` with one fixed nesting per type:

* Point: ``[[[p]]]``; LineString and MultiPoint: ``[[points]]``
* Polygon: ``[rings]``; MultiLineString: ``[lines]``
* MultiPolygon: ``polygons``

An empty geometry has no vertices. GeoJSON is parsed with ``from_json``; WKT
is rewritten into JSON arrays with regular expressions and parsed the same
way, so both stay JVM-side. Bounds are planar min/max over all vertices.
Only the WKB encoding runs in Python, as an Arrow-batched pandas UDF, because
Spark has no expression that writes a double's bytes.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from . import rules
from .values import once

COORDS = "array<array<array<array<double>>>>"
_DEPTH_SCHEMA = {
    1: "array<double>",
    2: "array<array<double>>",
    3: "array<array<array<double>>>",
    4: COORDS,
}
# GeoJSON coordinate depth per type
_GEOJSON_DEPTH = {
    "Point": 1, "LineString": 2, "MultiPoint": 2, "Polygon": 3,
    "MultiLineString": 3, "MultiPolygon": 4,
}
# WKT keyword to type name and the depth of its parenthesised body as JSON
_WKT_TYPES = {
    "POINT": ("Point", 2), "LINESTRING": ("LineString", 2), "MULTIPOINT": ("MultiPoint", 2),
    "POLYGON": ("Polygon", 3), "MULTILINESTRING": ("MultiLineString", 3),
    "MULTIPOLYGON": ("MultiPolygon", 4),
}
_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
SHAPE_TYPE = f"struct<type:string,coords:{COORDS}>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lift(parsed: Column, depth: int) -> Column:
    """Wrap a parsed coordinate array into the 4-level nesting."""
    out = parsed
    for _ in range(4 - depth):
        out = F.array(out)
    return out


def _points(coords: Column) -> Column:
    return F.flatten(F.flatten(coords))


def _well_formed(coords: Column) -> Column:
    """Every vertex has two non-null numbers."""
    return F.forall(_points(coords), lambda p: (F.size(p) >= 2) & p[0].isNotNull() & p[1].isNotNull())


def _rings_ok(type_name: Column, coords: Column, min_points: int, closed: bool) -> Column:
    """Polygon rings have enough vertices (and are closed, for WKT)."""
    def ring_ok(r):
        ok = F.size(r) >= min_points
        if closed:
            ok = ok & (r[0][0] == F.element_at(r, -1)[0]) & (r[0][1] == F.element_at(r, -1)[1])
        return ok
    polygonal = type_name.isin("Polygon", "MultiPolygon")
    return ~polygonal | F.forall(coords, lambda poly: F.forall(poly, ring_ok))


def _shape(type_name: Column, coords: Column) -> Column:
    return F.struct(type_name.alias("type"), coords.alias("coords"))


def from_geojson(text) -> Column:
    """Shape of a GeoJSON geometry text; null when it does not parse."""
    head = F.from_json(_col(text), "struct<type:string,coordinates:string>")

    def shape_of(read: Column) -> Column:
        t, cases = read["type"], []
        for name, depth in _GEOJSON_DEPTH.items():
            parsed = F.from_json(read["coordinates"], _DEPTH_SCHEMA[depth])
            if depth == 1:
                lifted = F.when(F.size(parsed) == 0, F.array().cast(COORDS)).otherwise(_lift(parsed, 1))
            else:
                lifted = _lift(parsed, depth)
            cases.append(F.when(t == name, lifted))
        return once(F.coalesce(*cases), lambda c: F.when(
            c.isNotNull() & _well_formed(c) & _rings_ok(t, c, 3, False), _shape(t, c)))

    return once(head, shape_of)


def from_wkt(text) -> Column:
    """Shape of a WKT text (2-D; a third coordinate is dropped); null when it does not parse."""
    w = F.trim(_col(text))
    keyword = F.upper(F.regexp_extract(w, r"^([A-Za-z]+)", 1))
    empty = w.rlike(r"(?i)^[A-Za-z]+\s*(?:Z|M|ZM)?\s*EMPTY$")
    body = F.regexp_extract(w, r"(?i)^[A-Za-z]+\s*(?:ZM|Z|M)?\s*(\(.*\))$", 1)
    js = F.regexp_replace(body, rf"({_NUM})\s+({_NUM})(?:\s+{_NUM})*", "[$1,$2]")
    js = F.regexp_replace(F.translate(js, "()", "[]"), r"\s+", "")

    def shape_of(read: Column) -> Column:
        types, cases = [], []
        for kw, (name, depth) in _WKT_TYPES.items():
            parsed = F.from_json(read["js"], _DEPTH_SCHEMA[depth])
            if kw == "POINT":
                lifted = F.when(F.size(parsed) == 1, _lift(parsed, 2))
            else:
                lifted = _lift(parsed, depth)
            types.append(F.when(read["keyword"] == kw, F.lit(name)))
            cases.append(F.when(read["keyword"] == kw, F.when(read["empty"], F.array().cast(COORDS)).otherwise(lifted)))
        given = read["empty"] | (read["js"] != "")
        return once(F.struct(F.coalesce(*types).alias("type"), F.coalesce(*cases).alias("coords")), lambda s: F.when(
            s["type"].isNotNull() & s["coords"].isNotNull() & given & _well_formed(s["coords"])
            & _rings_ok(s["type"], s["coords"], 4, True), s))

    return once(F.struct(keyword.alias("keyword"), empty.alias("empty"), js.alias("js")), shape_of)


def strip_wkt_wrapper(text) -> Column:
    """Drop a leading ``geography'`` with its trailing quotes, and anything through the first ``;``."""
    t = _col(text)
    unwrapped = F.when(t.startswith("geography'"),
                       F.regexp_replace(F.substring(t, 11, 1 << 30), r"'+$", "")).otherwise(t)
    return F.when(unwrapped.contains(";"),
                  F.regexp_extract(unwrapped, r"^[^;]*;([\s\S]*)$", 1)).otherwise(unwrapped)


def is_empty(shape) -> Column:
    """True when the shape has no vertices."""
    return F.size(_points(_col(shape)["coords"])) == 0


def bounds(shape) -> Column:
    """Planar ``struct(xmin, ymin, xmax, ymax)``; null for a null or empty shape."""
    pts = _points(_col(shape)["coords"])
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    box = F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                   F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))
    return F.when(_col(shape).isNotNull() & (F.size(pts) > 0), box)


def type_rank(type_name) -> Column:
    """WKB type id (1..7) of a geometry type name."""
    out = F.lit(None).cast("int")
    for i, name in enumerate(rules.GEOMETRY_TYPES, start=1):
        out = F.when(_col(type_name) == name, F.lit(i)).otherwise(out)
    return out


def wkb_type(wkb) -> Column:
    """Geometry type name of a little-endian WKB value."""
    code = F.conv(F.hex(F.substring(_col(wkb), 2, 1)), 16, 10).cast("int")
    return F.get(F.array(*map(F.lit, rules.GEOMETRY_TYPES)), code - 1)


def types_in_id_order(types) -> Column:
    """Distinct geometry type names in WKB type-id order."""
    ranked = F.transform(F.array_distinct(_col(types)), lambda t: F.struct(type_rank(t).alias("r"), t.alias("t")))
    return F.transform(F.array_sort(ranked), lambda x: x["t"])


_WKB_CODES = {name: i for i, name in enumerate(rules.GEOMETRY_TYPES, start=1)}


def _ring_bytes(ring) -> bytes:
    out = [struct.pack("<I", len(ring))]
    for p in ring:
        out.append(struct.pack("<2d", float(p[0]), float(p[1])))
    return b"".join(out)


def _point_bytes(p) -> bytes:
    return b"\x01" + struct.pack("<I", 1) + struct.pack("<2d", float(p[0]), float(p[1]))


def wkb_of(type_name: str | None, coords) -> bytes | None:
    """Little-endian ISO WKB of one shape (no SRID)."""
    if type_name is None or coords is None:
        return None
    code = _WKB_CODES[type_name]
    head = b"\x01" + struct.pack("<I", code)
    if type_name == "Point":
        pts = [p for poly in coords for ring in poly for p in ring]
        if not pts:
            return head + struct.pack("<2d", float("nan"), float("nan"))
        return head + struct.pack("<2d", float(pts[0][0]), float(pts[0][1]))
    if type_name == "LineString":
        line = [p for poly in coords for ring in poly for p in ring]
        return head + _ring_bytes(line)
    if type_name == "MultiPoint":
        pts = [p for poly in coords for ring in poly for p in ring]
        return head + struct.pack("<I", len(pts)) + b"".join(_point_bytes(p) for p in pts)
    if type_name == "Polygon":
        rings = [r for poly in coords for r in poly]
        return head + struct.pack("<I", len(rings)) + b"".join(_ring_bytes(r) for r in rings)
    if type_name == "MultiLineString":
        lines = [r for poly in coords for r in poly]
        return head + struct.pack("<I", len(lines)) + b"".join(
            b"\x01" + struct.pack("<I", 2) + _ring_bytes(r) for r in lines)
    if type_name == "MultiPolygon":
        parts = []
        for poly in coords:
            parts.append(b"\x01" + struct.pack("<I", 3) + struct.pack("<I", len(poly))
                         + b"".join(_ring_bytes(r) for r in poly))
        return head + struct.pack("<I", len(coords)) + b"".join(parts)
    return None


@F.pandas_udf(BinaryType())
def _wkb_udf(types: pd.Series, coords: pd.Series) -> pd.Series:
    return pd.Series([wkb_of(t, c) for t, c in zip(types, coords)], dtype=object)


def to_wkb(shape) -> Column:
    """WKB geometry of a shape column, null for a null shape."""
    s = _col(shape)
    return F.when(s.isNotNull(), _wkb_udf(s["type"], s["coords"]))


def read_wkb(data: bytes | None):
    """Decode WKB written by :func:`wkb_of` into ``(type_name, nested coordinates)``."""
    if data is None:
        return None
    pos = 0

    def u32():
        nonlocal pos
        v = struct.unpack_from("<I", data, pos)[0]
        pos += 4
        return v

    def pt():
        nonlocal pos
        v = struct.unpack_from("<2d", data, pos)
        pos += 16
        return [v[0], v[1]]

    def geom():
        nonlocal pos
        pos += 1
        code = u32()
        name = rules.GEOMETRY_TYPES[code - 1]
        if name == "Point":
            return name, pt()
        if name == "LineString":
            return name, [pt() for _ in range(u32())]
        if name == "Polygon":
            return name, [[pt() for _ in range(u32())] for _ in range(u32())]
        return name, [geom()[1] for _ in range(u32())]

    return geom()
