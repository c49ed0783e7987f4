"""Which cells and boxes a footprint covers, for polygons given as WKB; planar, in degrees.

Lines and points cover nothing. Holes are left out, and all parts of a MultiPolygon count.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructType

from .geometry import read_wkb


def polygons(wkb: bytes | None) -> list[list]:
    """The polygons of a geometry, each a list of rings with the outer one first."""
    kind, coords = read_wkb(wkb) or (None, [])
    return {"Polygon": [coords], "MultiPolygon": coords}.get(kind, [])


def ring_area(ring: list, box: tuple[float, float, float, float]) -> float:
    """Area that a ring shares with the box (xmin, ymin, xmax, ymax), cut off side by side."""
    for axis, side, bound in ((0, 1, box[0]), (1, 1, box[1]), (0, -1, box[2]), (1, -1, box[3])):
        kept = []
        for a, b in zip(ring[-1:] + ring[:-1], ring):
            inside_a, inside_b = side * (a[axis] - bound) >= 0, side * (b[axis] - bound) >= 0
            if inside_a != inside_b:
                t = (bound - a[axis]) / (b[axis] - a[axis])
                cut = [a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])]
                cut[axis] = bound
                kept.append(cut)
            if inside_b:
                kept.append(b)
        ring = kept
    x0, y0 = box[:2]  # near the origin, products of coordinates lose fewer digits
    return abs(sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(ring[-1:] + ring[:-1], ring))) / 2


def shared_part(shapes: list[list], box: tuple[float, float, float, float]) -> float:
    """Part of the box that the polygons cover, from 0 to 1."""
    area = sum(ring_area(rings[0], box) - sum(ring_area(hole, box) for hole in rings[1:]) for rings in shapes if rings)
    return min(1.0, max(0.0, area / ((box[2] - box[0]) * (box[3] - box[1]))))


def edges_of(rings: list) -> np.ndarray:
    """The edges of a polygon's rings, one (x0, y0, x1, y1) each."""
    return np.concatenate([np.hstack([r[:-1], r[1:]]) for r in map(np.asarray, rings) if len(r) > 1] or [np.empty((0, 4))])


def held(edges: np.ndarray, xs: np.ndarray, y: float) -> np.ndarray:
    """Which of the points (x, y) for x in ``xs`` are in the polygon with these edges or on one of them."""
    (x0, y0, x1, y1), x = edges.T, xs[:, None]
    turn = (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)  # 0 on the edge's line, else says on which side
    crosses = ((y0 <= y) != (y1 <= y)) & ((turn > 0) == (y1 > y0))
    touches = ((turn == 0) & (np.minimum(x0, x1) <= x) & (x <= np.maximum(x0, x1))
               & (np.minimum(y0, y1) <= y) & (y <= np.maximum(y0, y1)))
    return (crosses.sum(1) % 2 == 1) | touches.any(1)


def centres_in(rings: list) -> set[tuple[int, int]]:
    """South-west corners of the one-degree cells whose centre is in a polygon or on its edge."""
    edges = edges_of(rings)
    if not len(edges):
        return set()
    x0, y0, x1, y1 = edges.T
    lons = np.arange(math.ceil(x0.min() - 0.5), math.floor(x0.max() - 0.5) + 1)
    found = set()
    for lat in range(math.ceil(y0.min() - 0.5), math.floor(y0.max() - 0.5) + 1):
        found.update((int(lon), lat) for lon in lons[held(edges, lons + 0.5, lat + 0.5)])
    return found


@pandas_udf(ArrayType(StructType().add("lon", IntegerType()).add("lat", IntegerType())))
def degree_cells(geometry: pd.Series) -> pd.Series:
    """One-degree cells whose centre a footprint covers, each once."""
    return geometry.map(lambda g: [{"lon": x, "lat": y} for x, y in sorted(set().union(*map(centres_in, polygons(g))))])


@pandas_udf(ArrayType(StructType().add("col", IntegerType()).add("row", IntegerType())))
def whole_cells(geometry: pd.Series, size: pd.Series) -> pd.Series:
    """Cells of ``size`` degrees that lie in a footprint as a whole; (0, 0) starts at longitude and latitude 0."""
    def cells(wkb: bytes | None, d: float) -> list[dict]:
        shapes = polygons(wkb)
        points = [p for rings in shapes for ring in rings[:1] for p in ring]
        if not points:
            return []
        xs, ys = [max(-180.0, min(180.0, p[0])) for p in points], [max(-90.0, min(90.0, p[1])) for p in points]
        blocks = [(math.ceil(min(xs) / d), math.ceil(min(ys) / d), math.floor(max(xs) / d), math.floor(max(ys) / d))]
        found = []
        while blocks:  # a block is taken or left as a whole, or else halved
            i0, j0, i1, j1 = blocks.pop()
            part = shared_part(shapes, (i0 * d, j0 * d, i1 * d, j1 * d)) if i0 < i1 and j0 < j1 else 0.0
            if part > 1 - 1e-12:
                found += [{"col": i, "row": j} for i in range(i0, i1) for j in range(j0, j1)]
            elif part > 0 and i1 - i0 > 1 and i1 - i0 >= j1 - j0:
                blocks += [(i0, j0, (i0 + i1) // 2, j1), ((i0 + i1) // 2, j0, i1, j1)]
            elif part > 0 and j1 - j0 > 1:
                blocks += [(i0, j0, i1, (j0 + j1) // 2), (i0, (j0 + j1) // 2, i1, j1)]
        return found

    return pd.Series([cells(g, d) for g, d in zip(geometry, size)], dtype=object)


@pandas_udf(DoubleType())
def covered_part(geometry: pd.Series, xmin: pd.Series, ymin: pd.Series, xmax: pd.Series, ymax: pd.Series) -> pd.Series:
    """Part of a box that a footprint covers, from 0 to 1."""
    return pd.Series([shared_part(polygons(g), box) for g, *box in zip(geometry, xmin, ymin, xmax, ymax)], dtype="float64")


@pandas_udf(BooleanType())
def holds_point(geometry: pd.Series, lon: pd.Series, lat: pd.Series) -> pd.Series:
    """Whether a footprint holds a point, edges included."""
    return pd.Series([any(held(edges_of(rings), np.array([x]), y)[0] for rings in polygons(g)) for g, x, y in zip(geometry, lon, lat)], dtype=bool)
