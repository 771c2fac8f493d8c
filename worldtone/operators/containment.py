"""Which country's shape contains a point: shapes cut into grid cells, then a point-in-polygon test.

Every polygon is cut into rows of cells. A cell that no border touches is inside as a whole. A cell that
a border touches carries the polygon's edges of its row, enough to count how often a line from the point
to the east crosses each ring. So a point meets only the shapes in its own cell and, of these, only the
edges at its latitude. The cells along the rim of the map reach to infinity, so odd coordinates work too.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.shapes import plain_numbers
from .geocode import coordinate_pairs, usable_point
from .joins import join_checked, materialize
from .layers import is_json_object, parse_features

#: Degrees of a cell's side, and the map's rim in cells.
CELL = 1.0
ROWS, COLUMNS = (-90, 89), (-180, 179)
PIECES = "ci int, cj int, feature_no int, alpha3 string, edges binary"


def cell_of(degrees: str, rim: tuple[int, int]) -> Column:
    """The row or column of a cell; what lies beyond the rim belongs to it."""
    return F.greatest(F.lit(rim[0]), F.least(F.lit(rim[1]), F.floor(F.col(degrees) / CELL))).cast("int")


def cells(degrees: np.ndarray, rim: tuple[int, int]) -> np.ndarray:
    return np.floor(np.asarray(degrees) / CELL).clip(*rim).astype(int)


def sides(edges: np.ndarray, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """(point, edge): 1, -1 or 0 for points left of, right of or exactly on the line through an edge.

    Rounding can't decide this close to a line, so those cases are computed again in fractions.
    """
    _, x1, y1, x2, y2 = edges.T
    a, b = (x2 - x1) * (lat[:, None] - y1), (y2 - y1) * (lon[:, None] - x1)
    out = np.sign(a - b)
    for i, k in np.argwhere(np.abs(a - b) <= 1e-14 * (np.abs(a) + np.abs(b))):
        px, py, ax, ay, bx, by = (Fraction(float(v)) for v in (lon[i], lat[i], x1[k], y1[k], x2[k], y2[k]))
        exact = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        out[i, k] = (exact > 0) - (exact < 0)
    return out


def contained(edges: np.ndarray, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Whether points are in the polygon with these ``edges`` (ring, lon, lat, lon, lat); borders belong to it, holes don't."""
    ring, x1, y1, x2, y2 = edges.T
    side, py, px = sides(edges, lon, lat), lat[:, None], lon[:, None]
    up, down = (y1 <= py) & (py < y2), (y2 <= py) & (py < y1)
    crossed = (up & (side > 0)) | (down & (side < 0))
    on_edge = (side == 0) & (np.minimum(x1, x2) <= px) & (px <= np.maximum(x1, x2)) & (np.minimum(y1, y2) <= py) & (py <= np.maximum(y1, y2))
    out = np.zeros(len(lon), bool)
    for number in np.unique(ring):
        inside, border = crossed[:, ring == number].sum(axis=1) % 2 == 1, on_edge[:, ring == number].any(axis=1)
        out = inside | border if number == 0 else out & (border | ~inside)
    return out if (ring == 0).any() else np.zeros(len(lon), bool)


def polygon_edges(rings: list) -> np.ndarray:
    """The edges of all rings as rows (ring, lon, lat, lon, lat); open rings are closed."""
    found = [np.zeros((0, 5))]
    for number, ring in enumerate(rings):
        points = np.array([p[:2] for p in ring], float).reshape(-1, 2)
        found.append(np.hstack([np.full((len(points), 1), number), points, np.roll(points, -1, axis=0)]))
    return np.concatenate(found)


def cut(edges: np.ndarray) -> Iterator[tuple[int, int, bytes | None]]:
    """(row, column, edges) of all cells that the polygon touches; no edges for cells that are inside as a whole."""
    _, x1, y1, x2, y2 = edges.T
    low, high = np.minimum(y1, y2), np.maximum(y1, y2)
    for row in range(*(cells([low.min(), high.max()], ROWS) + [0, 1])):
        south = row * CELL if row > ROWS[0] else -np.inf
        north = (row + 1) * CELL if row < ROWS[1] else np.inf
        here = edges[(low <= north) & (high >= south)]
        _, a, b, c, d = here.T
        with np.errstate(divide="ignore", invalid="ignore"):  # level edges are taken whole
            ends = [np.where(b == d, at, a + (np.clip(edge, np.minimum(b, d), np.maximum(b, d)) - b) * ((c - a) / (d - b))) for edge, at in ((south, a), (north, c))]
        first, last = cells(np.minimum(*ends) - 1e-6, COLUMNS), cells(np.maximum(*ends) + 1e-6, COLUMNS)
        columns = np.arange(first.min(), last.max() + 1)
        border = np.zeros(len(columns) + 1, int)
        np.add.at(border, first - columns[0], 1)
        np.add.at(border, last + 1 - columns[0], -1)
        border = (np.cumsum(border)[:-1] > 0) | np.isin(columns, COLUMNS) | (row in ROWS)
        rest = columns[~border]
        if len(rest):
            rest = rest[contained(here, (rest + 0.5) * CELL, np.full(len(rest), (row + 0.5) * CELL))]
        packed = here.tobytes()
        yield from ((row, column, packed) for column in columns[border].tolist())
        yield from ((row, column, None) for column in rest.tolist())


def cut_features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for number, alpha3, text in zip(frame["feature_no"], frame["id"], frame["geometry"]):
            shape = json.loads(text)
            polygons = {"Polygon": lambda c: [c], "MultiPolygon": lambda c: c}.get(shape.get("type"), lambda c: [])(shape.get("coordinates") or [])
            pieces = [piece for rings in polygons if rings and rings[0] for piece in cut(polygon_edges(rings))]
            out = pd.DataFrame(pieces, columns=["ci", "cj", "edges"])
            yield out.assign(feature_no=number, alpha3=alpha3)[["ci", "cj", "feature_no", "alpha3", "edges"]]


def shape_pieces(shapes: DataFrame) -> DataFrame:
    """The (``feature_no``, ``feature``) shapes by cell (``ci``, ``cj``); features that are no valid JSON or no polygons have none."""
    valid = parse_features(shapes.filter(is_json_object(plain_numbers("feature"))), required=("geometry",))
    return valid.select("feature_no", "id", "geometry").mapInPandas(cut_features, PIECES)


def points_inside(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keeps the points that are in the piece beside them."""
    for frame in frames:
        keep = frame["edges"].isna().to_numpy()
        for edges, rows in frame.groupby("edges", sort=False).indices.items():
            edges = np.frombuffer(edges).reshape(-1, 5)
            step = max(1, 1_000_000 // len(edges))
            for lo in range(0, len(rows), step):
                part = rows[lo:lo + step]
                keep[part] = contained(edges, frame["lon"].to_numpy()[part], frame["lat"].to_numpy()[part])
        yield frame.loc[keep, ["lat", "lon", "feature_no", "alpha3"]]


def containing_shape(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """``points`` (distinct ``lat`` and ``lon``) with the ``feature_no`` and ``alpha3`` of the shape that contains each.

    Borders belong to a shape; if several contain a point, the lowest ``feature_no`` wins. Both are null
    where none does. Edges are straight in degrees, without a wrap at +-180.
    """
    located = points.select("lat", "lon", cell_of("lat", ROWS).alias("ci"), cell_of("lon", COLUMNS).alias("cj"))
    found = (join_checked(located, shape_pieces(shapes), ["ci", "cj"]).select("lat", "lon", "feature_no", "alpha3", "edges")
             .mapInPandas(points_inside, "lat double, lon double, feature_no int, alpha3 string")
             .groupBy("lat", "lon").agg(F.min(F.struct("feature_no", "alpha3")).alias("shape")))
    return points.join(found, ["lat", "lon"], "left").select("lat", "lon", "shape.feature_no", "shape.alpha3")


def country_by_shape(lines: DataFrame, shapes: DataFrame) -> DataFrame:
    """The country whose shape contains each distinct location of the event lines; points at sea get none."""
    points = coordinate_pairs(lines).filter(usable_point()).select("lat", "lon").distinct()
    return containing_shape(materialize(points, "points"), shapes)
