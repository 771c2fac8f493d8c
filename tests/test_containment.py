"""Points in shapes against a direct test of every point with every polygon, in fractions."""

import json
import random
from fractions import Fraction

from worldtone.operators.containment import containing_shape


def on_or_in(ring, x, y):
    """(inside, on the border) of one ring."""
    inside = border = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        border |= cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if (y1 > y) != (y2 > y):
            inside ^= x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return inside, border


def expected(features, lat, lon):
    x, y = Fraction(lon), Fraction(lat)
    for number, alpha3, polygons in features:
        for rings in polygons:
            tests = [on_or_in([tuple(map(Fraction, p)) for p in ring], x, y) for ring in rings]
            if any(tests[0]) and all(border or not inside for inside, border in tests[1:]):
                return number, alpha3
    return None, None


def feature(number, alpha3, polygons):
    kind, coordinates = ("Polygon", polygons[0]) if len(polygons) == 1 else ("MultiPolygon", polygons)
    return number, json.dumps({"type": "Feature", "id": alpha3, "properties": {}, "geometry": {"type": kind, "coordinates": coordinates}})


def star(rng, x, y, size, points):
    """A closed ring around a centre; coordinates have few digits, so that points can lie on its edges."""
    import math
    ring = [[round(x + size * r * math.cos(a), 1), round(y + size * r * math.sin(a), 1)]
            for a, r in ((2 * math.pi * k / points, rng.uniform(0.4, 1)) for k in range(points))]
    return ring + ring[:1]


def test_equals_brute_force_with_holes_borders_and_overlaps(spark):
    rng = random.Random(4)
    features = [(1, "BOX", [[[[0, 0], [10, 0], [10, 10], [0, 10], [0, 0]], [[2, 2], [8, 2], [8, 8], [2, 8], [2, 2]]]]),
                (2, "ISL", [[[[4, 4], [6, 4], [6, 6], [4, 6]]], [[[-200, -95], [-170, -95], [-170, -80], [-200, -80]]]]),
                (3, "BIG", [[star(rng, -20, 10, 25, 40), star(rng, -20, 10, 6, 9)]]),
                (4, "TRI", [[[[20.1, 0.1], [23.3, 9.7], [17.9, 4.4]]]]), (5, "EDG", [[[[170, 80], [190, 80], [190, 95], [170, 95]]]])]
    points = {(round(rng.uniform(-18, 36), 1), round(rng.uniform(-46, 26), 1)) for _ in range(1500)}
    for _, _, polygons in features:
        for ring in (r for rings in polygons for r in rings):
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                points |= {(float(y1), float(x1)), ((y1 + y2) / 2, (x1 + x2) / 2), (y1 + (y2 - y1) / 4, x1 + (x2 - x1) / 4)}
    points |= {(5.0, 2.0), (5.0, 3.0), (92.0, 185.0), (-94.0, -190.0), (1e9, -1e9), (89.999, 179.999), (-0.0, 0.5)}
    shapes = spark.createDataFrame([feature(*f) for f in features] + [(6, "{no json"), (7, '{"id": "PNT", "geometry": {"type": "Point", "coordinates": [1, 1]}}')], "feature_no int, feature string")
    rows = containing_shape(spark.createDataFrame(sorted(points), "lat double, lon double"), shapes).collect()
    assert len(rows) == len(points)
    assert [tuple(r) for r in rows if (r.feature_no, r.alpha3) != expected(features, r.lat, r.lon)] == []
    assert {r.alpha3 for r in rows} == {"BOX", "ISL", "BIG", "TRI", "EDG", None}


def test_typed_numbers_and_no_shapes(spark):
    text = '{"id": "ABC", "geometry": {"type": "Polygon", "coordinates": [[[np.float64(0.0), 0], [np.float64(2.5), 0], [0, 2]]]}}'
    points = spark.createDataFrame([(0.5, 0.5), (0.0, 2.5), (3.0, 3.0)], "lat double, lon double")
    found = containing_shape(points, spark.createDataFrame([(9, text)], "feature_no int, feature string"))
    assert {tuple(r) for r in found.collect()} == {(0.5, 0.5, 9, "ABC"), (0.0, 2.5, 9, "ABC"), (3.0, 3.0, None, None)}
    none = containing_shape(points, spark.createDataFrame([], "feature_no int, feature string"))
    assert none.where("feature_no is null").count() == 3
