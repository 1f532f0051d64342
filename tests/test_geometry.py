"""Reprojection anchors, round trips, and containment edge cases."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from moradia.functions.geometry import utm_forward, utm_forward_py, utm_inverse
from moradia.operators.spatial import outline_cells, overlapping_outlines, points_in_outlines, points_near_outlines
from moradia.plans.territorial import outline_vertices
from moradia.schema import SETTLEMENT_OUTLINES


def test_reprojection_anchors(spark):
    df = spark.createDataFrame([(500000.0, 10000000.0), (400000.0, 7422000.0)], "x double, y double")
    got = df.select(utm_inverse(F.col("x"), F.col("y")).alias("p")).select("p.x", "p.y").collect()
    assert got[0][0] == pytest.approx(-45.0, abs=1e-9) and got[0][1] == pytest.approx(0.0, abs=1e-9)
    assert got[1][0] == pytest.approx(-45.97798890, abs=1e-7)
    assert got[1][1] == pytest.approx(-23.30841862, abs=1e-7)


def test_round_trip(spark):
    pts = [(-44.6, -22.4), (-46.9, -23.9), (-43.1, -20.0), (-45.0, -1.0)]
    rows = [utm_forward_py(lon, lat) for lon, lat in pts]
    df = spark.createDataFrame(rows, "x double, y double")
    got = df.select(utm_inverse(F.col("x"), F.col("y")).alias("p")).select("p.x", "p.y").collect()
    for (lon, lat), (glon, glat) in zip(pts, got):
        assert glon == pytest.approx(lon, abs=1e-8) and glat == pytest.approx(lat, abs=1e-8)


def _ring(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in xy]


def _outlines(spark, rows):
    return spark.createDataFrame(
        [dict(settlement=n, dwellings=1, removal_pct=0.0, geometry=g, surveyed_at=None) for n, g in rows], SETTLEMENT_OUTLINES
    )


@pytest.fixture(scope="module")
def shapes(spark):
    square_with_hole = [[_ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), _ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))]]
    two_parts = [[_ring((20, 0), (22, 0), (22, 2), (20, 2), (20, 0))], [[{"x": 30.0, "y": 0.0}, {"x": 32.0, "y": 0.0}, {"x": 31.0, "y": 2.0}, {"x": 30.0, "y": 0.0}]]]
    unclosed_triangle = [[_ring((40, 0), (44, 0), (42, 4))]]
    return _outlines(spark, [("hole", square_with_hole), ("parts", two_parts), ("open", unclosed_triangle)])


CASES = [
    (5, 5, set()),            # in the hole
    (1, 1, {"hole"}),
    (4, 5, {"hole"}),         # on the hole's edge: boundary counts as inside
    (0, 0, {"hole"}),         # on a vertex
    (10, 3, {"hole"}),        # on an outer edge
    (21, 1, {"parts"}),
    (31, 1, {"parts"}),       # second part
    (25, 1, set()),           # between the parts
    (42, 1, {"open"}),        # ring not closed in the data
    (42, 4.5, set()),
    (3, 10, {"hole"}),        # on a horizontal edge
]


@pytest.mark.parametrize("cell", [None, 0.7, 5.0, 50.0])
def test_containment_does_not_depend_on_cells(spark, shapes, cell):
    pts = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y, _) in enumerate(CASES)] + [(99, None, 1.0)], "i int, x double, y double")
    got = {}
    for r in points_in_outlines(pts, shapes, cell=cell, keep=["settlement"]).collect():
        got.setdefault(r["i"], set()).add(r["settlement"])
    for i, (_, _, expected) in enumerate(CASES):
        assert got.get(i, set()) == expected, CASES[i]
    assert 99 not in got


def test_overlap_gives_one_row_per_outline(spark):
    a = [[_ring((0, 0), (4, 0), (4, 4), (0, 4), (0, 0))]]
    b = [[_ring((2, 2), (6, 2), (6, 6), (2, 6), (2, 2))]]
    outl = _outlines(spark, [("a", a), ("b", b)])
    pts = spark.createDataFrame([(3.0, 3.0), (1.0, 1.0), (5.0, 5.0), (9.0, 9.0)], "x double, y double")
    got = sorted((r["x"], r["settlement"]) for r in points_in_outlines(pts, outl, keep=["settlement"]).collect())
    assert got == [(1.0, "a"), (3.0, "a"), (3.0, "b"), (5.0, "b")]


def test_outline_vertices(spark):
    e, n = utm_forward_py(-44.6, -22.4)
    outl = _outlines(spark, [("x", [[[{"x": e, "y": n}, {"x": e + 10, "y": n}, {"x": e, "y": n}]]])])
    rows = outline_vertices(outl).orderBy("vertex").collect()
    assert [(r["part"], r["ring"], r["vertex"]) for r in rows] == [(0, 0, 0), (0, 0, 1), (0, 0, 2)]
    assert rows[0]["lon"] == pytest.approx(-44.6, abs=1e-8) and rows[0]["lat"] == pytest.approx(-22.4, abs=1e-8)


def test_forward_projection(spark):
    places = [(-44.6, -22.4), (-46.9, -23.9), (-45.0, 0.0)]
    df = spark.createDataFrame(places + [(None, 1.0), (-45.0, 91.0), (120.0, 3.0)], "lon double, lat double")
    got = [r.p for r in df.select(utm_forward(F.col("lon"), F.col("lat")).alias("p")).collect()]
    for place, p in zip(places, got):
        assert (p.x, p.y) == pytest.approx(utm_forward_py(*place), abs=1e-6)
    assert got[3:] == [None] * 3


def _random_outline(rng):
    """Made-up parts with several rings, which may cross themselves and each other."""
    corner = lambda x, y: (x + rng.choice([0, 1, 2, rng.random() * 4]), y + rng.choice([0, 1, 2, rng.random() * 4]))
    return [
        [_ring(*[corner(x, y) for _ in range(rng.randint(3, 7))]) for _ in range(rng.randint(1, 2))]
        for x, y in [(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(rng.randint(1, 3))]
    ]


def _edges(part):
    return [(ring[i - 1], ring[i]) for ring in part for i in range(len(ring))]


def _holds(outline, x, y):
    """Even-odd rule for each part over all its edges, without borders."""
    left = lambda a, b: (a["y"] > y) != (b["y"] > y) and a["x"] + (y - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"]) < x
    return any(sum(left(a, b) for a, b in _edges(part)) % 2 for part in outline)


def _distance(outline, x, y):
    def to_edge(a, b):
        dx, dy = b["x"] - a["x"], b["y"] - a["y"]
        t = max(0, min(1, ((x - a["x"]) * dx + (y - a["y"]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        return math.hypot(x - a["x"] - t * dx, y - a["y"] - t * dy)

    return min(to_edge(a, b) for part in outline for a, b in _edges(part))


@pytest.mark.parametrize("cell", [None, 0.5, 2.0, 100.0])
def test_containment_and_distance_equal_testing_every_pair(spark, cell):
    rng = random.Random(5)
    shapes = {f"s{k}": _random_outline(rng) for k in range(12)}
    outlines = _outlines(spark, shapes.items())
    places = [(rng.uniform(-2, 13), rng.uniform(-2, 13)) for _ in range(150)]
    points = spark.createDataFrame(places, "x double, y double")
    inside = {(r.x, r.y, r.settlement) for r in points_in_outlines(points, outlines, cell=cell, keep=["settlement"]).collect()}
    assert inside == {(x, y, name) for x, y in places for name, shape in shapes.items() if _holds(shape, x, y)}
    near = {}
    for r in points_near_outlines(points, outlines, 0.8, cell=cell, keep=["settlement"]).collect():
        near[r.x, r.y, r.settlement] = r.inside, r.distance
    for x, y in places:
        for name, shape in shapes.items():
            distance = _distance(shape, x, y)
            expected = (_holds(shape, x, y), pytest.approx(distance) if distance <= 0.8 else None)
            assert near.get((x, y, name), (False, None)) == expected


def _boxes(*corners):
    return [[_ring((a, b), (c, b), (c, d), (a, d))] for a, b, c, d in corners]


@pytest.mark.parametrize("cell", [None, 0.7, 1.0, 30.0])
def test_common_areas_of_hand_made_outlines(spark, cell):
    hole = [[_ring((0, 0), (10, 0), (10, 10), (0, 10)), _ring((4, 4), (6, 4), (6, 6), (4, 6))]]
    shapes = {
        "a": hole,
        "b": _boxes((5, 5, 7, 7)),  # a quarter of it lies in the hole
        "c": _boxes((9, 9, 12, 12), (-1, -1, 1, 1), (0, 0, 1, 1)),  # detached parts, one within another
        "d": _boxes((10, 0, 12, 10)),  # touches a's border, and overlaps c
        "e": [[_ring((0, 0), (10, 10), (0, 10))]],
        "f": _boxes((4.5, 4.5, 5.5, 5.5)),  # within the hole
    }
    outlines = _outlines(spark, shapes.items())
    found = {(r.a, r.b): r.area for r in overlapping_outlines(outlines, "settlement", cell=cell).collect()}
    expected = {
        ("a", "b"): 3, ("a", "c"): 2, ("c", "d"): 2, ("a", "e"): 48, ("b", "e"): 2, ("c", "e"): 1, ("b", "f"): 0.25, ("e", "f"): 0.5,
    }
    assert {pair: area for pair, area in found.items() if area > 1e-6} == pytest.approx(expected)


def test_common_areas_of_random_outlines(spark):
    rng = random.Random(8)
    shapes = {f"s{k}": _random_outline(rng) for k in range(6)}
    outlines = _outlines(spark, shapes.items())
    found = {(r.a, r.b): r.area for r in overlapping_outlines(outlines, "settlement", cell=1.3).collect()}
    step = 0.05
    grid = [(step * (i + 0.5), step * (j + 0.5)) for i in range(240) for j in range(240)]
    held = {name: {p for p in grid if _holds(shape, *p)} for name, shape in shapes.items()}
    for a, b in combinations(shapes, 2):
        assert found.get((a, b), 0) == pytest.approx(len(held[a] & held[b]) * step**2, abs=0.15)


def test_large_outlines_are_not_stored_once_for_each_cell(spark):
    n = 2000
    wheel = [(50 + 50 * math.cos(2 * math.pi * k / n), 50 + 50 * math.sin(2 * math.pi * k / n)) for k in range(n)]
    cells = outline_cells(_outlines(spark, [("wheel", [[_ring(*wheel)]])]), 2.0)
    stored = cells.select(F.explode("__parts").alias("p")).agg(F.sum(F.size("p.near") + F.size("p.turns")), F.count("*")).first()
    assert stored[1] > 1900 and stored[0] < 3 * n + 2 * stored[1]
