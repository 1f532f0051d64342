"""Placement by geocoder match level on hand-made points and two overlapping squares (all made up)."""

from datetime import datetime

from moradia.plans import hybrid as Y
from moradia.schema import FAMILY_POINTS, POINT_FIXES, SETTLEMENT_OUTLINES

T0 = datetime(2020, 1, 1)


def _square(x0, y0, x1, y1):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return [[[{"x": float(x), "y": float(y)} for x, y in ring]]]


def test_counts_per_source_and_match_level(spark):
    outlines = spark.createDataFrame(
        [("A", 10, 0.0, _square(0, 0, 2, 2), T0), ("B", 10, 0.0, _square(1, 1, 3, 3), T0)], SETTLEMENT_OUTLINES
    )
    points = spark.createDataFrame(
        [
            (1, "101", {"x": 1.5, "y": 1.5}, "rooftop", T0),  # inside A and B
            (2, "102", {"x": 0.5, "y": 0.5}, "rooftop", T0),  # inside A
            (3, "103", {"x": 9.0, "y": 9.0}, "rooftop", T0),  # outside
            (4, "104", {"x": 2.5, "y": 2.5}, "district_centroid", T0),  # inside B
            (5, "104", {"x": 2.5, "y": 2.5}, "district_centroid", T0),  # the same point again
            (6, "105", {"x": None, "y": 1.0}, "street", T0),  # no usable point
            (7, "106", {"x": 0.5, "y": 0.5}, None, T0),  # replaced by a fix below
        ],
        FAMILY_POINTS,
    )
    fixes = spark.createDataFrame([(106, 9.5, 9.5, T0, "s1"), (107, 1.5, 0.5, T0, "s2")], POINT_FIXES)
    got = {
        (r["source"], r["match_quality"]): (r["points"], r["inside_points"], r["containment_pairs"], r["inside_share"])
        for r in Y.placement_by_match_quality(points, fixes, outlines, reproject=False).collect()
    }
    assert got == {
        ("geocode", "rooftop"): (3, 2, 3, 0.667),
        ("geocode", "district_centroid"): (2, 2, 2, 1.0),
        ("geocode", "street"): (1, 0, 0, 0.0),
        ("fix", None): (2, 1, 1, 0.5),
    }


def test_registry_coverage_shares(spark):
    # Made-up per-outline estimates: (settlement, dwellings, registry_units).
    estimates = spark.createDataFrame(
        [("a", 16, 8), ("b", 3, 1), ("c", 3, 2), ("d", 16, 1), ("e", None, 4), ("f", 0, 0), ("g", 5, 7)],
        "settlement string, dwellings bigint, registry_units bigint",
    )
    got = {r["settlement"]: r["coverage"] for r in Y.registry_coverage(estimates).collect()}
    # 1/16 = 0.0625 is a tie at three places and goes to the even 0.062.
    assert got == {"a": 0.5, "b": 0.333, "c": 0.667, "d": 0.062, "e": None, "f": None, "g": 1.4}
