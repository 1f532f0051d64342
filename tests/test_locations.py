"""Location reviews, consolidated families and published reports against plain Python over the same tables."""

import csv
import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moradia import jobs
from moradia.functions.geometry import utm_forward_py
from moradia.plans import household as H
from moradia.plans.locations import neighbour_scores
from moradia.schema import FAMILY_ATTRIBUTES, PERSONS
from moradia.sources.regional_csv import write_partitioned_csv


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def rows_of(spark, folder, job):
    return getattr(jobs, job)(spark, folder).collect()


def need_by_family(spark, folder):
    need = defaultdict(Counter)
    for r in rows_of(spark, folder, "score_units"):
        need[r.family_id][r.need_class] += 1
    return need


def test_estimate_bridge_counts_real_rows(spark, folder):
    household = Counter(r.need_class for r in rows_of(spark, folder, "score_units"))
    located = Counter(r.need_class for r in rows_of(spark, folder, "locate_families"))
    placed = Counter((r.need_class, r.location) for r in rows_of(spark, folder, "place_units"))
    hybrid = {r.component: r.total for r in rows_of(spark, folder, "hybrid_estimate")}
    found = {r.component: r for r in rows_of(spark, folder, "estimate_bridge")}
    assert set(found) == set(hybrid)
    for component, name in (("Déficit Híbrido", "Déficit"), ("Inadequação Híbrido", "Inadequação")):
        r = found[component]
        inside, outside = placed[name, "Dentro"], placed[name, "Fora"]
        assert (r.household, r.point_copies) == (household[name], located[name] - household[name])
        assert (r.inside, r.outside, r.hybrid) == (inside, outside, hybrid[component])
        assert r.household + r.point_copies - r.dropped_points + r.overlap_copies == inside + outside
        assert r.territorial_change == r.hybrid - inside - outside
        assert min(r.point_copies, r.dropped_points, r.overlap_copies) >= 0


def test_overlapping_settlements(spark, folder):
    need = need_by_family(spark, folder)
    # Each point's settlements; names that occur twice are told apart by their rows' order, so skip them.
    names = Counter(r.settlement for r in jobs.read_outlines(spark, folder).collect())
    holders, points = defaultdict(set), Counter()
    for r in rows_of(spark, folder, "point_in_settlement"):
        holders[r.family_id, r.x, r.y, r.source].add(r.settlement)
    for r in rows_of(spark, folder, "apply_point_fixes"):
        points[r.family_id, r.x, r.y, r.source] += 1
    units, deficit = Counter(), Counter()
    for point, settlements in holders.items():
        for a in settlements:
            for b in settlements:
                if a < b:
                    units[a, b] += points[point] * sum(need[point[0]].values())
                    deficit[a, b] += points[point] * need[point[0]]["Déficit"]
    found = {(r.settlement_a, r.settlement_b): r for r in rows_of(spark, folder, "settlement_overlap_pairs")}
    assert all(a <= b and r.shared_m2 >= 0 for (a, b), r in found.items()) and len(found) > 5
    for pair in set(units) | set(found):
        if names[pair[0]] == names[pair[1]] == 1:
            assert (found[pair].units, found[pair].deficit_units) == (units[pair], deficit[pair])


def test_families_near_settlements(spark, small):
    outlines = []
    for r in jobs.read_outlines(spark, small).collect():
        edges = [[(ring[i - 1], ring[i]) for ring in part for i in range(len(ring))] for part in r.geometry]
        corners = [v for part in r.geometry for ring in part for v in ring]
        box = min(v.x for v in corners), min(v.y for v in corners), max(v.x for v in corners), max(v.y for v in corners)
        outlines.append((r.settlement, edges, box))

    def to_edge(a, b, x, y):
        dx, dy = b.x - a.x, b.y - a.y
        t = max(0, min(1, ((x - a.x) * dx + (y - a.y) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        return math.hypot(x - a.x - t * dx, y - a.y - t * dy)

    need, near, inside = need_by_family(spark, small), [], set()
    for r in rows_of(spark, small, "apply_point_fixes"):
        if r.x is None or r.y is None or abs(r.y) >= 90:
            continue
        x, y = utm_forward_py(r.x, r.y)
        for name, parts, (x0, y0, x1, y1) in outlines:
            if x0 - 50 <= x <= x1 + 50 and y0 - 50 <= y <= y1 + 50:
                left = lambda a, b: (a.y > y) != (b.y > y) and a.x + (y - a.y) * (b.x - a.x) / (b.y - a.y) < x
                distance = min(to_edge(a, b, x, y) for edges in parts for a, b in edges)
                if distance <= 0.01 or any(sum(left(a, b) for a, b in edges) % 2 for edges in parts):
                    inside.add(r.family_id)
                elif distance <= 50:
                    near.append((r.family_id, r.x, r.y, name, distance))
    expected = sorted(
        (*row, need[row[0]]["Déficit"], need[row[0]]["Inadequação"]) for row in near if row[0] not in inside
    )
    found = sorted(map(tuple, rows_of(spark, small, "families_near_settlements")))
    assert len(expected) > 5 and [r[:4] + r[5:] for r in found] == [r[:4] + r[5:] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected], abs=1e-4)


def area_of(spark, folder):
    corners = jobs.reproject_outlines(spark, folder).agg(F.min("lon"), F.max("lon"), F.min("lat"), F.max("lat")).first()
    return corners[0] - 0.5, corners[1] + 0.5, corners[2] - 0.5, corners[3] + 0.5


def test_hotspots(spark, folder):
    west, east, south, north = area_of(spark, folder)
    cells = defaultdict(set)
    for r in rows_of(spark, folder, "place_units"):
        if r.location == "Fora" and r.need_class in ("Déficit", "Inadequação") and None not in (r.x, r.y):
            if west <= r.x <= east and south <= r.y <= north:
                cells[math.floor(r.x * 500), math.floor(r.y * 500)].add(r.family_id)
    values = {cell: len(families) for cell, families in cells.items()}
    n, mean = len(values), sum(values.values()) / len(values)
    deviation = math.sqrt(sum((v - mean) ** 2 for v in values.values()) / n)
    found = {(r.cell_x, r.cell_y): r for r in rows_of(spark, folder, "outside_need_hotspots")}
    assert {cell: r.families for cell, r in found.items()} == values
    for (x, y), r in found.items():
        around = [values[x + i, y + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in values]
        w = len(around)
        z = (sum(around) - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1)))
        assert r.z == pytest.approx(z) and r.hotspot == (z > 1.96)


def test_neighbour_scores_worked_by_hand(spark):
    cells = lambda *rows: spark.createDataFrame(rows, "cell_x bigint, cell_y bigint, n bigint")
    # Two neighbours and one cell apart: mean 3, variance 14/3.
    z = 3 / math.sqrt(14 / 3)
    found = {(r.cell_x, r.cell_y): r.z for r in neighbour_scores(cells((0, 0, 1), (1, 1, 2), (5, 5, 6)), "n").collect()}
    assert found == {(0, 0): pytest.approx(-z), (1, 1): pytest.approx(-z), (5, 5): pytest.approx(z)}
    alike = neighbour_scores(cells((0, 0, 4), (7, 7, 4)), "n").collect()
    alone = neighbour_scores(cells((0, 0, 4)), "n").collect()
    assert [(r.z, r.hotspot) for r in alike + alone] == [(None, False)] * 3
    assert neighbour_scores(cells(), "n").count() == 0


def test_worklist(spark, folder):
    west, east, south, north = area_of(spark, folder)
    codes = {r.point_id: r.family_id for r in rows_of(spark, folder, "family_code_normalize")}
    points, fixed = defaultdict(list), defaultdict(list)
    for r in jobs.read_points(spark, folder).collect():
        place = (r.geometry.x, r.geometry.y) if r.geometry else (None, None)
        points[codes[r.point_id]].append((*place, r.match_quality == "district_centroid"))
    for r in jobs.read_fixes(spark, folder).collect():
        fixed[r.family_id].append((r.lon, r.lat, False))
    points.update(fixed)

    def reason(family):
        if family not in points:
            return "no_point"
        whole = [p for p in points[family] if None not in p[:2]]
        held = [p for p in whole if west <= p[0] <= east and south <= p[1] <= north]
        return "no_coordinates" if not whole else "outside_area" if not held else "coarse" if all(p[2] for p in held) else None

    need = need_by_family(spark, folder)
    expected = {(f, reason(f), n["Déficit"], n["Inadequação"]) for f, n in need.items() if f is not None and reason(f)}
    found = [tuple(r) for r in rows_of(spark, folder, "point_correction_worklist")]
    assert set(found) == expected and len(found) == len(expected)
    assert [r[2:] for r in found] == sorted((r[2:] for r in found), reverse=True)


def test_consolidated_families(spark, folder):
    latest = defaultdict(dict)
    for r in jobs.read_persons(spark, folder).collect():
        for c in FAMILY_ATTRIBUTES:
            if r.family_id is not None:
                value = latest[r.family_id].setdefault(c, None)
                if r[c] is not None and (value is None or value[0] < (r.updated_at, r.person_id)):
                    latest[r.family_id][c] = (r.updated_at, r.person_id), r[c]
    variants = Counter(r.family_id for r in rows_of(spark, folder, "family_rows"))
    found = jobs.consolidated_families(spark, folder)
    merged = found.collect()
    assert len(merged) == len(latest)
    for r in merged:
        assert all(r[c] == (value and value[1]) for c, value in latest[r.family_id].items())
        assert r.variants == variants[r.family_id]
    scored = H.score_units(found.select("family_id", *FAMILY_ATTRIBUTES, F.lit("ID0").alias("unit_kind"), F.lit(1).alias("unit_id")))
    assert {(r.family_id, r.need_class) for r in scored.collect()} == {(r.family_id, r.need_class) for r in merged}


def test_conflicting_members_complete_each_other(spark):
    from datetime import datetime

    blank = dict.fromkeys([f.name for f in PERSONS])
    day = lambda d: datetime(2020, 1, d)
    rows = [
        dict(person_id=1, family_id=7, updated_at=day(1), rent=100.0, n_rooms=1, sewage="x"),
        dict(person_id=2, family_id=7, updated_at=day(3), rent=None, n_rooms=4, sewage="y"),
        dict(person_id=3, family_id=7, updated_at=day(3), rent=None, n_rooms=5),  # of equal times the greater number counts
        dict(person_id=1, family_id=7, updated_at=day(1), rent=100.0, n_rooms=1, sewage="x"),
        dict(person_id=4, family_id=None, updated_at=day(9), rent=1.0),
    ]
    persons = spark.createDataFrame([{**blank, "source_file": "a", **r} for r in rows], PERSONS)
    (r,) = H.consolidated_families(persons).collect()
    assert (r.family_id, r.rent, r.n_rooms, r.sewage, r.income, r.variants) == (7, 100.0, 5, "y", None, 3)


def test_published_reports_stand_in_printed_order(spark, small):
    lines = rows_of(spark, small, "publish_component_reports")
    order = {name: k for k, name in enumerate(("domiciliar", "dentro", "fora", "nucleos"))}
    keys = [(order[r.report], (r.settlement or "") if r.report == "nucleos" else "", r.position) for r in lines]
    assert keys == sorted(keys)
    parts = {name: [r for r in lines if r.report == name] for name in order}
    for name, job in (("domiciliar", "household_needs_report"), ("dentro", "inside_summary"), ("fora", "outside_summary"), ("nucleos", "settlement_report")):
        own = rows_of(spark, small, job)
        assert Counter(tuple(r) for r in own) == Counter(tuple(r[c] for c in own[0].__fields__) for r in parts[name])
    assert [r.position for r in parts["fora"]] == [*range(1, 8), *range(9, 19), 20]


def test_files_of_each_key_follow_the_order(spark, scratch):
    rows = [(f"k{i % 7}", (i * 37) % 100, "NA" if i % 3 else None) for i in range(100)]
    write_partitioned_csv(spark.createDataFrame(rows, "key string, place int, note string").selectExpr("*", "place AS shown"), f"{scratch}/out", "key", order="place")
    files = list(Path(scratch).glob("out/key=*/*.csv"))
    assert len(files) == 7
    for file in files:
        with open(file, newline="") as text:
            found = list(csv.DictReader(text, delimiter=";"))
        assert [int(r["shown"]) for r in found] == sorted(int(r["shown"]) for r in found) and "place" not in found[0]
