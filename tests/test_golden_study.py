"""The whole study over the hand-made fixture, checked against worked-out values."""

import pytest
from pyspark.sql import functions as F

import golden
from moradia.plans import geocode as G
from moradia.plans import household as H
from moradia.plans import hybrid as Y
from moradia.plans import territorial as TT
from moradia.rules import BAD, NODATA, OK

STATE = {BAD: "I", OK: "A", NODATA: "-"}


@pytest.fixture(scope="module")
def study(spark):
    persons = golden.persons(spark)
    families = H.family_rows(persons)
    units = H.need_units(families, H.homeless_units(persons), H.cohabitation_units(families))
    scored = H.score_units(units).cache()
    corrected = G.apply_point_fixes(golden.points(spark), golden.fixes(spark)).cache()
    outlines = golden.outlines(spark)
    detailed = Y.place_units_detailed(scored, corrected, outlines, reproject=False).cache()
    placed = Y.place_units(detailed)
    pairs = Y.settlement_pairs(corrected, outlines, reproject=False)
    estimates = Y.settlement_estimates(placed, outlines).cache()
    return dict(scored=scored, corrected=corrected, outlines=outlines, detailed=detailed, placed=placed, pairs=pairs, estimates=estimates)


def _states(row, cols):
    return "".join(STATE[row[c]] for c in cols)


EXPECTED_UNITS = {
    # unit_id: (family, kind, D states, I states, class)
    1: (1, "ID0", "AA---A-", "AAAAAAAAA", "Adequado"),
    2: (2, "ID0", "IA---A-", "AAAAAAAAA", "Déficit"),
    3: (3, "ID0", "AI---A-", "AAAAAAAAA", "Déficit"),
    4: (4, "ID0", "AAI--A-", "IAAAAAAAA", "Déficit"),
    5: (5, "ID0", "AAA--A-", "IAAAAAAAA", "Inadequação"),
    6: (6, "ID0", "AA--AA-", "AAAAAAAAA", "Adequado"),
    7: (7, "ID0", "AA--IA-", "AIAAAAAAI", "Déficit"),
    8: (8, "ID0", "AAA--I-", "IAAAAAAAA", "Déficit"),
    9: (9, "ID0", "-------", "---------", "Adequado"),
    10: (10, "ID0", "AA--AA-", "AAAAIAAAI", "Inadequação"),
    11: (11, "ID0", "AA---A-", "AAA-A-A--", "Adequado"),
    12: (12, "ID0", "AA---A-", "AAIIAAAAA", "Inadequação"),
    13: (13, "ID0", "AA---A-", "AAAAIIIIA", "Inadequação"),
    14: (9, "ID7", "------I", "---------", "Déficit"),
    15: (6, "ID1", "---I---", "---------", "Déficit"),
    16: (6, "ID2", "---I---", "---------", "Déficit"),
    17: (6, "ID3", "---I---", "---------", "Déficit"),
}


def test_scored_units(study):
    rows = {r["unit_id"]: r for r in study["scored"].collect()}
    assert sorted(rows) == list(range(1, 18))
    for uid, (fam, kind, d, i, cls) in EXPECTED_UNITS.items():
        r = rows[uid]
        assert (r["family_id"], r["unit_kind"]) == (fam, kind), uid
        assert _states(r, H.D_COLS) == d, uid
        assert _states(r, H.I_COLS) == i, uid
        assert r["need_class"] == cls, uid


def test_household_report(study):
    rep = {r["code"]: (r["inadequate"], r["adequate"], r["no_data"], r["share"]) for r in H.household_report(study["scored"]).collect()}
    expected = {
        "D01": (1, 11, 5), "D02": (1, 11, 5), "D06": (1, 11, 5), "D03": (1, 2, 14), "D05": (1, 2, 14),
        "D04": (3, 0, 14), "D07": (1, 0, 16), "Déficit": (9, 8, 0),
        "I01": (1, 6, 10), "I03": (1, 6, 10), "I07": (1, 6, 10), "I02": (0, 7, 10),
        "I04": (1, 5, 11), "I06": (1, 5, 11), "I08": (1, 5, 11), "I09": (1, 5, 11), "I05": (2, 5, 10),
        "Inadequação": (4, 4, 9),
    }
    assert {k: v[:3] for k, v in rep.items()} == expected
    assert rep["D04"][3] == round(3 / 9, 3)
    assert rep["I05"][3] == 0.5
    for code, (bad, ok, nd, _) in rep.items():
        assert bad + ok + nd == 17, code


def test_locate_and_place(study):
    located = G.locate_units(study["scored"], study["corrected"])
    assert located.count() == 18
    placed = study["placed"].collect()
    inside = [r for r in placed if r["location"] == "Dentro"]
    outside = [r for r in placed if r["location"] == "Fora"]
    assert len(inside) == 11 and len(outside) == 8
    by_family_kind = {(r["family_id"], r["unit_kind"]): r["policy"] for r in outside}
    assert by_family_kind[(7, "ID0")] == "1 - Provisão de Moradias"
    assert by_family_kind[(8, "ID0")] == "1 - Provisão de Moradias"
    assert by_family_kind[(9, "ID7")] == "1 - Provisão de Moradias"
    assert by_family_kind[(12, "ID0")] == "2 - Melhorias Habitacionais"
    assert by_family_kind[(10, "ID0")] == "3 - Políticas de Apoio à Locação"
    assert by_family_kind[(13, "ID0")] == "4 - Melhorias Urbanas"
    assert by_family_kind[(9, "ID0")] is None and by_family_kind[(11, "ID0")] is None
    assert all(r["policy"] is None for r in inside)
    # Unit 5 sits on an edge of A; family 99 has a point in A but no registry row.
    assert {r["settlement"] for r in inside if r["family_id"] == 5} == {"A"}
    assert {r["settlement"] for r in inside if r["family_id"] == 4} == {"A", "B"}
    assert [r["need_class"] for r in inside if r["family_id"] == 99] == [None]
    # The point in D's hole is outside.
    assert [r["location"] for r in placed if r["family_id"] == 10] == ["Fora"]


def test_estimates(study):
    est = {r["settlement"]: r for r in study["estimates"].collect()}
    expected = {"A": (4, 2, 3, 3, 7), "B": (5, 4, 0, 4, 1), "C": (1, 1, 7, 7, 93), "D": (0, 0, 5, 5, 0)}
    for name, vals in expected.items():
        r = est[name]
        got = (r["registry_units"], r["registry_deficit"], r["territorial_deficit"], r["hybrid_deficit"], r["hybrid_inadequacy"])
        assert got == vals, name


def test_territorial(study):
    r = TT.territorial_estimate(study["outlines"]).first()
    assert (r["deficit"], r["inadequacy"]) == (15, 102)


def test_hybrid_summary(study):
    rows = {r["component"]: (r["inside"], r["outside"], r["total"]) for r in Y.hybrid_summary(study["placed"], study["estimates"]).collect()}
    assert rows == {"Déficit Híbrido": (19, 3, 22), "Inadequação Híbrido": (101, 3, 104)}


def test_inside_summary(study):
    rows = Y.inside_summary(study["placed"], study["estimates"]).collect()
    assert len(rows) == 26
    plain = {r["code"]: r["inadequate"] for r in rows if r["settlement"] is None}
    assert plain["D01"] == 1 and plain["D02"] == 1 and plain["D03"] == 2 and plain["D04"] == 3 and plain["I01"] == 1
    assert all(plain[c] == 0 for c in ("D05", "D06", "D07", "I02", "I03", "I04", "I05", "I06", "I07", "I08", "I09"))
    assert plain["Déficit"] == 19 and plain["Inadequação"] == 101
    d00 = {r["settlement"]: r["inadequate"] for r in rows if r["code"] == "D00"}
    i00 = {r["settlement"]: r["inadequate"] for r in rows if r["code"] == "I00"}
    assert d00 == {"A": 3, "B": 0, "C": 7, "D": 5}
    assert i00 == {"A": 10, "B": 2, "C": 100, "D": 5}


def test_outside_summary(study):
    rows = {r["code"]: r["inadequate"] for r in Y.outside_summary(study["placed"]).collect()}
    ones = {"D05", "D06", "D07", "I03", "I04", "I06", "I07", "I08", "I09"}
    for code, n in rows.items():
        if code in ("Déficit", "Inadequação"):
            assert n == 3
        elif code == "I05":
            assert n == 2
        else:
            assert n == (1 if code in ones else 0), code


def test_settlement_report(study):
    rows = Y.settlement_report(study["placed"], study["estimates"]).collect()
    assert len(rows) == 80
    nonzero = {(r["settlement"], r["code"]): r["inadequate"] for r in rows if r["inadequate"] != 0 and r["code"][1:] not in ("00",) and r["code"] not in ("Déficit", "Inadequação")}
    assert nonzero == {("A", "D01"): 1, ("A", "D03"): 1, ("A", "I01"): 1}
    i00 = {r["settlement"]: r["inadequate"] for r in rows if r["code"] == "I00"}
    assert i00 == {"A": 7, "B": -2, "C": 93, "D": 0}
    raw = Y.settlement_report(study["placed"], study["estimates"], zero_without_inadequacy=False).collect()
    extra = {(r["settlement"], r["code"]): r["inadequate"] for r in raw if r["settlement"] in ("B", "C") and r["code"] in ("D02", "D03", "D04")}
    assert extra[("B", "D03")] == 1 and extra[("B", "D04")] == 3 and extra[("C", "D02")] == 1


def test_settlement_layer(study):
    report = Y.settlement_report(study["placed"], study["estimates"])
    layer = {r["settlement"]: r for r in Y.settlement_layer(report, study["outlines"]).collect()}
    assert layer["A"]["total"] == 10 and layer["B"]["total"] == 5 and layer["C"]["total"] == 100 and layer["D"]["total"] == 5
    assert layer["A"]["d01"] == 1 and layer["B"]["i00"] == -2


def test_settlement_layer_of_a_name_with_two_outlines(study):
    # Settlement A surveyed in two outlines: its units are the same ones in both reports.
    outlines = study["outlines"].unionByName(study["outlines"].where("settlement = 'A'").withColumn("dwellings", F.lit(20).cast("long")))
    report = Y.settlement_report(study["placed"], Y.settlement_estimates(study["placed"], outlines))
    first, second = [r for r in Y.settlement_layer(report, outlines).collect() if r["settlement"] == "A"]
    assert (first["d01"], first["d03"], first["i01"]) == (second["d01"], second["d03"], second["i01"]) == (1, 1, 1)
    # 10 and 20 dwellings, a quarter of them to be removed, against 2 units in deficit.
    assert (first["d00"], first["deficit"], first["total"]) == (second["d00"], second["deficit"], second["total"]) == (8, 8, 30)


def test_counted_rows_give_the_same_reports(study):
    units = Y.unit_counts(study["scored"])
    counts = Y.placed_counts(units, Y.placements_from_pairs(study["corrected"], study["pairs"]))
    assert counts.agg(F.sum("copies")).first()[0] == study["placed"].count()
    for report in (Y.outside_summary, Y.problem_combinations, Y.need_class_by_unit_kind, Y.policy_counts, Y.outside_class_counts):
        assert sorted(map(str, report(counts).collect())) == sorted(map(str, report(study["placed"]).collect()))
    estimates = Y.settlement_estimates(counts, study["outlines"])
    assert sorted(map(str, estimates.collect())) == sorted(map(str, study["estimates"].collect()))


def test_problem_combinations(study):
    rows = {(r["location"], r["signature"]): r["n"] for r in Y.problem_combinations(study["placed"]).collect()}
    assert rows == {
        ("Dentro", "D04"): 3, ("Dentro", "D03 I01"): 2, ("Dentro", "D01"): 1, ("Dentro", "D02"): 1, ("Dentro", "I01"): 1,
        ("Fora", "D05 I02 I09"): 1, ("Fora", "D06 I01"): 1, ("Fora", "D07"): 1, ("Fora", "I03 I04"): 1,
        ("Fora", "I05 I06 I07 I08"): 1, ("Fora", "I05 I09"): 1,
    }
    ordered = Y.problem_combinations(study["placed"]).collect()
    assert [r["n"] for r in ordered] == sorted((r["n"] for r in ordered), reverse=True)


def test_counts(study):
    placed = study["placed"]
    oc = {r["need_class"]: r["n"] for r in Y.outside_class_counts(placed).collect()}
    assert oc == {"Déficit": 3, "Inadequação": 3, "Adequado": 2, None: 0}
    pc = {r["policy"]: r["n"] for r in Y.policy_counts(placed).collect()}
    assert pc["1 - Provisão de Moradias"] == 3 and pc[None] == 2
    flags = {r["settlement"]: r["has_inadequacy"] for r in Y.settlement_has_inadequacy(placed, study["outlines"]).collect()}
    assert flags == {"A": True, "B": False, "C": False, "D": False}
    outside_fams = {r["family_id"] for r in Y.families_outside_settlements(study["scored"], study["corrected"], study["pairs"]).collect()}
    assert outside_fams == {7, 8, 9, 10, 11, 12, 13}
    overlap = Y.overlap_units(study["scored"], study["pairs"]).collect()
    assert [(r["family_id"], r["n_settlements"]) for r in overlap] == [(4, 2)]


def test_classes_partition_units(study):
    scored = study["scored"]
    assert scored.where(F.col("need_class").isNull()).count() == 0
    assert scored.groupBy("need_class").count().agg(F.sum("count")).first()[0] == scored.count()


def test_layer_by_outline_equals_layer_when_names_are_unique(study):
    report = Y.settlement_report(study["placed"], study["estimates"])
    summed = Y.settlement_layer(report, study["outlines"]).drop("geometry").collect()
    own = Y.settlement_layer_by_outline(study["placed"], study["outlines"]).drop("geometry").collect()
    assert sorted(map(tuple, summed)) == sorted(map(tuple, own))


def test_need_class_by_unit_kind_partitions_placed_rows(study):
    placed = study["placed"].collect()
    got = {(r["location"], r["unit_kind"], r["need_class"]): r["n"] for r in Y.need_class_by_unit_kind(study["placed"]).collect()}
    want: dict = {}
    for r in placed:
        key = (r["location"], r["unit_kind"], r["need_class"])
        want[key] = want.get(key, 0) + 1
    assert got == want and sum(got.values()) == len(placed)


def test_reports_list_each_group_before_its_total(study):
    d, i = [f"D0{k}" for k in range(1, 8)], [f"I0{k}" for k in range(1, 10)]
    plain = d + ["Déficit"] + i + ["Inadequação"]
    assert [r["code"] for r in H.household_report(study["scored"]).collect()] == plain
    assert [r["code"] for r in Y.outside_summary(study["placed"]).collect()] == plain
    inside = [r["code"] for r in Y.inside_summary(study["placed"], study["estimates"]).collect()]
    assert list(dict.fromkeys(inside)) == d + ["D00", "Déficit"] + i + ["I00", "Inadequação"]
    assert inside.count("D00") == study["estimates"].count()
