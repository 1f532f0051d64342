"""Repaired answers, open data and the correction for unlocated families, against plain Python."""

from collections import Counter, defaultdict

import pytest

from moradia import jobs
from moradia.plans.quality import repaired_answers
from moradia.rules import CODES
from moradia.schema import PERSONS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def test_misspelt_answers_get_the_known_wording(spark):
    # Made-up answers: each row's column, the answer, and what it should become.
    cases = [
        ("area_type", "URBANAS", "Urbanas"),
        ("area_type", "  Urbanas\n", "Urbanas"),
        ("has_bathroom", "Nao", "Não"),
        ("has_bathroom", "Não", "Não"),
        ("has_bathroom", "Não informado", "Não informado"),
        ("has_bathroom", "  ", "  "),
        ("has_bathroom", None, None),
        ("wall_material", "Outro material", "Outro Material"),
        ("floor_material", "Outro Material", "Outro material"),
        ("floor_material", "ceramica,  LAJOTA ou pedra", "Cerâmica, lajota ou pedra"),
        ("sewage", "Fossa séptica", "Fossa séptica"),
    ]
    blank = dict.fromkeys([f.name for f in PERSONS])
    rows = [{**blank, "person_id": i, "source_file": "a", column: answer} for i, (column, answer, _) in enumerate(cases)]
    once = repaired_answers(spark.createDataFrame(rows, PERSONS))
    for r in once.collect():
        column, answer, expected = cases[r.person_id]
        assert (r[column], r.repaired) == (expected, int(answer != expected)), answer
    assert repaired_answers(once.drop("repaired")).where("repaired > 0").count() == 0


def test_open_data_groups_hold_five_families(spark, folder):
    rows = []
    for r in jobs.place_units(spark, folder).collect():
        if r.need_class is not None:
            signature = " ".join(c for c in CODES if r[c.lower()] == "Inadequado")
            rows.append((r.family_id, (r.location, r.settlement, r.need_class, signature)))
    expected = {}
    for level, cut in ((1, lambda k: k), (2, lambda k: (*k[:3], None)), (3, lambda k: (k[0], None, k[2], None))):
        groups = defaultdict(list)
        for family, key in rows:
            groups[cut(key)].append((family, key))
        rows = []
        for key, members in groups.items():
            families = len({family for family, _ in members})
            if families >= 5:
                expected[level, *key] = families, len(members)
            else:
                rows += members
    found = jobs.open_need_data(spark, folder).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in found} == expected and len(found) == len(expected)


def test_located_families_stand_for_the_others(spark, folder):
    unlocated = {r.family_id for r in jobs.point_correction_worklist(spark, folder).collect()}
    rows = [r for r in jobs.place_units(spark, folder).collect() if r.need_class is not None]
    everyone = Counter(r.need_class for r in rows)
    located = Counter(r.need_class for r in rows if r.family_id not in unlocated)
    n, h, outside = Counter(), Counter(), Counter()
    for r in rows:
        if r.family_id in unlocated and located[r.need_class]:
            continue
        weight = everyone[r.need_class] / located[r.need_class] if located[r.need_class] else 1
        if r.location == "Fora":
            outside[r.need_class] += weight
        else:
            n[r.settlement] += weight
            h[r.settlement] += weight * (r.need_class == "Déficit")
    d_in = i_in = 0
    for r in jobs.settlement_estimates(spark, folder).collect():
        d0 = max(h[r.settlement], r.territorial_deficit)
        d_in, i_in = d_in + d0, i_in + max(r.dwellings or 0, n[r.settlement]) - d0
    published = {r.component: r.total for r in jobs.hybrid_estimate(spark, folder).collect()}
    found = {r.component: tuple(r)[1:] for r in jobs.unlocated_families_correction(spark, folder).collect()}
    for component, inside, name in (("Déficit Híbrido", d_in, "Déficit"), ("Inadequação Híbrido", i_in, "Inadequação")):
        expected = (inside, outside[name], inside + outside[name], published[component])
        assert found[component] == pytest.approx(expected)
