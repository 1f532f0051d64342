"""Physical plans keep to the intended strategies."""

import golden
from moradia.plans import geocode as G
from moradia.plans import household as H
from moradia.plans import hybrid as Y

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_placement_plan_has_no_nested_loop_or_python(spark):
    persons = golden.persons(spark)
    families = H.family_rows(persons)
    scored = H.score_units(H.need_units(families, H.homeless_units(persons), H.cohabitation_units(families)))
    corrected = G.apply_point_fixes(golden.points(spark), golden.fixes(spark))
    placed = Y.place_units_detailed(scored, corrected, golden.outlines(spark), reproject=False)
    plan = _plan(placed)
    for name in FORBIDDEN:
        assert name not in plan, name
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_spatial_join_is_an_equi_join_on_cells(spark):
    corrected = G.apply_point_fixes(golden.points(spark), golden.fixes(spark))
    pairs = Y.settlement_pairs(corrected, golden.outlines(spark), reproject=False)
    plan = _plan(pairs)
    assert "__cell" in plan and "HashJoin" in plan
    for name in FORBIDDEN:
        assert name not in plan, name


def test_household_report_is_one_aggregate(spark):
    persons = golden.persons(spark)
    families = H.family_rows(persons)
    scored = H.score_units(H.need_units(families, H.homeless_units(persons), H.cohabitation_units(families)))
    plan = _plan(H.household_report(scored))
    for name in FORBIDDEN:
        assert name not in plan, name
    assert "Generate stack" in plan or "stack(" in plan


def test_match_quality_report_keeps_the_spatial_hash_join(spark):
    df = Y.placement_by_match_quality(golden.points(spark), golden.fixes(spark), golden.outlines(spark), reproject=False)
    plan = _plan(df)
    assert "__cell" in plan and "HashJoin" in plan
    for name in FORBIDDEN:
        assert name not in plan, name
