"""Indicator rules, one row per case: every category, both sides of each threshold, nulls."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moradia.functions.expressions import ceil_share, family_code_to_id, keyword_match, problem_signature, safe_ratio, share
from moradia.plans import household as H
from moradia.rules import BAD, DEFAULT_RULES as R, NODATA, OK
from moradia.schema import FAMILY_COLUMNS, PERSONS

BASE = dict(
    family_id=1, area_type="Urbanas", dwelling_type="Particular permanente", wall_material="Palha",
    floor_material="Cimento", address_extra="CASA", n_persons=2, n_bedrooms=1, n_rooms=4, n_families=1,
    rent=0.0, income=1000.0, has_bathroom="Sim", has_piped_water="Sim", sewage="Fossa séptica",
    water_supply="Rede geral de distribuição", lighting="Vela", refuse="É coletado indiretamente",
)


def _state(spark, code, **changes):
    row = {**BASE, **changes}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PERSONS.fields if f.name in FAMILY_COLUMNS)
    df = spark.createDataFrame([tuple(row[c] for c in FAMILY_COLUMNS)], schema)
    return H.family_indicator(df, code).first()["state"]


CATEGORY_CASES = [
    ("D01", "dwelling_type", R.dwelling_bad, R.dwelling_ok),
    ("D02", "wall_material", R.wall_bad, R.wall_ok),
    ("I03", "floor_material", R.floor_bad, R.floor_ok),
    ("I05", "sewage", R.sewage_bad, R.sewage_ok),
    ("I07", "lighting", R.lighting_bad, R.lighting_ok),
    ("I06", "water_supply", R.water_bad, R.water_ok),
    ("I08", "refuse", R.refuse_bad, R.refuse_ok),
]


@pytest.mark.parametrize("code,column,bad,ok", CATEGORY_CASES)
def test_category_indicators(spark, code, column, bad, ok):
    for v in bad:
        assert _state(spark, code, **{column: v}) == BAD, v
    for v in ok:
        assert _state(spark, code, **{column: v}) == OK, v
    assert _state(spark, code, **{column: None}) == NODATA
    assert _state(spark, code, **{column: "valor desconhecido"}) == NODATA


def test_exact_text_matters(spark):
    assert _state(spark, "D02", wall_material="Outro material") == NODATA
    assert _state(spark, "I03", floor_material="Outro Material") == NODATA
    assert _state(spark, "I02", has_bathroom="sim") == NODATA
    assert _state(spark, "I02", has_bathroom="Nao") == NODATA
    assert _state(spark, "I04", area_type="Urbanas ", has_piped_water="Não") == NODATA
    assert _state(spark, "I04", area_type="URBANAS", has_piped_water="Não") == NODATA


def test_urban_only_indicators(spark):
    assert _state(spark, "I04", has_piped_water="Não") == BAD
    assert _state(spark, "I04", has_piped_water="Sim") == OK
    assert _state(spark, "I04", area_type="Rurais", has_piped_water="Não") == NODATA
    assert _state(spark, "I06", area_type="Rurais", water_supply="Cisterna") == NODATA
    assert _state(spark, "I08", area_type=None, refuse="Tem outro destino") == NODATA


def test_density_thresholds(spark):
    assert _state(spark, "I01", n_persons=3, n_bedrooms=1) == BAD
    assert _state(spark, "I01", n_persons=5, n_bedrooms=2) == OK
    assert _state(spark, "I01", n_persons=2, n_bedrooms=0) == BAD  # positive over zero is infinite
    assert _state(spark, "I01", n_persons=0, n_bedrooms=0) == NODATA  # 0/0 has no density
    assert _state(spark, "I01", n_persons=None) == NODATA
    assert _state(spark, "D03", n_persons=3, address_extra="AP 12") == BAD
    assert _state(spark, "D03", n_persons=3, address_extra="CAPELA") == BAD
    assert _state(spark, "D03", n_persons=3, address_extra="ap 12") == OK
    assert _state(spark, "D03", n_persons=3, address_extra=None) == NODATA
    assert _state(spark, "D03", n_persons=2, address_extra="AP 12") == NODATA


def test_rent_rules(spark):
    assert _state(spark, "I09", rent=300.0, income=1000.0) == BAD
    assert _state(spark, "I09", rent=299.0, income=1000.0) == OK
    assert _state(spark, "I09", rent=100.0, income=0.0) == BAD
    assert _state(spark, "I09", rent=-5.0, income=0.0) == OK
    assert _state(spark, "I09", rent=0.0, income=0.0) == NODATA
    assert _state(spark, "I09", rent=None) == NODATA
    assert _state(spark, "D05", rent=100.0) == OK
    assert _state(spark, "D05", rent=100.0, has_bathroom="Não") == BAD
    assert _state(spark, "D05", rent=100.0, area_type="Rurais") == NODATA
    assert _state(spark, "D05", rent=0.0, has_bathroom="Não") == NODATA
    assert _state(spark, "D05", rent=-10.0, has_bathroom="Não") == NODATA


def test_rooms(spark):
    assert _state(spark, "D06", n_rooms=1) == BAD
    assert _state(spark, "D06", n_rooms=0) == BAD
    assert _state(spark, "D06", n_rooms=2) == OK
    assert _state(spark, "D06", n_rooms=None) == NODATA


def test_keywords(spark):
    df = spark.createDataFrame([("CAPELA",), ("BARRO",), ("ap 1",), ("fundos",), ("Edícula",), (None,), ("CDHU 3",)], "t string")
    got = [r[0] for r in df.select(keyword_match("t", R.shared_lot_keywords)).collect()]
    assert got == [True, True, False, False, False, None, True]


def test_family_code_to_id(spark):
    codes = ["20000001234", " 20000001234 ", "20000001234.0", "2.0000001234e+10", "sem codigo", None, "1.5", "", "1e30", "-7", "12.50"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(family_code_to_id(F.col("c"))).collect()]
    assert got == [20000001234, 20000001234, 20000001234, 20000001234, None, None, None, None, None, -7, None]


def test_ceil_share_and_share(spark):
    df = spark.createDataFrame([(100, 7.0), (60, 33.3), (10, 25.0), (None, 5.0), (5, None)], "n bigint, p double")
    assert [r[0] for r in df.select(ceil_share("n", "p")).collect()] == [7, 20, 3, None, None]
    ties = spark.createDataFrame([(1003, 2000), (1, 8), (3, 8), (0, 0), (2, 3)], "a bigint, b bigint")
    assert [r[0] for r in ties.select(share("a", "b")).collect()] == [0.502, 0.125, 0.375, None, 0.667]


def test_signature(spark):
    df = spark.createDataFrame([(BAD, OK, BAD), (OK, OK, NODATA), (None, None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(problem_signature(["A", "B", "C"], ["a", "b", "c"])).collect()]
    assert got == ["A C", "", ""]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=20))
def test_safe_ratio_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a int, b int")
    got = [r[0] for r in df.select(safe_ratio("a", "b")).collect()]
    for (a, b), g in zip(pairs, got):
        if a is None or b is None or (a == 0 and b == 0):
            assert g is None
        elif b == 0:
            assert g == (math.inf if a > 0 else -math.inf)
        else:
            assert g == a / b
