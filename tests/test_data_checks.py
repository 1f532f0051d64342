"""The data checks over a few rows, against results worked out by hand."""

from pyspark.sql import functions as F

from moradia.plans import geocode as G
from moradia.plans import quality as Q
from moradia.plans.household import family_rows
from moradia.plans.territorial import settlement_name_check
from moradia.schema import PERSONS


def _persons(spark, rows):
    """(person_id, family_id, rent, has_bathroom), every other column null."""
    few = spark.createDataFrame(rows, "person_id bigint, family_id bigint, rent double, has_bathroom string")
    return few.select(*[F.col(f.name) if f.name in few.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PERSONS])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


PEOPLE = [
    (1, 10, 100.0, "Sim"),
    (2, 10, 100.0, "Sim"),
    (3, 10, 120.0, "Sim"),  # disagrees on the rent
    (4, 11, None, "sim"),  # not a known value
    (4, 11, None, "sim"),  # delivered twice
    (5, None, 5.0, None),
    (6, None, 6.0, "Não"),
]


def test_members_who_disagree_and_repeated_rows(spark):
    persons = _persons(spark, PEOPLE)
    assert _rows(Q.family_member_conflicts(family_rows(persons))) == [(10, 2), (None, 2)]
    assert _rows(Q.duplicate_person_rows(persons)) == [(4, 11, None, 2)]


def test_quality_profile_counts_nulls_and_unknown_values(spark):
    found = {r["column_name"]: tuple(r)[1:] for r in Q.registry_quality_profile(_persons(spark, PEOPLE)).collect()}
    assert found["has_bathroom"] == (7, 1, 2)
    assert found["dwelling_type"] == (7, 7, 0)


def test_points_and_families_that_do_not_meet(spark):
    points = spark.createDataFrame(
        [(1, "10.0", (1.0, 1.0)), (2, " 10 ", (2.0, 2.0)), (3, "sem codigo", (3.0, 3.0)), (4, "77", None), (5, "12", (5.0, 5.0))],
        "point_id bigint, family_code string, geometry struct<x: double, y: double>",
    )
    fixes = spark.createDataFrame([(12, 8.0, 9.0), (12, 8.5, 9.5)], "family_id bigint, lon double, lat double")
    persons = _persons(spark, PEOPLE)
    corrected = G.apply_point_fixes(points, fixes)
    assert _rows(G.geocode_key_rejects(points)) == [(3, "sem codigo")]
    assert _rows(G.multi_point_families(corrected)) == [(10, 2), (12, 2)]
    # The unreadable code is null, as is that of persons 5 and 6.
    assert _rows(G.families_without_point(family_rows(persons), corrected)) == [(11,)]
    assert _rows(G.points_without_family(corrected, persons)) == [
        (12, 8.0, 9.0, "fix"),
        (12, 8.5, 9.5, "fix"),
        (77, None, None, "geocode"),
    ]


def test_settlement_names(spark):
    names = ["Vila", "Vila", "VILA", "Morro ", None, "Lago"]
    outlines = spark.createDataFrame([(n,) for n in names], "settlement string")
    assert _rows(settlement_name_check(outlines)) == [
        ("blank_edges", "Morro ", 1),
        ("case_clash", "VILA", 1),
        ("case_clash", "Vila", 2),
        ("null", None, 1),
        ("repeated", "Vila", 2),
    ]
