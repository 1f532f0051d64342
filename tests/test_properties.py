"""Invariants of the method on random registries and on the odd-rows tables."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moradia import jobs
from moradia.plans import household as H
from moradia.rules import DEFAULT_RULES as R
from moradia.schema import PERSONS

# Random registry rows, made up for the tests: categories mix known values,
# unknown spellings and nulls.
text = lambda values: st.one_of(st.none(), st.sampled_from(list(values) + ["valor estranho", "sim"]))
person = st.fixed_dictionaries(
    dict(
        family_id=st.one_of(st.none(), st.integers(1, 6)),
        area_type=text((R.urban, R.rural)),
        dwelling_type=text(R.dwelling_bad + R.dwelling_ok),
        wall_material=text(R.wall_bad + R.wall_ok),
        floor_material=text(R.floor_bad + R.floor_ok),
        address_extra=st.one_of(st.none(), st.sampled_from(["AP 3", "CASA", "fundos", "BARRACO 2", " "])),
        n_persons=st.one_of(st.none(), st.integers(0, 8)),
        n_bedrooms=st.one_of(st.none(), st.integers(0, 3)),
        n_rooms=st.one_of(st.none(), st.integers(0, 5)),
        n_families=st.one_of(st.none(), st.integers(0, 6)),
        rent=st.one_of(st.none(), st.sampled_from([0.0, 50.0, 300.0, -10.0])),
        income=st.one_of(st.none(), st.sampled_from([0.0, 100.0, 1000.0])),
        has_bathroom=text((R.yes, R.no)),
        has_piped_water=text((R.yes, R.no)),
        sewage=text(R.sewage_bad + R.sewage_ok),
        water_supply=text(R.water_bad + R.water_ok),
        lighting=text(R.lighting_bad + R.lighting_ok),
        refuse=text(R.refuse_bad + R.refuse_ok),
        homeless=st.one_of(st.none(), st.integers(0, 1)),
    )
)


@settings(max_examples=8, deadline=None)
@given(st.lists(person, min_size=1, max_size=25))
def test_report_counts_partition_units(spark, rows):
    full = [dict(person_id=i, updated_at=None, source_file="lote.xlsx", **r) for i, r in enumerate(rows)]
    persons = spark.createDataFrame(full, PERSONS)
    families = H.family_rows(persons)
    units = H.need_units(families, H.homeless_units(persons), H.cohabitation_units(families))
    scored = H.score_units(units).cache()
    n = scored.count()
    assert sorted(r[0] for r in scored.select("unit_id").collect()) == list(range(1, n + 1))
    classes = scored.groupBy("need_class").count().collect()
    assert sum(r["count"] for r in classes) == n and all(r["need_class"] is not None for r in classes)
    for r in H.household_report(scored).collect():
        assert r["inadequate"] + r["adequate"] + r["no_data"] == n, r["code"]
    scored.unpersist()


def test_reconciliation_identity(spark, data_dir):
    est = jobs.settlement_estimates(spark, f"{data_dir}/odd")
    bad = est.where(
        F.col("hybrid_deficit") + F.col("hybrid_inadequacy")
        != F.greatest(F.coalesce(F.col("dwellings"), F.lit(0)), F.col("registry_units"))
    )
    assert bad.count() == 0
    assert est.where(F.col("hybrid_deficit") < F.col("registry_deficit")).count() == 0


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    folder = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, jobs.household_needs_report(spark, folder).collect()))
        b = sorted(map(tuple, jobs.hybrid_estimate(spark, folder).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert sorted(map(tuple, jobs.household_needs_report(spark, folder).collect())) == a
        assert sorted(map(tuple, jobs.hybrid_estimate(spark, folder).collect())) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
