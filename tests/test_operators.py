"""Salted null-safe joins, keyed overrides and dense numbering against brute force."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moradia.operators.joins import keyed_override, null_safe_anti, null_safe_key_join, salted_full_outer_join
from moradia.operators.numbering import dense_number
from moradia.plans.household import hashed_units
from moradia.schema import FAMILY_COLUMNS, PERSONS


def _brute_full_outer(left, right):
    out = []
    matched_r = set()
    for lk, lv in left:
        hits = [(j, rv) for j, (rk, rv) in enumerate(right) if rk == lk]
        for j, rv in hits:
            matched_r.add(j)
            out.append((lk, lv, rv))
        if not hits:
            out.append((lk, lv, None))
    for j, (rk, rv) in enumerate(right):
        if j not in matched_r:
            out.append((rk, None, rv))
    return Counter(out)


def test_salted_full_outer_join_matches_brute_force(spark):
    rnd = random.Random(7)
    keys = [None, 1, 2, 3, 4, None, 1]
    left = [(rnd.choice(keys + [5]), i) for i in range(60)]
    right = [(rnd.choice(keys + [6]), 1000 + j) for j in range(40)]
    ldf = spark.createDataFrame(left, "k bigint, lv bigint")
    rdf = spark.createDataFrame(right, "k bigint, rv bigint")
    # A tiny pair budget forces salting of the null key and the frequent keys.
    joined = salted_full_outer_join(ldf, rdf, "k", left_spread="lv", pairs_per_task=3)
    got = Counter((r["k"], r["lv"], r["rv"]) for r in joined.collect())
    assert got == _brute_full_outer(left, right)


def test_null_safe_anti_keeps_rows_when_keys_hold_null(spark):
    base = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    keys = spark.createDataFrame([(None,), (1,)], "k bigint")
    assert sorted(r[0] for r in null_safe_anti(base, keys, "k").collect()) == [2]


def test_keyed_override_is_idempotent(spark):
    base = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k bigint, v string")
    fixes = spark.createDataFrame([(1, "x"), (1, "x"), (3, "y")], "k bigint, v string")
    once = keyed_override(base, fixes, "k")
    twice = keyed_override(once, fixes, "k")
    expected = Counter([(1, "x"), (1, "x"), (2, "c"), (None, "d"), (3, "y")])
    assert Counter(tuple(r) for r in once.collect()) == expected
    assert Counter(tuple(r) for r in twice.collect()) == expected


def test_dense_number_follows_global_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.randint(0, 50)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k bigint, v int").repartition(7)
    numbered = dense_number(df, [F.col("k").asc_nulls_first(), F.col("v").asc()], "n", partitions=5).collect()
    assert sorted(r["n"] for r in numbered) == list(range(1, 501))
    ordered = [(r["k"], r["v"]) for r in sorted(numbered, key=lambda r: r["n"])]
    assert ordered == sorted(rows, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))


@pytest.fixture
def shuffled_joins(spark):
    """Joins of small tables shuffle and keep their partitions, as those of large tables do."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def test_heavy_null_key_is_spread_over_tasks(spark, shuffled_joins):
    # 2000 families without a code each add one unit, alike in every column: with 500 points, one million pairs.
    rows = spark.range(2000).selectExpr("CAST(NULL AS BIGINT) AS family_id", "CAST(id AS DOUBLE) AS rent", "2 AS n_families")
    others = [F.lit(None).cast(PERSONS[c].dataType).alias(c) for c in FAMILY_COLUMNS if c not in rows.columns]
    units = hashed_units(rows.select("*", *others), spark.createDataFrame([], "family_id bigint, unit_kind string"))
    added = units.where("unit_kind = 'ID1'").select(F.col("family_id").alias("k"), F.col("unit_id").alias("lv"))
    right = spark.range(500).selectExpr("CAST(NULL AS BIGINT) AS k", "id + 100000 AS rv")
    joined = salted_full_outer_join(added, right, "k", left_spread="lv", pairs_per_task=50_000)
    per_task = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
    total = sum(r["count"] for r in per_task)
    assert total == 2000 * 500
    assert max(r["count"] for r in per_task) < total / 2


def _joins(df):
    """How many joins of each kind a plan has."""
    return Counter(re.findall(r"(SortMergeJoin|BroadcastHashJoin|BroadcastNestedLoopJoin|ShuffledHashJoin)", df._jdf.queryExecution().sparkPlan().toString()))


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_family_keys_are_shuffled_not_broadcast(spark, how):
    left, right = spark.range(10).select(F.col("id").alias("k")), spark.range(5, 20).select(F.col("id").alias("k"))
    assert _joins(null_safe_key_join(left, right, "k", how)) == {"SortMergeJoin": 1}


def test_only_the_heavy_keys_of_a_salted_join_are_broadcast(spark):
    left = spark.range(10).select(F.col("id").alias("k"), F.col("id").alias("lv"))
    right = spark.range(5, 20).select(F.col("id").alias("k"), F.col("id").alias("rv"))
    joins = _joins(salted_full_outer_join(left, right, "k", left_spread="lv"))
    # The heavy keys are found by one join for each side; pairs and the rows of one side only are three more.
    assert joins == {"BroadcastHashJoin": 2, "SortMergeJoin": 5}
