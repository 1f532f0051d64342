"""Results that must not depend on how large tables are stored or shuffled."""

import pytest
from pyspark.sql import functions as F

from moradia import jobs
from moradia.operators import dense_number
from moradia.plans import household as H
from moradia.schema import FAMILY_ATTRIBUTES, PERSONS


@pytest.fixture
def folder_tables(spark, data_dir, scratch):
    """The smallest tables, each stored as a folder of several part files."""
    for name in ("registry_persons", "family_points", "point_fixes", "settlement_outlines"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_streams_read_tables_stored_as_folders(spark, folder_tables):
    table = f"{folder_tables}/registry_persons.parquet"
    assert same_rows(jobs.registry_stream_ingest(spark, folder_tables), spark.read.parquet(table))
    # More files land; a restarted stream adds just these.
    spark.read.parquet(table).limit(5).write.mode("append").parquet(table)
    assert same_rows(jobs.registry_stream_ingest(spark, folder_tables), spark.read.parquet(table))
    assert same_rows(jobs.point_fix_stream_apply(spark, folder_tables), jobs.apply_point_fixes(spark, folder_tables))


def test_numbers_are_dense_without_exchange_reuse(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).select(F.xxhash64("id").alias("key"))
        n = dense_number(rows, [F.col("key")], "n", 16).agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert tuple(n) == (1, 200_000, 200_000)


def test_equal_units_are_numbered_by_several_tasks(spark):
    # Made-up families without a code, all sharing their dwelling: their added units are alike.
    rows = spark.range(40_000).select(F.lit(None).cast("bigint").alias("family_id"), F.lit(2).alias("n_families"), F.col("id").cast("double").alias("rent"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in PERSONS if f.name in FAMILY_ATTRIBUTES and f.name not in rows.columns]
    families = rows.select("*", *missing)
    units = H.need_units(families, H.homeless_units(families.limit(0).withColumn("homeless", F.lit(1))), H.cohabitation_units(H.with_row_hash(families), "family_row"))
    added = units.where("unit_kind = 'ID1'").select("unit_id", F.spark_partition_id().alias("task")).agg(F.count_distinct("task"), F.min("unit_id"), F.max("unit_id")).first()
    assert added[0] > 2 and tuple(added)[1:] == (40_001, 80_000)
