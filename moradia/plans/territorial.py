"""Territorial approach and settlement-outline checks.

Settlements are surveyed with a dwelling count and a share of dwellings
planned for removal; the removals are the territorial deficit and the
remaining dwellings the territorial inadequacy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.functions.expressions import ceil_share
from moradia.functions.geometry import UTM23S, TransverseMercator, reproject_utm_to_lonlat, utm_inverse


def territorial_by_settlement(outlines: DataFrame) -> DataFrame:
    """Per outline row: removals = ceil(dwellings * pct / 100) and the remainder.

    A null dwelling count or percentage gives null removals and remainder.
    """
    removals = ceil_share("dwellings", "removal_pct")
    return outlines.select(
        "settlement",
        "dwellings",
        "removal_pct",
        removals.alias("removals"),
        (F.col("dwellings") - removals).alias("remaining"),
    )


def territorial_estimate(outlines: DataFrame) -> DataFrame:
    """One row: municipal deficit (sum of removals) and inadequacy (remainder).

    If any outline lacks its dwelling count or percentage both totals are
    null, rather than silently skipping that settlement.
    """
    per_row = territorial_by_settlement(outlines)
    incomplete = F.count_if(F.col("dwellings").isNull() | F.col("removal_pct").isNull()) > 0
    return per_row.agg(
        F.when(~incomplete, F.coalesce(F.sum("removals"), F.lit(0))).cast("bigint").alias("deficit"),
        F.when(~incomplete, F.coalesce(F.sum("remaining"), F.lit(0))).cast("bigint").alias("inadequacy"),
    )


def outlines_lonlat(outlines: DataFrame, proj: TransverseMercator = UTM23S) -> DataFrame:
    """Outline rows with geometry reprojected from UTM metres to degrees."""
    return outlines.withColumn("geometry", reproject_utm_to_lonlat(F.col("geometry"), proj))


def outline_vertices(outlines: DataFrame, proj: TransverseMercator = UTM23S) -> DataFrame:
    """One row per outline vertex with its part, ring and vertex index and lon/lat."""
    parts = outlines.select("settlement", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("settlement", "part", F.posexplode("rings").alias("ring", "vertices"))
    vertices = rings.select("settlement", "part", "ring", F.posexplode("vertices").alias("vertex", "v"))
    lonlat = utm_inverse(F.col("v.x"), F.col("v.y"), proj)
    return vertices.select(
        "settlement",
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("vertex").cast("int"),
        lonlat["x"].alias("lon"),
        lonlat["y"].alias("lat"),
    )


def settlement_name_check(outlines: DataFrame) -> DataFrame:
    """One row per naming problem: repeated, null, blank edges, case clashes.

    Names join reports to outlines, so they must be unique and non-null; names
    that differ only by case or surrounding blanks are likely typing slips.
    """
    names = outlines.groupBy("settlement").agg(F.count(F.lit(1)).alias("n"))
    repeated = names.where(F.col("settlement").isNotNull() & (F.col("n") >= 2)).select(
        F.lit("repeated").alias("problem"), "settlement", "n"
    )
    nulls = names.where(F.col("settlement").isNull()).select(F.lit("null").alias("problem"), "settlement", "n")
    blank = names.where(
        F.col("settlement").isNotNull() & (F.col("settlement") != F.regexp_replace("settlement", r"^\s+|\s+$", ""))
    ).select(F.lit("blank_edges").alias("problem"), "settlement", "n")
    with_upper = names.where(F.col("settlement").isNotNull()).withColumn("__upper", F.upper("settlement"))
    variants = with_upper.groupBy("__upper").agg(F.count(F.lit(1)).alias("__variants"))
    clash = (
        with_upper.join(variants, "__upper")
        .where(F.col("__variants") >= 2)
        .select(F.lit("case_clash").alias("problem"), "settlement", "n")
    )
    return repeated.unionByName(nulls).unionByName(blank).unionByName(clash).select(
        "problem", "settlement", F.col("n").cast("bigint")
    )
