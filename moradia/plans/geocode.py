"""Geocoding: normalise family codes, apply manual fixes, attach points to units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.functions.expressions import family_code_to_id
from moradia.operators.joins import keyed_override, null_safe_anti, salted_full_outer_join
from moradia.plans.household import INDICATOR_COLS

SOURCE_GEOCODE = "geocode"
SOURCE_FIX = "fix"

# Columns of a located unit, as written to the located-units table.
LOCATED_COLUMNS = ("family_id", "unit_kind", "need_class") + INDICATOR_COLS + ("x", "y")


def normalize_family_codes(points: DataFrame) -> DataFrame:
    """(point_id, family_code, family_id): the geocoder's text code read as a number."""
    return points.select("point_id", "family_code", family_code_to_id(F.col("family_code")).alias("family_id"))


def geocode_key_rejects(points: DataFrame) -> DataFrame:
    """Points whose family code cannot be read as a number (null codes included)."""
    return normalize_family_codes(points).where(F.col("family_id").isNull()).select("point_id", "family_code")


def geocoded_points(points: DataFrame) -> DataFrame:
    """Geocoder points as (family_id, x, y, source='geocode'); null geometry gives null x, y."""
    return points.select(
        family_code_to_id(F.col("family_code")).alias("family_id"),
        F.col("geometry.x").alias("x"),
        F.col("geometry.y").alias("y"),
        F.lit(SOURCE_GEOCODE).alias("source"),
    )


def fix_points(fixes: DataFrame) -> DataFrame:
    """Manual fixes as (family_id, x=lon, y=lat, source='fix')."""
    return fixes.select(
        "family_id", F.col("lon").alias("x"), F.col("lat").alias("y"), F.lit(SOURCE_FIX).alias("source")
    )


def apply_point_fixes(points: DataFrame, fixes: DataFrame) -> DataFrame:
    """Corrected points (family_id, x, y, source).

    A manual fix replaces every geocoded point of its family (null matching
    null) and adds families the geocoder missed; repeated fixes all stay.
    The set of fixed families is de-duplicated before the anti join, so a
    family fixed many times does not multiply work.
    """
    return keyed_override(geocoded_points(points), fix_points(fixes), "family_id")


def multi_point_families(corrected: DataFrame) -> DataFrame:
    """Families (null included) with two or more corrected points."""
    return (
        corrected.groupBy("family_id")
        .agg(F.count(F.lit(1)).alias("n_points"))
        .where(F.col("n_points") >= 2)
    )


def families_without_point(families: DataFrame, corrected: DataFrame) -> DataFrame:
    """Registry families (null included) with no corrected point at all."""
    return null_safe_anti(families.select("family_id").distinct(), corrected.select("family_id").distinct(), "family_id")


def points_without_family(corrected: DataFrame, persons: DataFrame) -> DataFrame:
    """Corrected points whose family code has no registry row."""
    return null_safe_anti(corrected, persons.select("family_id").distinct(), "family_id")


def locate_units(scored: DataFrame, corrected: DataFrame, keep_unit_id: bool = False) -> DataFrame:
    """Full outer join of scored units with corrected points on family_id.

    One row per (unit, point of its family); units without a point keep null
    coordinates and points without a unit keep null unit columns. Null codes
    match each other, which can multiply many rows of one key, so the join
    salts keys whose product is large (see :func:`salted_full_outer_join`).
    """
    units = scored.select("unit_id", "family_id", "unit_kind", "need_class", *INDICATOR_COLS)
    pts = corrected.withColumnRenamed("source", "point_source")
    located = salted_full_outer_join(units, pts, "family_id", left_spread="unit_id")
    cols = list(LOCATED_COLUMNS) + ["point_source"]
    if keep_unit_id:
        cols = ["unit_id"] + cols
    return located.select(*cols)
