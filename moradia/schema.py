"""Declared schemas of the input tables and of the main intermediate tables.

Every reader uses these instead of schema inference, so a malformed file fails
loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 family-level attributes that repeat on every member's row.
FAMILY_ATTRIBUTES = (
    "area_type",
    "dwelling_type",
    "wall_material",
    "floor_material",
    "address_extra",
    "n_persons",
    "n_bedrooms",
    "n_rooms",
    "n_families",
    "rent",
    "income",
    "has_bathroom",
    "has_piped_water",
    "sewage",
    "water_supply",
    "lighting",
    "refuse",
)

# Columns that identify one family row.
FAMILY_COLUMNS = ("family_id",) + FAMILY_ATTRIBUTES

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# Multi-polygon: parts, then rings (first outer, then holes), then vertices.
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

PERSONS = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("family_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("area_type", T.StringType()),
        T.StructField("dwelling_type", T.StringType()),
        T.StructField("wall_material", T.StringType()),
        T.StructField("floor_material", T.StringType()),
        T.StructField("address_extra", T.StringType()),
        T.StructField("n_persons", T.IntegerType()),
        T.StructField("n_bedrooms", T.IntegerType()),
        T.StructField("n_rooms", T.IntegerType()),
        T.StructField("n_families", T.IntegerType()),
        T.StructField("rent", T.DoubleType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("has_bathroom", T.StringType()),
        T.StructField("has_piped_water", T.StringType()),
        T.StructField("sewage", T.StringType()),
        T.StructField("water_supply", T.StringType()),
        T.StructField("lighting", T.StringType()),
        T.StructField("refuse", T.StringType()),
        T.StructField("homeless", T.IntegerType()),
    ]
)

FAMILY_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("family_code", T.StringType()),
        T.StructField("geometry", POINT),
        T.StructField("match_quality", T.StringType()),
        T.StructField("geocoded_at", T.TimestampType()),
    ]
)

POINT_FIXES = T.StructType(
    [
        T.StructField("family_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("fixed_at", T.TimestampType()),
        T.StructField("fixed_by", T.StringType()),
    ]
)

SETTLEMENT_OUTLINES = T.StructType(
    [
        T.StructField("settlement", T.StringType()),
        T.StructField("dwellings", T.LongType()),
        T.StructField("removal_pct", T.DoubleType()),
        T.StructField("geometry", MULTIPOLYGON),
        T.StructField("surveyed_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "registry_persons": PERSONS,
    "family_points": FAMILY_POINTS,
    "point_fixes": POINT_FIXES,
    "settlement_outlines": SETTLEMENT_OUTLINES,
}

# Coordinate systems of the two spatial layers.
SRID_LONLAT = 4326
SRID_UTM23S = 31983
