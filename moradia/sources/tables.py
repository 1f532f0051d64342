"""Readers and writers of the housing tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from moradia.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_persons(spark: SparkSession, folder: str) -> DataFrame:
    """The person-level registry with its declared schema."""
    return read_table(spark, folder, "registry_persons")


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """The geocoded family points with their declared schema."""
    return read_table(spark, folder, "family_points")


def read_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """The manual point fixes with their declared schema."""
    return read_table(spark, folder, "point_fixes")


def read_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """The settlement outlines with their declared schema."""
    return read_table(spark, folder, "settlement_outlines")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new location and read it back.

    The write refuses to replace existing data; callers pass a fresh folder.

    Reading the written files back cuts the lineage: later steps start from
    the stored table instead of recomputing it, also after a lost executor.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
