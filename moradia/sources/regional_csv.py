"""The regional CSV dialect of the study's reports, and per-key report folders.

Reports are exchanged as CSV with a header, semicolon separators, decimal
commas in fractional numbers and ``NA`` for missing values. Text is UTF-8 and
keeps leading and trailing blanks (Spark trims them on write by default). Text
that itself reads ``NA`` gets a backslash in front, which reading takes off
again. Quoted text may hold line breaks, so each file is read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGIONAL_DIALECT = {
    "header": "true",
    "sep": ";",
    "nullValue": "NA",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}

# Text that would be taken for a missing value, with the backslashes that tell it apart.
_LIKE_MISSING = r"^\\*NA$"

_FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)


def _to_regional_text(df: DataFrame) -> DataFrame:
    """Fractional columns as text with a decimal comma, and text told apart from missing values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, _FRACTIONAL):
            cols.append(F.translate(F.col(f.name).cast("string"), ".", ",").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            text = F.col(f.name)
            cols.append(F.when(text.rlike(_LIKE_MISSING), F.concat(F.lit("\\"), text)).otherwise(text).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _from_regional_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, _FRACTIONAL):
            cols.append(F.translate(c, ",", ".").cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.when(c.rlike(_LIKE_MISSING), F.substr(c, F.lit(2))).otherwise(c).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def write_regional_csv(df: DataFrame, path: str, single_file: bool = False, encoding: str = "UTF-8") -> None:
    """Write ``df`` in the regional dialect to a new folder (existing data is never replaced).

    ``single_file`` is for small reports only (it funnels rows through one task).
    """
    out = _to_regional_text(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**{**REGIONAL_DIALECT, "encoding": encoding}).csv(path)


def read_regional_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read regional CSV files back into ``schema``'s types.

    ``encoding`` accepts Java charset names, such as ``ISO-8859-1`` for files
    exported in Latin-1.
    """
    text = spark.read.options(**{**REGIONAL_DIALECT, "encoding": encoding}).schema(_text_schema(schema)).csv(path)
    return _from_regional_text(text, schema)


def write_partitioned_csv(df: DataFrame, path: str, key: str, order: str | None = None) -> None:
    """Write one folder per value of ``key`` (``<key>=<value>``), regional dialect.

    Spark escapes characters that cannot stand in a folder name (such as ``/``)
    and keeps blanks and accents, so every value maps to its own folder. The
    rows of one value are gathered by a shuffle on the key first, so each
    folder gets files from one task. With ``order``, the lines of each file
    follow that column, which is not written; a missing key then becomes ``NA``.
    """
    if order is None:
        out = _to_regional_text(df.repartition(key))
    else:
        # Spark sorts anew, by the key alone, unless the key is the sorted column itself and never null.
        out = _to_regional_text(df.withColumn(key, F.coalesce(key, F.lit("NA"))))
        out = out.repartition(key).sortWithinPartitions(key, order).drop(order)
    out.write.mode("errorifexists").partitionBy(key).options(**REGIONAL_DIALECT).csv(path)


def read_partitioned_csv(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Read a folder tree written by :func:`write_partitioned_csv` in one scan.

    The key is taken from the folder names, as text, with no type inference.
    """
    text_schema = _text_schema(schema)
    ordered = T.StructType([f for f in text_schema.fields if f.name != key] + [T.StructField(key, T.StringType())])
    text = spark.read.options(**REGIONAL_DIALECT).schema(ordered).csv(path)
    return _from_regional_text(text, schema)
