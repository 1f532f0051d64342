"""Registry quality checks: unknown categories, conflicting members, copies, late updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.rules import DEFAULT_RULES, EXTRACT_CUTOFF, RuleSet

PROFILED_COLUMNS = (
    "area_type",
    "dwelling_type",
    "wall_material",
    "floor_material",
    "has_bathroom",
    "has_piped_water",
    "sewage",
    "water_supply",
    "lighting",
    "refuse",
)


def registry_quality_profile(persons: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Per category column: rows, null cells and non-null values outside the rules.

    Values are compared exactly, so variants such as ``sim`` or a trailing
    blank count as unknown. One global aggregate computes every column.
    """
    known = rules.known_values()
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in PROFILED_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*known[c])).alias(f"{c}__unknown"))
    wide = persons.agg(*aggs)
    parts = ", ".join(f"'{c}', CAST(__rows AS BIGINT), CAST({c}__nulls AS BIGINT), CAST({c}__unknown AS BIGINT)" for c in PROFILED_COLUMNS)
    return wide.selectExpr(f"stack({len(PROFILED_COLUMNS)}, {parts}) AS (column_name, rows, nulls, unknown)")


def family_member_conflicts(families: DataFrame) -> DataFrame:
    """Families (null included) whose members yield two or more family rows."""
    return (
        families.groupBy("family_id")
        .agg(F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") >= 2)
    )


def duplicate_person_rows(persons: DataFrame) -> DataFrame:
    """Person rows delivered two or more times, identical in every column.

    Grouping by every column treats nulls as equal; the partial aggregate
    before the shuffle collapses copies on the map side.
    """
    grouped = persons.groupBy(*persons.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2).select("person_id", "family_id", "source_file", "copies")


def registry_update_lag(persons: DataFrame, cutoff: str = EXTRACT_CUTOFF) -> DataFrame:
    """Per source file: rows, rows updated at or after ``cutoff``, and when.

    Late rows describe a family as it was after the extract was taken, so a
    data team decides per workbook whether they belong to the study. Copies
    of a row count once per delivery, as they arrive. Each task reduces its
    rows to one partial row per file before the shuffle, so a workbook
    holding a large share of the registry does not load one task.
    """
    late = F.col("updated_at") >= F.to_timestamp(F.lit(cutoff))
    return persons.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("family_id"))).alias("late_families"),
        F.min(F.when(late, F.col("updated_at"))).alias("first_late_update"),
        F.max("updated_at").alias("last_update"),
    )


# Latin letters with accents, and what they are without them.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def _loosely(answer: Column) -> Column:
    """An answer without case, accents and superfluous white space (no-break spaces and line breaks included)."""
    plain = F.regexp_replace(F.translate(F.lower(answer), ACCENTED, PLAIN), r"\p{M}+", "")
    return F.trim(F.regexp_replace(plain, r"[\s\p{Z}\x1C-\x1F\x85]+", " "))


def repaired_answers(persons: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """The persons with misspelt answers in the study's exact wording, and ``repaired``, their number in the row.

    An answer that differs from a known one of its column only by case, accents
    or white space becomes that one; all others, known or not, stay as they are.
    So a second run changes nothing.
    """
    changes = {}
    for column in PROFILED_COLUMNS:
        known = rules.known_values()[column]
        wording = F.map_from_arrays(F.array(*[_loosely(F.lit(v)) for v in known]), F.array(*[F.lit(v) for v in known]))
        changes[column] = F.when(F.col(column).isin(*known), F.col(column)).otherwise(
            F.coalesce(F.try_element_at(wording, _loosely(F.col(column))), F.col(column))
        )
    changed = [(~new.eqNullSafe(F.col(c))).cast("int") for c, new in changes.items()]
    return persons.withColumns(changes | {"repaired": sum(changed[1:], changed[0])}).select(*persons.columns, "repaired")
