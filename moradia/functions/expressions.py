"""Scalar column expressions shared by the housing-needs jobs.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from moradia.rules import BAD, NODATA, OK

_BIGINT_MIN = -(2**63)
_BIGINT_MAX = 2**63 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double with the study's division rules.

    A positive value over zero is +infinity and a negative one -infinity; 0/0
    and any null give null, so a later comparison is neither true nor false.
    Guarding the zero keeps Spark's ANSI division from raising.
    """
    a = _col(numerator).cast("double")
    b = _col(denominator).cast("double")
    return (
        F.when(b != 0, a / b)
        .when((b == 0) & (a > 0), F.lit(float("inf")))
        .when((b == 0) & (a < 0), F.lit(float("-inf")))
    )


def tri_state(bad: Column, ok: Column) -> Column:
    """BAD when ``bad`` holds, else OK when ``ok`` holds, else NODATA.

    A null predicate counts as not holding, so missing inputs fall through to
    NODATA. The result is never null.
    """
    return F.when(bad, F.lit(BAD)).when(ok, F.lit(OK)).otherwise(F.lit(NODATA))


def any_state(columns: Iterable, state: str = BAD) -> Column:
    """True when any of ``columns`` equals ``state`` (null if none is known)."""
    cols = [(_col(c) == F.lit(state)) for c in columns]
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def all_state(columns: Iterable, state: str = OK) -> Column:
    """True when all of ``columns`` equal ``state`` (null if some are unknown and none differs)."""
    cols = [(_col(c) == F.lit(state)) for c in columns]
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def keyword_match(text, keywords: Sequence[str]) -> Column:
    """Whether ``text`` contains any keyword as a case-sensitive substring.

    One regular expression with a quoted alternation scans the text once.
    A null text gives null.
    """
    pattern = "|".join(f"\\Q{k}\\E" for k in keywords)
    return _col(text).rlike(pattern)


def family_code_to_id(code) -> Column:
    """Read a family code exported as text into a bigint.

    Surrounding white space is removed; decimal (``20000001234.0``) and exponent
    (``2.0000001234e+10``) numerals are accepted when their value is a whole
    number within the bigint range. Anything else gives null.
    """
    trimmed = F.regexp_replace(_col(code), r"^\s+|\s+$", "")
    numeric = trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    value = F.when(numeric, trimmed.try_cast("decimal(38,18)"))
    whole = (value == F.floor(value)) & (value >= F.lit(_BIGINT_MIN)) & (value <= F.lit(_BIGINT_MAX))
    return F.when(whole, value.cast("decimal(38,0)").cast("bigint"))


def ceil_share(count, pct) -> Column:
    """``ceil(count * pct / 100)`` as a bigint, multiplying before dividing.

    Multiplying first keeps exact products exact: 100 dwellings at 7 percent
    give 7, where ``ceil(100 * (7 / 100))`` would give 8.
    """
    return F.ceil(_col(count).cast("double") * _col(pct) / F.lit(100.0)).cast("bigint")


def round_half_even(value, places: int = 3) -> Column:
    """Round half to even (banker's rounding), as the reports do."""
    return F.bround(_col(value), places)


def share(numerator, denominator, places: int = 3) -> Column:
    """``numerator / denominator`` rounded half-even; null when the denominator is 0."""
    d = _col(denominator)
    return F.when(d != 0, F.bround(_col(numerator).cast("double") / d.cast("double"), places))


def problem_signature(codes: Sequence[str], columns: Sequence[str] | None = None) -> Column:
    """Space-separated codes whose indicator is BAD, in the given code order.

    ``concat_ws`` skips the nulls of passing indicators, so the result has no
    leading or trailing blank and is empty when nothing fails.
    """
    columns = columns or [c.lower() for c in codes]
    return F.concat_ws(" ", *[F.when(F.col(col) == F.lit(BAD), F.lit(code)) for code, col in zip(codes, columns)])
