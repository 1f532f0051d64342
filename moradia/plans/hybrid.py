"""Hybrid approach: place units in settlements and reconcile the two estimates.

Inside a settlement, registry counts are reconciled with the territorial
survey (the larger deficit wins, and every other dwelling counts as
inadequate). Outside, registry units count as they are and get a policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moradia.functions.expressions import ceil_share, problem_signature, share
from moradia.operators.joins import keyed_override, null_safe_anti, null_safe_key_join, salted_full_outer_join
from moradia.operators.spatial import points_in_outlines
from moradia.functions.expressions import family_code_to_id
from moradia.plans.household import D_COLS, I_COLS, INDICATOR_COLS, policy_column, with_component
from moradia.plans.territorial import outlines_lonlat
from moradia.rules import (
    BAD,
    CLASS_ADEQUATE,
    CLASS_DEFICIT,
    CLASS_INADEQUACY,
    CODES,
    HYBRID_DEFICIT,
    HYBRID_INADEQUACY,
    INSIDE,
    OUTSIDE,
    POLICIES,
    TERRITORIAL_REMAINDER,
    TERRITORIAL_REMOVAL,
    TOTAL_DEFICIT,
    TOTAL_INADEQUACY,
)

SETTLEMENT_ATTRS = ("settlement", "dwellings", "removal_pct")
PLACED_COLUMNS = (
    ("family_id", "unit_kind", "need_class")
    + INDICATOR_COLS
    + ("x", "y", "location", "settlement", "dwellings", "removal_pct", "policy")
)


def with_outline_id(outlines: DataFrame) -> DataFrame:
    """Tag each outline row with a content hash (outline rows are unique)."""
    return outlines.withColumn("outline_id", F.xxhash64(*outlines.columns))


def _in_lonlat(outlines: DataFrame, reproject: bool) -> DataFrame:
    return outlines_lonlat(outlines) if reproject else outlines


def point_in_settlement(
    corrected: DataFrame, outlines: DataFrame, cell: float | None = None, reproject: bool = True
) -> DataFrame:
    """(family_id, x, y, source, settlement) per corrected point and containing outline.

    Outlines in UTM zone 23S are reprojected to degrees first (pass
    ``reproject=False`` for outlines already in longitude/latitude);
    boundary points count as inside.
    """
    pairs = points_in_outlines(corrected, _in_lonlat(outlines, reproject), cell=cell, keep=["settlement"])
    return pairs.select("family_id", "x", "y", "source", "settlement")


def settlement_pairs(
    corrected: DataFrame, outlines: DataFrame, cell: float | None = None, reproject: bool = True
) -> DataFrame:
    """Corrected points joined to every outline row containing them.

    Carries the outline's name, dwellings, removal share and ``outline_id``.
    """
    tagged = with_outline_id(outlines)
    return points_in_outlines(
        corrected, _in_lonlat(tagged, reproject), cell=cell, keep=list(SETTLEMENT_ATTRS) + ["outline_id"]
    )


def placements_from_pairs(corrected: DataFrame, pairs: DataFrame) -> DataFrame:
    """Point placements from the containment pairs.

    Each pair is a ``Dentro`` row; a point in no outline yields one ``Fora``
    row, unless another point of its family (null matching null) is inside
    somewhere, in which case it yields nothing: placement is decided family
    by family. The inside families are de-duplicated before the anti join.
    """
    inside = pairs.withColumn("location", F.lit(INSIDE))
    inside_families = pairs.select("family_id").distinct()
    outside = null_safe_anti(corrected, inside_families, "family_id").withColumn("location", F.lit(OUTSIDE))
    return inside.unionByName(outside, allowMissingColumns=True)


def place_points(
    corrected: DataFrame, outlines: DataFrame, cell: float | None = None, reproject: bool = True
) -> DataFrame:
    """Point-level placement, computed before points meet units.

    See :func:`placements_from_pairs`; a job that reuses the pairs should
    write them once (the spatial test is the costly part).
    """
    return placements_from_pairs(corrected, settlement_pairs(corrected, outlines, cell, reproject))


def place_units_detailed(
    scored: DataFrame,
    corrected: DataFrame,
    outlines: DataFrame,
    cell: float | None = None,
    reproject: bool = True,
) -> DataFrame:
    """Placed rows with the internal ``unit_id``, ``point_source`` and ``outline_id``.

    Units join their family's point placements (null matching null, heavy
    keys salted); units of a family without any point are outside with null
    coordinates. Outside rows get the first policy that answers them.
    """
    return units_with_placements(scored, place_points(corrected, outlines, cell, reproject))


def units_with_placements(scored: DataFrame, placements: DataFrame) -> DataFrame:
    """Join scored units to point placements (see :func:`place_units_detailed`)."""
    units = scored.select("unit_id", "family_id", "unit_kind", "need_class", *INDICATOR_COLS)
    placed = salted_full_outer_join(
        units, placements.withColumnRenamed("source", "point_source"), "family_id", left_spread="unit_id"
    )
    placed = placed.withColumn("location", F.coalesce(F.col("location"), F.lit(OUTSIDE)))
    return placed.withColumn("policy", F.when(F.col("location") == OUTSIDE, policy_column()))


def place_units(placed_detailed: DataFrame) -> DataFrame:
    """The placed rows without the internal unit key, point source and outline id."""
    return placed_detailed.select(*PLACED_COLUMNS)


REPORT_KEYS = ("unit_kind", "need_class") + INDICATOR_COLS


def unit_counts(scored: DataFrame) -> DataFrame:
    """Equal units of a family counted: kind, need class, indicators and ``units``."""
    return scored.groupBy("family_id", *REPORT_KEYS).agg(F.count(F.lit(1)).alias("units"))


def placed_counts(units: DataFrame, placements: DataFrame) -> DataFrame:
    """The placed rows of :func:`place_units`, counted: equal units in one place form one row with ``copies``.

    ``units`` are the rows of :func:`unit_counts`.

    A family's units and its points are each counted before they meet, and the
    counts are multiplied, so a code with very many units and points (missing
    codes match each other) costs its few distinct combinations instead of all
    pairs. Every report that counts placed rows can read this table instead.
    """
    places = placements.groupBy("family_id", "location", "settlement").agg(F.count(F.lit(1)).alias("__points"))
    joined = null_safe_key_join(units, places, "family_id", "full")
    joined = joined.withColumn("location", F.coalesce("location", F.lit(OUTSIDE)))
    copies = F.sum(F.coalesce("units", F.lit(1)) * F.coalesce("__points", F.lit(1)))
    counted = joined.groupBy(*REPORT_KEYS, "location", "settlement").agg(copies.alias("copies"))
    return counted.withColumn("policy", F.when(F.col("location") == OUTSIDE, policy_column()))


def published_need(units: DataFrame, placements: DataFrame, least: int = 5) -> DataFrame:
    """Placed need in groups of at least ``least`` families, with detail dropped where a group is smaller.

    Level 1 groups by location, settlement, need class and signature of failed
    indicators. Groups with too few families go on to level 2, without the
    signature, and from there to level 3, without the settlement; what is still
    too small is withheld. Columns: level, the four of the groups, families, units.

    ``units`` are the rows of :func:`unit_counts`. Families are counted from one
    row for each family and group, never from their placed rows.
    """
    levels = (("location", "settlement", "need_class", "signature"), ("location", "settlement", "need_class"), ("location", "need_class"))
    signed = units.withColumn("signature", problem_signature(CODES, INDICATOR_COLS))
    signed = signed.groupBy("family_id", "need_class", "signature").agg(F.sum("units").alias("units"))
    places = placements.groupBy("family_id", "location", "settlement").agg(F.count(F.lit(1)).alias("__points"))
    rows = null_safe_key_join(signed, places, "family_id", "left").select(
        "family_id",
        F.coalesce("location", F.lit(OUTSIDE)).alias("location"),
        "settlement",
        "need_class",
        "signature",
        (F.col("units") * F.coalesce("__points", F.lit(1))).alias("units"),
    )
    published = None
    for level, keys in enumerate(levels, start=1):
        rows = rows.groupBy("family_id", *keys).agg(F.sum("units").alias("units"))
        groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("families"), F.sum("units").alias("units"))
        large = groups.where(F.col("families") >= least).withColumn("level", F.lit(level))
        published = published.unionByName(large, allowMissingColumns=True) if published else large
        small = groups.where(F.col("families") < least).select(*[F.col(k).alias(f"__{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
        rows = rows.join(small, same, "left_semi")
    return published.select("level", *levels[0], "families", "units")


def corrected_estimate(placed: DataFrame, located: DataFrame, outlines: DataFrame, published: DataFrame) -> DataFrame:
    """The hybrid estimate with located families standing for those without a usable location.

    ``placed`` are the counted rows of all families, ``located`` those of families
    with a usable location, ``published`` the hybrid estimate. Each located row of
    a need class counts as many times as the class has rows for each located one;
    a class without any located row keeps its own rows. Nothing is rounded.
    """
    total = placed.groupBy("need_class").agg(F.sum("copies").alias("__all"))
    of_located = located.groupBy("need_class").agg(F.sum("copies").alias("__located"))
    # One row for each need class.
    weights = F.broadcast(total.join(of_located, "need_class", "left"))
    columns = ["need_class", "location", "settlement"]
    standing = located.join(weights, "need_class").select(*columns, (F.col("copies") * F.col("__all") / F.col("__located")).alias("copies"))
    alone = placed.join(weights.where("__located is null"), "need_class").select(*columns, F.col("copies").cast("double").alias("copies"))
    rows = standing.unionByName(alone)

    weighted = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0.0))
    deficit, inadequacy = F.col("need_class") == CLASS_DEFICIT, F.col("need_class") == CLASS_INADEQUACY
    inside = rows.where(F.col("location") == INSIDE).groupBy("settlement").agg(weighted(F.lit(True)).alias("n"), weighted(deficit).alias("h"))
    dwellings = F.coalesce("dwellings", F.lit(0)).cast("double")
    removals = ceil_share(dwellings, F.coalesce("removal_pct", F.lit(0.0))).cast("double")
    d0 = F.greatest(F.coalesce("h", F.lit(0.0)), removals)
    reconciled = outlines.join(inside, "settlement", "left").select(
        d0.alias("d_in"), (F.greatest(dwellings, F.coalesce("n", F.lit(0.0))) - d0).alias("i_in")
    )
    outside = rows.where(F.col("location") == OUTSIDE).agg(weighted(deficit).alias("d_out"), weighted(inadequacy).alias("i_out"))
    sums = reconciled.unionByName(outside, allowMissingColumns=True).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("d_in", "i_in", "d_out", "i_out")]
    )
    estimate = sums.selectExpr(
        f"stack(2, '{HYBRID_DEFICIT}', d_in, d_out, '{HYBRID_INADEQUACY}', i_in, i_out) AS (component, inside, outside)"
    ).withColumn("total", F.col("inside") + F.col("outside"))
    return estimate.join(published.select("component", F.col("total").alias("published")), "component")


def _copies(placed: DataFrame) -> Column:
    """How many placed rows a row stands for."""
    return F.col("copies") if "copies" in placed.columns else F.lit(1)


def _rows_where(condition: Column, copies: Column) -> Column:
    """The number of placed rows that meet a condition."""
    return F.coalesce(F.sum(F.when(condition, copies)), F.lit(0)).cast("bigint")


def settlement_estimates(placed: DataFrame, outlines: DataFrame, keep: tuple = ()) -> DataFrame:
    """Per outline row: registry counts inside, territorial and hybrid estimates.

    N counts inside rows with a need class, H those in deficit, matched on the
    exact settlement name. With nulls as 0: T = ceil(dwellings * pct / 100),
    D0 = max(H, T), I0 = max(dwellings, N) - D0.
    """
    counts = (
        placed.where(F.col("location") == INSIDE)
        .groupBy("settlement")
        .agg(
            _rows_where(F.col("need_class").isNotNull(), _copies(placed)).alias("registry_units"),
            _rows_where(F.col("need_class") == CLASS_DEFICIT, _copies(placed)).alias("registry_deficit"),
        )
    )
    est = outlines.select(*SETTLEMENT_ATTRS, *keep).join(counts, "settlement", "left")
    dwellings = F.coalesce(F.col("dwellings"), F.lit(0))
    t = ceil_share(dwellings, F.coalesce(F.col("removal_pct"), F.lit(0.0)))
    n = F.coalesce(F.col("registry_units"), F.lit(0)).cast("bigint")
    h = F.coalesce(F.col("registry_deficit"), F.lit(0)).cast("bigint")
    est = est.select(
        *SETTLEMENT_ATTRS,
        *keep,
        n.alias("registry_units"),
        h.alias("registry_deficit"),
        t.alias("territorial_deficit"),
    )
    est = est.withColumn("hybrid_deficit", F.greatest("registry_deficit", "territorial_deficit"))
    return est.withColumn(
        "hybrid_inadequacy",
        (F.greatest(F.coalesce(F.col("dwellings"), F.lit(0)), F.col("registry_units")) - F.col("hybrid_deficit")).cast(
            "bigint"
        ),
    )


def registry_coverage(estimates: DataFrame) -> DataFrame:
    """Per outline row: registry units inside over surveyed dwellings.

    A low share marks a settlement the registry barely reaches, where the
    reconciled figures rest on the territorial survey. Half-even to 3 places;
    null without a dwelling count or with zero dwellings.
    """
    return estimates.select(
        "settlement", "dwellings", "registry_units", share("registry_units", "dwellings").alias("coverage")
    )


def hybrid_summary(placed: DataFrame, estimates: DataFrame) -> DataFrame:
    """Two rows: hybrid deficit and inadequacy inside, outside and in total.

    Inside sums the reconciled estimates of every outline row; outside counts
    outside units by class. The two inputs are unioned and aggregated once,
    so no join is needed.
    """
    zero = F.lit(0).cast("bigint")
    inside = estimates.select(
        F.col("hybrid_deficit").alias("d_in"), F.col("hybrid_inadequacy").alias("i_in"), zero.alias("d_out"), zero.alias("i_out")
    )
    outside = placed.where(F.col("location") == OUTSIDE).select(
        zero.alias("d_in"),
        zero.alias("i_in"),
        F.when(F.col("need_class") == CLASS_DEFICIT, _copies(placed)).cast("bigint").alias("d_out"),
        F.when(F.col("need_class") == CLASS_INADEQUACY, _copies(placed)).cast("bigint").alias("i_out"),
    )
    sums = inside.unionByName(outside).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("d_in", "i_in", "d_out", "i_out")]
    )
    rows = sums.selectExpr(
        f"stack(2, '{HYBRID_DEFICIT}', d_in, d_out, '{HYBRID_INADEQUACY}', i_in, i_out) AS (component, inside, outside)"
    )
    return rows.withColumn("total", F.col("inside") + F.col("outside"))


def _indicator_counts(rows: DataFrame) -> DataFrame:
    """One row of BAD counts: D codes over all rows, I codes over non-deficit rows."""
    not_deficit = F.col("need_class") != CLASS_DEFICIT
    copies = _copies(rows)
    aggs = [_rows_where(F.col(c) == BAD, copies).alias(c) for c in D_COLS]
    aggs += [_rows_where(not_deficit & (F.col(c) == BAD), copies).alias(c) for c in I_COLS]
    aggs += [
        _rows_where(F.col("need_class") == CLASS_DEFICIT, copies).alias("__deficit"),
        _rows_where(F.col("need_class") == CLASS_INADEQUACY, copies).alias("__inadequacy"),
    ]
    return rows.agg(*aggs)


def _stack_codes(df: DataFrame, entries: list, extra: str = "") -> DataFrame:
    """Turn one wide row into (code, section, inadequate) rows via ``stack``."""
    parts = ", ".join(f"'{code}', '{section}', CAST({expr} AS BIGINT)" for code, section, expr in entries)
    return df.selectExpr(*([extra] if extra else []), f"stack({len(entries)}, {parts}) AS (code, section, inadequate)")


def inside_summary(placed: DataFrame, estimates: DataFrame) -> DataFrame:
    """Component table inside settlements, with D00 and I00 rows per outline.

    Indicator rows count inside rows (I codes over non-deficit rows); each
    outline row adds D00 = its removals and I00 = its dwellings; the totals
    are the sums of the reconciled estimates, and divide the shares. Rows are in
    report order: D codes, removals, total, then the same for inadequacy.
    """
    counts = _indicator_counts(placed.where(F.col("location") == INSIDE))
    indicator_rows = _stack_codes(
        counts, [(c.upper(), "D", c) for c in D_COLS] + [(c.upper(), "I", c) for c in I_COLS]
    ).withColumn("settlement", F.lit(None).cast("string"))
    per_outline = estimates.select(
        "settlement",
        F.col("territorial_deficit").alias("__d00"),
        F.coalesce(F.col("dwellings"), F.lit(0)).alias("__i00"),
    )
    outline_rows = per_outline.selectExpr(
        "settlement",
        f"stack(2, '{TERRITORIAL_REMOVAL}', 'D', CAST(__d00 AS BIGINT), '{TERRITORIAL_REMAINDER}', 'I', CAST(__i00 AS BIGINT)) AS (code, section, inadequate)",
    )
    totals = estimates.agg(
        F.coalesce(F.sum("hybrid_deficit"), F.lit(0)).alias("d"), F.coalesce(F.sum("hybrid_inadequacy"), F.lit(0)).alias("i")
    )
    total_rows = _stack_codes(totals, [(TOTAL_DEFICIT, "D", "d"), (TOTAL_INADEQUACY, "I", "i")]).withColumn(
        "settlement", F.lit(None).cast("string")
    )
    rows = indicator_rows.unionByName(outline_rows).unionByName(total_rows)
    # Two window partitions (D and I), each as large as the outline count.
    section = Window.partitionBy("section")
    is_total = F.col("code").isin(TOTAL_DEFICIT, TOTAL_INADEQUACY)
    rows = rows.withColumn("__total", F.max(F.when(is_total, F.col("inadequate"))).over(section))
    report_order = F.array_position(F.array(*[F.lit(REPORT_CODE_NAMES[c]) for c in REPORT_CODES]), F.col("code"))
    return with_component(rows.orderBy(report_order, "settlement", "inadequate")).select(
        "code", "component", "settlement", "inadequate", share("inadequate", "__total").alias("share")
    )


def outside_summary(placed: DataFrame) -> DataFrame:
    """18-row component table over outside rows, shares over class totals."""
    counts = _indicator_counts(placed.where(F.col("location") == OUTSIDE))
    # In report order: each group of components, then its total.
    entries = [(c.upper(), "D", c) for c in D_COLS] + [(TOTAL_DEFICIT, "D", "__deficit")]
    entries += [(c.upper(), "I", c) for c in I_COLS] + [(TOTAL_INADEQUACY, "I", "__inadequacy")]
    parts = ", ".join(
        f"'{code}', CAST({expr} AS BIGINT), CAST({'__deficit' if sec == 'D' else '__inadequacy'} AS BIGINT)"
        for code, sec, expr in entries
    )
    rows = counts.selectExpr(f"stack({len(entries)}, {parts}) AS (code, inadequate, __total)")
    return with_component(rows).select("code", "component", "inadequate", share("inadequate", "__total").alias("share"))


REPORT_CODES = D_COLS + ("d00", "deficit") + I_COLS + ("i00", "inadequacy")
REPORT_CODE_NAMES = {
    **{c: c.upper() for c in D_COLS + I_COLS},
    "d00": TERRITORIAL_REMOVAL,
    "i00": TERRITORIAL_REMAINDER,
    "deficit": TOTAL_DEFICIT,
    "inadequacy": TOTAL_INADEQUACY,
}


def settlement_report_wide(placed: DataFrame, estimates: DataFrame, zero_without_inadequacy: bool = True) -> DataFrame:
    """Per outline row, its 20 report values as columns (d01..inadequacy).

    Counts are grouped once by settlement name (one shuffle of partial
    counts), then matched to the outline rows. With
    ``zero_without_inadequacy`` (the study's rule) a settlement with no unit
    classed as inadequacy reports its D01..D07 counts as 0.
    """
    inside = placed.where(F.col("location") == INSIDE)
    not_deficit = F.col("need_class") != CLASS_DEFICIT
    counts = inside.groupBy("settlement").agg(
        *[_rows_where(F.col(c) == BAD, _copies(placed)).alias(c) for c in D_COLS],
        *[_rows_where(not_deficit & (F.col(c) == BAD), _copies(placed)).alias(c) for c in I_COLS],
        F.bool_or(F.col("need_class") == CLASS_INADEQUACY).alias("__has_inadequacy"),
    )
    wide = estimates.join(counts, "settlement", "left")
    keep_d = F.coalesce(F.col("__has_inadequacy"), F.lit(False)) if zero_without_inadequacy else F.lit(True)
    cols = {c: F.when(keep_d, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint") for c in D_COLS}
    cols.update({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in I_COLS})
    cols["d00"] = F.col("territorial_deficit").cast("bigint")
    cols["deficit"] = F.col("hybrid_deficit").cast("bigint")
    cols["i00"] = (F.coalesce(F.col("dwellings"), F.lit(0)) - F.col("hybrid_deficit")).cast("bigint")
    cols["inadequacy"] = F.col("hybrid_inadequacy").cast("bigint")
    extra = [c for c in estimates.columns if c in ("geometry", "outline_id")]
    return wide.withColumns(cols).select("settlement", "dwellings", "removal_pct", *extra, *REPORT_CODES)


def settlement_report(placed: DataFrame, estimates: DataFrame, zero_without_inadequacy: bool = True) -> DataFrame:
    """20 rows (settlement, code, component, inadequate) per outline row."""
    wide = settlement_report_wide(placed, estimates, zero_without_inadequacy)
    parts = ", ".join(f"'{REPORT_CODE_NAMES[c]}', {c}" for c in REPORT_CODES)
    rows = wide.selectExpr("settlement", f"stack({len(REPORT_CODES)}, {parts}) AS (code, inadequate)")
    return with_component(rows).select("settlement", "code", "component", "inadequate")


# Report values that belong to single outlines; the others count all units of a name.
_OUTLINE_CODES = ("d00", "deficit", "i00", "inadequacy")


def settlement_layer(report: DataFrame, outlines: DataFrame) -> DataFrame:
    """Each outline row with the 20 report values of its name as columns.

    A name with several outlines has one report for each. The counts of its units
    are the same in all of them and are taken once; removals, remainder and the
    reconciled totals are those of single outlines and are added up.
    ``total`` = deficit + inadequacy; the geometry is kept as given.
    """

    def value(name: str, code: str) -> Column:
        own = F.when(F.col("code") == code, F.col("inadequate"))
        return (F.sum(own) if name in _OUTLINE_CODES else F.max(own)).cast("bigint").alias(name)

    values = report.groupBy("settlement").agg(*[value(name, code) for name, code in REPORT_CODE_NAMES.items()])
    layer = outlines.select("settlement", "dwellings", "removal_pct", "geometry").join(values, "settlement", "left")
    return layer.select(
        "settlement", "dwellings", "removal_pct", "geometry", *REPORT_CODES, (F.col("deficit") + F.col("inadequacy")).alias("total")
    )


def settlement_layer_by_outline(placed: DataFrame, outlines: DataFrame, zero_without_inadequacy: bool = True) -> DataFrame:
    """Each outline row with its own 20 report values as columns.

    Unlike :func:`settlement_layer`, outline rows sharing a name are not
    added up: each keeps its own removals, reconciled deficit and remainder,
    while the indicator counts (by name) are the same on both.
    """
    estimates = settlement_estimates(placed, outlines, keep=("geometry",))
    wide = settlement_report_wide(placed, estimates, zero_without_inadequacy)
    return wide.select(
        "settlement", "dwellings", "removal_pct", "geometry", *REPORT_CODES,
        (F.col("deficit") + F.col("inadequacy")).alias("total"),
    )


def problem_counts(placed: DataFrame) -> DataFrame:
    """Placed rows per (location, signature of failed codes)."""
    signed = placed.select("location", problem_signature(CODES, INDICATOR_COLS).alias("signature"), _copies(placed).alias("copies"))
    return signed.where(F.col("signature") != "").groupBy("location", "signature").agg(F.sum("copies").cast("bigint").alias("n"))


def ranked(counts: DataFrame) -> DataFrame:
    """The rows of :func:`problem_counts`, most frequent first."""
    return counts.orderBy(F.desc("n"), "location", "signature")


def problem_combinations(placed: DataFrame) -> DataFrame:
    """Placed rows per (location, signature of failed codes), most frequent first."""
    return ranked(problem_counts(placed))


def need_class_by_unit_kind(placed: DataFrame) -> DataFrame:
    """Placed rows per (location, unit kind, need class).

    Splits deficit and inadequacy by where the need comes from: the family's
    own dwelling (ID0), a homeless family (ID7) or an additional family sharing
    a dwelling (ID1..ID3). Inside rows count once per containing outline, as in
    the placed units; points without a registry row form the group with null
    kind and class. One grouped aggregate with a partial per task.
    """
    return placed.groupBy("location", "unit_kind", "need_class").agg(F.sum(_copies(placed)).cast("bigint").alias("n"))


def _distinct_names(outlines: DataFrame) -> DataFrame:
    return outlines.select("settlement").distinct()


def settlement_class_counts(placed: DataFrame, outlines: DataFrame) -> DataFrame:
    """Inside rows per settlement name by need class (0 when none)."""
    counts = (
        placed.where(F.col("location") == INSIDE)
        .groupBy("settlement")
        .agg(
            _rows_where(F.col("need_class") == CLASS_DEFICIT, _copies(placed)).alias("deficit"),
            _rows_where(F.col("need_class") == CLASS_INADEQUACY, _copies(placed)).alias("inadequacy"),
            _rows_where(F.col("need_class") == CLASS_ADEQUATE, _copies(placed)).alias("adequate"),
        )
    )
    out = _distinct_names(outlines).join(counts, "settlement", "left")
    return out.select(
        "settlement", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("deficit", "inadequacy", "adequate")]
    )


def settlement_has_inadequacy(placed: DataFrame, outlines: DataFrame) -> DataFrame:
    """Per settlement name, whether any inside unit is classed as inadequacy."""
    flags = (
        placed.where(F.col("location") == INSIDE)
        .groupBy("settlement")
        .agg(F.bool_or(F.col("need_class") == CLASS_INADEQUACY).alias("has_inadequacy"))
    )
    out = _distinct_names(outlines).join(flags, "settlement", "left")
    return out.select("settlement", F.coalesce(F.col("has_inadequacy"), F.lit(False)).alias("has_inadequacy"))


def outside_class_counts(placed: DataFrame) -> DataFrame:
    """Outside rows per need class: all three classes and the null class."""
    outside = placed.where(F.col("location") == OUTSIDE)
    counts = outside.agg(
        *[
            _rows_where(F.col("need_class") == c, _copies(placed)).alias(f"c{i}")
            for i, c in enumerate((CLASS_DEFICIT, CLASS_INADEQUACY, CLASS_ADEQUATE))
        ],
        _rows_where(F.col("need_class").isNull(), _copies(placed)).alias("c3"),
    )
    return counts.selectExpr(
        f"stack(4, '{CLASS_DEFICIT}', c0, '{CLASS_INADEQUACY}', c1, '{CLASS_ADEQUATE}', c2, CAST(NULL AS STRING), c3) AS (need_class, n)"
    ).withColumn("n", F.col("n").cast("bigint"))


def policy_counts(placed: DataFrame) -> DataFrame:
    """Outside rows per policy: the four policies and the rows with none."""
    outside = placed.where(F.col("location") == OUTSIDE)
    counts = outside.agg(
        *[_rows_where(F.col("policy") == p, _copies(placed)).alias(f"p{i}") for i, p in enumerate(POLICIES)],
        _rows_where(F.col("policy").isNull(), _copies(placed)).alias("p4"),
    )
    parts = ", ".join(f"'{p}', p{i}" for i, p in enumerate(POLICIES))
    return counts.selectExpr(f"stack(5, {parts}, CAST(NULL AS STRING), p4) AS (policy, n)").withColumn(
        "n", F.col("n").cast("bigint")
    )


def families_outside_settlements(families: DataFrame, corrected: DataFrame, pairs: DataFrame) -> DataFrame:
    """Families (null included) of the registry or of a point that have no point inside any settlement."""
    known = families.select("family_id").unionByName(corrected.select("family_id")).distinct()
    return null_safe_anti(known, pairs.select("family_id").distinct(), "family_id")


def points_in_several(pairs: DataFrame) -> DataFrame:
    """Points inside two or more outline rows: family_id, x, y, source, outlines (their ids) and points.

    ``points`` counts repeated rows of the same point: each is paired with every
    containing outline, so it is the number of pairs over that of outlines.
    """
    grouped = pairs.groupBy("family_id", "x", "y", "source").agg(
        F.sort_array(F.collect_set("outline_id")).alias("outlines"), F.count(F.lit(1)).alias("__pairs")
    )
    points = (F.col("__pairs") / F.size("outlines")).cast("bigint")
    return grouped.where(F.size("outlines") >= 2).withColumn("points", points).drop("__pairs")


def overlap_units(scored: DataFrame, pairs: DataFrame) -> DataFrame:
    """Located rows placed inside two or more outline rows, with that number.

    A located row is one unit (or none) with one point. Only the few points that
    lie in several outlines are joined with their families' units.
    """
    several = points_in_several(pairs).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("points").cast("int"))))
    located = null_safe_key_join(several, scored.select("family_id", "unit_kind"), "family_id", "left")
    return located.select("family_id", "unit_kind", "x", "y", F.size("outlines").cast("bigint").alias("n_settlements"))


def placement_by_match_quality(
    points: DataFrame, fixes: DataFrame, outlines: DataFrame, cell: float | None = None, reproject: bool = True
) -> DataFrame:
    """How precise the points are that decide placement, per source and match level.

    Corrected points are built as by :func:`moradia.plans.geocode.apply_point_fixes`
    but keep the geocoder's match level (null for manual fixes). Per
    (source, match_quality): points, the points inside at least one
    settlement outline, the containment pairs and the share of points inside
    (half-even, 3 places). A coarse match (a district or street centroid) that
    lands inside a settlement places a family by accident, so a large inside
    share at a coarse level calls for manual fixes.

    Repeated points are counted through their pairs: each copy is paired with
    every containing outline, so there are as many copies as pairs to an outline.
    """
    geocoded = points.select(
        family_code_to_id(F.col("family_code")).alias("family_id"),
        F.col("geometry.x").alias("x"),
        F.col("geometry.y").alias("y"),
        F.lit("geocode").alias("source"),
        F.col("match_quality"),
    )
    fixed = fixes.select(
        "family_id", F.col("lon").alias("x"), F.col("lat").alias("y"), F.lit("fix").alias("source"),
        F.lit(None).cast("string").alias("match_quality"),
    )
    corrected = keyed_override(geocoded, fixed, "family_id")
    keys = ["source", "match_quality"]
    totals = corrected.groupBy(*keys).agg(F.count(F.lit(1)).alias("points"))
    pairs = points_in_outlines(corrected, _in_lonlat(with_outline_id(outlines), reproject), cell=cell, keep=["outline_id"])
    per_point = pairs.groupBy("family_id", "x", "y", *keys).agg(
        F.count(F.lit(1)).alias("__pairs"), F.count_distinct("outline_id").alias("__outlines")
    )
    inside = per_point.groupBy(*keys).agg(
        F.sum((F.col("__pairs") / F.col("__outlines")).cast("bigint")).alias("inside_points"),
        F.sum("__pairs").alias("containment_pairs"),
    ).withColumnsRenamed({"source": "__s", "match_quality": "__q"})
    joined = totals.join(
        inside, (totals["source"] == inside["__s"]) & totals["match_quality"].eqNullSafe(inside["__q"]), "left"
    )
    return joined.select(
        *keys,
        F.col("points").cast("bigint").alias("points"),
        F.coalesce(F.col("inside_points"), F.lit(0)).cast("bigint").alias("inside_points"),
        F.coalesce(F.col("containment_pairs"), F.lit(0)).cast("bigint").alias("containment_pairs"),
        share(F.coalesce(F.col("inside_points"), F.lit(0)), "points").alias("inside_share"),
    )
