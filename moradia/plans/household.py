"""Household approach: registry persons to scored housing-need units and report.

Steps, each a lazy DataFrame transformation:

* :func:`family_rows` collapses person rows into distinct family rows;
* :func:`homeless_units` and :func:`cohabitation_units` add one unit per
  family with a homeless member and one per extra family in a dwelling;
* :func:`need_units` unions them and numbers the units densely;
* :func:`score_units` scores the 16 indicators and classifies each unit;
* :func:`household_report` counts failing, passing and unknown units per
  indicator in one global aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.functions.expressions import (
    all_state,
    any_state,
    keyword_match,
    safe_ratio,
    share,
    tri_state,
)
from moradia.operators.numbering import dense_number
from moradia.rules import (
    BAD,
    CLASS_ADEQUATE,
    CLASS_DEFICIT,
    CLASS_INADEQUACY,
    COMPONENT_LABELS,
    D_CODES,
    I_CODES,
    KIND_COHABITATION,
    KIND_FAMILY,
    KIND_HOMELESS,
    KIND_ORDER,
    NODATA,
    OK,
    POLICY_IMPROVEMENT,
    POLICY_PROVISION,
    POLICY_RENT_SUPPORT,
    POLICY_URBAN,
    TOTAL_DEFICIT,
    TOTAL_INADEQUACY,
    DEFAULT_RULES,
    RuleSet,
)
from moradia.schema import FAMILY_ATTRIBUTES, FAMILY_COLUMNS

D_COLS = tuple(c.lower() for c in D_CODES)
I_COLS = tuple(c.lower() for c in I_CODES)
INDICATOR_COLS = D_COLS + I_COLS


def family_rows(persons: DataFrame) -> DataFrame:
    """Distinct (family_id, 17 attributes) rows; null equals null.

    Members who disagree on any attribute give several rows for one family.
    ``distinct`` aggregates partially before its shuffle, so a family code
    holding a large share of the rows is reduced to its few variants on the
    map side.
    """
    return persons.select(*FAMILY_COLUMNS).distinct()


def with_row_hash(families: DataFrame) -> DataFrame:
    """Family rows with ``family_row``, a hash that tells them apart."""
    return families.withColumn("family_row", F.xxhash64(*FAMILY_COLUMNS))


def homeless_units(persons: DataFrame) -> DataFrame:
    """One ``ID7`` unit per family code (null included) with a homeless member."""
    return (
        persons.where(F.col("homeless") == 1)
        .select("family_id")
        .distinct()
        .withColumn("unit_kind", F.lit(KIND_HOMELESS))
    )


def cohabitation_units(families: DataFrame, *keep: str) -> DataFrame:
    """``ID1``..``ID3`` units for each family row with more than 1, 2, 3 families.

    A fixed three-element array is filtered per row and exploded, so no row
    produces more than three units and a null count produces none. Columns
    named in ``keep`` stay with the units of their row.
    """
    kinds = F.array(*[F.struct(F.lit(i + 1).alias("i"), F.lit(k).alias("k")) for i, k in enumerate(KIND_COHABITATION)])
    n = F.col("n_families")
    extra = F.filter(kinds, lambda e: n > e["i"])
    return families.select("family_id", *keep, F.explode(extra).alias("e")).select(
        "family_id", *keep, F.col("e.k").alias("unit_kind")
    )


def _kind_ordinal() -> Column:
    expr = F.when(F.col("unit_kind") == KIND_ORDER[0], F.lit(0))
    for i, k in enumerate(KIND_ORDER[1:], start=1):
        expr = expr.when(F.col("unit_kind") == k, F.lit(i))
    return expr


def _all_units(families: DataFrame, homeless: DataFrame, cohabitation: DataFrame) -> DataFrame:
    return (
        families.withColumn("unit_kind", F.lit(KIND_FAMILY))
        .unionByName(homeless, allowMissingColumns=True)
        .unionByName(cohabitation, allowMissingColumns=True)
    )


def need_units(families: DataFrame, homeless: DataFrame, cohabitation: DataFrame) -> DataFrame:
    """All units with ``unit_id`` 1..N: family rows, then ID7, ID1, ID2, ID3.

    Within a kind, units follow family_id (null first) and then their
    attributes, so the numbering is reproducible. Added units carry no
    dwelling attributes. Those of one family code are equal, and there can be
    very many without a code: where the units have ``family_row``, a hash of the
    row they come from, it comes last in the order and spreads them over tasks.
    """
    units = _all_units(families, homeless, cohabitation)
    order = [_kind_ordinal().asc(), F.col("family_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in (*FAMILY_ATTRIBUTES, "family_row") if c in units.columns
    ]
    numbered = dense_number(units, order, "unit_id")
    return numbered.select("unit_id", "family_id", "unit_kind", *FAMILY_ATTRIBUTES)


def hashed_units(families: DataFrame, homeless: DataFrame) -> DataFrame:
    """The units of :func:`need_units` with a hash as ``unit_id``.

    For steps that need a well-spread unit key but not the dense numbering
    (placement, salting); it costs no sort. The hash covers the unit's kind and
    the family row it comes from, so that the added units of one family code,
    alike in every other column, differ in it.
    """
    families = with_row_hash(families)
    units = _all_units(families, homeless, cohabitation_units(families, "family_row"))
    return units.select(
        F.xxhash64("unit_kind", "family_id", "family_row").alias("unit_id"), "family_id", "unit_kind", *FAMILY_ATTRIBUTES
    )


def _shared_terms(rules: RuleSet) -> dict:
    return {
        "__density": safe_ratio("n_persons", "n_bedrooms"),
        "__burden": safe_ratio("rent", "income"),
        "__shared_lot": keyword_match("address_extra", rules.shared_lot_keywords),
        "__urban": F.col("area_type") == F.lit(rules.urban),
    }


def _i_indicators(rules: RuleSet) -> dict:
    density, burden, urban = F.col("__density"), F.col("__burden"), F.col("__urban")
    lim = F.lit(rules.density_limit)
    return {
        "i01": tri_state(density >= lim, density < lim),
        "i02": tri_state(F.col("has_bathroom") == rules.no, F.col("has_bathroom") == rules.yes),
        "i03": tri_state(F.col("floor_material").isin(*rules.floor_bad), F.col("floor_material").isin(*rules.floor_ok)),
        "i04": tri_state(
            urban & (F.col("has_piped_water") == rules.no), urban & (F.col("has_piped_water") == rules.yes)
        ),
        "i05": tri_state(F.col("sewage").isin(*rules.sewage_bad), F.col("sewage").isin(*rules.sewage_ok)),
        "i06": tri_state(
            urban & F.col("water_supply").isin(*rules.water_bad), urban & F.col("water_supply").isin(*rules.water_ok)
        ),
        "i07": tri_state(F.col("lighting").isin(*rules.lighting_bad), F.col("lighting").isin(*rules.lighting_ok)),
        "i08": tri_state(
            urban & F.col("refuse").isin(*rules.refuse_bad), urban & F.col("refuse").isin(*rules.refuse_ok)
        ),
        "i09": tri_state(burden >= F.lit(rules.burden_limit), burden < F.lit(rules.burden_limit)),
    }


def _d_indicators(rules: RuleSet) -> dict:
    density, shared = F.col("__density"), F.col("__shared_lot")
    lim = F.lit(rules.density_limit)
    rent_positive = F.col("rent") > 0
    basic = ("i01", "i02", "i03", "i04")
    kind = F.col("unit_kind")
    return {
        "d01": tri_state(F.col("dwelling_type").isin(*rules.dwelling_bad), F.col("dwelling_type").isin(*rules.dwelling_ok)),
        "d02": tri_state(F.col("wall_material").isin(*rules.wall_bad), F.col("wall_material").isin(*rules.wall_ok)),
        "d03": tri_state((density >= lim) & shared, (density >= lim) & ~shared),
        "d04": F.when(kind.isin(*KIND_COHABITATION), F.lit(BAD)).otherwise(F.lit(NODATA)),
        "d05": tri_state(rent_positive & any_state(basic, BAD), rent_positive & all_state(basic, OK)),
        "d06": tri_state(F.col("n_rooms") <= 1, F.col("n_rooms") > 1),
        "d07": F.when(kind == KIND_HOMELESS, F.lit(BAD)).otherwise(F.lit(NODATA)),
    }


def with_indicators(units: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Add the 16 indicator columns d01..d07, i01..i09 to unit rows.

    Units without a ``unit_kind`` column are treated as family rows.
    """
    if "unit_kind" not in units.columns:
        units = units.withColumn("unit_kind", F.lit(KIND_FAMILY))
    staged = units.withColumns(_shared_terms(rules)).withColumns(_i_indicators(rules))
    staged = staged.withColumns(_d_indicators(rules))
    return staged.drop("__density", "__burden", "__shared_lot", "__urban")


def rollup_columns() -> dict:
    """Deficit and inadequacy roll-ups: BAD if any of their indicators is BAD, else OK."""
    deficit = F.when(any_state(D_COLS, BAD), F.lit(BAD)).otherwise(F.lit(OK))
    inadequacy = F.when(any_state(I_COLS, BAD), F.lit(BAD)).otherwise(F.lit(OK))
    return {"deficit": deficit, "inadequacy": inadequacy}


def need_class_column() -> Column:
    """Déficit if the deficit roll-up is BAD, else Inadequação if inadequacy is, else Adequado."""
    return (
        F.when(F.col("deficit") == BAD, F.lit(CLASS_DEFICIT))
        .when(F.col("inadequacy") == BAD, F.lit(CLASS_INADEQUACY))
        .otherwise(F.lit(CLASS_ADEQUATE))
    )


def score_units(units: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Indicators, both roll-ups and the need class of every unit. No shuffle."""
    scored = with_indicators(units, rules).withColumns(rollup_columns())
    scored = scored.withColumn("need_class", need_class_column()).withColumn(
        "area_type", F.coalesce(F.col("area_type"), F.lit(NODATA))
    )
    return scored.select(
        "unit_id", "family_id", "unit_kind", "area_type", *INDICATOR_COLS, "deficit", "inadequacy", "need_class"
    )


def shared_lot_flag(families: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Whether each family row's address complement marks a flat or shared lot."""
    return families.select(
        "family_id", "address_extra", keyword_match("address_extra", rules.shared_lot_keywords).alias("shared_lot")
    )


# Input columns shown next to each single-indicator state.
INDICATOR_INPUTS = {
    "d01": ("dwelling_type",),
    "d02": ("wall_material",),
    "d03": ("n_persons", "n_bedrooms", "address_extra"),
    "d05": ("rent", "i01", "i02", "i03", "i04"),
    "d06": ("n_rooms",),
    "i01": ("n_persons", "n_bedrooms"),
    "i02": ("has_bathroom",),
    "i03": ("floor_material",),
    "i04": ("area_type", "has_piped_water"),
    "i05": ("sewage",),
    "i06": ("area_type", "water_supply"),
    "i07": ("lighting",),
    "i08": ("area_type", "refuse"),
    "i09": ("rent", "income"),
}


def family_indicator(families: DataFrame, code: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """One family-row indicator with the inputs it reads: (family_id, inputs..., state)."""
    col = code.lower()
    scored = with_indicators(families, rules)
    return scored.select("family_id", *INDICATOR_INPUTS[col], F.col(col).alias("state"))


def unit_indicator(units: DataFrame, code: str, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """A unit-kind indicator (D04 or D07) over every need unit."""
    col = code.lower()
    return with_indicators(units, rules).select("family_id", "unit_kind", F.col(col).alias("state"))


def need_class(scored: DataFrame) -> DataFrame:
    """(unit_id, family_id, unit_kind, deficit, inadequacy, need_class) per scored unit."""
    return scored.select("unit_id", "family_id", "unit_kind", "deficit", "inadequacy", "need_class")


def policy_column() -> Column:
    """First housing policy that answers a unit's problems; null when none does.

    Units without a registry row have null states and so get no policy.
    """
    return (
        F.when(F.col("need_class") == CLASS_DEFICIT, F.lit(POLICY_PROVISION))
        .when(any_state(("i01", "i02", "i03", "i04"), BAD), F.lit(POLICY_IMPROVEMENT))
        .when(F.col("i09") == BAD, F.lit(POLICY_RENT_SUPPORT))
        .when(any_state(("i05", "i06", "i07", "i08"), BAD), F.lit(POLICY_URBAN))
    )


def policy_cascade(scored: DataFrame) -> DataFrame:
    """(unit_id, family_id, unit_kind, need_class, policy) per scored unit."""
    return scored.select("unit_id", "family_id", "unit_kind", "need_class", policy_column().alias("policy"))


def household_report(scored: DataFrame) -> DataFrame:
    """The 18-row component table of the household approach.

    D rows count all units; I rows count non-deficit units and add the
    deficit units to ``no_data``. Totals: units with deficit BAD, and among
    non-deficit units those with inadequacy BAD. One global aggregate with
    conditional counts computes everything (partial counts per task, one
    tiny final merge); ``stack`` then turns the single row into 18.
    """
    not_deficit = F.col("need_class") != CLASS_DEFICIT
    aggs = [F.count(F.lit(1)).alias("__units"), F.count_if(F.col("need_class") == CLASS_DEFICIT).alias("__deficit")]
    aggs.append(F.count_if(F.col("deficit") == BAD).alias("tot_d_bad"))
    aggs.append(F.count_if(not_deficit & (F.col("inadequacy") == BAD)).alias("tot_i_bad"))
    aggs.append(F.count_if(not_deficit & (F.col("inadequacy") == OK)).alias("tot_i_ok"))
    for c in D_COLS:
        for tag, state in (("bad", BAD), ("ok", OK), ("nd", NODATA)):
            aggs.append(F.count_if(F.col(c) == state).alias(f"{c}_{tag}"))
    for c in I_COLS:
        for tag, state in (("bad", BAD), ("ok", OK), ("nd", NODATA)):
            aggs.append(F.count_if(not_deficit & (F.col(c) == state)).alias(f"{c}_{tag}"))
    totals = scored.agg(*aggs)

    # In report order: each group of components, then its total.
    entries = [(c.upper(), f"{c}_bad", f"{c}_ok", f"{c}_nd", "tot_d_bad") for c in D_COLS]
    entries.append((TOTAL_DEFICIT, "tot_d_bad", "__units - tot_d_bad", "0L", "tot_d_bad"))
    entries += [(c.upper(), f"{c}_bad", f"{c}_ok", f"{c}_nd + __deficit", "tot_i_bad") for c in I_COLS]
    entries.append((TOTAL_INADEQUACY, "tot_i_bad", "tot_i_ok", "__deficit", "tot_i_bad"))
    parts = ", ".join(
        f"'{code}', CAST({bad} AS BIGINT), CAST({ok} AS BIGINT), CAST({nd} AS BIGINT), CAST({tot} AS BIGINT)"
        for code, bad, ok, nd, tot in entries
    )
    stacked = totals.selectExpr(f"stack({len(entries)}, {parts}) AS (code, inadequate, adequate, no_data, __total)")
    return with_component(stacked).select(
        "code",
        "component",
        "inadequate",
        share("inadequate", "__total").alias("share"),
        "adequate",
        "no_data",
    )


def with_component(df: DataFrame, code: str = "code") -> DataFrame:
    """Add the component label of each code (a literal map, no join)."""
    labels = F.create_map(*[x for k, v in COMPONENT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn("component", F.try_element_at(labels, F.col(code)))


def consolidated_families(persons: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """One current record for each family code, merged from its members' rows, with its need class.

    Every attribute is the family's most recent non-null value: the one from the
    person row updated last, of equal ones that with the greatest person_id. So
    members who disagree or left answers out complete each other. ``variants``
    is the number of different family rows merged. The need class is that of the
    family's own dwelling. Persons without a family code are left out.

    Rows are first reduced to the distinct family rows, each with its latest
    update, so a code with very many persons costs its few variants.
    """
    rows = persons.where(F.col("family_id").isNotNull()).groupBy(*FAMILY_COLUMNS)
    rows = rows.agg(F.max(F.struct("updated_at", "person_id")).alias("latest"))
    latest = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("latest"))).alias(c) for c in FAMILY_ATTRIBUTES]
    merged = rows.groupBy("family_id").agg(*latest, F.count(F.lit(1)).alias("variants"))
    scored = with_indicators(merged, rules).withColumns(rollup_columns()).withColumn("need_class", need_class_column())
    return scored.select("family_id", *FAMILY_ATTRIBUTES, "variants", "need_class")


def family_need(units: DataFrame) -> DataFrame:
    """Per family code (null included): its scored units, and those in deficit and in inadequacy.

    ``units`` are scored units, or counts of equal ones with the column ``units``.
    """
    n = F.col("units") if "units" in units.columns else F.lit(1)
    of_class = lambda name: F.coalesce(F.sum(F.when(F.col("need_class") == name, n)), F.lit(0)).cast("bigint")
    return units.groupBy("family_id").agg(
        F.sum(n).cast("bigint").alias("units"),
        of_class(CLASS_DEFICIT).alias("deficit_units"),
        of_class(CLASS_INADEQUACY).alias("inadequacy_units"),
    )
