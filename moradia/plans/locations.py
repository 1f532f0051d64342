"""Reviews of where families are placed: near borders, in overlaps, outside the survey, or nowhere.

Units of need and points are counted for each family before they meet, so a
family code with very many of both (missing codes match each other) costs one
product of two counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.functions.expressions import family_code_to_id
from moradia.functions.geometry import multipolygon_bbox, utm_forward
from moradia.operators.joins import null_safe_anti, null_safe_key_join, null_safe_semi
from moradia.operators.spatial import overlapping_outlines, points_near_outlines
from moradia.plans.geocode import SOURCE_FIX, SOURCE_GEOCODE
from moradia.plans.hybrid import points_in_several, with_outline_id
from moradia.plans.territorial import outlines_lonlat
from moradia.rules import HYBRID_DEFICIT, HYBRID_INADEQUACY, OUTSIDE

# Outlines that share less than this, in square metres, only touch: rounding along a common border.
TOUCHING_M2 = 0.005
NEAR_METRES = 50.0
# Points this close to a settlement count as inside.
BORDER_METRES = 0.01
# Degrees by which the study area exceeds the outlines on each side.
AREA_MARGIN = 0.5
# Cells of the need map in a degree of longitude or latitude.
CELLS_PER_DEGREE = 500
HOTSPOT_Z = 1.96
COARSE_MATCH = "district_centroid"


def settlement_overlap_pairs(outlines: DataFrame, pairs: DataFrame, need: DataFrame) -> DataFrame:
    """Pairs of outline rows that share some area, with the units counted in both.

    ``outlines`` are in metres, ``pairs`` the points with each outline that
    contains them, and ``need`` the units of each family. Columns:
    settlement_a and settlement_b (the lesser name first), shared_m2 (rounded),
    units and deficit_units.
    """
    tagged = with_outline_id(outlines).select("outline_id", "settlement", "geometry")
    shared = overlapping_outlines(tagged, "outline_id").where(F.col("area") >= TOUCHING_M2)

    # Every two outlines of a point: each outline with those after it in the sorted list.
    several = points_in_several(pairs).select("family_id", "points", "outlines", F.posexplode("outlines").alias("at", "a"))
    later = F.slice("outlines", F.col("at") + 2, F.greatest(F.size("outlines") - F.col("at") - 1, F.lit(0)))
    both = several.select("family_id", "points", "a", F.explode(later).alias("b"))
    both = both.groupBy("family_id", "a", "b").agg(F.sum("points").alias("points"))
    counted = null_safe_key_join(both, need, "family_id", "inner").groupBy("a", "b").agg(
        F.sum(F.col("points") * F.col("units")).alias("units"),
        F.sum(F.col("points") * F.col("deficit_units")).alias("deficit_units"),
    )
    names = tagged.select("outline_id", "settlement")
    first = names.withColumnsRenamed({"outline_id": "a", "settlement": "name_a"})
    second = names.withColumnsRenamed({"outline_id": "b", "settlement": "name_b"})
    return (
        shared.join(counted, ["a", "b"], "left")
        .join(first, "a")
        .join(second, "b")
        .select(
            F.least("name_a", "name_b").alias("settlement_a"),
            F.greatest("name_a", "name_b").alias("settlement_b"),
            F.round("area").cast("bigint").alias("shared_m2"),
            F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
            F.coalesce("deficit_units", F.lit(0)).cast("bigint").alias("deficit_units"),
        )
    )


def families_near_settlements(corrected: DataFrame, outlines: DataFrame, need: DataFrame) -> DataFrame:
    """Points within 50 metres of a settlement, of families counted as outside all of them.

    Points are projected to the outlines' metres, so that distances are exact.
    One row for each point and outline so near; a family with any point inside a
    settlement (or on its border, within a centimetre) gives none.
    """
    metres = corrected.withColumn("metres", utm_forward(F.col("x"), F.col("y")))
    metres = metres.select("family_id", "x", "y", F.col("metres.x").alias("east"), F.col("metres.y").alias("north"))
    near = points_near_outlines(metres, outlines, NEAR_METRES, x="east", y="north", keep=["settlement"])
    inside = near.where(F.col("inside") | (F.col("distance") <= BORDER_METRES)).select("family_id").distinct()
    outside = null_safe_anti(near, inside, "family_id")
    return null_safe_key_join(outside, need, "family_id", "left").select(
        "family_id",
        "x",
        "y",
        "settlement",
        F.col("distance").alias("distance_m"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("deficit_units", "inadequacy_units")],
    )


def study_area(outlines: DataFrame) -> dict:
    """The box around all outlines in longitude/latitude, widened by half a degree on each side.

    Four numbers, from one aggregate over the outlines.
    """
    boxes = outlines_lonlat(outlines).select(multipolygon_bbox(F.col("geometry")).alias("b"))
    box = boxes.agg(
        F.min("b.xmin").alias("west"), F.max("b.xmax").alias("east"), F.min("b.ymin").alias("south"), F.max("b.ymax").alias("north")
    ).first()
    sides = {"west": -AREA_MARGIN, "east": AREA_MARGIN, "south": -AREA_MARGIN, "north": AREA_MARGIN}
    return {side: None if box[side] is None else box[side] + margin for side, margin in sides.items()}


def in_area(x: str, y: str, area: dict):
    """Whether a point lies in the study area; false for missing coordinates."""
    low_x, high_x, low_y, high_y = (F.lit(area[side]).cast("double") for side in ("west", "east", "south", "north"))
    return F.coalesce(F.col(x).between(low_x, high_x) & F.col(y).between(low_y, high_y), F.lit(False))


def outside_need_hotspots(placements: DataFrame, need: DataFrame, area: dict) -> DataFrame:
    """Cells of the map where families in need outside all settlements concentrate.

    A cell is a 500th of a degree wide. ``families`` counts the families with a
    unit in deficit or inadequacy that have a point there. ``z`` compares the sum
    over the cell and the cells around it with what the mean of all cells would
    give (the Getis-Ord statistic); it is null where all cells are alike. Cells
    above 1.96 are hotspots.
    """
    in_need = need.where("deficit_units + inadequacy_units > 0")
    points = placements.where((F.col("location") == OUTSIDE) & in_area("x", "y", area))
    cell = lambda c: F.floor(F.col(c) * CELLS_PER_DEGREE).cast("bigint")
    places = points.select("family_id", cell("x").alias("cell_x"), cell("y").alias("cell_y")).distinct()
    cells = null_safe_semi(places, in_need, "family_id").groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("families"))
    return neighbour_scores(cells, "families")


def neighbour_scores(cells: DataFrame, value: str) -> DataFrame:
    """Add ``z`` and ``hotspot`` to cells (cell_x, cell_y and a value), by their own and their neighbours' values.

    Every cell gives its value to the nine cells it touches, and the sums are kept
    where a cell exists. No cell collects more than nine rows.
    """
    steps = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    given = cells.withColumn("step", F.explode(steps)).select(
        (F.col("cell_x") + F.col("step.x")).alias("cell_x"),
        (F.col("cell_y") + F.col("step.y")).alias("cell_y"),
        F.col(value).alias("given"),
        F.when((F.col("step.x") == 0) & (F.col("step.y") == 0), F.col(value)).alias(value),
    )
    sums = given.groupBy("cell_x", "cell_y").agg(
        F.max(value).alias(value), F.count(F.lit(1)).cast("double").alias("w"), F.sum("given").cast("double").alias("s")
    )
    sums = sums.where(F.col(value).isNotNull())
    whole = cells.agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("deviation")).first()
    n, mean, deviation = float(whole["n"]), F.lit(whole["mean"]).cast("double"), F.lit(whole["deviation"]).cast("double")
    w = F.col("w")
    spread = deviation * F.sqrt((n * w - w * w) / F.lit(n - 1)) if n > 1 else F.lit(0.0)
    scored = sums.withColumn("z", F.when(spread > 0, (F.col("s") - mean * w) / spread))
    return scored.select("cell_x", "cell_y", value, "z", F.coalesce(F.col("z") > HOTSPOT_Z, F.lit(False)).alias("hotspot"))


def estimate_bridge(need: DataFrame, corrected: DataFrame, pairs: DataFrame, hybrid: DataFrame) -> DataFrame:
    """The steps from the household totals to the hybrid ones, for deficit and inadequacy.

    household units, plus point_copies (a unit appears once for each point of its
    family), less dropped_points (points outside, of families with another point
    inside), plus overlap_copies (a point in several outlines counts in each),
    give the placed rows inside and outside; territorial_change is what the
    survey of the settlements then changes.

    All steps follow from four numbers of each family: its units, its points, its
    points inside some outline, and its pairs of point and outline.
    """
    points = corrected.groupBy("family_id").agg(F.count(F.lit(1)).alias("points"))
    per_point = pairs.groupBy("family_id", "x", "y", "source").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("outline_id").alias("outlines")
    )
    inside = per_point.groupBy("family_id").agg(
        F.sum("pairs").alias("pairs"), F.sum((F.col("pairs") / F.col("outlines")).cast("bigint")).alias("inside_points")
    )
    families = null_safe_key_join(null_safe_key_join(need, points, "family_id", "left"), inside, "family_id", "left")
    located = F.greatest(F.coalesce("points", F.lit(0)), F.lit(1))
    within, placed = F.coalesce("inside_points", F.lit(0)), F.coalesce("pairs", F.lit(0))
    copies = {
        "household": F.lit(1),
        "point_copies": located - 1,
        "dropped_points": F.when(within > 0, located - within).otherwise(0),
        "overlap_copies": placed - within,
        "inside": placed,
        "outside": F.when(within > 0, 0).otherwise(located),
    }
    classes = {HYBRID_DEFICIT: "deficit_units", HYBRID_INADEQUACY: "inadequacy_units"}
    by_class = F.explode(F.array(*[F.struct(F.lit(name).alias("component"), F.col(c).alias("n")) for name, c in classes.items()]))
    rows = families.select(by_class.alias("of"), *[n.alias(name) for name, n in copies.items()])
    sums = rows.groupBy("of.component").agg(*[F.sum(F.col("of.n") * F.col(name)).cast("bigint").alias(name) for name in copies])
    # The two rows of the hybrid estimate come first, so that an empty registry gives zeros.
    bridge = hybrid.select("component", F.col("total").alias("hybrid")).join(sums, "component", "left").fillna(0, list(copies))
    change = F.col("hybrid") - F.col("inside") - F.col("outside")
    return bridge.withColumn("territorial_change", change).select("component", *copies, "territorial_change", "hybrid")


def point_correction_worklist(points: DataFrame, fixes: DataFrame, need: DataFrame, area: dict) -> DataFrame:
    """Registry families without a usable point, with the reason, most needy first.

    Reasons, the first that holds: no_point; no_coordinates (in any of its
    points); outside_area (no point lies in the study area); coarse (the points
    there are all geocoded to the centre of a district, which cannot tell inside
    from outside). A manual correction replaces the family's geocoded points.
    """
    located = lambda x, y: F.col(x).isNotNull() & F.col(y).isNotNull()

    def state(rows: DataFrame, x: str, y: str, precise) -> DataFrame:
        held = in_area(x, y, area)
        return rows.groupBy("family_id").agg(
            F.bool_or(located(x, y)).alias("located"), F.bool_or(held).alias("held"), F.bool_or(held & precise).alias("precise")
        )

    geocoded = points.select(
        family_code_to_id(F.col("family_code")).alias("family_id"), F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"), "match_quality"
    ).where("family_id is not null")
    coarse = F.coalesce(F.col("match_quality") == COARSE_MATCH, F.lit(False))
    of_points = state(geocoded, "x", "y", ~coarse).withColumn("source", F.lit(SOURCE_GEOCODE))
    of_fixes = state(fixes, "lon", "lat", F.lit(True)).withColumn("source", F.lit(SOURCE_FIX))
    # At most two rows a family; that of its corrections counts.
    columns = ("located", "held", "precise")
    states = of_points.unionByName(of_fixes).groupBy("family_id").agg(
        *[F.coalesce(F.max(F.when(F.col("source") == SOURCE_FIX, F.col(c))), F.max(c)).alias(c) for c in columns]
    )
    found = need.where("family_id is not null").join(states, "family_id", "left").withColumn(
        "reason",
        F.when(F.col("located").isNull(), "no_point")
        .when(~F.col("located"), "no_coordinates")
        .when(~F.col("held"), "outside_area")
        .when(~F.col("precise"), "coarse"),
    )
    listed = found.where("reason is not null").select("family_id", "reason", "deficit_units", "inadequacy_units")
    return listed.orderBy(F.desc("deficit_units"), F.desc("inadequacy_units"))
