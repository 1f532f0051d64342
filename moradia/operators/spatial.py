"""Joins with outlines on a regular grid: containment, distance and common area.

Spark has no spatial predicate or index, so outlines are cut into grid cells and
the joins are equi-joins on the cell:

1. Every outline gives one row for each cell that it touches, with only the
   edges near that cell. What lies to the left of the cell is summed up by the
   heights at which it changes the even-odd count, so an outline with many edges
   and cells is not stored once for each cell.
2. Every point falls in exactly one cell, so it meets an outline at most once.
   The exact even-odd and boundary test over the near edges keeps the true pairs.
3. Two outlines meet in every cell that both touch. Their common area in a cell
   is computed exactly, and the cells are added up.

The cell side is taken from the outlines themselves (the median part size), so
a typical part covers a handful of cells whatever the units. The outline side is
broadcast only when its measured size is under a bound; otherwise both sides are
shuffled on the cell key and adaptive execution splits cells crowded with points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.config import run_folder
from moradia.functions.geometry import (
    crossing_height,
    distance_to_edge,
    multipolygon_bbox,
    multipolygon_part_edges,
    point_in_clipped_parts,
    x_at_height,
    y_at,
)
from moradia.sources.tables import write_table

# Used when the outlines give no usable part size.
FALLBACK_CELL = 0.01
# Largest number of edges (summed over all cell rows) that is broadcast.
DEFAULT_BROADCAST_EDGES = 5_000_000
# Cell indexes must fit in 31 bits to be packed into one bigint key.
_INDEX_LIMIT = 2_000_000_000.0
# An edge this share of a cell away from a cell still counts as touching it, so that rounding loses none.
ROUNDING = 1e-6


def _cell_index(v: Column, cell: float) -> Column:
    scaled = v / F.lit(cell)
    return F.when(F.abs(scaled) < F.lit(_INDEX_LIMIT), F.floor(scaled))


def cell_key(x: Column, y: Column, cell: float) -> Column:
    """One bigint per grid cell; null for coordinates out of the grid's range."""
    cx, cy = _cell_index(x, cell), _cell_index(y, cell)
    return cx * F.lit(4294967296) + cy


def _part_boxes(geometry: Column) -> Column:
    return F.transform(geometry, lambda part: multipolygon_bbox(F.array(part)))


def auto_cell_size(outlines: DataFrame, geometry: str = "geometry") -> float:
    """Median of the larger side of the outline parts' bounding boxes.

    One small aggregate over the outline table (which is a dimension, not a
    fact table); a typical part then spans about four cells.
    """
    sides = outlines.select(F.explode(_part_boxes(F.col(geometry))).alias("b")).select(
        F.greatest(F.col("b.xmax") - F.col("b.xmin"), F.col("b.ymax") - F.col("b.ymin")).alias("side")
    )
    side = sides.where(F.col("side") > 0).agg(F.percentile_approx("side", 0.5).alias("m")).first()["m"]
    return float(side) if side else FALLBACK_CELL


def _index(v: Column, cell: float) -> Column:
    """The cell index of an outline's coordinate; an error beyond the grid's range."""
    beyond = F.raise_error(F.lit("an outline lies outside the grid; use larger cells"))
    return F.when(v.isNotNull(), F.coalesce(_cell_index(v, cell), beyond.cast("bigint")))


def _clipped_edges(edges: Column, band: Column, cell: float, reach: float) -> Column:
    """The edges that come within ``reach`` of a row of cells, with the columns they touch there."""
    margin = reach + ROUNDING * cell
    low, high = band * F.lit(cell) - margin, (band + 1) * F.lit(cell) + margin

    def with_columns(e: Column) -> Column:
        bottom, top = F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
        # Within the row, an edge lies between its ends there; level edges have no other heights.
        ends = [F.coalesce(x_at_height(e, F.greatest(bottom, F.least(top, y))), x) for y, x in ((low, e["x1"]), (high, e["x2"]))]
        return F.struct(
            *[e[c].alias(c) for c in ("x1", "y1", "x2", "y2")],
            _index(F.least(*ends) - margin, cell).alias("first"),
            _index(F.greatest(*ends) + margin, cell).alias("last"),
        )

    touching = F.filter(edges, lambda e: (F.greatest(e["y1"], e["y2"]) >= low) & (F.least(e["y1"], e["y2"]) <= high))
    return F.transform(touching, with_columns)


def _turns(edges: Column, band: Column, cell: float) -> Column:
    """Heights within a row of cells at which the number of these edges, seen from the right, changes its parity.

    An edge counts from its lower end up to its upper one. Ends that two edges
    share cancel out, so a border that passes by leaves at most one height.
    """
    bottom, top = band * F.lit(cell), (band + 1) * F.lit(cell)
    slack = F.lit(ROUNDING * cell)
    ends = F.filter(F.flatten(F.transform(edges, lambda e: F.array(e["y1"], e["y2"]))), lambda y: y <= top + slack)
    below = F.transform(ends, lambda y: F.when(y < bottom - slack, bottom - F.lit(cell)).otherwise(y))
    return F.aggregate(
        below,
        F.array().cast("array<double>"),
        lambda odd, y: F.when(F.array_contains(odd, y), F.array_remove(odd, y)).otherwise(F.array_append(odd, y)),
    )


def _cell_rows(outlines: DataFrame, cell: float, geometry: str, reach: float) -> DataFrame:
    """One row per (outline, cell) with __column, __band and the clipped ``__parts``."""
    none = F.array().cast("array<bigint>")
    margin = reach + ROUNDING * cell

    def bands(box: Column) -> Column:
        low, high = _index(box["ymin"] - margin, cell), _index(box["ymax"] + margin, cell)
        return F.when(low.isNotNull() & high.isNotNull(), F.sequence(low, high)).otherwise(none)

    def columns(edges: Column) -> Column:
        first, last = F.transform(edges, lambda e: e["first"]), F.transform(edges, lambda e: e["last"])
        return F.when(F.size(edges) > 0, F.sequence(F.array_min(first), F.array_max(last))).otherwise(none)

    whole = lambda e: e["x1"].isNotNull() & e["y1"].isNotNull() & e["x2"].isNotNull() & e["y2"].isNotNull()
    all_bands = F.array_distinct(F.flatten(F.transform(_part_boxes(F.col(geometry)), bands)))
    rows = outlines.withColumns(
        {"__parts": F.transform(multipolygon_part_edges(F.col(geometry)), lambda edges: F.filter(edges, whole)), "__band": all_bands}
    ).drop(geometry)
    rows = rows.withColumn("__band", F.explode("__band"))
    rows = rows.withColumn("__parts", F.transform("__parts", lambda edges: _clipped_edges(edges, F.col("__band"), cell, reach)))
    rows = rows.withColumn("__column", F.explode(F.array_distinct(F.flatten(F.transform("__parts", columns)))))

    def in_cell(edges: Column) -> Column:
        near = F.filter(edges, lambda e: F.col("__column").between(e["first"], e["last"]))
        left = F.filter(edges, lambda e: e["last"] < F.col("__column"))
        near = F.transform(near, lambda e: F.struct(*[e[c].alias(c) for c in ("x1", "y1", "x2", "y2")]))
        return F.struct(near.alias("near"), _turns(left, F.col("__band"), cell).alias("turns"))

    parts = F.filter(F.transform("__parts", in_cell), lambda part: (F.size(part["near"]) > 0) | (F.size(part["turns"]) > 0))
    return rows.withColumn("__parts", parts).where(F.size("__parts") > 0)


def outline_cells(outlines: DataFrame, cell: float, geometry: str = "geometry", reach: float = 0.0) -> DataFrame:
    """One row per (outline, grid cell) with the outline clipped to the cell, in ``__parts``.

    Edges up to ``reach`` away from a cell belong to it too. Outlines with no
    usable vertex produce no cell and so contain nothing.
    """
    rows = _cell_rows(outlines, cell, geometry, reach)
    return rows.withColumn("__cell", F.col("__column") * F.lit(4294967296) + F.col("__band")).drop("__column", "__band")


def _stored(cells: DataFrame) -> DataFrame:
    """The clipped cells written once: they are measured, and then joined at least once."""
    return write_table(cells, run_folder(cells.sparkSession, "outline-cells"))


def _broadcast_if_light(cells: DataFrame, max_edges: int) -> DataFrame:
    """Broadcast the cell table only when its total edge count is measured small."""
    edges = F.aggregate("__parts", F.lit(0), lambda n, part: n + F.size(part["near"]) + F.size(part["turns"]))
    weight = cells.agg(F.coalesce(F.sum(edges), F.lit(0)).alias("w")).first()["w"]
    return F.broadcast(cells) if weight <= max_edges else cells


def _candidates(
    points: DataFrame, outlines: DataFrame, x: str, y: str, geometry: str, cell: float | None,
    max_broadcast_edges: int, keep: Sequence[str] | None, reach: float = 0.0,
) -> DataFrame:
    """Each point with every outline that touches its cell, clipped to it."""
    cell = cell or auto_cell_size(outlines, geometry)
    cells = outline_cells(outlines, cell, geometry, reach)
    if keep is not None:
        cells = cells.select(*keep, "__parts", "__cell")
    cells = _stored(cells)
    px, py = F.col(x), F.col(y)
    usable = px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py)
    return points.where(usable).withColumn("__cell", cell_key(px, py, cell)).join(_broadcast_if_light(cells, max_broadcast_edges), "__cell")


def points_in_outlines(
    points: DataFrame,
    outlines: DataFrame,
    x: str = "x",
    y: str = "y",
    geometry: str = "geometry",
    cell: float | None = None,
    max_broadcast_edges: int = DEFAULT_BROADCAST_EDGES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Inner join of points with every outline that contains them.

    Points and outlines must share a coordinate system; a point on an edge or
    vertex counts as inside, and a point with a null coordinate matches
    nothing. Output: the point columns plus the outline's non-geometry
    columns (or ``keep`` of them), one row per containing outline. The
    result does not depend on ``cell``, which only tunes the work.
    """
    joined = _candidates(points, outlines, x, y, geometry, cell, max_broadcast_edges, keep)
    return joined.where(point_in_clipped_parts(F.col("__parts"), F.col(x), F.col(y))).drop("__cell", "__parts")


def points_near_outlines(
    points: DataFrame,
    outlines: DataFrame,
    radius: float,
    x: str = "x",
    y: str = "y",
    geometry: str = "geometry",
    cell: float | None = None,
    max_broadcast_edges: int = DEFAULT_BROADCAST_EDGES,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Inner join of points with every outline that contains them or has its border within ``radius``.

    Like :func:`points_in_outlines`, with two more columns: ``inside``, and
    ``distance``, from the point to the outline's border (hole borders
    included), null for a point inside with no border within ``radius``.
    """
    joined = _candidates(points, outlines, x, y, geometry, cell, max_broadcast_edges, keep, reach=radius)
    px, py = F.col(x), F.col(y)
    edges = F.flatten(F.transform("__parts", lambda part: part["near"]))
    distance = F.array_min(F.transform(edges, lambda e: distance_to_edge(e, px, py)))
    measured = joined.withColumns({"inside": point_in_clipped_parts(F.col("__parts"), px, py), "distance": distance})
    measured = measured.drop("__cell", "__parts").withColumn("distance", F.when(F.col("distance") <= radius, F.col("distance")))
    return measured.where(F.col("inside") | F.col("distance").isNotNull())


def _shared_width(a: Column, b: Column, y: Column, left: Column, right: Column) -> Column:
    """Total length of what two clipped outlines share on the level ``y`` between ``left`` and ``right``."""

    def borders(part: Column) -> Column:
        crossing = F.filter(part["near"], lambda e: (e["y1"] > y) != (e["y2"] > y))
        at = F.transform(crossing, lambda e: F.greatest(left, F.least(right, x_at_height(e, y))))
        odd = F.size(F.filter(part["turns"], lambda turn: turn <= y)) % 2 == 1
        return F.concat(at, F.when(odd, F.array(left)).otherwise(F.array().cast("array<double>")))

    def stage(s: Column) -> Column:
        steps = F.array_sort(F.array_distinct(F.concat(F.flatten(s["a"]), F.flatten(s["b"]), F.array(right))))
        holds = lambda parts, x: F.exists(parts, lambda at: F.size(F.filter(at, lambda v: v <= x)) % 2 == 1)
        widths = F.transform(
            steps,
            lambda x, i: F.when(
                holds(s["a"], x) & holds(s["b"], x), F.coalesce(F.get(steps, i + 1), x) - x
            ).otherwise(F.lit(0.0)),
        )
        return F.aggregate(widths, F.lit(0.0), lambda total, width: total + width)

    both = F.struct(F.transform(a, borders).alias("a"), F.transform(b, borders).alias("b"))
    return F.transform(F.array(both), stage)[0]


def overlapping_outlines(
    outlines: DataFrame,
    key: str,
    geometry: str = "geometry",
    cell: float | None = None,
    max_broadcast_edges: int = DEFAULT_BROADCAST_EDGES,
) -> DataFrame:
    """Pairs of outlines that share some area: (``a``, ``b``, ``area``), with key a below key b.

    ``key`` must be unique. In each cell that two outlines touch, the cell is cut
    into level strips at every height where one of their edges ends or crosses
    another edge or the cell's sides. Within a strip the shared width changes
    evenly, so its value in the middle times the height is the exact area.
    """
    cell = cell or auto_cell_size(outlines, geometry)
    cells = _stored(_cell_rows(outlines.select(key, geometry), cell, geometry, 0.0))
    place = ["__column", "__band"]
    a = cells.select(F.col(key).alias("a"), *place, F.col("__parts").alias("a_parts"))
    b = _broadcast_if_light(cells, max_broadcast_edges).select(F.col(key).alias("b"), *place, F.col("__parts").alias("b_parts"))
    pairs = a.join(b, place).where("a < b")

    left, bottom = F.col("__column") * F.lit(cell), F.col("__band") * F.lit(cell)
    right, top = left + F.lit(cell), bottom + F.lit(cell)
    parts = F.concat("a_parts", "b_parts")
    pairs = pairs.withColumn("edges", F.flatten(F.transform(parts, lambda part: part["near"])))
    of_edges = F.flatten(
        F.transform(
            "edges",
            lambda e: F.concat(
                F.array(e["y1"], e["y2"], y_at(e, left), y_at(e, right)),
                F.transform("edges", lambda f: crossing_height(e, f)),
            ),
        )
    )
    heights = F.concat(F.array(bottom, top), of_edges, F.flatten(F.transform(parts, lambda part: part["turns"])))
    heights = F.array_sort(F.array_distinct(F.filter(heights, lambda y: y.between(bottom, top))))
    pairs = pairs.withColumn("heights", heights).drop("edges")
    strips = F.transform(
        F.slice("heights", F.lit(1), F.size("heights") - 1),
        lambda y, i: F.struct(y.alias("low"), F.get(F.col("heights"), i + 1).alias("high")),
    )
    strips = pairs.withColumn("strip", F.explode(strips))
    middle = (F.col("strip.low") + F.col("strip.high")) / 2
    width = _shared_width(F.col("a_parts"), F.col("b_parts"), middle, left, right)
    areas = strips.select("a", "b", (width * (F.col("strip.high") - F.col("strip.low"))).alias("area"))
    return areas.groupBy("a", "b").agg(F.sum("area").alias("area")).where("area > 0")
