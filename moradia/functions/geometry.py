"""Geometry as column expressions: UTM to longitude/latitude and containment.

Geometries are plain Spark values: a point is ``struct<x, y>`` and a
multi-polygon ``array<array<array<point>>>`` (parts, rings, closed vertex
lists, the first ring of a part its outer boundary and the others holes).
Everything is expressed with built-in higher-order functions (``transform``,
``aggregate``, ``exists``), so no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator projection on an ellipsoid.

    The defaults are SIRGAS 2000 / UTM zone 23S (EPSG:31983): the GRS80
    ellipsoid, central meridian -45 degrees, scale 0.9996, false easting
    500 000 m and false northing 10 000 000 m. The datum is taken as WGS 84.
    """

    a: float = 6378137.0
    inverse_flattening: float = 298.257222101
    central_meridian: float = -45.0
    scale: float = 0.9996
    false_easting: float = 500000.0
    false_northing: float = 10000000.0

    @property
    def n(self) -> float:
        f = 1.0 / self.inverse_flattening
        return f / (2.0 - f)

    @property
    def rectifying_radius(self) -> float:
        n = self.n
        return self.a / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0)

    def beta(self) -> tuple:
        """Coefficients of the inverse Krüger series (Karney 2011, eq. 36)."""
        n = self.n
        return (
            n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360,
            n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440,
            17 * n**3 / 480 - 37 * n**4 / 840,
            4397 * n**4 / 161280,
        )

    def delta(self) -> tuple:
        """Coefficients from conformal to geodetic latitude."""
        n = self.n
        return (
            2 * n - 2 * n**2 / 3 - 2 * n**3 + 116 * n**4 / 45,
            7 * n**2 / 3 - 8 * n**3 / 5 - 227 * n**4 / 45,
            56 * n**3 / 15 - 136 * n**4 / 35,
            4279 * n**4 / 630,
        )

    def alpha(self) -> tuple:
        """Coefficients of the forward series, used to check round trips."""
        n = self.n
        return (
            n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
            13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
            61 * n**3 / 240 - 103 * n**4 / 140,
            49561 * n**4 / 161280,
        )


UTM23S = TransverseMercator()


def utm_inverse(x: Column, y: Column, proj: TransverseMercator = UTM23S) -> Column:
    """Easting/northing in metres to ``struct<x: lon, y: lat>`` in degrees.

    Staged through three structs so each series term is computed once per
    vertex, keeping the expression tree small.
    """
    k0a = proj.scale * proj.rectifying_radius
    xi = (y - F.lit(proj.false_northing)) / F.lit(k0a)
    eta = (x - F.lit(proj.false_easting)) / F.lit(k0a)
    stage1 = F.struct(xi.alias("xi"), eta.alias("eta"))
    return _inverse_from_stage1(stage1, proj)


def _inverse_from_stage1(stage1: Column, proj: TransverseMercator) -> Column:
    beta = proj.beta()
    delta = proj.delta()

    def stage2(s: Column) -> Column:
        xi, eta = s["xi"], s["eta"]
        xi_p = xi
        eta_p = eta
        for j, b in enumerate(beta, start=1):
            xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
            eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        return F.struct(xi_p.alias("xi_p"), eta_p.alias("eta_p"))

    def stage3(s: Column) -> Column:
        chi = F.asin(F.sin(s["xi_p"]) / F.cosh(s["eta_p"]))
        lam = F.atan2(F.sinh(s["eta_p"]), F.cos(s["xi_p"]))
        return F.struct(chi.alias("chi"), lam.alias("lam"))

    def stage4(s: Column) -> Column:
        chi = s["chi"]
        phi = chi
        for j, d in enumerate(delta, start=1):
            phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
        lon = F.lit(proj.central_meridian) + F.degrees(s["lam"])
        return F.struct(lon.alias("x"), F.degrees(phi).alias("y"))

    # A one-element array lets each stage be computed once and referenced by
    # field in the next stage.
    staged = F.transform(F.transform(F.array(stage1), stage2), stage3)
    return F.transform(staged, stage4)[0]


def utm_forward(lon: Column, lat: Column, proj: TransverseMercator = UTM23S) -> Column:
    """Longitude/latitude in degrees to ``struct<x: easting, y: northing>`` in metres.

    Null for nulls and for points that the projection cannot hold: latitudes
    beyond the poles and longitudes 90 degrees or more from the central meridian.
    """
    alpha, n = proj.alpha(), proj.n
    e = 2 * math.sqrt(n) / (1 + n)
    k0a = proj.scale * proj.rectifying_radius
    sin_lat = F.sin(F.radians(lat))
    start = F.struct(
        F.sinh(F.atanh(sin_lat) - F.lit(e) * F.atanh(F.lit(e) * sin_lat)).alias("t"),
        F.radians(lon - F.lit(proj.central_meridian)).alias("lam"),
    )

    def on_sphere(s: Column) -> Column:
        xi = F.atan2(s["t"], F.cos(s["lam"]))
        return F.struct(xi.alias("xi"), F.atanh(F.sin(s["lam"]) / F.sqrt(1 + s["t"] * s["t"])).alias("eta"))

    def in_metres(s: Column) -> Column:
        xi, eta = s["xi"], s["eta"]
        for j, a in enumerate(alpha, start=1):
            xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * s["xi"]) * F.cosh(F.lit(2.0 * j) * s["eta"])
            eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * s["xi"]) * F.sinh(F.lit(2.0 * j) * s["eta"])
        x, y = F.lit(proj.false_easting) + F.lit(k0a) * eta, F.lit(proj.false_northing) + F.lit(k0a) * xi
        return F.struct(x.alias("x"), y.alias("y"))

    inside = (F.abs(lat) < 90) & (F.abs(lon - F.lit(proj.central_meridian)) < 90)
    return F.when(inside, F.transform(F.transform(F.array(start), on_sphere), in_metres)[0])


def reproject_utm_to_lonlat(geometry: Column, proj: TransverseMercator = UTM23S) -> Column:
    """Reproject every vertex of a multi-polygon from UTM metres to degrees."""
    return F.transform(
        geometry,
        lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: utm_inverse(v["x"], v["y"], proj))),
    )


def utm_forward_py(lon: float, lat: float, proj: TransverseMercator = UTM23S) -> tuple:
    """Degrees to easting/northing in plain Python (Krüger forward series).

    Used to build test outlines and to check that reprojection round-trips.
    """
    n = proj.n
    phi = math.radians(lat)
    lam = math.radians(lon - proj.central_meridian)
    e = 2 * math.sqrt(n) / (1 + n)
    t = math.sinh(math.atanh(math.sin(phi)) - e * math.atanh(e * math.sin(phi)))
    xi_p = math.atan2(t, math.cos(lam))
    eta_p = math.atanh(math.sin(lam) / math.sqrt(1 + t * t))
    xi, eta = xi_p, eta_p
    for j, a_j in enumerate(proj.alpha(), start=1):
        xi += a_j * math.sin(2 * j * xi_p) * math.cosh(2 * j * eta_p)
        eta += a_j * math.cos(2 * j * xi_p) * math.sinh(2 * j * eta_p)
    k0a = proj.scale * proj.rectifying_radius
    return proj.false_easting + k0a * eta, proj.false_northing + k0a * xi


def ring_edges(ring: Column) -> Column:
    """Edges of a ring as ``struct<x1, y1, x2, y2>``, closing edge included.

    A ring already closed (last vertex equal to the first) gets one zero-length
    edge, which neither crosses a ray nor changes the boundary test.
    """
    n = F.size(ring)
    return F.transform(
        ring,
        lambda v, i: F.struct(
            v["x"].alias("x1"),
            v["y"].alias("y1"),
            ring[(i + 1) % n]["x"].alias("x2"),
            ring[(i + 1) % n]["y"].alias("y2"),
        ),
    )


def multipolygon_part_edges(geometry: Column) -> Column:
    """Per part, the edges of all its rings: ``array<array<edge>>``."""
    return F.transform(geometry, lambda part: F.flatten(F.transform(part, ring_edges)))


def multipolygon_bbox(geometry: Column) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` over every vertex of a multi-polygon."""
    vertices = F.flatten(F.flatten(geometry))
    xs = F.transform(vertices, lambda v: v["x"])
    ys = F.transform(vertices, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])


def _crosses(e: Column, px: Column, py: Column) -> Column:
    """1 where the edge crosses the line from the point to the left, else 0.

    Written without division, so horizontal edges need no guard.
    """
    straddles = (e["y1"] > py) != (e["y2"] > py)
    to_the_left = (_cross(e, px, py) < 0) == (e["y2"] > e["y1"])
    return F.when(straddles & to_the_left, F.lit(1)).otherwise(F.lit(0))


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    return (
        (_cross(e, px, py) == 0)
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"]))
    )


def point_in_clipped_parts(parts: Column, px: Column, py: Column) -> Column:
    """Whether a point lies in an outline clipped to the point's cell, boundary included.

    Each part holds ``near``, the edges that touch the cell, and ``turns``: the
    heights at which the number of edges to the left of the cell turns from even
    to odd or back. By the even-odd rule a point is inside a part when an odd
    number of the part's edges lies to its left, so holes are excluded.
    """

    def odd(part: Column) -> Column:
        near = F.aggregate(part["near"], F.lit(0), lambda n, e: n + _crosses(e, px, py))
        return (near + F.size(F.filter(part["turns"], lambda y: y <= py))) % 2 == 1

    boundary = F.exists(parts, lambda part: F.exists(part["near"], lambda e: _on_edge(e, px, py)))
    return F.coalesce(F.exists(parts, odd) | boundary, F.lit(False))


def distance_to_edge(e: Column, px: Column, py: Column) -> Column:
    """Shortest distance from a point to an edge."""
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    length2 = dx * dx + dy * dy
    along = F.when(length2 > 0, ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / length2).otherwise(F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(px - e["x1"] - along * dx, py - e["y1"] - along * dy)


def x_at_height(e: Column, y: Column) -> Column:
    """Where an edge, or the line through it, has the height ``y``; null for level edges."""
    dy = e["y2"] - e["y1"]
    return F.when(dy != 0, e["x1"] + (y - e["y1"]) * ((e["x2"] - e["x1"]) / dy))


def y_at(e: Column, x: Column) -> Column:
    """The height of an edge, or of the line through it, at ``x``; null for upright edges."""
    dx = e["x2"] - e["x1"]
    return F.when(dx != 0, e["y1"] + (x - e["x1"]) * ((e["y2"] - e["y1"]) / dx))


def crossing_height(e: Column, f: Column) -> Column:
    """The height at which two edges cross; null where they don't or are parallel."""
    ex, ey, fx, fy = e["x2"] - e["x1"], e["y2"] - e["y1"], f["x2"] - f["x1"], f["y2"] - f["y1"]
    area = ex * fy - ey * fx
    gap_x, gap_y = f["x1"] - e["x1"], f["y1"] - e["y1"]
    on_e = F.when(area != 0, (gap_x * fy - gap_y * fx) / area)
    on_f = F.when(area != 0, (gap_x * ey - gap_y * ex) / area)
    return F.when(on_e.between(0, 1) & on_f.between(0, 1), e["y1"] + on_e * ey)
