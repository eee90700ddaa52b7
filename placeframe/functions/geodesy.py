"""Points, ellipsoidal distance and grid cells as built-in column expressions.

Distances are geodesics on the WGS 84 ellipsoid computed with Vincenty's
inverse method. The iteration runs inside ``aggregate`` so each row is solved
JVM-side; a spherical formula would be off by up to 0.5%. Where the method does
not converge, close to the antipode, the way is found in two halves.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# The default search point (longitude, latitude) and radius in metres.
DEFAULT_LON = Decimal("-112.133493")
DEFAULT_LAT = Decimal("33.568018")
DEFAULT_RADIUS_M = Decimal("200")

# Smallest meridional radius of curvature (at the equator), a * (1 - e^2):
# one radian of latitude is never shorter than this many metres.
MIN_MERIDIAN_RADIUS = WGS84_A * (1 - (2 * WGS84_F - WGS84_F ** 2))

VINCENTY_ITERATIONS = 12


def _rad(c: Column) -> Column:
    return F.radians(c.cast("double"))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` as a lambda
    variable, so an expression that uses it many times does not repeat it."""
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _: acc, body)


def _sigma_terms(g: Column, lam: Column, body) -> Column:
    """Vincenty's auxiliary terms for longitude difference ``lam`` on the
    auxiliary sphere, bound one after another and handed to ``body``."""
    def with_trig(a):
        ss = F.sqrt((g["cu2"] * a["sl"]) ** 2 + (g["cu1"] * g["su2"] - g["su1"] * g["cu2"] * a["cl"]) ** 2)
        cs = g["su1"] * g["su2"] + g["cu1"] * g["cu2"] * a["cl"]
        return let(F.struct(ss.alias("ss"), cs.alias("cs")), lambda b: with_sigma(a, b))

    def with_sigma(a, b):
        sa = F.when(b["ss"] == 0, F.lit(0.0)).otherwise(g["cu1"] * g["cu2"] * a["sl"] / b["ss"])
        return let(F.struct(F.atan2(b["ss"], b["cs"]).alias("sg"), sa.alias("sa"),
                            (F.lit(1.0) - sa * sa).alias("c2a")), lambda c: with_mid(b, c))

    def with_mid(b, c):
        c2sm = F.when(c["c2a"] == 0, F.lit(0.0)).otherwise(b["cs"] - F.lit(2.0) * g["su1"] * g["su2"] / c["c2a"])
        return let(F.struct(b["ss"].alias("ss"), b["cs"].alias("cs"), c["sg"].alias("sg"), c["sa"].alias("sa"),
                            c["c2a"].alias("c2a"), c2sm.alias("c2sm")), body)

    return let(F.struct(F.sin(lam).alias("sl"), F.cos(lam).alias("cl")), with_trig)


# Beyond this distance on the mean sphere (175 degrees) the way is halved.
FAR_METRES = math.radians(175) * 6371008.8


def geodesic_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Geodesic distance in metres between two points given in degrees."""
    far = spherical_distance(lat1, lon1, lat2, lon2) > FAR_METRES
    return F.when(far, _distance_in_halves(lat1, lon1, lat2, lon2)).otherwise(_vincenty(lat1, lon1, lat2, lon2))


def _distance_in_halves(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The shortest way over points a quarter turn from the first, in 180
    directions; the step between directions costs less than 1e-5 of the length."""
    def over(step):
        course = F.radians(step * 2.0)
        sin_mid = F.cos(_rad(lat1)) * F.cos(course)
        turn = F.atan2(F.sin(course) * F.cos(_rad(lat1)), -F.sin(_rad(lat1)) * sin_mid)
        middle = F.struct(F.degrees(F.asin(sin_mid)).alias("lat"), (lon1.cast("double") + F.degrees(turn)).alias("lon"))
        return let(middle, lambda m: _vincenty(lat1, lon1, m["lat"], m["lon"]) + _vincenty(m["lat"], m["lon"], lat2, lon2))

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(179)), over))


def _vincenty(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    f = WGS84_F
    u1 = F.atan(F.lit(1 - f) * F.tan(_rad(lat1)))
    u2 = F.atan(F.lit(1 - f) * F.tan(_rad(lat2)))
    start = F.struct((_rad(lon2) - _rad(lon1)).alias("L"), F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"),
                     F.sin(u2).alias("su2"), F.cos(u2).alias("cu2"))

    def solve(g):
        def step(lam, _i):
            def nxt(t):
                c = F.lit(f / 16) * t["c2a"] * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * t["c2a"]))
                new = g["L"] + (F.lit(1.0) - c) * F.lit(f) * t["sa"] * (
                    t["sg"] + c * t["ss"] * (t["c2sm"] + c * t["cs"] * (F.lit(-1.0) + F.lit(2.0) * t["c2sm"] ** 2)))
                return F.when(t["ss"] == 0, lam).otherwise(new)
            return _sigma_terms(g, lam, nxt)

        lam = F.aggregate(F.sequence(F.lit(1), F.lit(VINCENTY_ITERATIONS)), g["L"], step)
        return let(lam, lambda converged: _sigma_terms(g, converged, finish))

    def finish(t):
        a2, b2 = WGS84_A ** 2, WGS84_B ** 2
        u_sq = t["c2a"] * F.lit((a2 - b2) / b2)
        big_a = F.lit(1.0) + u_sq / 16384 * (F.lit(4096.0) + u_sq * (F.lit(-768.0) + u_sq * (F.lit(320.0) - F.lit(175.0) * u_sq)))
        big_b = u_sq / 1024 * (F.lit(256.0) + u_sq * (F.lit(-128.0) + u_sq * (F.lit(74.0) - F.lit(47.0) * u_sq)))
        delta = big_b * t["ss"] * (t["c2sm"] + big_b / 4 * (
            t["cs"] * (F.lit(-1.0) + F.lit(2.0) * t["c2sm"] ** 2)
            - big_b / 6 * t["c2sm"] * (F.lit(-3.0) + F.lit(4.0) * t["ss"] ** 2)
            * (F.lit(-3.0) + F.lit(4.0) * t["c2sm"] ** 2)))
        return F.when(t["ss"] == 0, F.lit(0.0)).otherwise(F.lit(WGS84_B) * big_a * (t["sg"] - delta))

    return let(start, solve)


def lat_margin_deg(radius_m: Column) -> Column:
    """Degrees of latitude that certainly cover ``radius_m`` metres."""
    return radius_m.cast("double") / F.lit(MIN_MERIDIAN_RADIUS) * F.lit(180 / math.pi) + F.lit(1e-6)


def lon_margin_deg(lat_abs_max: Column, radius_m: Column) -> Column:
    """Degrees of longitude that cover ``radius_m`` metres at latitudes up to
    ``lat_abs_max``; null when the circle may reach a pole."""
    cos_max = F.cos(F.radians(lat_abs_max))
    return F.when(lat_abs_max >= F.lit(89.9), F.lit(None).cast("double")).otherwise(
        radius_m.cast("double") / (F.lit(WGS84_A) * cos_max) * F.lit(180 / math.pi) + F.lit(1e-6))


def point_wkt(lon: Column, lat: Column) -> Column:
    """'POINT(lon lat)' with exactly six decimals, longitude first."""
    lon_text = lon.cast("decimal(18,6)").cast("string")
    lat_text = lat.cast("decimal(18,6)").cast("string")
    return F.concat(F.lit("POINT("), lon_text, F.lit(" "), lat_text, F.lit(")"))


# Grid levels: cells per degree. Level 0 is the 0.01 degree grid used to
# cluster files; coarser levels serve requests that cover a wide area.
CELLS_PER_DEGREE = (100, 10, 1)


def cell_index(coord: Column, offset: int, per_degree: int) -> Column:
    """floor((coord + offset) * per_degree), exact on decimal coordinates."""
    shifted = coord.cast("decimal(18,6)") + F.lit(Decimal(offset))
    return F.floor(shifted * F.lit(Decimal(per_degree))).cast("bigint")


def cell_x(lon: Column, per_degree: int = 100) -> Column:
    return cell_index(lon, 180, per_degree)


def cell_y(lat: Column, per_degree: int = 100) -> Column:
    return cell_index(lat, 90, per_degree)


# Mean earth radius (metres) for the spherical pre-test. Great-circle
# distances on this sphere differ from ellipsoidal geodesics by less than 0.6%,
# so a 1% band around the limit safely separates clear cases.
MEAN_RADIUS = 6371008.8
SPHERE_BAND = 0.01


def spherical_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on the mean sphere (code-generated, cheap)."""
    p1, p2 = _rad(lat1), _rad(lat2)
    dp = p2 - p1
    dl = _rad(lon2) - _rad(lon1)
    h = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return F.lit(2 * MEAN_RADIUS) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def within_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column, metres: Column) -> Column:
    """Ellipsoidal distance <= metres, deciding clear cases on the sphere.

    Only pairs within 1% of the limit on the sphere pay for the iterative
    ellipsoidal solution; CASE evaluates just the branch it takes.
    """
    m = metres.cast("double")
    s = spherical_distance(lat1, lon1, lat2, lon2)
    return (F.when(s <= m * F.lit(1 - SPHERE_BAND), F.lit(True))
            .when(s >= m * F.lit(1 + SPHERE_BAND), F.lit(False))
            .otherwise(geodesic_distance(lat1, lon1, lat2, lon2) <= m))


def earth_position(lat: Column, lon: Column) -> Column:
    """Place on the ellipsoid as struct(x, y, z) in metres from the earth's centre."""
    e2 = WGS84_F * (2 - WGS84_F)
    phi, lam = _rad(lat), _rad(lon)
    n = F.lit(WGS84_A) / F.sqrt(1 - e2 * F.sin(phi) ** 2)
    return F.struct((n * F.cos(phi) * F.cos(lam)).alias("x"), (n * F.cos(phi) * F.sin(lam)).alias("y"),
                    (n * (1 - e2) * F.sin(phi)).alias("z"))


def approximate_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Lambert's formula: metres on the ellipsoid without iteration, off by about
    1e-6 (more towards the antipode); for ranking pairs of different points."""
    b1, b2 = (F.atan((1 - WGS84_F) * F.tan(_rad(lat))) for lat in (lat1, lat2))
    h = F.sin((b2 - b1) / 2) ** 2 + F.cos(b1) * F.cos(b2) * F.sin((_rad(lon2) - _rad(lon1)) / 2) ** 2
    h = F.least(h, F.lit(1 - 1e-12))
    angle = 2 * F.asin(F.sqrt(h))
    p, q = (b1 + b2) / 2, (b2 - b1) / 2
    along = (angle - F.sin(angle)) * (F.sin(p) * F.cos(q)) ** 2 / (1 - h)
    across = (angle + F.sin(angle)) * (F.cos(p) * F.sin(q)) ** 2 / h
    return WGS84_A * (angle - WGS84_F / 2 * (along + across))
