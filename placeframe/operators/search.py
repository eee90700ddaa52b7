"""Searching the place view: one call at a time or a whole table of calls.

A single search composes one filter over the stored view: a bounding box on
the decimal coordinates first (pushed into the Parquet scan), then the exact
geodesic or polygon test. A table of searches is answered with equi-joins:
identical searches are answered once, spatial searches join the places of the
grid cells that cover them, the others join on their most selective id or on
a name trigram, and the answers are expanded back to request ids.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geodesy import (CELLS_PER_DEGREE, DEFAULT_LAT, DEFAULT_LON, DEFAULT_RADIUS_M,
                                 MIN_MERIDIAN_RADIUS, WGS84_A, cell_index, lat_margin_deg,
                                 lon_margin_deg, within_distance)
from ..functions.spherical import band_edges, in_region, inside_by_bands, lat_padding_deg, ring_frame, ring_layout
from ..functions.text import like_regex_column, like_to_regex
from ..functions.wkt import parse_polygons
from ..session import materialize

# ---------------------------------------------------------------- one search


def _dec(value, places: int) -> Decimal:
    q = Decimal(1).scaleb(-places)
    return Decimal(str(value)).quantize(q, rounding=ROUND_HALF_UP)


def within_radius(places: DataFrame, lat, lon, metres) -> Column:
    """Filter for places within ``metres`` of (lat, lon), boundary included."""
    lat_d, lon_d, m = _dec(lat, 6), _dec(lon, 6), float(metres)
    dlat = m / MIN_MERIDIAN_RADIUS * 180 / math.pi + 1e-6
    top = min(90.0, abs(float(lat_d)) + dlat)
    box = ((F.col("latitude") >= F.lit(_dec(float(lat_d) - dlat, 6)))
           & (F.col("latitude") <= F.lit(_dec(float(lat_d) + dlat, 6))))
    if top < 89.9:
        dlon = m / (WGS84_A * math.cos(math.radians(top))) * 180 / math.pi + 1e-6
        if -180 <= float(lon_d) - dlon and float(lon_d) + dlon <= 180:
            box = box & ((F.col("longitude") >= F.lit(_dec(float(lon_d) - dlon, 6)))
                         & (F.col("longitude") <= F.lit(_dec(float(lon_d) + dlon, 6))))
    return box & within_distance(F.col("latitude"), F.col("longitude"), F.lit(float(lat_d)),
                                 F.lit(float(lon_d)), F.lit(m))


def search_default(places: DataFrame, lon=DEFAULT_LON, lat=DEFAULT_LAT, metres=DEFAULT_RADIUS_M) -> DataFrame:
    """The no-criteria search: places within 200 m of the default point."""
    return places.filter(within_radius(places, lat, lon, metres))


def radius_metres(km) -> Decimal:
    """Kilometres rounded half away from zero to 3 decimals, in metres."""
    return _dec(km, 3) * 1000


def search_by_radius(places: DataFrame, lat, lon, km) -> DataFrame:
    return places.filter(within_radius(places, lat, lon, radius_metres(km)))


def ring_literal(points: list[tuple[float, float]]) -> Column:
    """A ring as an array literal column."""
    return F.array(*[F.struct(F.lit(x).alias("lon"), F.lit(y).alias("lat")) for x, y in points])


_RING = r"\(([^()]*)\)"
_PART = rf"\(\s*{_RING}(?:\s*,\s*{_RING})*\s*\)"


def read_polygons(wkt: str) -> list[list[list[tuple[float, float]]]]:
    """The parts of a POLYGON or MULTIPOLYGON text, each a list of rings."""
    one = re.fullmatch(rf"\s*POLYGON\s*({_PART})\s*", wkt, re.I)
    many = re.fullmatch(rf"\s*MULTIPOLYGON\s*\(\s*({_PART}(?:\s*,\s*{_PART})*)\s*\)\s*", wkt, re.I)
    if not (one or many):
        raise ValueError(f"unreadable polygon: {wkt[:40]!r}")
    try:
        return [[[(float(x), float(y)) for x, y in (pair.split() for pair in ring.split(","))]
                 for ring in re.findall(_RING, part[0])] for part in re.finditer(_PART, (one or many)[1])]
    except ValueError:
        raise ValueError(f"unreadable polygon: {wkt[:40]!r}") from None


def polygon_filter(places: DataFrame, wkt: str, orientation: str = "left_hand") -> Column:
    """Filter for places in the polygon's region; holes are left out and a place
    may lie in any part.

    'left_hand' (the geography convention): the region lies left of every
    walked ring, so a clockwise ring selects everything outside it.
    'smaller': the smaller area each ring bounds, whatever its direction.
    """
    whole = F.lit(False)
    for shell, *holes in read_polygons(wkt):
        part = _ring_filter(places, shell, orientation)
        for hole in holes:
            inside = _ring_filter(places, hole, orientation)
            part = part & (~inside if orientation == "smaller" else inside)
        whole = whole | part
    return whole


def _ring_filter(places: DataFrame, pts: list[tuple[float, float]], orientation: str) -> Column:
    frame_row = places.sparkSession.range(1).select(ring_frame(ring_literal(pts)).alias("f")).first()["f"]
    if not frame_row["fits"]:
        raise ValueError("polygon does not fit in one hemisphere")
    frame = _frame_literal(frame_row)
    test = in_region(frame, F.col("latitude"), F.col("longitude"), orientation)
    if orientation == "smaller" or frame_row["area"] > 0:
        pad = max(_arc_deg(a, b) for a, b in zip(pts, pts[1:] + pts[:1])) ** 2 / 8 * 180 / math.pi
        pad = pad * max(1.0, math.tan(math.radians(min(89.0, max(abs(y) for _, y in pts))))) + 1e-6
        lat_lo, lat_hi = min(y for _, y in pts) - pad, max(y for _, y in pts) + pad
        lon_lo, lon_hi = min(x for x, _ in pts), max(x for x, _ in pts)
        if lon_hi - lon_lo < 180:
            test = ((F.col("latitude") >= F.lit(_dec(lat_lo, 6) - Decimal("0.000001")))
                    & (F.col("latitude") <= F.lit(_dec(lat_hi, 6) + Decimal("0.000001")))
                    & (F.col("longitude") >= F.lit(_dec(lon_lo, 6) - Decimal("0.000001")))
                    & (F.col("longitude") <= F.lit(_dec(lon_hi, 6) + Decimal("0.000001")))
                    & test)
    return test


def _arc_deg(a, b) -> float:
    def unit(p):
        lam, phi = math.radians(p[0]), math.radians(p[1])
        return (math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi))
    ua, ub = unit(a), unit(b)
    chord = math.sqrt(sum((x - y) ** 2 for x, y in zip(ua, ub)))
    return 2 * math.asin(min(1.0, chord / 2))


def _frame_literal(row) -> Column:
    edges = F.array(*[F.struct(F.lit(e["x0"]).alias("x0"), F.lit(e["y0"]).alias("y0"),
                               F.lit(e["x1"]).alias("x1"), F.lit(e["y1"]).alias("y1"))
                      for e in row["edges"]])
    cols = [F.lit(row[k]).alias(k) for k in ("cx", "cy", "cz", "ex", "ey", "nx", "ny", "nz")]
    box = [F.lit(row[k]).alias(k) for k in ("lat_lo", "lat_hi", "lon_lo", "lon_hi")]
    return F.struct(*cols, edges.alias("edges"), F.lit(row["area"]).alias("area"), *box)


def search_by_polygon(places: DataFrame, wkt: str, orientation: str = "left_hand") -> DataFrame:
    return places.filter(polygon_filter(places, wkt, orientation))


def search_by_area(places: DataFrame, country=None, region=None, city=None) -> DataFrame:
    """Independent optional id filters; an absent one filters nothing."""
    cond = F.lit(True)
    for col, value in (("country_id", country), ("region_id", region), ("city_id", city)):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(_as_int(col, value)))
    return places.filter(cond)


def _as_int(key: str, value) -> int:
    if isinstance(value, bool):
        raise ValueError(f"{key} must be an integer id, got {value!r}")
    if isinstance(value, int):
        return value
    text = str(value).strip()
    if not text.lstrip("+-").isdigit():
        raise ValueError(f"{key} must be an integer id, got {value!r}")
    return int(text)


def search_by_category(places: DataFrame, category) -> DataFrame:
    return places.filter(F.col("category_id") == F.lit(_as_int("category", category)))


def search_by_city(places: DataFrame, city) -> DataFrame:
    return places.filter(F.col("city_id") == F.lit(_as_int("city", city)))


def search_by_name(places: DataFrame, pattern: str) -> DataFrame:
    """Names matching the pattern anywhere, case ignored (first 50 characters
    of the pattern; '_' one character, '%' any run, '[..]' a class)."""
    return places.filter(F.col("location_name").isNotNull()
                         & F.col("location_name").rlike(like_to_regex(pattern)))


def parse_call(criteria: str | None) -> dict | None:
    """Criteria of one call as typed values; None means the default search.

    Raises ValueError for text that is not a JSON object or a value of the
    wrong type (a city name where an id is expected).
    """
    if criteria is None:
        return None

    def last_wins(pairs):
        return dict(pairs)
    try:
        obj = json.loads(criteria.strip(), object_pairs_hook=last_wins, parse_float=str, parse_int=str)
    except json.JSONDecodeError as exc:
        raise ValueError(f"criteria is not JSON: {exc}") from None
    if not isinstance(obj, dict):
        raise ValueError("criteria must be a JSON object")
    out: dict = {}
    for key in ("country", "region", "city", "category"):
        if obj.get(key) is not None:
            out[key] = _as_int(key, obj[key])
    for key, places in (("latitude", 6), ("longitude", 6), ("radius", 3)):
        if obj.get(key) is not None:
            try:
                out[key] = _dec(obj[key], places)
            except Exception:
                raise ValueError(f"{key} must be a number, got {obj[key]!r}") from None
    if obj.get("WKTPolygon") is not None:
        out["polygon"] = str(obj["WKTPolygon"])
    if obj.get("name") is not None:
        out["name"] = str(obj["name"])[:50]
    return out


def search(places: DataFrame, criteria: str | None, orientation: str = "left_hand") -> DataFrame:
    """One search call: null criteria is the 200 m default search; otherwise
    every given criterion must hold ('{}' returns every place)."""
    params = parse_call(criteria)
    if params is None:
        return search_default(places)
    cond = F.lit(True)
    for key, col in (("country", "country_id"), ("region", "region_id"), ("city", "city_id"),
                     ("category", "category_id")):
        if key in params:
            cond = cond & (F.col(col) == F.lit(params[key]))
    if "name" in params:
        cond = cond & F.col("location_name").isNotNull() & F.col("location_name").rlike(like_to_regex(params["name"]))
    if "polygon" in params:
        cond = cond & polygon_filter(places, params["polygon"], orientation)
    if "latitude" in params and "longitude" in params:
        if "radius" not in params:
            return places.limit(0)
        cond = cond & within_radius(places, params["latitude"], params["longitude"], params["radius"] * 1000)
    return places.filter(cond)


# ---------------------------------------------------------- table of searches

_LEVELS = list(enumerate(CELLS_PER_DEGREE))
MAX_CELLS = 4096


def _cover(lat_lo: Column, lat_hi: Column, lon_lo: Column, lon_hi: Column) -> Column:
    """Cells covering a box: array of struct(level, cx, cy) at the finest level
    whose cell count stays within MAX_CELLS (the coarsest level always fits).
    A null longitude bound means all longitudes."""
    lon_lo = F.coalesce(lon_lo, F.lit(-180.0))
    lon_hi = F.coalesce(lon_hi, F.lit(180.0))
    wraps = (lon_lo < -180) | (lon_hi > 180)
    lon_lo = F.when(wraps, F.lit(-180.0)).otherwise(lon_lo)
    lon_hi = F.when(wraps, F.lit(180.0)).otherwise(lon_hi)
    lat_lo, lat_hi = (F.greatest(F.lit(-90.0), F.least(F.lit(90.0), x)) for x in (lat_lo, lat_hi))
    choice = None
    for level, per in reversed(_LEVELS):
        x0, x1 = F.floor((lon_lo + 180) * per), F.floor((lon_hi + 180) * per)
        y0, y1 = F.floor((lat_lo + 90) * per), F.floor((lat_hi + 90) * per)
        cells = F.flatten(F.transform(F.sequence(x0, x1), lambda x: F.transform(
            F.sequence(y0, y1), lambda y: F.struct(F.lit(level).alias("level"), x.alias("cx"), y.alias("cy")))))
        count = (x1 - x0 + 1) * (y1 - y0 + 1)
        choice = cells if choice is None else F.when(count <= MAX_CELLS, cells).otherwise(choice)
    return choice


def radius_cells(lat: Column, lon: Column, metres: Column) -> Column:
    dlat = lat_margin_deg(metres)
    top = F.least(F.abs(lat.cast("double")) + dlat, F.lit(90.0))
    dlon = lon_margin_deg(top, metres)
    la, lo = lat.cast("double"), lon.cast("double")
    return _cover(la - dlat, la + dlat, lo - dlon, lo + dlon)


def ring_cells(ring: Column) -> Column:
    pad = lat_padding_deg(ring)
    lats = F.transform(ring, lambda v: v["lat"])
    lons = F.transform(ring, lambda v: v["lon"])
    lo, hi = F.array_min(lons), F.array_max(lons)
    wide = (hi - lo) >= 180
    return _cover(F.array_min(lats) - pad, F.array_max(lats) + pad,
                  F.when(wide, F.lit(None)).otherwise(lo - 1e-6),
                  F.when(wide, F.lit(None)).otherwise(hi + 1e-6))


def place_cells(places: DataFrame, levels: list[int]) -> DataFrame:
    """Places keyed by (level, cx, cy) for each grid level in use."""
    keys = F.array(*[F.struct(F.lit(level).alias("level"),
                              cell_index(F.col("longitude"), 180, CELLS_PER_DEGREE[level]).alias("cx"),
                              cell_index(F.col("latitude"), 90, CELLS_PER_DEGREE[level]).alias("cy"))
                     for level in levels])
    return places.select("*", F.inline(keys))


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by key over all shuffle partitions, which are not merged however small they are."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def spatial_join(searches: DataFrame, places: DataFrame) -> DataFrame:
    """Join searches carrying a ``cells`` array to the places in those cells.

    Every place sits in exactly one cell per level and each search uses one
    level, so no pair appears twice. Levels in use are a handful of small
    integers, read back to choose which cell keys to attach to places. The cells
    of searches are never broadcast: they are many more than their stored size tells.
    Crowded cells make more pairs than their size tells, so partitions stay apart.
    """
    exploded = searches.select("*", F.inline(F.col("cells"))).drop("cells").hint("merge")
    levels = sorted(r[0] for r in exploded.select("level").distinct().collect())
    if not levels:
        return exploded.join(place_cells(places, [0]), ["level", "cx", "cy"]).drop("level", "cx", "cy")
    cells = spread_by(place_cells(places, levels), "level", "cx", "cy")
    return exploded.join(cells, ["level", "cx", "cy"]).drop("level", "cx", "cy")


def radius_pairs(searches: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """(key, id) pairs for searches with latitude, longitude and radius_m."""
    s = searches.select(key, F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"),
                        F.col("radius_m").alias("s_m"))
    s = materialize(s.withColumn("cells", radius_cells(F.col("s_lat"), F.col("s_lon"), F.col("s_m"))))
    near = within_distance(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon"), F.col("s_m"))
    return spatial_join(s, places.select("id", "latitude", "longitude")).filter(near).select(key, "id")


def single_ring(polygon: Column) -> Column:
    """The ring of a readable single-ring POLYGON text, else null."""
    polys = parse_polygons(polygon)
    ok = (F.upper(F.regexp_extract(polygon, r"^\s*([A-Za-z]+)", 1)) == F.lit("POLYGON")) \
        & (F.size(polys) == 1) & (F.size(polys[0]) == 1)
    return F.when(ok, polys[0][0])


def places_in_rings(rings: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """(key, id) of the places inside the smaller region of each ``ring`` with its ``frame``."""
    s = rings.select(key, "ring", "frame").filter("frame.fits")
    edges, layout = band_edges(s, key)
    s = materialize(ring_layout(s.withColumn("cells", ring_cells(F.col("ring"))).drop("ring"), layout, key))
    return inside_by_bands(spatial_join(s, places.select("id", "latitude", "longitude")), materialize(edges), key)


def polygon_pairs(searches: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """(key, id) pairs for searches with a single-ring polygon: places in the smaller area it bounds."""
    s = materialize(searches.select(key, single_ring(F.col("polygon")).alias("ring")).filter(F.col("ring").isNotNull()))
    return places_in_rings(materialize(s.withColumn("frame", ring_frame(F.col("ring")))), places, key)


def longest_literal_run(pattern: Column) -> Column:
    """Longest run of literal characters in a name pattern, lower-cased
    (wildcards and bracket classes break runs)."""
    runs = F.split(F.lower(F.regexp_replace(F.substring(pattern, 1, 50), r"\[[^\]]*\]", "%")), r"[%_]")
    return F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))
