"""Reading footprint WKT into nested arrays with built-in string functions.

A footprint becomes ``array<array<array<struct<lon,lat>>>>``: polygons, their
rings (shell first) and the ring vertices in written order. Readability is
decided without a parser: numeric pairs are replaced by a token and the bracket
skeleton is reduced with plain replacements until only a type signature is
left, which stays linear even for rings of thousands of vertices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
PAIR = NUMBER + r"\s+" + NUMBER

# Reduced bracket skeletons of readable shapes, by type keyword.
READABLE_SIGNATURES = {
    "POLYGON": ["Q", "EMPTY"],
    "MULTIPOLYGON": ["M", "EMPTY"],
    "POINT": ["R", "EMPTY"],
    "LINESTRING": ["R", "EMPTY"],
    "MULTIPOINT": ["R", "Q", "EMPTY"],
    "MULTILINESTRING": ["Q", "EMPTY"],
}

VERTEX = "struct<lon:double,lat:double>"
POLYGONS = f"array<array<array<{VERTEX}>>>"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def wkt_keyword(wkt: Column) -> Column:
    """Upper-case type keyword, or '' when the text does not start with one."""
    return F.upper(F.regexp_extract(_strip(wkt), r"^([A-Za-z]+)", 1))


def _body(wkt: Column) -> Column:
    return F.regexp_replace(_strip(wkt), r"^[A-Za-z]+\s*", "")


def _skeleton(body: Column) -> Column:
    s = F.regexp_replace(body, PAIR, "P")
    s = F.regexp_replace(s, r"\s+", "")
    for old, new in ((",P", ""), ("(P)", "R"), (",R", ""), ("(R)", "Q"), (",Q", ""), ("(Q)", "M")):
        s = F.replace(s, F.lit(old), F.lit(new))
    return s


def wkt_readable(wkt: Column) -> Column:
    """True when the text is well-formed WKT of a known type with numeric pairs.

    Keywords may be in any case and white space is flexible.
    """
    kw = wkt_keyword(wkt)
    body = _body(wkt)
    legal_chars = body.rlike(r"^[\s0-9eE+\-.,()]*$") | (F.upper(body) == F.lit("EMPTY"))
    skel = F.when(F.upper(body) == F.lit("EMPTY"), F.lit("EMPTY")).otherwise(_skeleton(body))
    known = F.lit(False)
    for keyword, sigs in READABLE_SIGNATURES.items():
        known = known | ((kw == F.lit(keyword)) & skel.isin(*sigs))
    return F.coalesce(legal_chars & known, F.lit(False))


def _ring(text: Column) -> Column:
    verts = F.split(text, r"\s*,\s*")
    return F.transform(verts, lambda v: F.struct(
        F.split(v, r"\s+")[0].try_cast("double").alias("lon"),
        F.split(v, r"\s+")[1].try_cast("double").alias("lat")))


def _rings(ring_list: Column) -> Column:
    """Rings of one polygon written as 'x y, ..), (x y, ..' (outer brackets removed)."""
    return F.transform(F.split(ring_list, r"\s*\)\s*,\s*\(\s*"), _ring)


def parse_polygons(wkt: Column) -> Column:
    """Polygons of a readable POLYGON or MULTIPOLYGON, else null."""
    kw = wkt_keyword(wkt)
    body = _body(wkt)
    poly_list = F.regexp_replace(body, r"^\(\s*\(\s*|\s*\)\s*\)$", "")
    multi_list = F.regexp_replace(body, r"^\(\s*\(\s*\(\s*|\s*\)\s*\)\s*\)$", "")
    single = F.array(_rings(poly_list))
    multi = F.transform(F.split(multi_list, r"\s*\)\s*\)\s*,\s*\(\s*\(\s*"), _rings)
    is_empty = F.upper(body) == F.lit("EMPTY")
    return (F.when(~wkt_readable(wkt), F.lit(None).cast(POLYGONS))
            .when(is_empty & kw.isin("POLYGON", "MULTIPOLYGON"), F.array().cast(POLYGONS))
            .when(kw == F.lit("POLYGON"), single)
            .when(kw == F.lit("MULTIPOLYGON"), multi)
            .otherwise(F.lit(None).cast(POLYGONS)))


def flat_coordinates(polygons: Column) -> Column:
    """Flattened form for vectorized geometry checks.

    Returns struct(xs, ys, ring_sizes, ring_counts): all longitudes, all
    latitudes, the vertex count of each ring and the ring count of each polygon.
    """
    rings = F.flatten(polygons)
    verts = F.flatten(rings)
    return F.struct(
        F.transform(verts, lambda v: v["lon"]).alias("xs"),
        F.transform(verts, lambda v: v["lat"]).alias("ys"),
        F.transform(rings, lambda r: F.size(r)).alias("ring_sizes"),
        F.transform(polygons, lambda p: F.size(p)).alias("ring_counts"))
