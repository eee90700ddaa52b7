import gzip
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from placeframe.functions.geodesy import geodesic_distance
from placeframe.functions.text import like_to_regex
from placeframe.operators import search as S
from placeframe.operators.search import like_regex_column
from placeframe.plans.catalog import build_for
from plain_answers import inside_smaller, like_regex, vincenty

RING = [(-112.1345, 33.5672), (-112.1345, 33.5690), (-112.1325, 33.5690), (-112.1325, 33.5672), (-112.1345, 33.5672)]
WKT = "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in RING) + "))"


@pytest.fixture(scope="module")
def view(spark, small_dir):
    return build_for(spark, small_dir).searchable


@pytest.fixture(scope="module")
def places(view):
    return view.collect()


def test_distance_matches_vincenty(spark):
    rnd = random.Random(7)
    pairs = [(rnd.uniform(-60, 70), rnd.uniform(-179, 179), rnd.uniform(-60, 70), rnd.uniform(-179, 179))
             for _ in range(200)]
    pairs += [(33.568018, -112.133493, 33.568018, -112.133493), (33.5, -112.1, 33.5001, -112.1)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    got = df.select(geodesic_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).collect()
    for (a, b, c, d), r in zip(pairs, got):
        exp = vincenty(a, b, c, d)
        assert abs(r.m - exp) <= 1e-6 * max(exp, 1.0)


def test_default_and_radius_searches_match_brute_force(view, places):
    got = {r.id for r in S.search_default(view).collect()}
    exp = {p.id for p in places if vincenty(float(p.latitude), float(p.longitude), 33.568018, -112.133493) <= 200}
    assert got == exp and got
    got = {r.id for r in S.search_by_radius(view, 33.503145, -112.14341, 1.2).collect()}
    exp = {p.id for p in places if vincenty(float(p.latitude), float(p.longitude), 33.503145, -112.14341) <= 1200}
    assert got == exp


def test_polygon_orientations(view, places):
    small = {r.id for r in S.search_by_polygon(view, WKT, "smaller").collect()}
    exp = {p.id for p in places if inside_smaller(RING, float(p.longitude), float(p.latitude))}
    assert small == exp
    reversed_wkt = "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in RING[::-1]) + "))"
    assert {r.id for r in S.search_by_polygon(view, reversed_wkt, "smaller").collect()} == small
    left_cw = {r.id for r in S.search_by_polygon(view, WKT, "left_hand").collect()}
    left_ccw = {r.id for r in S.search_by_polygon(view, reversed_wkt, "left_hand").collect()}
    assert left_cw == {p.id for p in places} - small
    assert left_ccw == small


def test_name_patterns_python_and_column_agree(spark):
    names = ["Grand Store 1", "GRAND Café", "grind house", "Gr_nd", "100% Pure", "back\\slash",
             "Zoë's", "[gp]rand", "prand", None, "x" * 70]
    patterns = ["gr_nd", "%", "", "[gp]rand", "100%", "\\", "ZOË", "[a-c]ack", "[^g]rand", "_%_", "x" * 60, "[",
                "a[]b", "Gr\\_nd"]
    rows = [(p, n) for p in patterns for n in names]
    df = spark.createDataFrame(rows, "p string, n string").withColumn("rx", like_regex_column(F.col("p")))
    got = df.select("p", "n", F.regexp_like(F.col("n"), F.col("rx")).alias("m")).collect()
    for r in got:
        lit_match = r.n is not None and bool(spark.createDataFrame([(r.n,)], "n string")
                                             .select(F.col("n").rlike(like_to_regex(r.p)).alias("m")).first().m)
        assert (r.m or False) == lit_match, (r.p, r.n)
        if r.n is not None:
            assert lit_match == bool(like_regex(r.p).search(r.n)), (r.p, r.n)


def test_city_name_is_an_error(view):
    with pytest.raises(ValueError):
        S.search(view, '{"city": "Saguaro Flats"}')
    with pytest.raises(ValueError):
        S.search_by_city(view, "abc")


def test_search_call_semantics(view, places):
    assert S.search(view, "{}").count() == len(places)
    assert S.search(view, '{"latitude": 33.568018, "longitude": -112.133493}').count() == 0
    assert S.search(view, None).count() == S.search_default(view).count()
    combined = {r.id for r in S.search(view, '{"country": 2, "category": "1", "WKTPolygon": "%s"}' % WKT).collect()}
    exp = {p.id for p in places if p.country_id == 2 and p.category_id == 1
           and not inside_smaller(RING, float(p.longitude), float(p.latitude))}
    assert combined == exp


def test_cells_are_exact_on_decimals(view):
    rows = view.select("longitude", "latitude", "cell_x", "cell_y").collect()
    for r in rows:
        assert r.cell_x == math.floor((r.longitude + 180) * 100)
        assert r.cell_y == math.floor((r.latitude + 90) * 100)


def test_cells_of_many_wide_searches_are_not_broadcast(spark, capsys):
    """A stored search is small, its thousands of cells are not."""
    wide = spark.range(20).select(F.col("id").alias("k"), F.lit(33.5).cast("decimal(18,6)").alias("latitude"),
                                  F.lit(-112.1).cast("decimal(18,6)").alias("longitude"), F.lit(15000).cast("decimal(18,3)").alias("radius_m"))
    places = spark.createDataFrame([("here", 33.5, -112.1), ("far", 34.5, -112.1)], "id string, lat double, lon double").select(
        "id", F.col("lat").cast("decimal(18,6)").alias("latitude"), F.col("lon").cast("decimal(18,6)").alias("longitude"))
    found = S.radius_pairs(wide, places, "k")
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [(k, "here") for k in range(20)]
