import math
import random
import re
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F
from placeframe.operators import lines as L
from placeframe.sources.tables import read_place_extract

from sample_rows import make_lines

RULES = [("id", True, 20), ("parent_id", False, 20), ("brand", False, 50), ("brand_id", False, 255),
         ("top_category", False, 100), ("sub_category", False, 100), ("postal_code", True, 6),
         ("location_name", False, 150), ("country_code", True, 2), ("city", True, 255),
         ("region", True, 2), ("operation_hours", False, 1000), ("geometry_type", True, 20)]
NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def expected_violations(rows):
    exp = set()
    for d in rows:
        key = (d["extract_file"], d["line_no"])
        for c, req, w in RULES:
            v = d[c]
            if v is None or v == "":
                if req:
                    exp.add(key + (c, "required"))
            elif len(v.rstrip(" ")) > w:
                exp.add(key + (c, "width"))
        for c, bound in (("latitude", 90), ("longitude", 180)):
            v = d[c]
            if v is None or v == "":
                exp.add(key + (c, "required"))
            elif not NUM.match(v.strip(" ")):
                exp.add(key + (c, "number"))
            elif abs(Decimal(v.strip(" "))) > bound:
                exp.add(key + (c, "range"))
    return exp


def test_check_columns_matches_rules_on_whole_table(spark, small_dir):
    got = {tuple(r) for r in L.check_columns(read_place_extract(spark, small_dir)).collect()}
    rows = duckdb.sql(f"select distinct * from '{small_dir}/place_extract.parquet'").df().to_dict("records")
    rows = [{k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in r.items()} for r in rows]
    assert got == expected_violations(rows)


def test_check_columns_odd_rows(spark):
    # Made-up lines for the test: widths, blanks, swapped and unreadable coordinates.
    lines = make_lines(spark, [
        {"id": "abc-def@ghi-jkl-mno  "},
        {"id": "abc-def@ghi-jkl-mno-pqrs"},
        {"id": "", "postal_code": None},
        {"latitude": " 33.5 ", "longitude": "N/A"},
        {"latitude": "-112.1", "longitude": "33.5"},
        {"region": "AZZ", "country_code": "usa"},
    ])
    got = {(r.line_no, r.column, r.rule) for r in L.check_columns(lines).collect()}
    assert got == {(3, "id", "width"), (4, "id", "required"), (4, "postal_code", "required"),
                   (5, "longitude", "number"), (6, "latitude", "range"),
                   (7, "region", "width"), (7, "country_code", "width")}


def test_ingest_reads_coordinates_as_rounded_decimals(spark):
    lines = make_lines(spark, [{"latitude": " 33.1234565 ", "longitude": "-112.12345649"},
                               {"latitude": "n/a", "sub_category": ""},
                               {"latitude": "33.5"}])
    # A repeated delivery of the first line counts once.
    lines = lines.unionByName(lines.limit(1))
    rows = {r.line_no: r for r in L.stage_lines(lines).collect()}
    assert len(rows) == 3
    assert rows[2].latitude == Decimal("33.123457") and rows[2].longitude == Decimal("-112.123456")
    assert rows[3].latitude is None and rows[3].sub_category is None
    assert rows[4].latitude == Decimal("33.500000")


def flat(polys):
    xs, ys, sizes, counts = [], [], [], []
    for poly in polys:
        counts.append(len(poly))
        for ring in poly:
            sizes.append(len(ring))
            xs += [p[0] for p in ring]
            ys += [p[1] for p in ring]
    return xs, ys, sizes, counts


SQUARE = [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]


def test_footprint_validity_reads_wkt_text(spark):
    # Made-up footprints for the test, including unreadable text.
    lines = make_lines(spark, [
        {"polygon_wkt": "polygon((0 0,0 10,10 10,10 0,0 0))"},
        {"polygon_wkt": "MULTIPOLYGON (((0 0, 0 1, 1 1, 1 0, 0 0)), ((5 5, 5 6, 6 6, 6 5, 5 5), (5.2 5.2, 5.2 5.4, 5.4 5.4, 5.4 5.2, 5.2 5.2)))"},
        {"polygon_wkt": "POLGON ((1 2, 3 4, 5 6, 1 2))"},
        {"polygon_wkt": "0x00000000"},
        {"polygon_wkt": "POLYGON ((0 0, 10 10, 10 0, 0 10, 0 0))"},
        {"polygon_wkt": "POINT (1 2)"},
        {"polygon_wkt": "POLYGON ((0 0, 0 1, 1 1, 1 0, 0 0)"},
        {"polygon_wkt": None},
        {"polygon_wkt": "POLYGON ((1 n/a, 2 3, 4 5, 1 n/a))"},
    ])
    got = {r.line_no: (r.readable, r.valid) for r in L.footprint_validity(lines).collect()}
    assert got == {2: (True, True), 3: (True, True), 4: (False, False), 5: (False, False),
                   6: (True, False), 7: (True, True), 8: (False, False), 10: (False, False)}
    polys = {r.line_no: r.polygons for r in L.parse_footprints(lines).collect()}
    assert set(polys) == {2, 3, 6}
    assert [len(p) for p in polys[3]] == [1, 2]
    assert polys[2][0][0][1].lon == 0.0 and polys[2][0][0][1].lat == 10.0
    keep = {r.line_no for r in L.drop_invalid_polygons(lines).collect()}
    assert keep == {2, 3, 7, 9}


def test_assess_reason_order(spark):
    lines = make_lines(spark, [
        {"id": None, "latitude": "x", "polygon_wkt": "bad"},
        {"id": "a1", "latitude": "x", "region": "AZZ"},
        {"id": "a2", "region": "AZZ", "city": None},
        {"id": "a3", "city": None, "polygon_wkt": "bad"},
        {"id": "a4", "polygon_wkt": "bad"},
        {"id": "a5"},
    ])
    got = {r.line_no: r.reason for r in L.assess_lines(lines).select("line_no", "reason").collect()}
    assert got == {2: "id", 3: "coordinates", 4: "width", 5: "required", 6: "footprint", 7: None}


def test_csv_round_trip_is_exact(spark, small_dir):
    from placeframe.sources.tables import PLACE_FIELDS, read_extract_csv
    import tempfile

    lines = read_place_extract(spark, small_dir).select(*PLACE_FIELDS).dropDuplicates()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/extract_csv"
    (lines.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("quoteAll", True).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_extract_csv(spark, path).select(*PLACE_FIELDS)
    def norm(rows):
        return sorted(tuple("" if v is None else v for v in r) for r in rows)
    # Empty and missing text both mean "no value" in the extract.
    assert norm(back.collect()) == norm(lines.collect())


def test_csv_records_keep_text_and_numbers_over_small_blocks(spark):
    """Made-up fields with breaks, quotes and outer spaces, in blocks of 64 bytes."""
    import csv
    import tempfile
    from placeframe.sources.tables import PLACE_FIELDS, read_extract_csv

    texts = ["plain", " outer ", 'say "hi"', "a,b", "two\nlines", "\r\nfirst\n\n", "Zürich ☕", '"', None]
    rows = [[f"p{i}"] + [texts[(i + k) % len(texts)] for k in range(len(PLACE_FIELDS) - 1)] for i in range(40)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, part, end in (("a.csv", rows[:25], "\n"), ("b.csv", rows[25:], "\r\n")):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=end).writerows([PLACE_FIELDS, *part])
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = read_extract_csv(spark, folder).orderBy("extract_file", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert [list(r)[:len(PLACE_FIELDS)] for r in got] == rows
    assert [(r.extract_file, r.line_no) for r in got] == (
        [("a.csv", i + 2) for i in range(25)] + [("b.csv", i + 2) for i in range(15)])
