"""Input that is rare in clean tables: folders of part files, new deliveries,
polygons with holes, and search calls that cannot be answered."""

import json
import shutil

import pytest

from placeframe.functions.text import like_to_regex
from placeframe.operators.search import search_by_name, search_by_polygon
from placeframe.plans import jobs

from sample_rows import make_lines


@pytest.fixture
def folder(spark, tmp_path, small_dir):
    """The small tables with the extract and the search log as folders of part files."""
    for name in ("place_extract", "search_requests"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    shutil.copy(f"{small_dir}/country_seed.parquet", tmp_path)
    return str(tmp_path)


def test_streams_read_tables_stored_as_folders(spark, folder, small_dir):
    rows = {tuple(r) for r in jobs.stream_ingest_extract(spark, folder).collect()}
    assert rows and rows == {tuple(r) for r in jobs.stream_ingest_extract(spark, small_dir).collect()}
    assert jobs.stream_answer_requests(spark, folder).count() > 0


def test_new_file_shows_in_the_same_session(spark, folder):
    before = {r.name for r in jobs.dim_category(spark, folder).collect()}
    make_lines(spark, [{"top_category": "Lighthouse", "extract_file": "new.csv"}]).write.mode("append").parquet(
        f"{folder}/place_extract.parquet")
    assert {r.name for r in jobs.dim_category(spark, folder).collect()} == before | {"Lighthouse"}


def _places(spark, points):
    return spark.createDataFrame([(str(i), y, x) for i, (x, y) in enumerate(points)],
                                 "id string, latitude double, longitude double")


def test_polygon_holes_and_parts(spark):
    places = _places(spark, [(0.5, 0.5), (2.0, 2.0), (11.0, 11.0), (30.0, 30.0)])
    shell, hole = "(0 0, 4 0, 4 4, 0 4, 0 0)", "(1 1, 1 3, 3 3, 3 1, 1 1)"
    part = "((10 10, 12 10, 12 12, 10 12, 10 10))"
    for wkt, ids in ((f"POLYGON ( {shell}, {hole} )", {"0"}), (f"multipolygon(({shell},{hole}), {part})", {"0", "2"})):
        for reading in ("left_hand", "smaller"):
            assert {r.id for r in search_by_polygon(places, wkt, reading).collect()} == ids


def test_every_name_pattern_compiles(spark):
    names = spark.createDataFrame([("grand",), ("a^b",), ("x5",)], "location_name string")
    for pattern, found in (("[z-a]", set()), ("[^]", {"a^b"}), ("[5-3]x", set()), ("gr[a-b]nd", {"grand"}),
                           ("[^z-a]5", {"x5"}), ("[", set())):
        assert {r[0] for r in search_by_name(names, pattern).collect()} == found, like_to_regex(pattern)
