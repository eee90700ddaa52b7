"""Runnable jobs: each takes a session and the folder holding the input
tables (``place_extract``, ``search_requests``, ``country_seed``,
``tag_catalog`` as Parquet) and returns a DataFrame.

Jobs over the same folder share one checkpointed load per session
(``catalog.build_for``), so asking for a dimension after the searchable view
does not redo the load. Parameters of single searches are the documented
sample calls; the library functions they wrap take any parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geodesy import DEFAULT_LAT, DEFAULT_LON, geodesic_distance, point_wkt
from ..operators import categories, closeness
from ..operators import criteria as C
from ..operators import dims as D
from ..operators import export as E
from ..operators import hierarchy as H
from ..operators import lines as L
from ..operators import neighbours as N
from ..operators import places as P
from ..operators import search as S
from ..operators.places import SEARCHABLE_COLUMNS
from ..session import materialize, scratch_path
from ..sources.tables import (read_area_requests, read_country_seed, read_place_extract, read_search_requests,
                              read_tag_catalog, stream_path, table_path)
from .catalog import build_for, files_state, load_strict, store_catalog
from .versions import open_catalog

# Sample parameters of the documented search calls.
SAMPLE_POLYGON = ("POLYGON ((-112.1345 33.5672, -112.1345 33.5690, -112.1325 33.5690, "
                  "-112.1325 33.5672, -112.1345 33.5672))")
SAMPLE_CENTRE = (33.503145, -112.14341)
SAMPLE_RADIUS_KM = 1.2
SAMPLE_COUNTRY, SAMPLE_REGION, SAMPLE_CATEGORY, SAMPLE_CITY = 2, 3, 1, 5
SAMPLE_NAME = "gr_nd"
SAMPLE_CRITERIA = '{"country":2,"latitude":33.568018,"longitude":-112.133493,"radius":1.2}'


def _b(spark, tables_dir):
    return build_for(spark, tables_dir)


def _ids(df: DataFrame) -> DataFrame:
    return df.select("id")


# ------------------------------------------------------------------ lines

def ingest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed staging rows, one per distinct extract line."""
    return L.stage_lines(read_place_extract(spark, tables_dir))


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.check_columns(read_place_extract(spark, tables_dir))


def footprint_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity of every footprint; unreadable ones are also written apart."""
    checked = materialize(L.footprint_validity(read_place_extract(spark, tables_dir)))
    checked.filter("not readable").write.parquet(scratch_path(spark, "unreadable-footprints"))
    return checked


def drop_invalid_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).assessed.filter(
        F.col("valid").isNull() | F.col("valid")).select("extract_file", "line_no")


def parse_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_footprints(read_place_extract(spark, tables_dir))


def orphan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.orphan_lines(_b(spark, tables_dir).accepted)


def prune_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.prune_orphans(_b(spark, tables_dir).accepted).select("extract_file", "line_no")


def prune_orphans_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).pruned.select("extract_file", "line_no")


def parent_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.parent_cycles(_b(spark, tables_dir).accepted)


def conflicting_place_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.conflicting_place_ids(_b(spark, tables_dir).accepted)


def current_place_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.current_place_rows(_b(spark, tables_dir).accepted)


def changed_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.changed_places(_b(spark, tables_dir).delivered)


def place_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each place with their periods, to see the catalog as of any date."""
    return P.place_history(_b(spark, tables_dir).delivered)


def uneven_brand_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.uneven_brand_rows(_b(spark, tables_dir).accepted)


def dropped_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _b(spark, tables_dir)
    return P.dropped_places(b.accepted, b.country)


# ------------------------------------------------------------- dimensions

def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).category.select("id", "name")


def dim_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).brand.select("id", "name")


def dim_sub_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).sub_category.select("id", "name", "category_id")


def dim_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).tag.select("id", "name")


def bridge_category_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).category_tag


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).country.select("id", "name", "code", "language")


def dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).region.select("id", "name", "country_id")


def dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).city.select("id", "name", "region_id")


def dim_postal_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).postal_code.select("id", "code", "city_id")


def dim_location_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).location_name.select("id", "name")


def dim_operation_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).operation_hours.select("id", "value")


def dim_geometry_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).geometry_type.select("id", "name")


def dim_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).wkt.select("id", "value", "geometry_type_id")


def append_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing tag table plus the extract's new tags (insert-if-absent), written
    as a new version of the table."""
    b = _b(spark, tables_dir)
    return materialize(D.append_new(read_tag_catalog(spark, tables_dir), D.tag_groups(b.accepted)))


# ----------------------------------------------------------------- places

def build_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).location


def build_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).geometry.select("id", "location_id", "latitude", "longitude", "wkt_id")


def bridge_location_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).location_brand.select("location_id", "brand_id")


def bridge_location_brand_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _b(spark, tables_dir)
    return P.bridge_location_brand_by_id(b.members, b.brand)


def searchable_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _b(spark, tables_dir).searchable.select(*SEARCHABLE_COLUMNS)


def place_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current place's point: lon, lat and 'POINT(lon lat)' text."""
    cur = _b(spark, tables_dir).current
    return cur.select(F.rtrim(F.col("id")).alias("id"),
                      F.col("longitude").cast("double").alias("lon"),
                      F.col("latitude").cast("double").alias("lat"),
                      point_wkt(F.col("longitude"), F.col("latitude")).alias("point_wkt"))


def distance_to_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ellipsoidal distance in metres from every current place to the default point."""
    cur = _b(spark, tables_dir).current
    d = geodesic_distance(F.col("latitude"), F.col("longitude"),
                          F.lit(float(DEFAULT_LAT)), F.lit(float(DEFAULT_LON)))
    return cur.select(F.rtrim(F.col("id")).alias("id"), d.alias("distance_m"))


def nearest_competitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other place of the same category for every searchable place."""
    return N.nearest_of_kind(_view(spark, tables_dir), "category")


def enclosing_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place whose footprint most closely surrounds each place: a likely parent."""
    return N.enclosing_places(_view(spark, tables_dir))


def likely_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of places at most 100 m apart with similar names: probably one place under two ids."""
    return closeness.likely_duplicates(_view(spark, tables_dir))


def place_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places in districts, where at least five stand within 300 m of each other."""
    return closeness.place_districts(_view(spark, tables_dir))


def infer_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every place, as the other places suggest it."""
    b = _b(spark, tables_dir)
    return categories.infer_categories(b.members, b.category)


# ---------------------------------------------------------------- searches

def _view(spark, tables_dir):
    return _b(spark, tables_dir).searchable


def search_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(S.search_default(_view(spark, tables_dir)))


def search_by_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    lat, lon = SAMPLE_CENTRE
    return _ids(S.search_by_radius(_view(spark, tables_dir), lat, lon, SAMPLE_RADIUS_KM))


def search_by_polygon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(S.search_by_polygon(_view(spark, tables_dir), SAMPLE_POLYGON, "left_hand"))


def search_by_polygon_smaller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(S.search_by_polygon(_view(spark, tables_dir), SAMPLE_POLYGON, "smaller"))


def search_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(S.search_by_area(_view(spark, tables_dir), SAMPLE_COUNTRY, SAMPLE_REGION))


def search_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(S.search_by_category(_view(spark, tables_dir), "1"))


def search_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(S.search_by_city(_view(spark, tables_dir), "5"))


def search_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(S.search_by_name(_view(spark, tables_dir), SAMPLE_NAME))


def search_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    criteria = ('{"country": 2, "region": 3, "category": 1, "WKTPolygon": "%s"}' % SAMPLE_POLYGON)
    return _ids(S.search(_view(spark, tables_dir), criteria))


def search_empty_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(S.search(_view(spark, tables_dir), "{}"))


# --------------------------------------------------------- request tables

def parse_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_criteria(read_search_requests(spark, tables_dir))


def _parsed_ok(spark, tables_dir):
    return parse_criteria(spark, tables_dir).filter(F.col("error").isNull())


def batch_radius_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = _parsed_ok(spark, tables_dir).filter(
        ~F.col("is_default") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("radius_m").isNotNull())
    return S.radius_pairs(reqs, _view(spark, tables_dir), "request_id")


def batch_polygon_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = _parsed_ok(spark, tables_dir).filter(F.col("polygon").isNotNull())
    return S.polygon_pairs(reqs, _view(spark, tables_dir), "request_id")


def batch_default_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..plans.batch import default_pairs
    return default_pairs(read_search_requests(spark, tables_dir), _view(spark, tables_dir))


def batch_attribute_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..plans.batch import attribute_pairs
    reqs = _parsed_ok(spark, tables_dir).filter(
        ~F.col("is_default") & F.col("latitude").isNull() & F.col("longitude").isNull()
        & F.col("polygon").isNull()
        & (F.col("country").isNotNull() | F.col("region").isNotNull() | F.col("city").isNotNull()
           | F.col("category").isNotNull() | F.col("name").isNotNull()))
    return attribute_pairs(reqs, _view(spark, tables_dir))


def _batch_answers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Calls and answers of the whole request log, found once per session for
    the same load and the same files of the log."""
    from ..plans.batch import answer_log
    b, state = _b(spark, tables_dir), files_state(spark, table_path(tables_dir, "search_requests"))
    if b.answers is None or b.answers[0] != state:
        b.answers = (state, *map(materialize, answer_log(read_search_requests(spark, tables_dir), b.searchable)))
    return b.answers[1:]


def search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable logged call answered, all criteria ANDed, equal searches once.

    A row with a ``request_id`` tells which search that call made, and a row
    with an ``id`` a place that the search finds. ``search_matches`` joins them.
    """
    calls, answers = _batch_answers(spark, tables_dir)
    return calls.select("search_id", "request_id").unionByName(answers, allowMissingColumns=True)


def search_matches(spark: SparkSession, tables_dir: str, request_ids: list[int] | None = None) -> DataFrame:
    """(request_id, id) of the given logged calls, or of all."""
    from ..plans.batch import matches
    calls, answers = _batch_answers(spark, tables_dir)
    return matches(calls if request_ids is None else calls.filter(F.col("request_id").isin(request_ids)), answers)


def empty_search_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why logged calls find nothing: the places each would find without one of its criteria."""
    from ..plans import batch
    return batch.empty_search_causes(read_search_requests(spark, tables_dir), _view(spark, tables_dir))


def search_area_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, id) for every readable call of the log of drawn areas, whose
    polygons may have holes and several parts."""
    from ..plans.batch import answer_requests
    return answer_requests(read_area_requests(spark, tables_dir), _view(spark, tables_dir))


def grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view(spark, tables_dir).select("id", "cell_x", "cell_y")


def layout_places_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the view clustered by cell and reports places per cell."""
    from .catalog import write_clustered_view
    path = scratch_path(spark, "layout")
    write_clustered_view(_view(spark, tables_dir), path)
    laid = spark.read.parquet(path)
    return laid.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).cast("bigint").alias("places"))


# ------------------------------------------------------------------ export

def geojson_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.geojson_features(S.search_default(_view(spark, tables_dir)))


def feature_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.feature_collection(geojson_features(spark, tables_dir))


def export_gzip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes the places of every 0.01 degree cell as a gzip FeatureCollection
    in ``folder``; returns each cell, its number of places and its first file."""
    view = _view(spark, tables_dir)
    places = view.select("cell_x", "cell_y", "id")
    return E.write_documents(places, E.geojson_features(view), places.select("cell_x", "cell_y"),
                             folder or scratch_path(spark, "cells-geojson"))


def export_batch_geojson(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes a gzip FeatureCollection for every logged request in ``folder``.

    Requests that make the same search share a document, named by its
    ``search_id``; one that cannot be answered has an empty one of its own.
    Returns each request with its document, its number of places and the
    document's first file.
    """
    calls, answers = _batch_answers(spark, tables_dir)
    calls = materialize(read_search_requests(spark, tables_dir).select("request_id").distinct().join(calls, "request_id", "left")
                        .select("request_id", F.coalesce("search_id", "request_id").alias("search_id")))
    written = E.write_documents(answers, E.geojson_features(_view(spark, tables_dir)), calls.select("search_id"),
                                folder or scratch_path(spark, "request-geojson"))
    return calls.join(written, "search_id").select("request_id", "search_id", "features", "file")


def export_all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every searchable place as one GeoJSON Feature per line, gzip text."""
    feats = E.geojson_features(_view(spark, tables_dir))
    path = E.write_gzip_text(feats, "feature", scratch_path(spark, "all-features"))
    return spark.read.text(path).select(F.get_json_object("value", "$.properties.id").alias("id"),
                                        F.col("value").alias("feature"))


def find_pois(spark: SparkSession, tables_dir: str, criteria: str | None = None) -> DataFrame:
    """One search call answered as a gzip-compressed FeatureCollection.

    Small answers are one row. Larger ones come in several pieces, which make
    one gzip file when joined in the order of ``piece``.
    """
    found = materialize(S.search(_view(spark, tables_dir), criteria))
    lines = E.document_lines(found.select("id"), E.geojson_features(found), spark.range(1).select())
    return E.gzip_pieces(lines).select(F.lit(criteria).cast("string").alias("criteria"), "piece", "doc_gzip")


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the whole load and writes one audited snapshot; returns the
    written tables with their row counts and paths."""
    from .catalog import write_snapshot
    b = _b(spark, tables_dir)
    out = scratch_path(spark, "catalog")
    paths = write_snapshot(b, out)
    rows = [(name, spark.read.parquet(path).count(), path) for name, path in paths.items()]
    return spark.createDataFrame(rows, "table string, rows bigint, path string")


def search_stored_catalog(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          criteria: str = SAMPLE_CRITERIA) -> DataFrame:
    """Stores the catalog in ``folder``, opens it again and searches it alone.

    A later session needs only ``open_catalog`` and ``search``; the answer then
    depends on the folder and not on the extract.
    """
    folder = folder or scratch_path(spark, "stored-catalog")
    store_catalog(_b(spark, tables_dir), folder)
    return S.search(open_catalog(spark, folder)["searchable_places"], criteria).select(*SEARCHABLE_COLUMNS)


def load_strict_catalog(spark: SparkSession, tables_dir: str, folder: str | None = None, fail_if_refused: bool = False) -> DataFrame:
    """Searchable places of a catalog that refuses every place delivered with
    several points, stored in ``folder`` with the refused lines beside it."""
    folder = folder or scratch_path(spark, "strict-catalog")
    load_strict(_b(spark, tables_dir), folder, fail_if_refused)
    return open_catalog(spark, folder)["searchable_places"].select(*SEARCHABLE_COLUMNS)


def load_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and places surviving each load stage, also written as a table."""
    counts = _b(spark, tables_dir).stage_counts()
    path = scratch_path(spark, "stage-counts")
    counts.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.audit import check_primary_keys as audit
    return audit(_b(spark, tables_dir).tables())


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.audit import check_foreign_keys as audit
    return audit(_b(spark, tables_dir).tables())


def stream_ingest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the extract through the intake (staging plus quarantine) and
    returns the final assessment of every distinct line."""
    from ..streaming.ingest import ingest_result, start_ingest
    out = scratch_path(spark, "intake")
    q = start_ingest(spark, stream_path(f"{tables_dir}/place_extract.parquet"), out)
    q.awaitTermination()
    return ingest_result(spark, out)


def stream_answer_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the request log through the answering job; returns matches."""
    from ..streaming.requests import answered_matches, start_answering
    out = scratch_path(spark, "answers")
    q = start_answering(spark, stream_path(f"{tables_dir}/search_requests.parquet"),
                        _view(spark, tables_dir), out)
    q.awaitTermination()
    return answered_matches(spark, out)


def load_extract_incremental(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Adds the extract's new lines to the catalog stored in ``folder`` and
    returns what each new file changed. A new folder starts from the existing tags."""
    from .incremental import update_catalog
    return update_catalog(spark, folder or scratch_path(spark, "growing-catalog"), read_place_extract(spark, tables_dir),
                          read_country_seed(spark, tables_dir), read_tag_catalog(spark, tables_dir))


def request_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged calls that cannot be answered: unreadable JSON ('json'), a value
    of the wrong type ('value'), or a polygon that cannot be read or has a ring that
    does not fit in a hemisphere ('polygon'). Written apart from the answers."""
    from .batch import unanswerable
    reqs = read_search_requests(spark, tables_dir)
    return materialize(C.criteria_errors(C.parse_criteria(reqs)).unionByName(unanswerable(reqs)))
