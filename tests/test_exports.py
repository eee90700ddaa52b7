import glob
import gzip
import json

from placeframe.plans import jobs

from sample_rows import make_requests


def documents(folder):
    """The documents in a folder's files, read one after the other."""
    text = "".join(gzip.open(path, "rt", encoding="utf-8").read() for path in sorted(glob.glob(f"{folder}/part-*")))
    return [json.loads(x + "]}") for x in text.split("]}\n")[:-1]]


def test_cell_documents_hold_every_place_once(spark, small_dir, tmp_path):
    places = {(r.cell_x, r.cell_y): set() for r in jobs.grid_cells(spark, small_dir).collect()}
    for r in jobs.grid_cells(spark, small_dir).collect():
        places[r.cell_x, r.cell_y].add(r.id)
    written = jobs.export_gzip(spark, small_dir, str(tmp_path / "cells")).collect()
    found = {(d["cell_x"], d["cell_y"]): [f["properties"]["id"] for f in d["features"]] for d in documents(tmp_path / "cells")}
    assert {k: sorted(v) for k, v in places.items()} == found
    assert {(r.cell_x, r.cell_y): r.features for r in written} == {k: len(v) for k, v in places.items()}
    assert len(jobs.export_all_features(spark, small_dir).collect()) == sum(map(len, places.values()))


def test_log_is_answered_once_per_search(spark, small_dir, tmp_path, monkeypatch):
    build = jobs.build_for(spark, small_dir)
    monkeypatch.setattr(jobs, "build_for", lambda *_: build)
    log, n_places = str(tmp_path / "search_requests.parquet"), build.searchable.count()
    calls = make_requests(spark, ["{}", " {} ", '{"category": 1}', "{", '{"name": "no such place"}', "{}"])
    calls.filter("request_id < 6").write.parquet(log)
    calls.filter("request_id = 6").write.mode("append").parquet(log)
    rows = jobs.search_batch(spark, str(tmp_path)).collect()
    assert {r.request_id: r.search_id for r in rows if r.request_id} == {1: 1, 2: 1, 3: 3, 5: 5, 6: 1}
    assert sum(r.search_id == 1 and r.id is not None for r in rows) == n_places
    assert jobs.search_matches(spark, str(tmp_path), [2, 6]).count() == 2 * n_places

    written = {r.request_id: r for r in jobs.export_batch_geojson(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    found = {d["search_id"]: d for d in documents(tmp_path / "out")}
    assert found.keys() == {1, 3, 4, 5} and all(d["type"] == "FeatureCollection" for d in found.values())
    assert {k: len(found[r.search_id]["features"]) for k, r in written.items()} == {k: r.features for k, r in written.items()}
    assert [written[k].features for k in (1, 2, 4, 5, 6)] == [n_places, n_places, 0, 0, n_places]

    calls.limit(1).selectExpr("7L as request_id", "criteria", "submitted_at").write.mode("append").parquet(log)
    assert jobs.search_matches(spark, str(tmp_path), [7]).count() == n_places


def test_one_call_gives_one_gzip_document(spark, small_dir):
    view = jobs.searchable_places(spark, small_dir)
    for criteria, expected in (("{}", sorted(r.id for r in view.collect())), ('{"name": "no such place"}', [])):
        pieces = sorted(jobs.find_pois(spark, small_dir, criteria).collect(), key=lambda r: r.piece)
        document = json.loads(gzip.decompress(b"".join(r.doc_gzip for r in pieces)))
        assert [f["properties"]["id"] for f in document["features"]] == expected
