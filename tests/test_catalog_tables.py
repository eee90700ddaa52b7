"""The catalog tables of a small load, compared with plain-Python answers."""

import pytest

from placeframe.operators.places import SEARCHABLE_COLUMNS
from placeframe.plans import jobs
from placeframe.plans.catalog import build_for


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


def trimmed(text):
    return None if text is None else text.rstrip(" ")


def numbered(members):
    """(parent id, text) pairs to {(parent id, folded text): (id, smallest spelling)}."""
    groups = {}
    for parent, text in members:
        groups.setdefault((parent, fold(text)), []).append(trimmed(text))
    order = sorted(groups, key=lambda k: (k[0], k[1] is not None, k[1] or ""))
    return {k: (i + 1, None if k[1] is None else min(groups[k])) for i, k in enumerate(order)}


def without_orphans(lines):
    while True:
        ids = {fold(r.id) for r in lines}
        kept = [r for r in lines if r.parent_id is None or fold(r.parent_id) in ids]
        if len(kept) == len(lines):
            return kept
        lines = kept


@pytest.fixture(scope="module")
def plain(spark, small_dir):
    """Every table, worked out from the accepted lines."""
    build = build_for(spark, small_dir)
    lines, t = build.accepted.collect(), {}
    seeds = sorted(build.country_seed.collect(), key=lambda r: r.code.upper())
    t["country"] = {fold(r.code): i + 1 for i, r in enumerate(seeds)}
    seeded = [r for r in lines if fold(r.country_code) in t["country"]]
    t["region"] = numbered((t["country"][fold(r.country_code)], r.region) for r in seeded)

    def region(r):
        return t["region"][t["country"][fold(r.country_code)], fold(r.region)][0]
    t["city"] = numbered((region(r), r.city) for r in seeded)

    def city(r):
        return t["city"][region(r), fold(r.city)][0]
    t["postal_code"] = numbered((city(r), r.postal_code) for r in seeded if r.postal_code is not None)
    t["operation_hours"] = numbered((0, r.operation_hours) for r in lines if r.operation_hours is not None)
    t["location_name"] = numbered((0, r.location_name) for r in lines)
    t["category"] = numbered((0, r.top_category) for r in lines if r.top_category is not None)
    t["sub_category"] = numbered((t["category"][0, fold(r.top_category)][0], r.sub_category)
                                 for r in lines if r.top_category is not None)
    tags = [(r, tag) for r in lines for tag in (r.category_tags or "").split(",") if tag.rstrip(" ")]
    t["tag"] = numbered((0, tag) for _, tag in tags)
    t["category_tag"] = {(t["category"][0, fold(r.top_category)][0], t["tag"][0, fold(tag)][0])
                         for r, tag in tags if r.top_category is not None}

    pruned = without_orphans(lines)
    t["geometry_type"] = numbered((0, r.geometry_type) for r in pruned if r.geometry_type is not None)
    shapes = sorted({(t["geometry_type"][0, fold(r.geometry_type)][0], r.polygon_wkt) for r in pruned
                     if r.polygon_wkt is not None and r.geometry_type is not None})
    t["wkt"] = {k: i + 1 for i, k in enumerate(shapes)}

    latest = {}
    for r in sorted(lines, key=lambda r: (r.extracted_at, r.extract_file, r.line_no)):
        latest[fold(r.id)] = r
    members = without_orphans([r for r in latest.values()
                               if r.location_name is not None and fold(r.country_code) in t["country"]])
    t["members"] = members = [r for r in members if r.postal_code is not None]
    t["location"], views = set(), {}
    for r in members:
        category = t["category"].get((0, fold(r.top_category)), (None, None))
        sub = t["sub_category"].get((category[0], fold(r.sub_category)), (None, None)) if r.sub_category else (None, None)
        hours = t["operation_hours"].get((0, fold(r.operation_hours)), (None, None))
        name, code = t["location_name"][0, fold(r.location_name)], t["postal_code"][city(r), fold(r.postal_code)]
        t["location"].add((trimmed(r.id), trimmed(r.parent_id), name[0], hours[0], category[0], sub[0], city(r), code[0]))
        views[trimmed(r.id)] = (trimmed(r.id), trimmed(r.parent_id), seeds[t["country"][fold(r.country_code)] - 1].code,
                                t["region"][t["country"][fold(r.country_code)], fold(r.region)][1],
                                t["city"][region(r), fold(r.city)][1], r.latitude, r.longitude, category[1], sub[1],
                                r.polygon_wkt, name[1], code[1], hours[1])
    drawn = sorted((r for r in members if r.polygon_wkt is not None), key=lambda r: trimmed(r.id))
    t["geometry"] = {(i + 1, trimmed(r.id), r.latitude, r.longitude,
                      t["wkt"][t["geometry_type"][0, fold(r.geometry_type)][0], r.polygon_wkt]) for i, r in enumerate(drawn)}
    t["searchable"] = {views[trimmed(r.id)] for r in drawn if r.top_category is not None}

    brands = {r.id: r.name for r in build.brand.collect()}
    t["brand_by_id"] = {(trimmed(r.id), b) for r in members for b in (r.brand_id or "").split(",") if b in brands}
    texts = {(fold(r.location_name), r.brand.lower()) for r in pruned if r.brand is not None and r.location_name is not None}
    by_name = {}
    for name, text in texts:
        by_name.setdefault(name, set()).update(b for b, n in brands.items() if n is not None and n.lower() in text)
    t["brand_by_name"] = {(trimmed(r.id), b) for r in members for b in by_name.get(fold(r.location_name), ())}
    return t


def rows(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("name", ["region", "city", "postal_code", "sub_category"])
def test_tables_within_a_parent(spark, small_dir, plain, name):
    got = rows(getattr(jobs, f"dim_{name}")(spark, small_dir))
    assert got and got == {(i, text, parent) for (parent, _), (i, text) in plain[name].items()}


@pytest.mark.parametrize("name", ["category", "tag", "location_name", "operation_hours", "geometry_type"])
def test_plain_dimensions(spark, small_dir, plain, name):
    got = rows(getattr(jobs, f"dim_{name}")(spark, small_dir))
    assert got and got == set(plain[name].values())


def test_footprints_and_points(spark, small_dir, plain):
    assert rows(jobs.dim_wkt(spark, small_dir)) == {(i, text, kind) for (kind, text), i in plain["wkt"].items()}
    assert rows(jobs.build_geometry(spark, small_dir)) == plain["geometry"]


def test_places_and_their_view(spark, small_dir, plain):
    assert rows(jobs.build_location(spark, small_dir)) == plain["location"]
    assert rows(jobs.searchable_places(spark, small_dir).select(*SEARCHABLE_COLUMNS)) == plain["searchable"]


def test_links(spark, small_dir, plain):
    assert rows(jobs.bridge_category_tag(spark, small_dir)) == plain["category_tag"]
    assert rows(jobs.bridge_location_brand_by_id(spark, small_dir)) == plain["brand_by_id"]
    assert rows(jobs.bridge_location_brand(spark, small_dir)) == plain["brand_by_name"]


def test_place_points(spark, small_dir, plain):
    got = {r.id: (r.lon, r.lat) for r in jobs.place_points(spark, small_dir).collect()}
    for r in plain["members"]:
        assert got[trimmed(r.id)] == (float(r.longitude), float(r.latitude))
