import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from placeframe.operators import dims as D
from placeframe.operators import hierarchy as H
from placeframe.operators import places as P
from placeframe.operators.ids import number_rows
from placeframe.plans.catalog import CatalogBuild, build_for
from placeframe.session import materialize
from placeframe.sources.tables import read_tag_catalog

from sample_rows import make_lines


def keys(df):
    return {r.line_no for r in df.select("line_no").collect()}


@pytest.fixture(scope="module")
def family(spark):
    # Made-up parent links for the test: an orphan with a child and grandchild,
    # a two-place cycle, a self-parent, case and trailing-space variants.
    return make_lines(spark, [
        {"id": "root"},                                  # 2
        {"id": "kid", "parent_id": "ROOT "},             # 3
        {"id": "orphan", "parent_id": "missing"},        # 4
        {"id": "orphan-kid", "parent_id": "orphan"},     # 5
        {"id": "orphan-grandkid", "parent_id": "orphan-kid"},  # 6
        {"id": "cyc-a", "parent_id": "cyc-b"},           # 7
        {"id": "cyc-b", "parent_id": "cyc-a"},           # 8
        {"id": "self", "parent_id": "self"},             # 9
        {"id": "Kid ", "parent_id": None},               # 10: same id as line 3, no parent
    ])


def test_two_level_and_full_pruning(spark, family):
    assert keys(H.orphan_lines(family)) == {4}
    assert keys(H.prune_orphans(family)) == {2, 3, 6, 7, 8, 9, 10}
    kept, report = H.prune_all(family)
    assert keys(kept) == {2, 3, 7, 8, 9, 10}
    assert report == [(1, 1), (2, 1), (3, 1)]
    again, report2 = H.prune_all(kept)
    assert keys(again) == keys(kept) and report2 == []
    # An id delivered again without a parent keeps its children alive.
    redelivered = family.unionByName(make_lines(spark, [{"id": "Orphan ", "line_no": 99}]))
    kept3, _ = H.prune_all(redelivered)
    assert keys(kept3) == {2, 3, 5, 6, 7, 8, 9, 10, 99}


def test_pruning_follows_long_chains_and_several_parents(spark):
    """Made-up links against the plain rule: drop lines without a living parent until none is left."""
    r = random.Random(4)
    links = [(f"c{i}", f"c{i + 1}") for i in range(300)]                       # ends in a missing place
    links += [(f"d{i}", f"d{i + 1}") for i in range(40)] + [("d40", None)]
    links += [(f"n{r.randrange(60)}", r.choice([f"n{r.randrange(80)}", f"c{r.randrange(300)}", f"d{r.randrange(40)}"])) for _ in range(120)]
    kept = {i + 2: link for i, link in enumerate(links)}
    rounds = []
    while True:
        ids = {a for a, _ in kept.values()}
        gone = [i for i, (_, parent) in kept.items() if parent is not None and parent not in ids]
        if not gone:
            break
        rounds.append((len(rounds) + 1, len(gone)))
        for i in gone:
            del kept[i]
    found, report = H.prune_all(make_lines(spark, [{"id": a, "parent_id": b} for a, b in links]))
    assert keys(found) == set(kept) and report == rounds


def test_pruning_moves_keys_and_not_whole_lines(spark, family, monkeypatch):
    """Lines without a parent are most of an extract, so none of them may go through a join on the parent."""
    written = []
    monkeypatch.setattr(H, "materialize", lambda df: written.append(df.columns) or materialize(df))
    kept, _ = H.prune_all(family)
    assert keys(kept) == {2, 3, 7, 8, 9, 10}
    assert written and not any("polygon_wkt" in columns for columns in written)


def test_rows_without_a_key_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(4000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).alias("key"))
        table = spark.range(0, 4000, 20).select(F.col("id").alias("key"), F.lit(True).alias("known"))
        found = P.join_if_known(rows, table, "key", "id").select("id", "key", "known", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.id, r.key, r.known) for r in found) == [(i, i if i % 10 == 0 else None, True if i % 20 == 0 else None) for i in range(4000)]
    assert max(Counter(r.task for r in found).values()) < 1000


def test_parent_cycles(spark, family):
    got = {r.id: r.cycle_size for r in H.parent_cycles(family).collect()}
    assert got == {"cyc-a": 2, "cyc-b": 2, "self": 1}


def test_dense_ids_are_gapless_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).cast("string").alias("k"))
    out = number_rows(df.repartition(5), [F.col("k")]).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, 501))
    by_id = sorted(out, key=lambda r: r.id)
    assert [r.k for r in by_id] == sorted(r.k for r in out)


def test_dimensions_fold_case_and_trailing_spaces(spark):
    lines = make_lines(spark, [
        {"top_category": "Cafe ", "sub_category": None, "location_name": "Grand Store 1",
         "category_tags": "Patio, Wi-Fi,,  ", "brand": "Corvan, Inc.", "brand_id": "b1"},
        {"top_category": "cafe", "sub_category": "Espresso", "location_name": "GRAND Store 1",
         "category_tags": " Patio,PATIO", "brand": "Brand 1,Brand 12", "brand_id": "b2,b3"},
        {"top_category": None, "location_name": None, "brand": "Solo", "brand_id": "b4,b5"},
        {"top_category": "Bakery", "sub_category": "espresso ", "operation_hours": "Mo-Fr"},
    ])
    cat = {r.name: r.id for r in D.dim_category(lines).collect()}
    assert cat == {"Bakery": 1, "Cafe": 2}
    sub = sorted((r.id, r.category_id, r.name) for r in D.dim_sub_category(lines, D.dim_category(lines)).collect())
    assert sub == [(1, 1, "espresso"), (2, 2, None), (3, 2, "Espresso")]
    tags = {r.name: r.id for r in D.dim_tag(lines).collect()}
    assert tags == {" Patio": 1, " Wi-Fi": 2, "PATIO": 3}
    names = {r.name: r.id for r in D.dim_location_name(lines).collect()}
    assert names[None] == 1 and names["GRAND Store 1"] == 2 and len(names) == 3
    brand = {r.id: r.name for r in D.dim_brand(lines).collect()}
    assert brand == {"b1": "Corvan, Inc.", "b2": "Brand 1", "b3": "Brand 12", "b4": "Solo"}
    uneven = {r.line_no for r in D.uneven_brand_rows(lines).collect()}
    assert uneven == {2, 4}


def test_append_tags_keeps_existing_ids(spark, small_dir):
    existing = read_tag_catalog(spark, small_dir)
    lines = make_lines(spark, [{"category_tags": "Wi-Fi,patio ,Brand New Tag, Wi-Fi"}])
    merged = D.append_new(existing, D.tag_groups(lines))
    before = {r.id: r.name for r in existing.collect()}
    after = {r.id: r.name for r in merged.collect()}
    top = max(before)
    assert all(after[k] == v for k, v in before.items())
    assert {after[k] for k in after if k > top} == {"Brand New Tag"}
    again = D.append_new(merged, D.tag_groups(lines))
    assert again.count() == merged.count()


def test_current_rows_and_merge(spark):
    lines = make_lines(spark, [
        {"id": "a", "extract_file": "f1", "extracted_at": datetime(2026, 1, 5)},
        {"id": "A ", "extract_file": "f2", "extracted_at": datetime(2026, 2, 5)},
        {"id": "a", "extract_file": "f3", "extracted_at": datetime(2026, 1, 1)},  # late line
        {"id": "b", "extract_file": "f2", "extracted_at": datetime(2026, 2, 5)},
    ])
    cur = {r.id: r.extract_file for r in P.current_place_rows(lines).collect()}
    assert cur == {"A": "f2", "b": "f2"}
    first = P.current_place_rows(lines.filter(F.col("extract_file") != "f2"))
    second = P.current_place_rows(lines.filter(F.col("extract_file") == "f2"))
    merged = P.merge_current(first, second)
    assert {r.id: r.extract_file for r in merged.collect()} == cur
    assert {tuple(r) for r in P.merge_current(merged, second).collect()} == {tuple(r) for r in merged.collect()}
    assert {tuple(r) for r in P.merge_current(second, first).collect()} == {tuple(r) for r in merged.collect()}


def test_load_is_repeatable(spark, small_dir):
    from placeframe.sources.tables import read_country_seed, read_place_extract
    one = build_for(spark, small_dir).location_name.select("id", "name")
    other = CatalogBuild(read_place_extract(spark, small_dir).repartition(7),
                         read_country_seed(spark, small_dir)).location_name.select("id", "name")
    assert {tuple(r) for r in one.collect()} == {tuple(r) for r in other.collect()}


def test_place_history_and_changes(spark):
    """Made-up deliveries: late lines, returns to earlier text, equal times."""
    def day(n):
        return datetime(2026, 3, n)
    lines = make_lines(spark, [
        {"id": "a", "extracted_at": day(1), "brand": None},                    # 2
        {"id": "A ", "extracted_at": day(3), "brand": "X"},                    # 3
        {"id": "a", "extracted_at": day(2), "brand": None},                    # 4: as line 2
        {"id": "a", "extracted_at": day(4), "brand": None},                    # 5: back again
        {"id": "b", "extracted_at": day(1), "latitude": "33.5"},               # 6: outdone by 7
        {"id": "b", "extracted_at": day(1), "latitude": "33.50"},              # 7
    ])
    got = {(r.id, r.valid_from, r.valid_to, r.line_no) for r in P.place_history(lines).collect()}
    assert got == {("A", day(1), day(3), 2), ("A", day(3), day(4), 3), ("A", day(4), None, 5),
                   ("b", day(1), None, 7)}
    assert {tuple(r) for r in P.changed_places(lines).collect()} == {("A", 2, 1), ("b", 2, 1)}
