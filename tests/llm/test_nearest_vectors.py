"""Nearest vectors against comparing everything, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from placeframe.llm import nearest_vectors as module
from placeframe.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, id string, score int"


def plain_neighbours(rows, asked, k):
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and None not in v and len(v) == 16 and np.isfinite(v).all() and np.any(v):
            usable[i] = np.array(v, np.float32).astype(float)
    ids = np.array(sorted(usable))
    unit = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids]).reshape(len(ids), -1)
    out = {}
    for place, i in enumerate(ids):
        if i % asked == 0:
            score = unit @ unit[place]
            order = [j for j in np.lexsort((ids, -score.round(12))) if j != place][:k]
            out[int(i)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def found_neighbours(table, asked, **how):
    out = {}
    for x in nearest_vectors(table, F.col("vec_id") % asked == 0, **how).orderBy("query_id", "rank").collect():
        out.setdefault(x.query_id, []).append((x.id, x.score))
        assert x["rank"] == len(out[x.query_id])
    return out


@pytest.mark.parametrize("block_rows", [50_000, 40])
def test_all_neighbours_when_all_leaves_are_visited(spark, monkeypatch, block_rows):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    random = np.random.default_rng(1)
    vectors = random.normal(size=(400, 16)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 100 + [[2 * x for x in vectors[1]]]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd)) + [(None, vectors[3]), (10, vectors[10])]
    table = spark.createDataFrame([(*x, "own", 1) for x in rows], SCHEMA)
    found, expected = found_neighbours(table, 10, recall=1.0, leaf_rows=20), plain_neighbours(rows, 10, 5)
    assert found.keys() == expected.keys()
    hits = [a[0] == b[0] for i in found for a, b in zip(found[i], expected[i])]
    assert all(len(found[i]) == 5 for i in found) and np.mean(hits) > 0.97
    assert found[400] == [(0, pytest.approx(1.0))] + [(i, pytest.approx(1.0)) for i in range(401, 405)]


def test_recall_of_clustered_vectors(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.3 * random.normal(size=16)).astype(np.float32).tolist()) for i in range(4000)]
    table = spark.createDataFrame([(*x, "own", 1) for x in rows], SCHEMA)
    found, expected = found_neighbours(table, 20, leaf_rows=50), plain_neighbours(rows, 20, 5)
    assert np.mean([len({a for a, _ in found[i]} & {b for b, _ in expected[i]}) / 5 for i in expected]) >= 0.9
    assert all(score == pytest.approx(dict(expected[i])[j]) for i in expected for j, score in found[i] if j in dict(expected[i]))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "", 1), (1, [1.0, 1.0], "", 1)], SCHEMA)
    assert found_neighbours(table, 1) == {0: [(1, pytest.approx(0.5 ** 0.5))], 1: [(0, pytest.approx(0.5 ** 0.5))]}
    assert found_neighbours(table.limit(0), 1) == {} and len(found_neighbours(table.limit(1), 1)) == 0
