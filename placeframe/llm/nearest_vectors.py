"""Nearest neighbours by cosine through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector of the table then goes to
one of its leaves. A search walks down the tree best bin first: branches that
were passed by wait in a priority queue, and the nearest of them is taken up
next. How many leaves a search visits is widened until a sample of searches
finds the share of true neighbours asked for, as told by comparing it with the
whole table. Equal vectors are searched and compared once, so copies cost nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import stored

#: Vectors that the tree is fitted on at most.
FIT_ROWS = 40_000
#: Vectors that a leaf should hold, and the fewest of the fitted ones.
LEAF_ROWS, LEAF_SAMPLE = 256, 8
BRANCHES = 16
#: Searches that are compared with the whole table, and the share of their neighbours to be found.
TRIALS, RECALL = 256, 0.95
#: Vectors of neighbouring leaves that are compared together, and the most vectors or searches at a time.
REGION_ROWS, BLOCK_ROWS = 8192, 50_000
SCORES_AT_ONCE = 4_000_000


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of doubles from lists of one length."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; first scaled so that no square leaves the range of doubles."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class VectorTree:
    """Clusters within clusters of unit vectors; nodes without branches are the leaves."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, region_rows: int, branches: int = BRANCHES, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        centres, self.branches, todo = [sample.mean(0)], [[]], [(0, sample)]
        regions, filled = [0], 0
        while todo:
            node, rows = todo.pop()
            middle, own = _cluster(rows, min(branches, -(-len(rows) // leaf_rows)), random)
            if len(middle) < 2:
                # Leaves come one branch after the other, so those of a region are near each other.
                filled += len(rows)
                regions[node] = filled // region_rows
                continue
            for i, centre in enumerate(middle):
                self.branches[node].append(len(centres))
                todo.append((len(centres), rows[own == i]))
                centres.append(centre)
                self.branches.append([])
                regions.append(0)
        self.centres, self.regions = np.array(centres), np.array(regions)

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector: the nearest branch at every fork."""
        leaf = np.zeros(len(rows), np.int64)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            leaf[at] = node
            if self.branches[node] and len(at):
                nearest = (rows[at] @ self.centres[self.branches[node]].T).argmax(1)
                todo += [(child, at[nearest == i]) for i, child in enumerate(self.branches[node])]
        return leaf

    def visits(self, nearness: list[float]) -> Iterator[int]:
        """Leaves in the order of a search, given its nearness to every node."""
        waiting = [(0.0, 0)]
        while waiting:
            _, node = heapq.heappop(waiting)
            while self.branches[node]:
                best = max(self.branches[node], key=nearness.__getitem__)
                for child in self.branches[node]:
                    if child != best:
                        heapq.heappush(waiting, (-nearness[child], child))
                node = best
            yield node


def _cluster(rows: np.ndarray, k: int, random: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres (unit vectors) of up to ``k`` clusters, and each row's cluster."""
    centres = rows[random.choice(len(rows), k, replace=False)]
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(1)
        used, own = np.unique(own, return_inverse=True)
        sums = np.zeros((len(used), rows.shape[1]))
        np.add.at(sums, own, rows)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    own = (rows @ centres.T).argmax(1)
    used, own = np.unique(own, return_inverse=True)
    return centres[used], own


def _best(asked: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each search: places of search and row, and cosine. Ties go to the smaller id."""
    found = []
    step = max(1, SCORES_AT_ONCE // max(len(rows), 1))
    for low in range(0, len(asked), step):
        part = asked[low:low + step]
        scores = part @ rows.T
        least = np.partition(scores, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(part), -2.0)
        search, row = np.nonzero(scores >= least[:, None] - 1e-12)
        # Summed in the same order wherever two vectors meet, so equal pairs get equal scores.
        exact = np.clip((part[search] * rows[row]).sum(1), -1, 1)
        order = np.lexsort((ids[row], -exact, search))
        search, row, exact = search[order], row[order], exact[order]
        first = np.searchsorted(search, np.arange(len(part)))
        kept = np.arange(len(search)) - first[search] < k
        found.append((search[kept] + low, row[kept], exact[kept]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of rows with a finite vector other than zero, of the usual length."""
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        "id is not null and forall(vector, x -> abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (lengths.n if lengths else 0))


def _visits_needed(tree: VectorTree, rows: DataFrame, asked: DataFrame, k: int, trials: int, recall: float) -> int:
    """The fewest leaves to visit for finding a share ``recall`` of the neighbours of some searches."""
    chosen = asked.select("id", "vector").orderBy(F.xxhash64("id")).limit(trials).toArrow()
    if not chosen.num_rows:
        return 1
    searches = _unit(_matrix(chosen.column("vector")))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("id").to_numpy()
                search, row, score = _best(searches, _unit(_matrix(batch.column("vector"))), ids, k)
                yield pa.RecordBatch.from_pydict({"search": search, "id": ids[row], "leaf": batch.column("leaf").to_numpy()[row], "score": score})

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    true = (rows.mapInArrow(nearest, "search bigint, id bigint, leaf bigint, score double")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("search", "leaf").toArrow())
    places = []
    for i, nearness in enumerate((searches @ tree.centres.T).tolist()):
        place = {leaf: n for n, leaf in enumerate(tree.visits(nearness), 1)}
        places += [place[x] for x in true.column("leaf").filter(pa.compute.equal(true.column("search"), i)).to_pylist()]
    return sorted(places)[min(len(places) - 1, int(np.ceil(recall * len(places))))]


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    recall: float = RECALL, leaf_rows: int = LEAF_ROWS, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score``: the ``k`` nearest rows of every row that ``asks`` selects.

    Nearness is the cosine in double precision; ties go to the smaller id, and
    a row is not its own neighbour. A search gets fewer rows only if there are
    no more. Rows take no part if their id or vector is null, or their vector
    is zero, holds a null or non-finite component, or differs in length from
    most others. Rows that share an id count as the same row. The tree is fitted
    on about ``fit_rows`` distinct vectors; all are indexed.
    """
    usable = _usable(vectors, id_col, vector_col)
    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = stored(usable.withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= k + 1)
                      .groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids"))
                      .select(F.col("ids")[0].alias("id"), "ids", "vector"), "vectors")
    queries = stored(_usable(vectors.where(asks), id_col, vector_col).distinct().withColumnRenamed("id", "query_id")
                     .join(distinct.select("id", "vector"), "vector"), "queries")
    asked = queries.dropDuplicates(["id"])
    n = distinct.count()
    sample = distinct.where(F.shiftrightunsigned(F.xxhash64("id"), 33) < int(min(1.0, fit_rows / max(n, 1)) * (1 << 31))).select("vector").toArrow()
    if not sample.num_rows:
        sample = distinct.select("vector").limit(1).toArrow()
    points = _unit(_matrix(sample.column("vector"))) if sample.num_rows else np.ones((1, 1))
    tree = VectorTree(points, *(max(LEAF_SAMPLE, size * len(points) // max(n, 1)) for size in (leaf_rows, REGION_ROWS)))

    def with_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.leaf_of(_unit(_matrix(batch.column("vector"))))
                yield batch.append_column("leaf", pa.array(leaf)).append_column("region", pa.array(tree.regions[leaf]))

    rows = stored(distinct.select("id", "vector").mapInArrow(with_leaf, "id bigint, vector array<double>, leaf bigint, region bigint"), "leaves")
    visits = _visits_needed(tree, rows, asked, k, TRIALS, recall)

    def to_visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each region that a search goes to, with the leaves it visits there."""
        for batch in batches:
            place, region, leaves = [], [], []
            near = _unit(_matrix(batch.column("vector"))) @ tree.centres.T if batch.num_rows else np.zeros((0, 1))
            for i, nearness in enumerate(near.tolist()):
                leaf = np.fromiter(islice(tree.visits(nearness), visits), np.int64)
                for x in np.unique(tree.regions[leaf]):
                    place.append(i)
                    region.append(x)
                    leaves.append(leaf[tree.regions[leaf] == x])
            yield (batch.take(pa.array(place, pa.int64())).append_column("region", pa.array(region, pa.int64()))
                   .append_column("leaves", pa.array(leaves, pa.list_(pa.int64()))))

    searches = stored(asked.select("id", "vector").mapInArrow(to_visit, "id bigint, vector array<double>, region bigint, leaves array<bigint>"), "searches")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("region").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    # At most one row per leaf of the tree, whose size the fitted sample bounds.
    sizes = F.broadcast(stored(blocks(rows, "row_blocks").join(blocks(searches, "search_blocks"), "region"), "region-sizes"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (df.join(sizes, "region").withColumn(own, F.pmod(F.xxhash64("id"), own).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
        nothing = pa.table({"search": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not asked.num_rows or not rows.num_rows:
            return nothing
        ids, leaf = rows.column("id").to_numpy(), rows.column("leaf").to_numpy()
        vectors, searches = _unit(_matrix(rows.column("vector"))), _unit(_matrix(asked.column("vector")))
        leaves = asked.column("leaves").combine_chunks()
        visitor, visited = leaves.value_parent_indices().to_numpy(), leaves.flatten().to_numpy()
        found = []
        for x in np.unique(visited):
            here, of = np.flatnonzero(leaf == x), visitor[visited == x]
            if len(here):
                search, row, score = _best(searches[of], vectors[here], ids[here], k + 1)
                found.append((of[search], here[row], score))
        if not found:
            return nothing
        search, row, score = map(np.concatenate, zip(*found))
        order = np.lexsort((ids[row], -score, search))
        search, row, score = search[order], row[order], score[order]
        kept = np.arange(len(search)) - np.searchsorted(search, search) <= k
        return pa.table({"search": asked.column("id").to_numpy()[search[kept]], "id": ids[row[kept]], "score": score[kept]})

    key = ["region", "row_blocks", "search_blocks"]
    found = (dealt(searches, "search_blocks", "row_blocks").groupBy(*key)
             .cogroup(dealt(rows, "row_blocks", "search_blocks").groupBy(*key))
             .applyInArrow(compare, "search bigint, id bigint, score double"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    lists = (found.join(distinct.select("id", "ids"), "id").select("search", "score", F.explode("ids").alias("id"))
             .groupBy("search").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, k + 1).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (queries.select("query_id", F.col("id").alias("search")).join(lists, "search")
            .select("query_id", F.posexplode(others).alias("place", "x"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("x.id").alias("id"), (-F.col("x.far")).alias("score")))
