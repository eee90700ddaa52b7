"""The parent link between places: orphans, pruning and cycles.

Ids and parent ids compare folded (case ignored, trailing spaces removed).
All work is joins against the id set. Long chains of parents are followed by
doubling the length of links, so rounds grow with the logarithm of a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold
from ..session import materialize

LINE_KEY = ["extract_file", "line_no"]


def with_keys(lines: DataFrame) -> DataFrame:
    """Adds ``key`` (folded id) and ``pkey`` (folded parent id)."""
    return lines.withColumn("key", fold(F.col("id"))).withColumn("pkey", fold(F.col("parent_id")))


def _ids(lines: DataFrame, name: str = "key") -> DataFrame:
    return lines.select(F.col("key").alias(name)).distinct()


def orphan_lines(lines: DataFrame) -> DataFrame:
    """Lines whose parent id is set and matches no line's id."""
    k = with_keys(lines)
    return (k.filter(F.col("pkey").isNotNull())
            .join(_ids(k, "pkey"), "pkey", "left_anti")
            .select(*LINE_KEY, "parent_id"))


def prune_orphans(lines: DataFrame) -> DataFrame:
    """Two-level pruning: drop lines whose id or parent id is an orphan id.

    An orphan id is the id of a line whose parent is missing. Grandchildren of
    orphans survive (the classic two-level rule).
    """
    k = with_keys(lines)
    orphan_ids = (k.filter(F.col("pkey").isNotNull())
                  .join(_ids(k, "pkey"), "pkey", "left_anti")
                  .select("key").distinct())
    kept = (k.join(orphan_ids, "key", "left_anti")
            .join(orphan_ids.withColumnRenamed("key", "pkey"), "pkey", "left_anti"))
    return kept.drop("key", "pkey")


def _chain_ends(ids: DataFrame) -> DataFrame:
    """Follows parent links from every id with one parent to where they end.

    Returns ``key``, ``to``, ``steps`` and ``ended``. Each round doubles the
    length of all links, so a chain of n places takes about log2(n) rounds. An
    end is an id without parents, with several, or never delivered; links that
    go round in a cycle never end.
    """
    chain = ids.filter("not root and to = other").select("key", "to", F.lit(1).cast("bigint").alias("steps"))
    ended = -1
    while True:
        ahead = chain.select(F.col("key").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"))
        chain = materialize(chain.join(ahead, "to", "left").select(
            "key", F.coalesce("next", "to").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNull().alias("ended")))
        # Links that still reach further would have ended some more in this round.
        if (n := chain.filter("ended").count()) == ended:
            return chain
        ended, chain = n, chain.drop("ended")


def _lost_forks(k: DataFrame, ids: DataFrame, ends: DataFrame) -> DataFrame:
    """``to`` and ``lost``: ids with several parents, all of which are lost, and in which round."""
    forks = ids.filter("not root and to <> other").select("key")
    lost = forks.select(F.col("key").alias("to"), F.lit(0).cast("bigint").alias("lost")).limit(0)
    if forks.isEmpty():
        return lost
    links = k.filter("pkey is not null").join(forks, "key", "left_semi").select("key", F.col("pkey").alias("parent")).distinct()
    links = (links.join(ends.withColumnRenamed("key", "parent"), "parent", "left")
             .select("key", F.coalesce("to", "parent").alias("to"), F.coalesce("steps", F.lit(0)).alias("steps"), F.coalesce("ended", F.lit(True)).alias("ended")))
    links = materialize(links.join(ids.select(F.col("key").alias("to"), F.lit(True).alias("known")), "to", "left"))
    n = 0
    while True:
        found = links.join(lost, "to", "left").withColumn("lost", F.when(F.col("known").isNull(), 0).otherwise(F.col("lost")) + F.col("steps"))
        lost = materialize(found.groupBy("key").agg(F.min(F.col("ended") & F.col("lost").isNotNull()).alias("all"), (F.max("lost") + 1).alias("lost"))
                           .filter("all").select(F.col("key").alias("to"), "lost"))
        if (m := lost.count()) == n:
            return lost
        n = m


def prune_all(lines: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Largest set of lines in which every parent id names a kept line.

    Returns the kept lines and a report (round, lines removed): round 1 is of
    lines whose parent was never delivered, each later one of the children of
    ids that lost their last line in the round before. Cycles whose members are
    all present are kept. Pruning the result again removes nothing.
    """
    k = materialize(with_keys(lines).select("key", "pkey"))
    ids = materialize(k.groupBy("key").agg(F.max(F.col("pkey").isNull()).alias("root"), F.min("pkey").alias("to"), F.max("pkey").alias("other")))
    ends = _chain_ends(ids)
    forks = _lost_forks(k, ids, ends)
    known = ids.select(F.col("key").alias("to"), F.lit(True).alias("known"))
    chains = (ends.filter("ended").join(known, "to", "left").join(forks, "to", "left")
              .select("key", (F.when(F.col("known").isNull(), 0).otherwise(F.col("lost")) + F.col("steps")).alias("lost")).filter("lost is not null"))
    lost = chains.unionByName(forks.withColumnRenamed("to", "key"))
    # Whole lines meet only the parents that are gone, mostly few, and lines without a parent meet nothing.
    parents = k.filter("pkey is not null").groupBy("pkey").agg(F.count("*").alias("lines"))
    judged = ids.select(F.col("key").alias("pkey"), F.lit(True).alias("known")).join(lost.withColumnRenamed("key", "pkey"), "pkey", "left")
    gone = materialize(parents.join(judged, "pkey", "left")
                       .withColumn("round", F.when(F.col("known").isNull(), 1).otherwise(F.col("lost") + 1)).filter("round is not null"))
    report = gone.groupBy("round").agg(F.sum("lines")).orderBy("round").collect()
    keyed = with_keys(lines).drop("key")
    kept = keyed.filter("pkey is not null").join(gone.select("pkey"), "pkey", "left_anti")
    return keyed.filter("pkey is null").unionByName(kept).select(lines.columns), [tuple(r) for r in report]


def parent_cycles(lines: DataFrame) -> DataFrame:
    """Ids whose parent chain returns to themselves, with their cycle size.

    Edges run from each line's id to its parent id. Ids that cannot be on a
    cycle (no incoming or no outgoing edge) are trimmed first; the remainder
    is split into strongly connected components by forward min-label
    propagation and a backward pass within each label.
    """
    k = with_keys(lines)
    spelling = k.groupBy("key").agg(F.min(F.rtrim(F.col("id"))).alias("id"))
    edges = materialize(k.filter(F.col("pkey").isNotNull())
                        .select(F.col("key").alias("src"), F.col("pkey").alias("dst")).distinct())
    n = edges.count()
    while True:
        has_in = edges.select(F.col("dst").alias("src")).distinct()
        has_out = edges.select(F.col("src").alias("dst")).distinct()
        trimmed = materialize(edges.join(has_in, "src", "left_semi").join(has_out, "dst", "left_semi"))
        m = trimmed.count()
        edges = trimmed
        if m == n:
            break
        n = m
    components = None
    while n > 0:
        nodes = edges.select(F.col("src").alias("node")).distinct()
        color = materialize(nodes.withColumn("color", F.col("node")))
        while True:
            msgs = (edges.join(color.withColumnRenamed("node", "src"), "src")
                    .groupBy(F.col("dst").alias("node")).agg(F.min("color").alias("_m")))
            new_color = materialize(color.join(msgs, "node", "left")
                                    .select("node", F.least("color", F.coalesce("_m", "color")).alias("color")))
            changed = new_color.join(color, ["node", "color"], "left_anti").count()
            color = new_color
            if changed == 0:
                break
        marked = materialize(color.filter(F.col("node") == F.col("color")))
        colored_edges = materialize(
            edges.join(color.withColumnRenamed("node", "src").withColumnRenamed("color", "c_src"), "src")
            .join(color.withColumnRenamed("node", "dst").withColumnRenamed("color", "c_dst"), "dst")
            .filter(F.col("c_src") == F.col("c_dst")))
        while True:
            reach = (colored_edges.join(marked.select(F.col("node").alias("dst")), "dst", "left_semi")
                     .select(F.col("src").alias("node"), F.col("c_src").alias("color")).distinct()
                     .join(marked, "node", "left_anti"))
            reach = materialize(reach)
            if reach.count() == 0:
                break
            marked = materialize(marked.unionByName(reach))
        comp = marked.groupBy("color").agg(F.count(F.lit(1)).alias("cycle_size"))
        members = marked.join(comp, "color")
        self_loops = edges.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()
        on_cycle = members.filter(F.col("cycle_size") > 1).unionByName(
            members.filter(F.col("cycle_size") == 1).join(self_loops, "node", "left_semi"))
        components = on_cycle if components is None else components.unionByName(on_cycle)
        components = materialize(components)
        done = marked.select("node")
        edges = materialize(edges.join(done.withColumnRenamed("node", "src"), "src", "left_anti")
                            .join(done.withColumnRenamed("node", "dst"), "dst", "left_anti"))
        n = edges.count()
    if components is None:
        return spelling.limit(0).select("id", F.lit(0).cast("bigint").alias("cycle_size"))
    return (components.join(spelling.withColumnRenamed("key", "node"), "node")
            .select("id", F.col("cycle_size").cast("bigint")))
