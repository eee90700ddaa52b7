"""Categories suggested for places, learned from other places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold, split_list
from .closeness import WORD

EVERY = "every place"
#: Imagined places that disagree with each vote, so that a sign seen once or twice seldom decides.
DOUBT = 4


def _signs(name: Column, brand_id: Column, sub_category: Column, tags: Column) -> Column:
    """What tells of a place's category: its brand, sub-category, tags, name and the words in it."""
    def sign(kind: str, value: Column) -> Column:
        return F.concat(F.lit(f"{kind} "), value)
    many = [F.transform(split_list(tags), lambda t: sign("tag", F.trim(F.lower(t)))),
            F.transform(F.regexp_extract_all(F.lower(name), F.lit(WORD), F.lit(0)), lambda w: sign("word", w))]
    single = F.array(sign("brand", split_list(brand_id)[0]), sign("sub", fold(sub_category)), sign("name", fold(name)))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.array_compact(F.concat(single, *[F.coalesce(x, none) for x in many])))


def _leaders(seen: DataFrame) -> DataFrame:
    """For each ``sign``: its ``total`` and the two most frequent categories with their numbers."""
    by_sign = Window.partitionBy("sign")
    counts = seen.groupBy("sign", "own").agg(F.count("*").alias("n"))
    ranked = (counts.withColumn("place", F.row_number().over(by_sign.orderBy(F.desc("n"), "own"))).filter("place <= 2"))
    totals = counts.groupBy("sign").agg(F.sum("n").alias("total"))
    leaders = ranked.groupBy("sign").agg(*[
        F.max(F.when(F.col("place") == i, F.col(c))).alias(f"{c}{i}") for i in (1, 2) for c in ("own", "n")])
    return leaders.join(totals, "sign")


def _vote(own: Column, first: Column, n1: Column, second: Column, n2: Column, total: Column) -> Column:
    """What the other places with a sign say: struct(score, category), null if there are none.

    Without the place itself, the most frequent category is still one of the two leaders.
    """
    n1 = n1 - F.coalesce(own == first, F.lit(False)).cast("int")
    n2 = F.coalesce(n2, F.lit(0)) - F.coalesce(own == second, F.lit(False)).cast("int")
    others = total - own.isNotNull().cast("int")
    ahead = (n1 > n2) | (n1 == n2) & (first < second)
    return F.when(others > 0, F.struct((F.greatest(n1, n2) / (others + DOUBT)).alias("score"),
                                       F.when(F.coalesce(ahead, F.lit(True)), first).otherwise(second).alias("k")))


def infer_categories(members: DataFrame, category: DataFrame) -> DataFrame:
    """A suggested ``category`` and its ``score`` for every place.

    ``members`` are places with the fields of their lines, ``category`` is the
    category dimension. Each sign of a place, such as its brand or a word of its
    name, votes for the category that most other places with it have; the
    clearest vote wins. A place's own category never counts for itself. Both
    columns are null only if no other place has a category.
    """
    places = members.select("location_id", fold(F.col("top_category")).alias("own"), _signs(*[
        F.col(c) for c in ("location_name", "brand_id", "sub_category", "category_tags")]).alias("signs"))
    known = places.filter("own is not null")
    overall = _leaders(known.select(F.lit(EVERY).alias("sign"), "own")).first()
    if overall is None:
        return members.select(F.col("location_id").alias("id"), F.lit(None).cast("string").alias("category"),
                              F.lit(None).cast("double").alias("score"))
    names = ["own1", "n1", "own2", "n2", "total"]
    signs = places.select("location_id", "own", F.explode("signs").alias("sign"))
    leaders = _leaders(signs.filter("own is not null").select("sign", "own")).withColumnsRenamed({"own1": "k1", "own2": "k2"})
    votes = (signs.join(leaders, "sign").groupBy("location_id")
             .agg(F.max(_vote(*[F.col(c) for c in ("own", "k1", "n1", "k2", "n2", "total")])).alias("clearest")))
    usual = _vote(F.col("own"), *[F.lit(overall[c]) for c in names])
    best = places.join(votes, "location_id", "left").select("location_id", F.coalesce(F.greatest("clearest", usual), "clearest", usual).alias("best"))
    return (best.select("location_id", "best.*").join(category.select("k", "name"), "k", "left")
            .select(F.col("location_id").alias("id"), F.col("name").alias("category"), "score"))
