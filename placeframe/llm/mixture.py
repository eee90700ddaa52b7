"""Mixing sources to target weights by taking words up to an exact budget.

Every document gets a hash-random place within its source. Documents are taken
in that order until the source's budget of words is used up; a source whose
budget exceeds its size is repeated in epochs. The order is never sorted in one
task: the hash range of a source is cut into equal parts, the parts' sums give
each part its starting point, and running sums are formed within parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ids import number_rows
from .texts import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, get the weights in turn. Together
    they share the sum of all sizes; no target exceeds ``max_epochs`` times its
    source's size, and what is cut off there goes to the others by weight.
    """
    ranked = number_rows(sizes, [F.col("source").isNull(), F.col("source")], "place")
    weighed = stored(ranked.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(max_epochs)), "sources")
    share, full = 0.0, -1
    while True:
        at_most = F.col("most") <= F.col("weight") * share
        row = weighed.agg(F.sum("source_size").alias("all"), F.count(F.when(at_most, 1)).alias("full"),
                          F.sum(F.when(at_most, F.col("most")).otherwise(0.0)).alias("fixed"),
                          F.sum(F.when(~at_most, F.col("weight")).otherwise(0.0)).alias("open")).first()
        if row.full == full or not row.open:
            break
        full, share = row.full, (row["all"] - row.fixed) / row.open
    return weighed.select("source", "source_size", F.least("most", F.col("weight") * share).alias("target"))


def mix_sources(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """All columns of ``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` counts words unless given. ``taken`` is the number of words that
    the mix takes from the document, repeats counted: whole copies and, for the
    one document on which the budget ends, a part. A null source is a source of
    its own; an empty table gives an empty result. Existing columns with the
    names of the new ones are replaced. Equal rows may swap their places.
    """
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    rows = docs.withColumn("size", word_count(F.col("text")) if size is None else size).select(*own, "size")
    key = F.xxhash64(F.lit(seed), "doc_id")
    row_count = docs.count()
    parts = max(1, math.isqrt(row_count))
    part = F.shiftright(F.shiftrightunsigned(key, 33) * F.lit(parts), 31)
    sums = stored(rows.groupBy("source", part.alias("_part")).agg(F.sum("size").alias("_size")), "part-sizes")
    targets = source_targets(sums.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).alias("p")
    plan = stored(before.join(targets.alias("t"), F.expr("p.source <=> t.source"))
                  .select(F.col("p.source").alias("_source"), F.col("_part").alias("_of"), "_before", "source_size",
                          "target"), "part-starts")
    inside = (Window.partitionBy("source", "_part").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumns({"_key": key, "_part": part})
              .withColumn("_in_part", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(plan, F.expr("source <=> _source and _part = _of")))
    budget = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - whole * F.col("source_size") - F.col("_before") - F.col("_in_part")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.withColumn("taken", taken.cast("bigint")).select(*own, "size", "source_size", "target", "taken")


def _first_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts cut behind their first words; each row has ``text`` and ``words``."""
    word = regex.compile(WORD)
    for batch in batches:
        yield pa.array([None if r is None else r["text"][:max((m.end() for m in islice(word.finditer(r["text"]), r["words"])), default=0)]
                        for r in batch.to_pylist()], pa.string())


def take_mix(docs: DataFrame, **how) -> DataFrame:
    """The mixed corpus itself: a row per copy, numbered by ``epoch`` from 1.

    Documents of which nothing is taken are left out. The last copy of the
    document on which a budget ends holds only the words that were taken. A
    column ``n_chars`` is brought up to date.
    """
    mixed = mix_sources(docs, **how).where("taken > 0")
    copies = mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    part = F.when(left < F.col("size"), F.struct("text", left.alias("words")))
    cut = copies.withColumn("_cut", F.arrow_udf(_first_words, "string")(part))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.coalesce(F.length("_cut"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return cut.withColumn("text", F.coalesce("_cut", "text")).drop("_cut")
