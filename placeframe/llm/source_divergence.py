"""How far the sources of each language differ in the words they use.

Texts are split into terms by translating their bytes: capitals become small
letters and separators become spaces in one pass. Tasks add up the terms of
their documents by language and source, so only distinct terms are shuffled.
Word shares are whole billionths and divergences whole numbers, exact at any
size and the same on every run.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import as_bytes, pieces, stored

TOP_TERMS = 200
MIN_DOCS = 3
#: Distinct terms that a task holds before it passes them on.
TERMS_AT_ONCE = 300_000
#: Terms of one language that are compared between all its sources at a time.
BLOCK_TERMS = 4096
#: What separates terms: every ASCII character that is not a letter.
SEPARATORS = bytes(x for x in range(128) if not chr(x).isalpha())
TABLE = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences of each term by language and source."""
    uses: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            in_docs = docs[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                 pa.array([in_docs[x] for x in terms], pa.int64()), pa.array(list(terms.values()), pa.int64())],
                ["lang", "source", "term", "docs", "count"])
        uses.clear()
        docs.clear()

    for batch in batches:
        at = 0
        for piece in pieces(batch.column("text")):
            groups = [batch.column(x).slice(at, len(piece)).to_pylist() for x in ("lang", "source")]
            at += len(piece)
            for group, text in zip(zip(*groups), as_bytes(piece)):
                terms = Counter(text.translate(TABLE).split())
                docs[group].update(terms.keys())
                total = uses[group]
                for term, n in terms.items():
                    total[term] += n
            if sum(map(len, uses.values())) >= TERMS_AT_ONCE:
                yield from counted()
    yield from counted()


def _share(count: Column, total: Column) -> Column:
    """1 + floor(10^9 * count / total), in three steps so that no product leaves the long range."""
    whole, rest = F.lit(0).cast("bigint"), count
    for _ in range(3):
        digits = F.call_function("div", rest * 1000, total)
        whole, rest = whole * 1000 + digits, rest * 1000 % total
    return whole + 1


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Divergence between all sources of a language over a block of terms.

    ``terms`` has a share for each term and source that occur together, and
    ``groups`` the share that a source gives to each of its missing terms.
    """
    names = groups.column("source").combine_chunks()
    zero = groups.column("zero").to_numpy()
    row = np.asarray(pa.compute.index_in(terms.column("source").combine_chunks(), names))
    distinct, column = np.unique(terms.column("term").to_numpy(), return_inverse=True)
    shares = np.repeat(zero[:, None], len(distinct), axis=1)
    shares[row, column] = terms.column("share").to_numpy()
    found = []
    for i, own in enumerate(shares):
        value = ((own - shares) ** 2 // shares).sum(1)
        others = np.flatnonzero(np.arange(len(names)) != i)
        found.append(pa.table({"lang": groups.column("lang").take(pa.array(others)), "source": names.take(pa.array(np.full(len(others), i))),
                               "item": names.take(pa.array(others)), "value": value[others]}))
    return pa.concat_tables(found)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Rows of part ``pair`` tell how far the source's words diverge from those of
    each other source (``item``) of its language, and rows of part ``term``
    which terms it uses more than the language as a whole, the ``top_terms``
    strongest. A share is p = 1 + floor(10^9 * (count + 1) / (all + terms)),
    counts being over terms found in at least ``min_docs`` documents of the
    language, and a divergence floor((p - q)^2 / q). Null texts, languages and
    sources count as empty ones; a source without terms still has its pairs.
    Ranks start at 1 with the largest value; ties go by item.
    """
    read = docs.select(*(F.coalesce(F.col(x), F.lit("")).alias(x) for x in ("text", "lang", "source")))
    by_term = Window.partitionBy("lang", "term")
    kept = stored(read.mapInArrow(_count_terms, "lang string, source string, term string, docs bigint, count bigint")
                  .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
                  .select("lang", "source", "term", "count", F.sum("docs").over(by_term).alias("in_docs"), F.sum("count").over(by_term).alias("in_lang"),
                          (F.row_number().over(by_term.orderBy("source")) == 1).alias("first"))
                  .where(F.col("in_docs") >= min_docs), "terms")
    langs = kept.groupBy("lang").agg(F.count(F.when(F.col("first"), 1)).alias("n_terms"), F.sum("count").alias("lang_total"))
    groups = stored(read.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"])
                    .withColumn("zero", F.when(F.col("n_terms") > 0, _share(F.lit(1).cast("bigint"), F.col("total") + F.col("n_terms")))), "sources")
    shares = (kept.join(groups.drop("zero"), ["lang", "source"])
              .withColumns({"share": _share(F.col("count") + 1, F.col("total") + F.col("n_terms")),
                            "usual": _share(F.col("in_lang") + 1, F.col("lang_total") + F.col("n_terms"))}))
    more = F.col("share") - F.col("usual")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.where(more > 0).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           F.call_function("div", more * more, F.col("usual")).alias("value"))
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))

    blocks = F.ceil(F.col("n_terms") / BLOCK_TERMS).cast("int")
    of_block = shares.select("lang", F.pmod(F.hash("term"), blocks).alias("block"), "source", F.xxhash64("term").alias("term"), "share")
    of_source = groups.where("n_terms > 0").select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source", "zero")
    compared = (of_block.groupBy("lang", "block").cogroup(of_source.groupBy("lang", "block"))
                .applyInArrow(_compare, "lang string, source string, item string, value bigint"))
    empty = groups.where("n_terms = 0").select("lang", "source")
    silent = (empty.join(empty.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
              .select("lang", "source", "item", F.lit(0).cast("bigint").alias("value")))
    pairs = (compared.union(silent).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked)))
    return pairs.union(terms)
