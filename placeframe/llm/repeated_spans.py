"""Long passages that repeat across documents.

A passage counts as repeated when a window of ``size`` consecutive words also
starts in a document with a smaller doc_id. The windows are the edges of a De
Bruijn graph over word sequences, far too many to shuffle one by one. So
successive windows that share their least k-mer are compacted into one path,
which is dealt out by that k-mer: equal windows always meet there. Paths with
equal words are joined as wholes; only where paths of one k-mer branch are
their windows compared singly, at their places in the source texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import SPACE, SpanHasher, Words, as_bytes, byte_table, pieces, stored, text_column

WINDOW_WORDS = 50
KMER_WORDS = 10
#: Windows in one path at most; longer ones (one word over and over) are cut.
PATH_WINDOWS = 64
NO_ID = (1 << 63) - 1


def _lists(columns: dict[str, np.ndarray], counts: np.ndarray) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(x) for x in columns.values()], list(columns)))


def _paths(size: int, kmer: int):
    """Column function: compacted paths (start, windows, kmer, content) of a text."""
    def make():
        hasher, table = SpanHasher(), byte_table(SPACE)

        def work(texts: pa.Array) -> pa.Array:
            words = Words(texts, table)
            hashes = words.hashes(hasher)
            at = words.windows(kmer)
            least = np.full(len(hashes) + size, ~np.uint64(0))
            least[at] = hasher(hashes, at, at + kmer)
            width, reach = size - kmer + 1, 1
            while reach < width:
                step = min(reach, width - reach)
                least[:-step] = np.minimum(least[:-step], least[step:])
                reach += step
            at = words.windows(size)
            low, owner = least[at], words.text_of[at]
            new = np.ones(len(at), bool)
            new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
            begin = np.flatnonzero(new)
            since = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
            begin = np.flatnonzero(since % PATH_WINDOWS == 0)
            count = np.diff(np.append(begin, len(at)))
            first = at[begin]
            return _lists({"start": (first - words.first[owner[begin]]).astype(np.int32), "windows": count.astype(np.int32),
                           "kmer": low[begin].view(np.int64),
                           "content": hasher(hashes, first, first + count + size - 1).view(np.int64)},
                          np.bincount(owner[begin], minlength=len(texts)))
        return work

    return text_column(make, "array<struct<start:int, windows:int, kmer:bigint, content:bigint>>")


def _windows(size: int):
    """Column function over (text, paths): place, k-mer and hash of each window on the paths."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher, table = SpanHasher(), byte_table(SPACE)
        for batch in batches:
            done, results = 0, []
            for texts in pieces(batch.field("text")) if len(batch) else ():
                words = Words(texts, table)
                hashes = words.hashes(hasher)
                lists = batch.field("paths").slice(done, len(texts))
                done += len(texts)
                per_text = np.diff(lists.offsets.to_numpy())
                paths = lists.flatten()
                start, count = (paths.field(x).to_numpy() for x in ("start", "windows"))
                which = np.repeat(np.arange(len(start)), count)
                place = start[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                at = words.first[np.repeat(np.arange(len(texts)), per_text)][which] + place
                results.append(_lists({"start": place.astype(np.int32), "kmer": paths.field("kmer").to_numpy()[which],
                                       "content": hasher(hashes, at, at + size).view(np.int64)},
                                      np.bincount(np.repeat(np.arange(len(texts)), per_text)[which], minlength=len(texts))))
            yield pa.concat_arrays(results) if results else pa.array([], pa.list_(pa.struct(
                [("start", pa.int32()), ("kmer", pa.int64()), ("content", pa.int64())])))

    return F.arrow_udf(run, "array<struct<start:int, kmer:bigint, content:bigint>>")


def _without(size: int):
    """Column function over (text, spans): the words outside the spans."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for data, spans in zip(as_bytes(batch.field("text")), batch.field("spans")):
                words = (data or b"").split()
                totals.append(len(words))
                if spans.is_valid and len(spans.values):
                    start, count = (spans.values.field(x).to_numpy() for x in ("start", "windows"))
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + count + size - 1, -1)
                    left = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
                    words = [words[i] for i in left]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["n_words", "n_removed", "kept_text"])

    return F.arrow_udf(run, "n_words bigint, n_removed bigint, kept_text string")


def _row_key() -> list[Column]:
    """Names a row by its id and text, so that a repeated id does no harm."""
    return [F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("print")]


def remove_repeated_spans(docs: DataFrame, size: int = WINDOW_WORDS, kmer: int = KMER_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word goes if a window of ``size`` words that covers it also starts in a
    document with a smaller doc_id; ``kept_text`` holds the other words, joined
    by one space. Words end at ASCII white space and are compared unchanged.
    Texts that are null or shorter than a window lose nothing. Rows without
    doc_id count as larger than all others and not as repeats of one another;
    the same holds for rows that share a doc_id.
    """
    texts = docs.select("doc_id", "text", *_row_key())
    paths = stored(texts.select("id", "print", F.explode(_paths(size, kmer)(F.col("text"))).alias("p"))
                   .select("id", "print", "p.*"), "paths")
    contents = paths.groupBy("kmer", "content").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    contents = stored(contents, "path-contents")
    branching = (contents.groupBy("kmer").agg(F.min("least").alias("low"), F.max("least").alias("high"))
                 .where("low < high").select("kmer", F.lit(True).alias("branches")))
    shared = contents.join(branching, "kmer", "left").where("branches or least < most")
    met = stored(paths.join(shared, ["kmer", "content"]), "shared-paths")
    whole = met.where("least < id").select("id", "print", "start", "windows")

    single = (met.where("least = id and branches")
              .groupBy("id", "print").agg(F.collect_set(F.struct("start", "windows", "kmer")).alias("paths")))
    found = stored(texts.join(single, ["id", "print"]).select(
        "id", "print", F.explode(_windows(size)(F.struct("text", "paths"))).alias("w")).select("id", "print", "w.*"),
        "windows")
    least = found.groupBy("kmer", "content").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    repeated = (found.join(least.where("least < most"), ["kmer", "content"]).where("least < id")
                .select("id", "print", "start", F.lit(1).alias("windows")))
    spans = (whole.union(repeated).groupBy("id", "print")
             .agg(F.collect_set(F.struct("start", "windows")).alias("spans")))
    return (texts.join(spans, ["id", "print"], "left")
            .select("doc_id", _without(size)(F.struct("text", "spans")).alias("r")).select("doc_id", "r.*"))
