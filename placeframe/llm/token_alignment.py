"""How the tokens of two tokenizers line up over a corpus.

Equal texts are shuffled together, so each distinct text is tokenized and
aligned once, however many documents hold it. Two tokens are linked where they
cover a common byte. How often two ids are linked is counted over the corpus,
each text weighing as many times as it occurs, and goes back to the documents
as a measure of how usual their alignments are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import pieces, stored

#: The most frequent pairs of ids, which every task gets; rarer pairs are joined by a shuffle.
FREQUENT_PAIRS = 500_000
TEXT_BYTES = 1 << 20
LONG_GAP = 50_000
#: How byte-level BPE splits a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """A byte-level BPE tokenizer (``.json``), given each text with a space before it.

    Its ids are in the order of its merges, so they serve as merge ranks for
    a faster encoder with the same results. That one gives up on very long runs
    of white space, which the ``patient`` one reads.
    """

    def __init__(self, content: bytes) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self.patient = Tokenizer.from_str(content.decode())
        self.patient.encode_special_tokens = True
        vocabulary = json.loads(content)["model"]["vocab"]
        # Printable Latin-1 characters stand for their own byte, those from U+0100 on for the other bytes in order.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [x for x in range(256) if x not in shown]
        byte_of = {chr(x): bytes([x]) for x in shown} | {chr(256 + i): bytes([x]) for i, x in enumerate(hidden)}
        self.token_bytes = [b""] * (1 + max(vocabulary.values()))
        for name, i in vocabulary.items():
            self.token_bytes[i] = b"".join(map(byte_of.__getitem__, name))
        special = {x["id"] for x in json.loads(content)["added_tokens"] if x["special"]}
        ranks = {x: i for i, x in enumerate(self.token_bytes) if x and i not in special}
        self.encoding = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.patient.encode(" " + x, add_special_tokens=False).ids if len(x) > LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", x)
                else self.encoding.encode_ordinary(" " + x) for x in texts]


class PieceTokenizer:
    """A SentencePiece model (``.model``), which puts the space before a text itself."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=content)
        self.token_bytes = [bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _reader(path: str) -> Callable[[], ByteTokenizer | PieceTokenizer]:
    """Makes the tokenizer of a file; the file's content travels with the tasks."""
    kind = PieceTokenizer if path.endswith(".model") else ByteTokenizer
    with open(path, "rb") as file:
        content = file.read()
    return lambda: kind(content)


ALIGNED = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                     ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])


class Aligner:
    """Aligns two tokenizers over lists of texts.

    ``pairs`` holds a text's distinct pairs of linked ids as a * (size of b's
    vocabulary) + b, and ``times`` how often each occurs there.
    """

    def __init__(self, a: ByteTokenizer | PieceTokenizer, b: ByteTokenizer | PieceTokenizer) -> None:
        self.tokenizers = a, b
        self.lengths = [np.array([len(x) for x in t.token_bytes], np.int64) for t in (a, b)]
        self.size = max(map(len, self.lengths))
        self.shown = [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]

    def __call__(self, texts: list[str]) -> list[pa.Array]:
        found = [t.encode(texts) for t in self.tokenizers]
        for i, text in enumerate(texts):
            want = b" " + text.encode()
            if any(b"".join(map(t.token_bytes.__getitem__, f[i])) != want for t, f in zip(self.tokenizers, found)):
                found[0][i] = found[1][i] = []
        ids = [np.fromiter(chain.from_iterable(f), np.int64) for f in found]
        first = [np.cumsum([0, *map(len, f)]) for f in found]
        ends = [np.cumsum(length[x]) for length, x in zip(self.lengths, ids)]
        text_ends = np.append(0, ends[0])[first[0]]

        def per_text(places: np.ndarray) -> np.ndarray:
            return np.searchsorted(places, text_ends, side="right")

        # Between two neighbouring token ends lies exactly one pair of overlapping tokens.
        cuts = np.sort(np.concatenate(ends), kind="stable")
        again = np.append(cuts[1:] == cuts[:-1], False)[:len(cuts)]
        shared, cuts = cuts[again], cuts[~again]
        a, b = (x[np.searchsorted(end, cuts)] for x, end in zip(ids, ends))
        of_text = per_text(cuts)
        vocabulary = len(self.lengths[0]) * len(self.lengths[1])
        code = np.sort(np.repeat(np.arange(len(texts)), np.diff(of_text)) * vocabulary + a * len(self.lengths[1]) + b)
        new = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
        code, times = code[new], np.diff(np.append(new, len(code)))
        starts = pa.array(np.searchsorted(code, np.arange(len(texts) + 1) * vocabulary), pa.int32())
        return [*(pa.array(np.diff(x)) for x in (*first, per_text(shared), of_text)),
                pa.array(self._groups(ids, first, ends, shared), pa.string()),
                pa.ListArray.from_arrays(starts, pa.array(code % vocabulary)),
                pa.ListArray.from_arrays(starts, pa.array(times, pa.int32()))]

    def _groups(self, ids: list[np.ndarray], first: list[np.ndarray], ends: list[np.ndarray], shared: np.ndarray) -> Iterator[str]:
        """Each text's ids as ``a1,a2|b1;a3|b2,b3``: groups between common token ends."""
        group = [np.searchsorted(shared, x) for x in ends]
        last = [np.append(x[1:] != x[:-1], True)[:len(x)] for x in group]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        order[np.arange(len(ids[0])) + np.searchsorted(group[1], group[0])] = ids[0] + self.size * last[0]
        order[np.arange(len(ids[1])) + np.searchsorted(group[0], group[1], side="right")] = ids[1] + 2 * self.size * last[1]
        bounds = first[0] + first[1]
        for low, high in zip(bounds, bounds[1:]):
            yield "".join(map(self.shown.__getitem__, order[low:high].tolist()))[:-1]


def _weigh(batches: Iterator[pa.RecordBatch], known: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over the links of each text whose pair is in the sorted table ``known``; other pairs are passed on."""
    for batch in batches:
        key, pairs, times = batch.columns
        first = pairs.offsets.to_numpy().astype(np.int64)
        code, n = pairs.values.to_numpy()[first[0]:first[-1]], times.values.to_numpy()[times.offsets[0].as_py():times.offsets[-1].as_py()]
        first = first - first[0]
        slot = np.minimum(np.searchsorted(known, code), max(len(known) - 1, 0))
        hit = known[slot] == code if len(known) else np.zeros(len(code), bool)
        slot, left = slot[hit], ~hit

        def total(values: np.ndarray) -> pa.Array:
            spread = np.zeros(len(code) + 1, np.int64)
            spread[1:][hit] = n[hit] * values[slot]
            return pa.array(np.diff(np.cumsum(spread)[first]))

        starts = pa.array(np.append(0, np.cumsum(left))[first], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [key, total(counts), total(best.astype(np.int64)), pa.ListArray.from_arrays(starts, pa.array(code[left], pa.int64())),
             pa.ListArray.from_arrays(starts, pa.array(n[left], pa.int32()))], ["key", "count_sum", "n_best", "pairs", "times"])


def count_pairs(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair``, ``count`` over the corpus, and ``best``: is no pair with the same b id more frequent."""
    counted = stored(aligned.select("copies", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
                     .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum(F.col("p.times") * F.col("copies")).alias("count")), "pairs")
    b = (F.col("pair") % b_size).alias("b")
    most = counted.groupBy(b).agg(F.max("count").alias("most"))
    return stored(counted.withColumn("b", b).join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "pairs")


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str, frequent_pairs: int = FREQUENT_PAIRS,
                     show_groups: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """One row per document: ``doc_id``, counts and the aligned ids of two tokenizers.

    ``n_a`` and ``n_b`` are token counts, ``n_groups`` the stretches between
    common token ends, and ``n_links`` the pairs of overlapping tokens.
    ``count_sum`` adds up how often each link's pair of ids is linked in the
    whole corpus; ``n_best`` counts the links whose pair is the most frequent of
    its b id, ties included. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``;
    ``show_groups`` may turn this long text into something shorter before it
    travels. A text that is null or empty, or that a tokenizer does not
    reproduce byte for byte, has zeros and an empty list. Repeated rows are all
    returned; other columns are left out.
    """
    make_a, make_b = _reader(a_path), _reader(b_path)
    b_size = len(make_b().token_bytes)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(make_a(), make_b())
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text"), TEXT_BYTES):
                rest = batch.slice(at, len(piece)).select(["key", "copies"])
                at += len(piece)
                yield pa.RecordBatch.from_arrays([*rest.columns, *aligner(piece.to_pylist())], ["key", "copies", *ALIGNED.names])

    key = F.unhex(F.sha2("text", 256)).alias("key")
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select(key, "copies", "text")
    aligned = stored(distinct.mapInArrow(align, "key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,"
                                         " groups string, pairs array<bigint>, times array<int>")
                     .withColumn("groups", show_groups(F.col("groups"))), "aligned")
    counted = count_pairs(aligned, b_size)
    frequent = counted.orderBy(F.desc("count")).limit(frequent_pairs).toArrow().sort_by("pair")
    known, counts, best = (frequent.column(x).to_numpy() for x in ("pair", "count", "best"))
    weighed = stored(aligned.select("key", "pairs", "times").mapInArrow(
        lambda batches: _weigh(batches, known, counts, best),
        "key binary, count_sum bigint, n_best bigint, pairs array<bigint>, times array<int>"), "weighed")
    rare = (weighed.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("p"))
            .select("key", F.col("p.pairs").alias("pair"), F.col("p.times").alias("n")).join(counted, "pair")
            .groupBy("key").agg(F.sum(F.col("n") * F.col("count")).alias("rare_sum"), F.sum(F.col("n") * F.col("best").cast("int")).alias("rare_best")))
    measures = stored(aligned.drop("copies", "pairs", "times").join(weighed.drop("pairs", "times"), "key").join(rare, "key", "left").select(
        "key", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups"), "measures")
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return docs.select("doc_id", key).join(measures, "key", "left").select(
        "doc_id", *(F.coalesce(x, F.lit(0)).cast("bigint").alias(x) for x in numbers), F.coalesce("groups", F.lit("")).alias("groups"))
