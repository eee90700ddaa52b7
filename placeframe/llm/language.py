"""Language identification with hyperdimensional letter profiles.

Each letter has a fixed random vector of +1 and -1. A run of letters is bound
into one vector by multiplying its letters' vectors, each shifted by its place,
and a text is the sum of the vectors of all its runs. Languages are the sums of
their texts. A text has the language whose sum lies at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import mixed, pieces, text_column

DIMENSIONS = 512
RUN = 3
UNKNOWN = "und"
#: Distinct runs whose vectors a task holds at a time.
RUNS_AT_ONCE = 8192


class LetterProfiles:
    """Turns a piece of texts into one vector per text."""

    def __init__(self, dimensions: int = DIMENSIONS) -> None:
        self.dimensions = dimensions
        points = np.arange(0x110000)
        self.letter = np.zeros(len(points), np.uint32)
        is_letter = np.fromiter(map(str.isalpha, map(chr, points)), bool, len(points))
        self.letter[is_letter] = points[is_letter]

    def _letters(self, points: np.ndarray) -> np.ndarray:
        words = np.arange(self.dimensions // 64, dtype=np.uint64)
        bits = mixed(mixed(points.astype(np.uint64) + np.uint64(1))[:, None] + words)
        return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1

    def __call__(self, texts: pa.Array, groups: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Vectors (float32, a row per text) and whether each text has a letter.

        A run may begin or end with one gap between words; gaps of any length
        count as one, and so does the edge of the text. With ``groups``, a
        number for each text, there is one row for each group instead.
        """
        strings = [(x or "").lower() for x in texts.to_pylist()]
        groups = np.arange(len(strings)) if groups is None else groups
        n_rows = int(groups.max()) + 1 if len(groups) else 0
        points = np.frombuffer((" " + " ".join(strings) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(groups, [len(x) + 1 for x in strings])
        owner = np.append(owner[:1], owner) if len(owner) else np.zeros(len(points), np.int64)
        symbols = self.letter[points]
        kept = np.append(True, (symbols[1:] != 0) | (symbols[:-1] != 0))
        symbols, owner = symbols[kept], owner[kept]
        has_letter = np.bincount(owner[symbols != 0], minlength=n_rows) > 0
        vectors = np.zeros((n_rows, self.dimensions), np.float32)
        if not has_letter.any():
            return vectors, has_letter
        letters, codes = _ranked(symbols, len(self.letter))
        runs = (codes[:-2] * len(letters) + codes[1:-1]) * len(letters) + codes[2:]
        valid = symbols[1:-1] != 0
        distinct, at = _ranked(runs[valid], len(letters) ** RUN)
        of_row = owner[1:-1][valid]
        signs = self._letters(letters)
        for low in range(0, len(distinct), RUNS_AT_ONCE):
            part = distinct[low:low + RUNS_AT_ONCE]
            bound = np.ones((len(part), self.dimensions), np.int8)
            for place in range(RUN):
                bound *= np.roll(signs, place, axis=1)[part // len(letters) ** (RUN - 1 - place) % len(letters)]
            here = (at >= low) & (at < low + len(part)) if len(distinct) > RUNS_AT_ONCE else slice(None)
            counts = np.bincount(of_row[here] * len(part) + at[here] - low, minlength=n_rows * len(part))
            vectors += counts.reshape(n_rows, -1).astype(np.float32) @ bound.astype(np.float32)
        return vectors, has_letter


def _ranked(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values below ``limit``, sorted, and each value's place among them."""
    if limit > 1 << 24:
        return np.unique(values, return_inverse=True)
    found = np.zeros(limit, bool)
    found[values] = True
    return np.flatnonzero(found), (np.cumsum(found) - 1)[values]


def learn_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A unit vector for every value of ``lang`` in ``docs`` (null rows are left out).

    Tasks return one sum per language they have seen; what reaches the driver
    is a vector per language.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, total = LetterProfiles(dimensions), {}
        for batch in batches:
            at = 0
            for piece in pieces(batch.column("text")):
                vectors, _ = profiles(piece)
                langs = np.array(batch.column("lang").slice(at, len(piece)).to_pylist(), object)
                at += len(piece)
                for lang in set(langs):
                    total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(0, dtype=np.float64)
        if total:
            yield pa.RecordBatch.from_pydict({"lang": list(total), "sums": [list(x) for x in total.values()]})

    rows = (docs.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(sums, "lang string, sums array<double>")
            .select("lang", F.posexplode("sums").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("v")).collect())
    learned = {r.lang: np.array([x.value for x in r.v]) for r in sorted(rows, key=lambda r: r.lang)}
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in learned.items() if v.any()}


def name_language(learned: dict[str, np.ndarray]):
    """A column function: struct of ``lang`` and ``score`` (cosine, 0 to 1) of a text.

    Null texts and texts without a letter give ``und`` and 0, as does every
    text when no language was learned.
    """
    names = np.array([*learned, UNKNOWN], object)
    table = np.array(list(learned.values()), np.float32).reshape(len(learned), -1 if learned else 0)

    def make():
        profiles = LetterProfiles(table.shape[1] if len(table) else 64)

        def work(texts: pa.Array) -> pa.Array:
            vectors, known = profiles(texts)
            if not len(table) or not len(texts):
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            else:
                cosine = vectors @ table.T / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
                best = np.where(known, cosine.argmax(1), len(names) - 1)
                score = np.where(known, np.clip(cosine.max(1), 0, 1), 0).astype(np.float64)
            return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                                              ["lang", "score"])
        return work

    return text_column(make, "lang string, score double")


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from the rows that ``learn_from`` selects.

    Existing columns with these names are replaced. If no row has a language to
    learn, every text is ``und``.
    """
    guess = name_language(learn_languages(docs.where(learn_from)))
    return (docs.withColumn("_guess", guess(F.col("text")))
            .withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}).drop("_guess"))
