"""What stretches of text look like: shares of letters, capitals, digits and
symbols, word lengths and repeats. These say much about quality in any language
and are counted for a whole piece of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import SPACE, SpanHasher, Words, byte_table, stored

#: Byte classes counted for each stretch.
CLASSES = {
    "chars": [b for b in range(256) if b & 0xC0 != 0x80],
    "capitals": list(range(65, 91)),
    "digits": list(range(48, 58)),
    "symbols": list(b"#*$%&|<>@^~_=+{}[]\\/"),
    "stress": list(b"!?"),
    "stops": list(b".,;:"),
}
FEATURES = 9
NEWLINE = byte_table(b"\n")


class Shapes:
    """Counts over the words of a piece of texts, and features of its stretches."""

    def __init__(self, texts: pa.Array, hasher: SpanHasher) -> None:
        self.words = Words(texts, byte_table(SPACE))
        self.hashes = self.words.hashes(hasher)
        self.sums = {}
        for name, members in CLASSES.items():
            table = np.zeros(256, np.int32)
            table[members] = 1
            self.sums[name] = np.append(np.int32(0), np.cumsum(table[self.words.data], dtype=np.int32))
        again = np.zeros(len(self.hashes) + 1, np.int32)
        np.cumsum(np.append(False, self.hashes[1:] == self.hashes[:-1])[:len(self.hashes)], out=again[1:])
        self.again = again

    def count(self, name: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.sums[name][ends].astype(np.int64) - self.sums[name][starts]

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A row of ``FEATURES`` numbers of about unit size for each stretch of bytes."""
        n = {name: self.count(name, starts, ends) for name in CLASSES}
        first, last = (np.searchsorted(self.words.starts, x) for x in (starts, ends))
        words = np.maximum(last - first, 1)
        chars = np.maximum(n["chars"], 1)
        return np.stack([np.ones(len(starts)), np.log1p(last - first) / 5, n["capitals"] / chars * 5, n["digits"] / chars * 5,
                         n["symbols"] / chars * 10, n["stress"] / words * 2, n["stops"] / words, np.minimum(chars / words, 30) / 10,
                         (self.again[last] - self.again[first]) / words * 2], axis=1)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int = 20_000,
                   with_lang: bool = False) -> list[tuple]:
    """About ``rows`` texts with their label 0 or 1, half of either if there are enough.

    Rows are chosen by a hash of doc_id. This bounds what a classifier is
    fitted on; longer texts are left out of the fit. Null texts and labels are
    skipped, and of equal texts one is taken. ``with_lang`` adds the language.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("_label"))
    usable = docs.select("doc_id").join(usable, "doc_id")
    counts = {r[0]: r[1] for r in usable.groupBy("_label").count().collect()}
    share = F.when(F.col("_label") == 1, rows / 2 / max(counts.get(1, 0), 1)).otherwise(rows / 2 / max(counts.get(0, 0), 1))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(label)), 33) / float(1 << 31)
    chosen = stored(usable.where(place < share).dropDuplicates(["doc_id"]), "labels")
    columns = ["text", "_label", *["lang"] * with_lang]
    found = (docs.where("text is not null").where(F.length("text") <= max_chars).join(chosen, "doc_id")
             .orderBy("doc_id", "text").select(columns).collect())
    return list({r.text: tuple(r) for r in found}.values())


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, both classes weighing the same (Newton's method)."""
    weights = np.zeros(features.shape[1])
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    weigh = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / max(len(labels), 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (weigh * (p - labels)) + ridge * 1e-2 * weights
        curve = (features * (weigh * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ features
        weights -= np.linalg.solve(curve + ridge * 1e-2 * np.eye(len(weights)), gradient)
    return weights
