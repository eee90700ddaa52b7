"""Quality rules and line labels.

Lines are labelled as content or boilerplate by a linear-chain conditional
random field: each line has evidence from its shape, and neighbouring lines
tend to be alike. The best labelling is found by Viterbi decoding. A document
stays if it passes the counting rules and enough of its words are content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shapes import FEATURES, NEWLINE, Shapes
from .texts import SpanHasher, Words, mixed, pieces, text_column

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_CONTENT = 0.5
SYMBOLS = b"#*$%&|<>"


class Lines(Shapes):
    """The lines of a piece of texts that hold a word."""

    def __init__(self, texts: pa.Array, hasher: SpanHasher) -> None:
        super().__init__(texts, hasher)
        lines = Words(texts, NEWLINE)
        first, last = (np.searchsorted(self.words.starts, x) for x in (lines.starts, lines.ends))
        full = last > first
        self.starts, self.ends, self.text = lines.starts[full], lines.ends[full], lines.text_of[full]
        self.n_words = (last - first)[full]
        same = mixed(lines.hashes(hasher)[full] ^ mixed(self.text.astype(np.uint64) + np.uint64(1)))
        self.repeats = np.ones(len(same), bool)
        self.repeats[np.unique(same, return_index=True)[1]] = False

    def evidence(self) -> np.ndarray:
        return np.column_stack([self.features(self.starts, self.ends), self.repeats])


def _repeat_words(words: Words, hashes: np.ndarray, hasher: SpanHasher) -> np.ndarray:
    """Words per text that lie in a window which the text holds more than once."""
    at = words.windows(REPEAT_WINDOW)
    owner = words.text_of
    same = mixed(hasher(hashes, at, at + REPEAT_WINDOW) ^ mixed(owner[at].astype(np.uint64) + np.uint64(1)))
    _, which, times = np.unique(same, return_inverse=True, return_counts=True)
    edge = np.zeros(len(hashes) + 1, np.int64)
    begin = at[times[which] > 1]
    edge[begin] += 1
    edge[begin + REPEAT_WINDOW] -= 1
    return np.bincount(owner[np.cumsum(edge[:-1]) > 0], minlength=len(words.first) - 1)


def fit_line_labels(examples: list[tuple[str, int]], rounds: int = 60, rate: float = 1.0,
                    max_lines: int = 60) -> tuple[np.ndarray, float]:
    """Line weights and the bonus for equal neighbours, from labelled documents.

    The lines of a good document (1) count as content, those of a poor one (0)
    as boilerplate. Maximises the conditional likelihood of the labels, with
    gradients from the forward-backward sums over all labellings.
    """
    weights, stay = np.zeros(FEATURES + 1), 0.5
    examples = [x for x in examples if 0 < x[0].count("\n") + 1 <= max_lines and x[0].strip()]
    if len({y for _, y in examples}) < 2:
        weights[0] = 1.0
        return weights, stay
    hasher, goal = SpanHasher(), np.array([y for _, y in examples])
    evidence, counts = [], []
    for piece in pieces(pa.array([x for x, _ in examples], pa.string())):
        lines = Lines(piece, hasher)
        evidence.append(lines.evidence())
        counts.append(np.bincount(lines.text, minlength=len(piece)))
    evidence, counts = np.concatenate(evidence), np.concatenate(counts)
    text = np.repeat(np.arange(len(goal)), counts)
    grid = np.zeros((len(goal), counts.max(), evidence.shape[1]))
    grid[text, np.arange(len(text)) - (np.cumsum(counts) - counts)[text]] = evidence
    there = np.arange(counts.max()) < counts[:, None]
    balance = np.where(goal == 1, 0.5 / goal.mean(), 0.5 / (1 - goal.mean())) / len(goal) / np.maximum(counts, 1)
    pairs = there[:, 1:].sum(1)
    for step in range(rounds):
        score = np.stack([np.zeros(there.shape), grid @ weights], -1) * there[..., None]
        link = np.array([[stay, 0.0], [0.0, stay]])
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, there.shape[1]):
            both = np.logaddexp.reduce(ahead[:, t - 1, :, None] + link, axis=1) + score[:, t]
            ahead[:, t] = np.where(there[:, t, None], both, ahead[:, t - 1])
        for t in range(there.shape[1] - 2, -1, -1):
            both = np.logaddexp.reduce((back[:, t + 1] + score[:, t + 1])[:, None, :] + link, axis=2)
            back[:, t] = np.where(there[:, t + 1, None], both, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        content = np.exp(ahead[..., 1] + back[..., 1] - total[:, None]) * there
        error = (goal[:, None] * there - content) * balance[:, None]
        joint = np.exp(ahead[:, :-1, :, None] + link + (back + score)[:, 1:, None, :] - total[:, None, None, None])
        alike = ((joint[..., 0, 0] + joint[..., 1, 1]) * there[:, 1:]).sum(1)
        weights += rate * 4 * (np.einsum("dt,dtf->f", error, grid) - 1e-4 * weights)
        stay += rate * (((pairs - alike) * balance).sum() - 0.02 * stay)
    return weights, float(stay)


def _content_words(score: np.ndarray, words: np.ndarray, stay: float) -> int:
    """Words in the lines that the best labelling of one text marks as content."""
    poor, good, came = 0.0, float(score[0]), []
    for s in score[1:].tolist():
        came.append((good > poor + stay, poor > good + stay))
        poor, good = max(poor + stay, good), max(good + stay, poor) + s
    label, total = good >= poor, 0
    for i in range(len(score) - 1, -1, -1):
        total += int(words[i]) if label else 0
        if i:
            label = label != came[i - 1][label]
    return total


def quality_facts(weights: np.ndarray, stay: float):
    """Column function: the counts behind the rules and the words in content lines."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_content_words"]

    def make():
        hasher = SpanHasher()
        table = np.zeros(256, np.int32)
        table[list(SYMBOLS)] = 1

        def work(texts: pa.Array) -> pa.Array:
            lines = Lines(texts, hasher)
            words, n = lines.words, len(texts)
            low, high = words.bounds[:-1], words.bounds[1:]
            size = lines.count("chars", words.starts, words.ends)
            symbols = np.append(0, np.cumsum(table[words.data]))
            score = lines.evidence() @ weights
            edges = np.searchsorted(lines.text, np.arange(n + 1))
            content = [_content_words(score[a:b], lines.n_words[a:b], stay) if b > a else 0 for a, b in zip(edges, edges[1:])]
            columns = [np.diff(words.first), np.bincount(words.text_of, size, n), symbols[high] - symbols[low],
                       np.bincount(lines.text[lines.repeats], minlength=n), _repeat_words(words, lines.hashes, hasher), content]
            return pa.StructArray.from_arrays([pa.array(np.asarray(x, np.int64)) for x in columns], names)
        return work

    return text_column(make, ", ".join(f"{x} bigint" for x in names))


def apply_quality_rules(docs: DataFrame, weights: np.ndarray, stay: float, min_content: float = MIN_CONTENT) -> DataFrame:
    """``docs`` with the counts, ``base_failed`` and ``kept``.

    A document fails with under 20 words, or with over 30% of them in windows of
    eight words that it repeats. It is kept if it passes and at least
    ``min_content`` of its words lie in content lines. A null text has no words.
    Columns of ``docs`` with the new names are replaced.
    """
    marked = docs.withColumn("_q", quality_facts(weights, stay)(F.col("text")))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_content_words"]
    marked = marked.withColumns({x: F.col(f"_q.{x}") for x in names}).drop("_q")
    failed: Column = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (marked.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_content_words") >= min_content * F.col("n_words"))))
