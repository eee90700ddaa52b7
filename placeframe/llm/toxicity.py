"""Toxicity scores from a small convolutional network over words.

A word's embedding is the sum of the embeddings of its hashed form and hashed
beginnings, so inflected forms share what is known of their stem. Filters of
several widths slide over the words, each keeps its strongest response, and a
logistic layer turns these into a score. The network is trained in NumPy on a
bounded sample. Scores are then calibrated for each language, which is guessed
from the text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .contamination import SEPARATORS
from .language import LetterProfiles
from .shapes import labelled_texts
from .texts import SpanHasher, Words, byte_table, pieces, text_column

FIT_ROWS = 6000
#: A score of at least this means toxic.
TOXIC = 0.3
#: A word's hashed parts: all of it, and its first bytes.
PARTS = (1 << 20, 4, 5, 6, 8)
WIDTHS = (1, 2, 3)
SIZE = 6
FILTERS = 4
PROFILE = 256


@dataclass
class ToxicityModel:
    keys: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray


def _part_hashes(texts: pa.Array, hasher: SpanHasher) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, a row of part hashes for each distinct word, and each word's row.

    A part as long as the word itself is left at zero: it would say nothing new.
    """
    words = Words(texts, byte_table(SEPARATORS))
    _, sample, row = np.unique(words.hashes(hasher, lower=True), return_index=True, return_inverse=True)
    starts, ends, values = words.starts, words.ends, []
    words.starts = starts[sample]
    for size in PARTS:
        words.ends = np.minimum(ends[sample], words.starts + size)
        part = words.hashes(hasher, lower=True) ^ np.uint64(size)
        values.append(np.where((ends[sample] - words.starts > size) | (size == PARTS[0]), part, np.uint64(0)))
    words.starts, words.ends = starts, ends
    return words, np.stack(values, axis=1), row


def _respond(model: ToxicityModel, embedded: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Strongest response of each filter in each text, and all responses by width.

    Windows may reach past the end of a text, where they meet zeros.
    """
    full = np.flatnonzero(np.diff(first))
    best = np.zeros((len(first) - 1, len(WIDTHS) * FILTERS), np.float32)
    answers = []
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(embedded))
    for k, (width, weights) in enumerate(zip(WIDTHS, model.filters)):
        response = embedded @ weights[0]
        for j in range(1, width):
            response[:-j] += (embedded[j:] @ weights[j]) * (left[:-j] > j)[:, None]
        answers.append(response)
        if len(full):
            best[full, k * FILTERS:(k + 1) * FILTERS] = np.maximum.reduceat(response, first[full], axis=0)
    return np.maximum(best, 0), answers


def _embed(model: ToxicityModel, hashes: np.ndarray, likely: np.ndarray) -> np.ndarray:
    """Embeddings of distinct words; parts that the fit has not seen add nothing."""
    out = np.zeros((len(hashes), SIZE), np.float32)
    for part in hashes.T if len(model.keys) else ():
        at = np.flatnonzero(likely[part >> np.uint64(42)])
        slot = np.minimum(np.searchsorted(model.keys, part[at]), len(model.keys) - 1)
        known = model.keys[slot] == part[at]
        out[at[known]] += model.embeddings[slot[known]]
    return out


def _likely(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 22, bool)
    table[keys >> np.uint64(42)] = True
    return table


def _raw_scores(model: ToxicityModel, texts: pa.Array, hasher: SpanHasher, likely: np.ndarray) -> np.ndarray:
    words, hashes, row = _part_hashes(texts, hasher)
    best, _ = _respond(model, _embed(model, hashes, likely)[row], words.first)
    return best @ model.weights + model.bias


def fit_toxicity(examples: list[tuple[str, int, str | None]], epochs: int = 2, rate: float = 0.05, seed: int = 5) -> ToxicityModel:
    """Train on texts with label and language; a quarter is kept for calibration.

    Embeddings start from how much more often a word part occurs in toxic
    texts, so that rare insults need no long search; training refines them.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(examples))
    held = order[:len(order) // 4] if len(examples) >= 100 else order
    fitted = order[len(order) // 4:] if len(examples) >= 100 else order
    hasher = SpanHasher()
    texts = pa.array([examples[i][0] for i in fitted], pa.string())
    toxic = np.array([examples[i][1] for i in fitted], float)
    read = [_part_hashes(x, hasher) for x in pieces(texts)]
    keys = np.unique(np.concatenate([hashes.ravel() for _, hashes, _ in read]))
    first = np.append(0, np.cumsum(np.concatenate([np.diff(words.first) for words, _, _ in read])))
    slots, in_toxic, in_any, at = [], np.zeros(len(keys)), np.zeros(len(keys)), 0
    for words, hashes, row in read:
        slots.append(np.searchsorted(keys, hashes).astype(np.int32)[row])
        seen = np.unique(np.repeat(words.text_of, len(PARTS)) * len(keys) + slots[-1].ravel())
        in_toxic += np.bincount(seen % len(keys), toxic[at + seen // len(keys)], len(keys))
        in_any += np.bincount(seen % len(keys), minlength=len(keys))
        at += len(words.first) - 1
    del read
    slots, in_clean = np.concatenate(slots), in_any - in_toxic
    used = (in_toxic + in_clean >= 3) & (keys != 0)
    lean = np.log((in_toxic + 1) / (toxic.sum() + 2)) - np.log((in_clean + 1) / ((1 - toxic).sum() + 2))
    model = ToxicityModel(keys[used], random.normal(0, 0.01, (used.sum(), SIZE)).astype(np.float32),
                          [random.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
                          np.full(len(WIDTHS) * FILTERS, 0.3, np.float32), -2.0, np.zeros((1, PROFILE), np.float32), np.zeros(1))
    model.embeddings[:, 0] = np.clip(lean[used] - 1.0, 0, 3) * 0.7
    for weights in model.filters:
        weights[0, 0, :] += 1.0
    slots = np.where(used, np.cumsum(used) - 1, -1).astype(np.int32)[slots]
    squares = [np.full_like(x, 1e-2) for x in (model.embeddings, *model.filters, model.weights)]

    def step(values: np.ndarray, square: np.ndarray, gradient: np.ndarray, at=slice(None)) -> None:
        square[at] += gradient ** 2
        values[at] -= rate * gradient / np.sqrt(square[at])

    balance = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-3), 0.5 / max(1 - toxic.mean(), 1e-3))
    for _ in range(epochs if 0 < toxic.mean() < 1 else 0):
        for text in random.permutation(len(texts)):
            low, high = first[text], first[text + 1]
            if low == high:
                continue
            parts = slots[low:high]
            embedded = (model.embeddings[parts] * (parts >= 0)[..., None]).sum(1)
            best, answers = _respond(model, embedded, np.array([0, high - low]))
            error = balance[text] * (1 / (1 + np.exp(-(best[0] @ model.weights + model.bias))) - toxic[text])
            back = error * model.weights * (best[0] > 0)
            step(model.weights, squares[-1], error * best[0])
            model.bias -= rate * 0.2 * error
            for k, width in enumerate(WIDTHS):
                at = answers[k].argmax(0)
                for j in range(width):
                    inside = np.flatnonzero((at + j < high - low) & (back[k * FILTERS:(k + 1) * FILTERS] != 0))
                    if not len(inside):
                        continue
                    word, pull = at[inside] + j, back[k * FILTERS:(k + 1) * FILTERS][inside]
                    change = np.zeros((SIZE, FILTERS), np.float32)
                    change[:, inside] = (embedded[word] * pull[:, None]).T
                    to_word = model.filters[k][j][:, inside].T * pull[:, None]
                    step(model.filters[k][j], squares[1 + k][j], change)
                    for slot, gradient in zip(parts[word], to_word):
                        step(model.embeddings, squares[0], gradient, slot[slot >= 0])
    _calibrate(model, [examples[i] for i in held], hasher)
    return model


def _best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap among the thresholds that tell both kinds apart best."""
    order = np.argsort(scores)
    scores, toxic = scores[order], toxic[order]
    right = np.cumsum(1 - toxic) / max((1 - toxic).sum(), 1) - np.cumsum(toxic) / max(toxic.sum(), 1)
    gap = np.append(np.diff(scores), 0)
    top = np.flatnonzero(right >= right.max() - 1e-9)
    at = top[gap[top].argmax()]
    return float(scores[at] + gap[at] / 2)


def _calibrate(model: ToxicityModel, held: list[tuple[str, int, str | None]], hasher: SpanHasher) -> None:
    """Thresholds by language, drawn towards the common one where examples are few."""
    if len({y for _, y, _ in held}) < 2:
        return
    texts, toxic = pa.array([x for x, _, _ in held], pa.string()), np.array([y for _, y, _ in held], float)
    likely, profile = _likely(model.keys), LetterProfiles(PROFILE)
    scores = np.concatenate([_raw_scores(model, x, hasher, likely) for x in pieces(texts)])
    common = _best_threshold(scores, toxic)
    profiles = np.concatenate([profile(x)[0] for x in pieces(texts)])
    langs = np.array([str(x) for _, _, x in held])
    names = sorted(set(langs))
    sums = np.array([profiles[langs == x].sum(0) for x in names])
    model.languages = (sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]).astype(np.float32)
    model.thresholds = np.full(len(names), common)
    for i, name in enumerate(names):
        own = langs == name
        weight = min(toxic[own].sum(), (1 - toxic[own]).sum())
        if weight:
            model.thresholds[i] = (weight * _best_threshold(scores[own], toxic[own]) + 20 * common) / (weight + 20)


def toxicity_score(model: ToxicityModel):
    """Column function: a score from 0 to 1; null and empty texts get that of no evidence."""
    def make():
        hasher, likely, profiles = SpanHasher(), _likely(model.keys), LetterProfiles(PROFILE)

        def work(texts: pa.Array) -> pa.Array:
            raw = _raw_scores(model, texts, hasher, likely)
            language = (profiles(texts)[0] @ model.languages.T).argmax(1)
            odds = raw - model.thresholds[language] + np.log(TOXIC / (1 - TOXIC))
            return pa.array((1 / (1 + np.exp(-np.clip(odds, -30, 30)))).astype(np.float64))
        return work

    return text_column(make, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from=None, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from a score of 0.3).

    The network learns from about ``fit_rows`` labelled documents among those
    that the condition ``learn_from`` selects. Without any, no text is toxic.
    Existing columns with the new names are replaced.
    """
    source = docs if learn_from is None else docs.where(learn_from)
    examples = labelled_texts(source, labels, "toxic", fit_rows, with_lang=True)
    model = fit_toxicity(examples or [("", 0, None)])
    return (docs.withColumn("score", toxicity_score(model)(F.col("text")))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
