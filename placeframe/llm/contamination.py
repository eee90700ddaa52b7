"""Benchmark passages in training documents.

The normalised test items form one generalised suffix automaton: its states are
the word sequences that occur in any item. Training texts stream through it,
word by word, while it tracks how many of the latest words match some item.
Words that no item holds always lead back to the start, so a task finds the
stretches of known words for a whole piece of texts at once and walks only
those.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import SpanHasher, Words, byte_table, stored, text_column

WINDOW_WORDS = 13
#: Words of test items in one automaton; more items take further passes.
ITEM_WORDS = 500_000
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


class ItemAutomaton:
    """All word sequences of a set of items, and which items hold each window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int) -> None:
        self.window, self.next, self.link, self.length = window, [{}], [-1], [0]
        self.whole: dict[int, set] = defaultdict(set)
        self.holders: dict[int, set] = defaultdict(set)
        for name, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
            if 0 < len(words) < window:
                self.whole[state].add(name)
        for name, words in items:
            for _, state, length in self.walk(words):
                if length >= window:
                    self.holders[self._shortened(state)].add(name)
        self.shortest = min([window, *(self.length[s] for s in self.whole)])

    def _extend(self, last: int, word: bytes) -> int:
        """Add the sequence of state ``last`` followed by ``word``; return its state."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            other = self.next[last][word]
            fits = self.length[other] == self.length[last] + 1
            self.link[new] = other if fits else self._split(last, word, other)
        return new

    def _state(self, following: dict, length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, state: int) -> int:
        """Give the shorter sequences of ``state`` a state of their own."""
        short = self._state(dict(self.next[state]), self.length[last] + 1, self.link[state])
        self.link[state] = short
        while last >= 0 and self.next[last].get(word) == state:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _shortened(self, state: int) -> int:
        """The state of the last ``window`` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def walk(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """After each word: its place, the state and the longest matching length."""
        state = length = 0
        for place, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield place, state, length

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """First word, end and items of every window that occurs in ``words``."""
        for place, state, length in self.walk(words):
            if length >= self.window:
                yield place + 1 - self.window, place + 1, self.holders[self._shortened(state)]
            if self.whole:
                state = state if length == self.length[state] else self.link[state]
                while state > 0:
                    if state in self.whole:
                        yield place + 1 - self.length[state], place + 1, self.whole[state]
                    state = self.link[state]


def _matcher(items: list[tuple[str | None, list[bytes]]], window: int):
    """Column function: ``n_words`` and the spans of words that match an item."""
    def make():
        automaton, hasher, table = ItemAutomaton(items, window), SpanHasher(), byte_table(SEPARATORS)
        known = sorted({w for _, words in items for w in words})
        vocabulary = np.unique(Words(pa.array(known, pa.binary()), table).hashes(hasher))
        likely = np.zeros(1 << 20, bool)
        likely[vocabulary >> np.uint64(44)] = True

        def work(texts: pa.Array) -> pa.Array:
            words = Words(texts, table)
            hashes = words.hashes(hasher, lower=True)
            maybe = np.flatnonzero(likely[hashes >> np.uint64(44)])
            maybe = maybe[np.isin(hashes[maybe], vocabulary)]
            owner = np.searchsorted(words.first, maybe, side="right") - 1
            new = np.flatnonzero(np.append(True, (np.diff(maybe) != 1) | (np.diff(owner) != 0))) if len(maybe) else maybe
            spans = [{} for _ in range(len(texts))]
            lengths = np.diff(np.append(new, len(maybe)))
            for i, n in zip(new[lengths >= automaton.shortest], lengths[lengths >= automaton.shortest]):
                low, text = int(maybe[i]), int(owner[i])
                stretch = [words.data[a:b].tobytes().lower() for a, b in zip(words.starts[low:low + n], words.ends[low:low + n])]
                for first, end, names in automaton.hits(stretch):
                    first, end = (x + low - int(words.first[text]) for x in (first, end))
                    for name in names:
                        of_item = spans[text].setdefault(name, [])
                        if of_item and of_item[-1][0] <= first <= of_item[-1][1]:
                            of_item[-1][1] = max(end, of_item[-1][1])
                        else:
                            of_item.append([first, end])
            return pa.array([{"n_words": int(n), "spans": [{"first": a, "end": b, "item": k} for k, v in s.items() for a, b in v]}
                             for n, s in zip(np.diff(words.first), spans)],
                            pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct(
                                [("first", pa.int64()), ("end", pa.int64()), ("item", pa.string())])))]))
        return work

    return text_column(make, "n_words bigint, spans array<struct<first:bigint, end:bigint, item:string>>")


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, min_share: float = 0.05,
                        item_words: int = ITEM_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words
    of an item, or of a whole shorter item. ``items`` lists the items found, as
    sorted strings. A document is contaminated if at least ``min_share`` of its
    words, and at least one, are hit. Null texts and items have no words; items
    without an id count as hits but are not listed. Columns of ``docs`` with the
    new names are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")
    listed = items.where("text is not null").select(F.col("item_id").cast("string").alias("item"), tokens.alias("words")).distinct()
    total = listed.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, math.ceil(total / item_words))
    marked = docs.select(*own)
    for block in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        match = _matcher(sorted(((r.item, [w.encode() for w in r.words]) for r in rows), key=str), window)
        marked = marked.withColumn("_found", match(F.col("text")))
        spans = F.concat("_spans", "_found.spans") if block else F.col("_found.spans")
        marked = marked.withColumns({"_spans": spans, "n_words": F.col("_found.n_words")}).drop("_found")
        if block + 1 < blocks:
            marked = stored(marked, "benchmark-matches")
    hit = F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["first"], s["end"] - 1))))
    names = F.array_sort(F.array_distinct(F.filter(F.transform("_spans", lambda s: s["item"]), lambda x: x.isNotNull())))
    return (marked.withColumns({"n_hit": F.size(hit).cast("bigint"), "items": names}).drop("_spans")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * min_share)))
