"""Shared tools for whole texts: Arrow batches in bounded pieces, word
boundaries and hashes found for a whole piece at once with NumPy, and tables
stored in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

PIECE_BYTES = 2 << 20
SPACE = b" \t\n\r\x0b\x0c"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts lineage so that a lost executor costs no recomputation, and gives the
    planner the table's true size when it chooses how to join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``limit`` bytes; a longer text stands alone."""
    ends = np.cumsum(_sizes(texts))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(at, stop - at)
        at = stop


def _sizes(texts: pa.Array) -> np.ndarray:
    return np.diff(_offsets(texts))


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_column(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Callable[[Column], Column]:
    """A column function of one text column.

    ``make`` is called once per task and gives the function that turns a piece
    of texts into an array of results of the same length.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            yield pa.concat_arrays([work(piece) for piece in pieces(batch)] or [work(batch)])

    return lambda column: F.arrow_udf(run, returns)(column)


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class SpanHasher:
    """64-bit polynomial hashes of many spans of one sequence.

    The hash of a span depends on its values alone, not on where it stands.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, PIECE_BYTES + 1)
            steps = np.full((2, size), 1, np.uint64)
            steps[0, 1:], steps[1, 1:] = self.BASE, pow(self.BASE, -1, 1 << 64)
            self.powers, self.inverses = np.cumprod(steps, axis=1, dtype=np.uint64)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._reach(len(values) + 1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=total[1:])
        return mixed((total[ends] - total[starts]) * self.inverses[starts])


def byte_table(separators: bytes) -> np.ndarray:
    """True for each byte value that belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


class Words:
    """The words of a piece of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i
    are those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, is_word: np.ndarray) -> None:
        at = _offsets(texts)
        buffer = texts.buffers()[2] if len(texts) else None
        self.data = np.frombuffer(buffer, np.uint8)[at[0]:at[-1]] if buffer is not None else np.zeros(0, np.uint8)
        self.bounds = at - at[0]
        inside = is_word[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        full = self.bounds[:-1] < self.bounds[1:]
        begins[self.bounds[:-1][full]] = inside[self.bounds[:-1][full]]
        stops[self.bounds[1:][full] - 1] = inside[self.bounds[1:][full] - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, hasher: SpanHasher, lower: bool = False) -> np.ndarray:
        values = mixed(np.arange(1, 257, dtype=np.uint64))
        if lower:
            values[65:91] = values[97:123]
        return hasher(values[self.data], self.starts, self.ends)

    def windows(self, size: int) -> np.ndarray:
        """The first word of every run of ``size`` words within one text."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        return np.flatnonzero(left >= size)
