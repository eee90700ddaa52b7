"""Secrets in text: passwords and tokens next to their names, access keys, long
hexadecimal strings, and other strings that look as random as a key.

Known forms are found by pattern. Every other long string of letters and digits
is measured against the alphabet of the encoding it seems to be in, with three
tests: are all symbols about as frequent, do high and low symbols alternate as
often as by chance, and do neighbours resemble each other. Strings that fail are
ordinary text such as addresses. How bad a result must be to count as failing is
set for each range of lengths from the results of the whole corpus, so that of
the strings dismissed few are random.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import text_column

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LONG = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
#: The order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Encodings by name: the first that has all symbols of a string is taken for it.
ENCODINGS = {
    "decimal": "0123456789", "hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz", "BASE36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
DISMISSED_RANDOM = 0.05
LENGTH_RANGES = (32, 48, 96)
LEVELS = 40
FILLER = "[secret]"


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> float | None:
    """The chance that a random string of the same encoding looks no more random.

    None if no encoding has all its symbols.
    """
    token = token.rstrip("=")
    alphabet = next((x for x in ENCODINGS.values() if set(token) <= set(x)), None)
    if alphabet is None:
        return None
    n, size = len(token), 64 if len(alphabet) > 36 else len(alphabet)
    values = np.array([alphabet.index(c) for c in token], float)
    counts = np.bincount(values.astype(int))
    chi = size * float((counts ** 2).sum()) / n - n
    freedom = size - 1
    spread = 2 / (9 * freedom)
    uneven = 0.5 * math.erfc(((max(chi, 0) / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    high = values >= len(alphabet) / 2
    a, b = int(high.sum()), int((~high).sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    expected, variance = 2 * a * b / n + 1, 2 * a * b * (2 * a * b - n) / (n * n * (n - 1))
    alternating = _two_sided((runs - expected) / math.sqrt(variance)) if variance > 0 else 2.0 ** (1 - n)
    around = values - values.mean()
    alike = _two_sided(float((around[1:] * around[:-1]).sum() / max((around ** 2).sum(), 1e-9)) * math.sqrt(n))
    return min(1.0, 3 * min(uneven, alternating, alike))


def _spans(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Kind, start, end and level of every span; the level is 0 for known forms."""
    known = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    known += [("access", *m.span()) for m in ACCESS.finditer(text)]
    known += [("hex", *m.span()) for m in HEX.finditer(text)]
    yield from ((*x, 0) for x in known)
    for m in LONG.finditer(text):
        if all(m.end() <= a or m.start() >= b for _, a, b in known):
            chance = randomness(m[0])
            if chance is not None:
                yield "random", *m.span(), min(LEVELS, int(-math.log2(max(chance, 1e-300))))


SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("level", pa.int32())])
_scan = text_column(lambda: lambda texts: pa.array(
    [sorted([{"start": a, "kind": KINDS.index(k), "end": b, "level": level} for k, a, b, level in _spans(x or "")],
            key=lambda s: (s["start"], s["kind"])) for x in texts.to_pylist()], pa.list_(SPAN)),
    "array<struct<start:int, kind:int, end:int, level:int>>")


def _length_range(span: Column) -> Column:
    return sum(((span["end"] - span["start"]) >= x).cast("int") for x in LENGTH_RANGES)


def find_secrets(docs: DataFrame, dismissed_random: float = DISMISSED_RANDOM) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, kind, end) in code points, end exclusive.

    ``kind`` counts from 0 in the order of ``KINDS``; spans are sorted by start,
    then kind. Null and empty texts have none. A column ``secrets`` is replaced. Of the strings dismissed as
    ordinary, an expected share of ``dismissed_random`` at most are random.
    """
    scanned = docs.withColumn("_spans", _scan(F.col("text")))
    levels = (scanned.select(F.explode("_spans").alias("s")).where(F.col("s.kind") == KINDS.index("random"))
              .groupBy(_length_range(F.col("s")).alias("range"), F.col("s.level").alias("level")).count().collect())
    limits = []
    for place in range(len(LENGTH_RANGES) + 1):
        counts = np.zeros(LEVELS + 1)
        for row in levels:
            if row.range == place:
                counts[row.level] = row["count"]
        at_least = np.cumsum(counts[::-1])[::-1]
        safe = np.flatnonzero((counts.sum() * 2.0 ** -np.arange(LEVELS + 1) <= dismissed_random * at_least) & (at_least > 0))
        limits.append(int(safe[0]) if len(safe) else LEVELS + 1)
    limit = F.array(*map(F.lit, limits))
    kept = F.filter("_spans", lambda s: s["level"] < F.element_at(limit, _length_range(s) + 1))
    return scanned.withColumn("secrets", F.transform(kept, lambda s: F.struct(s["start"], s["kind"], s["end"]))).drop("_spans")


def _filled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row is None:
                out.append(None)
                continue
            text, parts, at = row["text"], [], 0
            for span in row["secrets"]:
                if span["start"] >= at:
                    parts += [text[at:span["start"]], FILLER]
                at = max(at, span["end"])
            out.append("".join([*parts, text[at:]]))
        yield pa.array(out, pa.string())


def redact_secrets(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with a filler in place of every secret; other texts are unchanged.

    Overlapping secrets share one filler. A column ``n_chars`` is brought up to date.
    """
    own = {"secrets": "_own_secrets"} if "secrets" in docs.columns else {}
    found = find_secrets(docs.withColumnsRenamed(own), **how)
    some = F.size("secrets") > 0
    clean = found.withColumn("_new", F.arrow_udf(_filled, "string")(F.when(some, F.struct("text", "secrets"))))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(some, F.length("_new")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    clean = clean.withColumn("text", F.coalesce("_new", "text"))
    return (clean.drop("secrets").withColumnRenamed("_own_secrets", "secrets") if own else clean).select(docs.columns)
