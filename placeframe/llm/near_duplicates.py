"""Near-duplicate documents by SimHash fingerprints.

Every text gets a 64-bit fingerprint, the bitwise majority of its shingles'
hashes. Documents whose fingerprints differ in few bits are linked, and linked
documents form a class. The links come from a self-join of binary tries: pairs
of nodes go down together, add up the bits in which they differ and are left as
soon as these exceed the limit.

Two fingerprints that differ in at most d of 64 bits are equal in one of d + 1
blocks of bits. So Spark deals each distinct fingerprint to one trie per block,
chosen by the bits of that block, and each task joins its tries with
themselves. It returns the links of a spanning forest, never all pairs of a
dense class.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.components import connected_components
from .texts import as_bytes, stored, text_column

SEED = 42
#: Fingerprints that one trie may hold before it is dealt out by its next bits.
TRIE_ROWS = 2_000_000
SPLIT_BITS = 8
#: Pairs of nodes that a task follows at a time.
FRONT = 1 << 20


def fingerprint(data: bytes | None, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 of all shingles, as a signed long.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words is one shingle; a null text or one without words gives zero.
    """
    words = (data or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + 65536, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3, text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""
    def make():
        return lambda texts: pa.array([fingerprint(x, shingle_words) for x in as_bytes(texts)], pa.int64())

    return docs.select("doc_id", text_column(make, "bigint")(F.col(text_col)).alias("fingerprint"))


def _join_tries(values: np.ndarray, roots: np.ndarray, max_bits: int) -> np.ndarray:
    """Class label (an index) of each value; ``roots`` are the tries' first rows.

    ``values`` are distinct and sorted within each trie. Links of one bit are
    followed first: they tie most of a dense class together, and later passes
    leave pairs of nodes that already lie whole in one class.
    """
    label = np.arange(len(values))
    ends = np.append(roots[1:], len(values))
    for budget in range(1, max_bits + 1):
        changes = np.cumsum(np.append(0, label[1:] != label[:-1]))
        alone = ends - roots > 1
        start = (roots[alone], ends[alone], roots[alone], ends[alone], np.zeros(alone.sum(), np.int8))
        todo = [(0, *start)]
        while todo:
            depth, a0, a1, b0, b1, off = todo.pop()
            if len(a0) > FRONT and len(a0) > 1:
                half = len(a0) // 2
                todo += [(depth, *(x[:half] for x in (a0, a1, b0, b1, off))),
                         (depth, *(x[half:] for x in (a0, a1, b0, b1, off)))]
                continue
            if depth == 64:
                _merge(label, a0, b0)
                continue
            ones = np.append(0, np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1))).astype(np.int64)
            am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            same = a0 == b0
            other = ~same
            parts = [(a0, am, b0, bm, off), (am, a1, bm, b1, off), (a0, am, bm, b1, off + 1),
                     tuple(x[other] for x in (am, a1, b0, bm, off + 1))]
            a0, a1, b0, b1, off = (np.concatenate(x) for x in zip(*parts))
            one_class = ((changes[np.maximum(a1 - 1, 0)] == changes[np.minimum(a0, len(values) - 1)])
                         & (changes[np.maximum(b1 - 1, 0)] == changes[np.minimum(b0, len(values) - 1)])
                         & (label[np.minimum(a0, len(values) - 1)] == label[np.minimum(b0, len(values) - 1)]))
            keep = (off <= budget) & (a1 > a0) & (b1 > b0) & ~one_class
            if keep.any():
                todo.append((depth + 1, *(x[keep] for x in (a0, a1, b0, b1, off))))
    return label


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of each pair; a label is the smallest index of its class."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within whole tries of rows that arrive sorted by trie."""
    held: list[np.ndarray] = []

    def joined(rows: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((rows[2].view(np.uint64), rows[1], rows[0]))
        trie, node, value, plain = rows[:, order]
        new = (trie[1:] != trie[:-1]) | (node[1:] != node[:-1])
        label = _join_tries(value.view(np.uint64), np.append(0, np.flatnonzero(new) + 1), max_bits)
        moved = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(plain[moved]), pa.array(plain[label[moved]])], ["a", "b"])

    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        held.append(rows)
        if sum(x.shape[1] for x in held) >= 500_000:
            rows = np.concatenate(held, axis=1)
            last = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
            held = [rows[:, last]]
            if not last.all():
                yield joined(rows[:, ~last])
    if held and held[0].shape[1] + len(held) > 1:
        yield joined(np.concatenate(held, axis=1))


def link_fingerprints(prints: DataFrame, max_bits: int = 3, trie_rows: int = TRIE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at ``max_bits`` or fewer.

    ``prints`` has one column ``fingerprint`` of distinct longs. A trie of more
    than ``trie_rows`` is dealt out by its next bits: each row goes to the pairs
    of nodes whose bits are near enough, so no task holds a whole hot trie.
    """
    starts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    f = F.col("fingerprint")
    turned = [(F.shiftleft(f, s).bitwiseOR(F.shiftrightunsigned(f, 64 - s)) if s else f) for s in starts[:-1]]
    tries = prints.select("fingerprint", F.explode(F.array(*[
        F.struct((F.shiftrightunsigned(v, 64 - (e - s)) * (max_bits + 1) + i).alias("trie"), v.alias("value"))
        for i, (v, s, e) in enumerate(zip(turned, starts, starts[1:]))])).alias("t")).select("fingerprint", "t.*")
    hot = tries.groupBy("trie").count().where(F.col("count") > trie_rows).select("trie", F.lit(True).alias("hot"))
    width = starts[1]
    near = [m for m in range(1 << SPLIT_BITS) if m.bit_count() <= max_bits]
    own = F.shiftrightunsigned(F.shiftleft("value", width), 64 - SPLIT_BITS)
    node = (F.when(F.col("hot"), F.transform(F.array(*map(F.lit, near)), lambda m: (
        F.least(own, own.bitwiseXOR(m)) * (1 << SPLIT_BITS) + F.greatest(own, own.bitwiseXOR(m))).cast("bigint")))
        .otherwise(F.array(F.lit(-1).cast("bigint"))))
    dealt = (tries.join(stored(hot, "hot-tries"), "trie", "left").withColumn("node", F.explode(node))
             .select("trie", "node", "value", "fingerprint"))
    return (dealt.repartition("trie", "node").sortWithinPartitions("trie", "node")
            .mapInArrow(lambda batches: _links(batches, max_bits), "a bigint, b bigint"))


def near_duplicate_classes(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                           text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` or
    fewer bits; ``component_id`` is the smallest doc_id that can be reached
    over links. Null and empty texts have fingerprint zero and are linked like
    any other. A row without doc_id takes part and gets the smallest doc_id of
    its class, null if the class has none. Repeated rows are all returned.
    """
    prints = stored(add_fingerprints(docs, shingle_words, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "fingerprints")
    linked = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    classes = (distinct.join(linked, distinct.fingerprint == linked.node, "left")
               .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("class")))
    least = classes.groupBy("class").agg(F.min("least_id").alias("component_id"))
    of_print = stored(classes.join(least, "class").select("fingerprint", "component_id"), "classes")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_class(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates of a smaller doc_id.

    Of rows that share a doc_id one stays. Rows without doc_id all stay.
    """
    kept = (near_duplicate_classes(docs, shingle_words, max_bits).where("doc_id = component_id")
            .select("doc_id").distinct())
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(docs.columns)
