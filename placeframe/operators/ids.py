"""Surrogate keys numbered 1..n without gaps in a stated order.

A global ``row_number()`` would pull every row into one task. Instead rows
are range-partitioned on the ordering key, numbered within each partition,
checkpointed so the sampled boundaries cannot move on recomputation, and
shifted by the sizes of the partitions before them. Only one count per
partition is read back. Partitions follow the session's shuffle settings, so
large tables get more of them rather than larger ones.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def number_rows(df: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = 1..n in ascending ``order`` (nulls first).

    The ordering key must be unique, which every dimension guarantees by
    construction (it is the group key).
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = ranged.withColumn(
        "_rix", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    ranged = materialize(ranged)
    counts = dict(ranged.groupBy("_pid").count().collect())
    before = list(accumulate((counts.get(i, 0) for i in range(max(counts, default=0))), initial=0))
    offset = F.element_at(F.lit(before).cast("array<bigint>"), F.col("_pid") + 1)
    return ranged.withColumn(id_col, offset + F.col("_rix") + 1).drop("_pid", "_rix")
