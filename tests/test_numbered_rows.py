import pytest
from pyspark.sql import functions as F

from placeframe.operators.ids import number_rows
from placeframe.plans.catalog import write_clustered_view
from placeframe.session import scratch_path


@pytest.fixture
def many_partitions(spark):
    """Ten times as many shuffle partitions as cores, none of them joined."""
    wanted = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_numbering_uses_more_partitions_than_cores(spark, many_partitions):
    numbered = number_rows(spark.range(400).select(F.format_string("c%03d", "id").alias("k")), [F.col("k")])
    assert [tuple(r) for r in numbered.select("k", "id").orderBy("k").collect()] == [(f"c{i:03}", i + 1) for i in range(400)]
    assert len(numbered.inputFiles()) > 20


def test_search_view_uses_more_partitions_than_cores(spark, many_partitions):
    path = scratch_path(spark, "view")
    write_clustered_view(spark.range(400).selectExpr("id", "id div 20 as cell_x", "id % 20 as cell_y"), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 400 and len(stored.inputFiles()) > 20


def test_no_rows_have_no_numbers(spark):
    assert number_rows(spark.range(0).select(F.col("id").alias("k")), [F.col("k")]).count() == 0
