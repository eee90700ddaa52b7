"""From raw documents to a mixed training corpus.

Each stage works on what its predecessor kept and returns the columns of
``documents``; the last returns the mixed corpus, a row per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeframe.llm.contamination import find_benchmark_text
from placeframe.llm.mixture import take_mix
from placeframe.llm.near_duplicates import keep_one_per_class
from placeframe.llm.secrets import redact_secrets
from placeframe.llm.site_quality import rate_by_labels
from placeframe.llm.texts import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rated = rate_by_labels(docs, labels, F.col("source"), F.col("lang"))
    return rated.where("quality >= 0.5").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return keep_one_per_class(docs, shingle_words=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_benchmark_text(docs, items).where("not contaminated").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a filler in place of secrets."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the proportions of the source weights."""
    return take_mix(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark", drop_contaminated),
    ("secrets", hide_secrets),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
