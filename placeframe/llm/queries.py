"""The corpus jobs over the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import find_benchmark_text
from .language import identify_languages
from .line_quality import apply_quality_rules, fit_line_labels
from .mixture import mix_sources
from .near_duplicates import near_duplicate_classes
from .nearest_vectors import nearest_vectors
from .page_text import extract_main_text
from .repeated_spans import remove_repeated_spans
from .secrets import KINDS, find_secrets
from .shapes import labelled_texts
from .site_quality import rate_by_labels
from .source_divergence import source_divergence
from .token_alignment import align_tokenizers
from .toxicity import score_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold for learning and testing, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    found = near_duplicate_classes(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two folds of three."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return (identify_languages(docs, _fold(3) != 1)
            .select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return remove_repeated_spans(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document holds, and how much of it they make up."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return find_benchmark_text(docs, _table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from three folds of four."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    scored = score_toxicity(docs, _table(spark, folder, "labels"), _fold(4) != 2)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rules and content lines of every document, and whether it stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    weights, stay = fit_line_labels(labelled_texts(docs, _table(spark, folder, "labels"), "quality", 2000))
    return apply_quality_rules(docs, weights, stay).drop("text", "n_content_words")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, given its text, its source and its language there."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    rated = rate_by_labels(docs, _table(spark, folder, "labels"), F.col("source"), F.col("lang"))
    return rated.drop("text").withColumn("kept", F.col("quality") >= 0.5)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets."""
    found = find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(kinds: list[str]) -> Column:
        names = F.array(*map(F.lit, KINDS))
        own = F.filter("secrets", lambda s: F.element_at(names, s["kind"] + 1).isin(kinds))
        return F.array_join(F.transform(own, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(listed(list(KINDS[:3])), 256).alias("base_sha256"), listed(list(KINDS)).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_token_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer line up on every document.

    Their files are in ``tokenizer_dir``, or else where TOKENIZER_DIR says.
    """
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(_table(spark, folder, "documents").select("doc_id", "text"), os.path.join(files, "byte_bpe_50k.json"),
                               os.path.join(files, "piece_bpe_32k.model"),
                               show_groups=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)))
    return aligned.withColumnRenamed("groups", "groups_sha256")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    found = nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set them apart."""
    return source_divergence(_table(spark, folder, "documents").select("text", "lang", "source"))
