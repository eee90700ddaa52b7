"""Document quality with hierarchical evidence from sites and their sections.

A classifier gives each document evidence of its own. Sites, and sections
within sites, add what their other documents suggest: a site's share of good
documents is drawn towards the share of the whole corpus, and a section's
towards its site's, the more so the fewer documents it has. How strongly they
are drawn is estimated from how much sites and sections differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shapes import Shapes, fit_logistic, labelled_texts
from .texts import SpanHasher, pieces, stored, text_column

FIT_ROWS = 4000
#: Evidence of one document, in log-odds, goes no further than this.
MOST_EVIDENCE = 8.0


def _features(texts: pa.Array, hasher: SpanHasher) -> np.ndarray:
    shapes = Shapes(texts, hasher)
    return shapes.features(shapes.words.bounds[:-1], shapes.words.bounds[1:])


def fit_quality(examples: list[tuple[str, int]]) -> np.ndarray:
    """Classifier weights from texts labelled good (1) or poor (0)."""
    hasher = SpanHasher()
    features = np.concatenate([_features(x, hasher) for x in pieces(pa.array([x for x, _ in examples], pa.string()))])
    return fit_logistic(features, np.array([y for _, y in examples], float))


def quality_evidence(weights: np.ndarray):
    """Column function: log-odds that a text is good; null and blank texts count as poor."""
    def make():
        hasher = SpanHasher()

        def work(texts: pa.Array) -> pa.Array:
            features = _features(texts, hasher)
            odds = np.clip(features @ weights, -MOST_EVIDENCE, MOST_EVIDENCE)
            return pa.array(np.where(features[:, 1] > 0, odds, -MOST_EVIDENCE))
        return work

    return text_column(make, "double")


def _strength(table: DataFrame, centre: Column) -> float:
    """How many documents the prior of ``centre`` is worth, by the method of moments."""
    noise = centre * (1 - centre)
    row = table.agg(F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - centre, 2)).alias("spread"),
                    F.sum(noise).alias("noise"), F.sum(F.col("n") * noise).alias("scale"),
                    F.sum("n").alias("n")).first()
    if not row.n or not row.scale:
        return 10.0
    between = max(row.spread - row.noise, 0.0) / row.n
    return float(np.clip(row.scale / row.n / max(between, 1e-9) - 1, 2.0, 1e6))


def _odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(p / (1 - p))


def rate_documents(docs: DataFrame, weights: np.ndarray, site: Column, section: Column) -> DataFrame:
    """``docs`` with ``evidence``, ``site_share``, ``section_share`` and ``quality`` (0 to 1).

    ``quality`` is the chance that a document is good given its own text, its
    section and its site. The shares are those of the other documents there,
    drawn towards the wider group. Null sites and sections are groups like any other.
    Columns of ``docs`` with the new names are replaced.
    """
    rated = docs.withColumns({"_site": site.cast("string"), "_section": section.cast("string"),
                              "evidence": quality_evidence(weights)(F.col("text"))})
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sections = stored(rated.groupBy("_site", "_section").agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "sections")
    whole = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    centre = F.lit(float(0.5 if whole is None else whole))
    sites = sections.groupBy("_site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    site_pull = _strength(sites, centre)
    sites = stored(sites.select(F.col("_site").alias("_of"), F.col("n").alias("site_n"), F.col("good").alias("site_good")), "sites")
    within = stored(sections.join(sites, F.expr("_site <=> _of")).select(F.col("_site").alias("_a"), F.col("_section").alias("_b"), "site_n", "site_good", "n", "good"),
                    "section-sums")
    section_pull = _strength(within, (site_pull * centre + F.col("site_good")) / (site_pull + F.col("site_n")))
    # A document's own evidence counts once, so it is taken out of its site and section.
    site_share = (site_pull * centre + F.col("site_good") - chance) / (site_pull + F.col("site_n") - 1)
    section_share = (section_pull * F.col("site_share") + F.col("good") - chance) / (section_pull + F.col("n") - 1)
    odds = F.col("evidence") + _odds(F.col("section_share")) - _odds(centre)
    own = [c for c in docs.columns if c not in ("evidence", "site_share", "section_share", "quality")]
    return (rated.select(*own, "_site", "_section", "evidence").join(within, F.expr("_site <=> _a and _section <=> _b"))
            .withColumn("site_share", site_share).withColumn("section_share", section_share)
            .withColumn("quality", 1 / (1 + F.exp(-odds))).select(*own, "evidence", "site_share", "section_share", "quality"))


def rate_by_labels(docs: DataFrame, labels: DataFrame, site: Column, section: Column, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Fit the classifier on about ``fit_rows`` labelled documents and rate all.

    Without labels of both kinds every text that has a word counts as good.
    """
    examples = labelled_texts(docs, labels, "quality", fit_rows)
    if len({y for _, y in examples}) < 2:
        weights = np.zeros(9)
        weights[0] = MOST_EVIDENCE
    else:
        weights = fit_quality(examples)
    return rate_documents(docs, weights, site, section)
