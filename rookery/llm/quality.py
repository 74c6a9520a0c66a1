"""Quality filtering by hierarchical empirical Bayes.

Combines a classifier's probability for a document with a prior estimated from the rest of its site. Defect
rates vary between hosts, between paths within a host, and between documents within a path. These three
variance components are estimated from the whole corpus by nested ANOVA. They control the shrinkage of each
path towards its host and each host towards the global rate, so sites with few documents have little effect.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    tanh,
    try_parse_url,
)

from rookery.llm.classifier import DefectModel, with_features
from rookery.llm.corpus import NumberedDocuments, restore_document_columns
from rookery.operators.joins import attach_key_total
from rookery.storage.scratch import Workspace, store

# Clip priors this far from 0 and 1 so that strong classifier evidence can always override the site prior.
PRIOR_MARGIN = 1e-3
MIN_VARIANCE = 1e-6


class DefectRateStats(NamedTuple):
    """A defect's global rate and its variance components at host, path and document level."""

    mean: float
    host: float
    path: float
    document: float


def parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Return a URL's host without `www.` and the first directory of its path, or nulls for an invalid URL."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def classify_documents(
    docs: DataFrame,
    models: Mapping[str, DefectModel],
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a `keep` column that is false if any defect's posterior is strictly greater than `threshold`.

    `models` come from `fit_classifier`. The result has three probabilities per defect:
    `<defect>_evidence` from the text alone, `<defect>_prior` from the other documents of its host and
    path, and `<defect>_posterior` from both.

    Null text is treated as an empty string, and a null host or path forms its own group. Every row is
    scored and contributes to its site's statistics, including duplicates and rows without an id. Empty
    input yields empty output. Other columns pass through, unless a result column has the same name.
    """
    numbered = NumberedDocuments(docs, host=host, path=path)
    prob_cols = {
        f"chance_{i}": _sigmoid(model.log_odds())
        for i, model in enumerate(models.values())
    }
    scored = (
        with_features(numbered.texts)
        .withColumns(prob_cols)
        .select("row_id", "host", "path", *prob_cols)
    )

    with Workspace(docs.sparkSession, "quality") as workspace:
        scored = workspace.store(scored, "evidence")
        paths = workspace.store(_path_sums(scored, prob_cols), "paths")
        rate_stats = {
            prob_col: _estimate_spread(paths, prob_col) for prob_col in prob_cols
        }
        hosts = workspace.store(_host_sums(paths, rate_stats), "hosts")
        with_site_totals = attach_key_total(
            scored, attach_key_total(paths, hosts, ["host"]), ["host", "path"]
        )
        results = {}
        for (defect, model), (prob_col, stats) in zip(
            models.items(), rate_stats.items()
        ):
            prior = _site_prior(prob_col, stats)
            # Dividing by the base rate turns the classifier's probability into a likelihood.
            positive_weight = prior * col(prob_col) / model.base_rate
            negative_weight = (1 - prior) * (1 - col(prob_col)) / (1 - model.base_rate)
            results[f"{defect}_evidence"], results[f"{defect}_prior"] = (
                col(prob_col),
                prior,
            )
            results[f"{defect}_posterior"] = positive_weight / (
                positive_weight + negative_weight
            )
        threshold_checks = (
            results[f"{defect}_posterior"] <= threshold for defect in models
        )
        results["keep"] = reduce(operator.and_, threshold_checks, lit(True))
        predictions = store(
            with_site_totals.withColumns(results).select("row_id", *results), "verdicts"
        )
    return restore_document_columns(
        numbered.joined(predictions), **{name: col(name) for name in results}
    )


def _estimate_spread(paths: DataFrame, chance: str) -> DefectRateStats:
    """Estimate one defect's variance components by the method of moments for unbalanced nested groups."""
    total = col(f"{chance}_sum")
    size = col("n_docs").cast("double")
    hosts = paths.groupBy("host").agg(
        count("*").alias("paths"),
        F.sum(size).alias("docs"),
        F.sum(size**2).alias("size_squares"),
        F.sum(total).alias("total"),
        F.sum(f"{chance}_squares").alias("by_doc"),
        F.sum(total**2 / size).alias("by_path"),
    )
    terms = {
        **{name: col(name) for name in hosts.columns[1:]},
        "hosts": lit(1),
        "by_host": col("total") ** 2 / col("docs"),
        "path_sizes": col("size_squares") / col("docs"),
        "host_squares": col("docs") ** 2,
    }
    sums = hosts.agg(*(F.sum(term).alias(name) for name, term in terms.items())).first()
    if not sums.docs:
        return DefectRateStats(0.5, 0.0, 0.0, MIN_VARIANCE)

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares / dof, 0.0) if dof > 0.5 else 0.0

    doc_var = max(
        estimate_variance(sums.by_doc - sums.by_path, sums.docs - sums.paths),
        MIN_VARIANCE,
    )
    between_paths_ss = sums.by_path - sums.by_host - (sums.paths - sums.hosts) * doc_var
    path_var = estimate_variance(between_paths_ss, sums.docs - sums.path_sizes)
    lower_level_ss = (sums.hosts - 1) * doc_var + (
        sums.path_sizes - sums.size_squares / sums.docs
    ) * path_var
    between_hosts_ss = sums.by_host - sums.total**2 / sums.docs - lower_level_ss
    host_var = estimate_variance(
        between_hosts_ss, sums.docs - sums.host_squares / sums.docs
    )
    return DefectRateStats(sums.total / sums.docs, host_var, path_var, doc_var)


def _path_sums(scored: DataFrame, prob_cols: Iterable[str]) -> DataFrame:
    aggs = [count("*").alias("n_docs")]
    for prob_col in prob_cols:
        aggs += [
            F.sum(prob_col).alias(f"{prob_col}_sum"),
            F.sum(col(prob_col) ** 2).alias(f"{prob_col}_squares"),
        ]
    return scored.groupBy("host", "path").agg(*aggs)


def _host_sums(
    paths: DataFrame, rate_stats: Mapping[str, DefectRateStats]
) -> DataFrame:
    aggs = [count("*").alias("n_paths")]
    for prob_col, stats in rate_stats.items():
        precision, weighted_mean = _host_rate_evidence(
            col("n_docs"), col(f"{prob_col}_sum"), stats
        )
        aggs += [
            F.sum(precision).alias(f"{prob_col}_precision"),
            F.sum(weighted_mean).alias(f"{prob_col}_pull"),
        ]
    return paths.groupBy("host").agg(*aggs)


def _host_rate_evidence(
    n_docs: Column, total: Column, stats: DefectRateStats
) -> tuple[Column, Column]:
    """Return the precision of a path's mean as an estimate of the host rate, and the precision-weighted mean."""
    scaled_variance = n_docs * stats.path + stats.document
    return n_docs / scaled_variance, total / scaled_variance


def _site_prior(chance: str, stats: DefectRateStats) -> Column:
    """Return the leave-one-out posterior mean of a path's rate. The document's own evidence is applied later."""
    n_docs = col("n_docs")
    total = col(f"{chance}_sum")
    n_others = n_docs - 1
    others_total = total - col(chance)
    path_precision, path_weighted_mean = _host_rate_evidence(n_docs, total, stats)
    others_precision, others_weighted_mean = _host_rate_evidence(
        n_others, others_total, stats
    )
    precision = col(f"{chance}_precision") - path_precision + others_precision
    weighted_sum = col(f"{chance}_pull") - path_weighted_mean + others_weighted_mean
    host_rate = (stats.mean + stats.host * weighted_sum) / (1 + stats.host * precision)
    path_rate = host_rate + stats.path * (
        others_weighted_mean - others_precision * host_rate
    )
    return least(greatest(path_rate, lit(PRIOR_MARGIN)), lit(1 - PRIOR_MARGIN))


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2
