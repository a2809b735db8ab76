"""Quality scoring with hierarchical empirical Bayes.

A logistic classifier converts a document's text statistics into evidence: the log-likelihood ratio of good to bad.
The prior comes from the document's site. Each path's rate of good documents follows a beta distribution centred on
its host's rate, which in turn follows one centred on the global rate. Prior strengths are estimated from the corpus
by the method of moments. Small sites are therefore shrunk towards the global prior, large sites are dominated by
their own data, and the site has no effect if rates do not vary between sites.

Site totals use partial aggregation, and only single rows of moments are collected to the driver. Large sites are
salted to avoid skew when documents are joined to their priors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    when,
)

from tillmart.llm.text_statistics import (
    COUNT_COLUMNS,
    SIGNALS,
    collect_labelled_signals,
    signal,
    with_text_counts,
)
from tillmart.operators.hot_keys import WIDE_ROW_HOT_KEY_THRESHOLD, salted_lookup
from tillmart.sources.workspace import materialize

L2_PENALTY = 0.3
NEWTON_STEPS = 25
# Clip probabilities and correlations this far from 0 and 1, so that evidence can always override a prior.
PROBABILITY_EPSILON = 1e-6


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression coefficients for the text signals, and the base log-odds of a good training example."""

    weights: dict[str, float]
    intercept: float
    base_log_odds: float


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityClassifier:
    """Fit a ridge logistic regression on at most ``max_examples`` documents with a ``quality`` in ``labels``.

    If either class has no examples, the classifier assigns zero evidence to every text.
    """
    signals, is_good = collect_labelled_signals(docs, labels, max_examples)
    base_log_odds = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))
    if is_good.all() or not is_good.any():
        return QualityClassifier({}, base_log_odds, base_log_odds)

    mean = signals.mean(axis=0)
    std = np.maximum(signals.std(axis=0), 0.01)
    design_matrix = np.column_stack([np.ones(len(is_good)), (signals - mean) / std])
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + L2_PENALTY * np.eye(len(coefficients))
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (is_good - probs) - L2_PENALTY * coefficients
        )
    weights = coefficients[1:] / std
    return QualityClassifier(
        dict(zip(SIGNALS, weights.tolist())),
        float(coefficients[0] - weights @ mean),
        base_log_odds,
    )


def with_evidence(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``text_score``, the probability of being good given only ``text``, and the log-likelihood ratio ``evidence``.

    Both are null if the text is null or has no words. Existing output columns are overwritten, and any columns
    listed in ``COUNT_COLUMNS`` are dropped.
    """
    terms = (weight * signal(name) for name, weight in classifier.weights.items())
    log_odds = when(col("n_words") > 0, sum(terms, lit(classifier.intercept)))
    output_columns = {
        "text_score": _sigmoid(log_odds),
        "evidence": log_odds - classifier.base_log_odds,
    }
    return with_text_counts(docs).withColumns(output_columns).drop(*COUNT_COLUMNS)


def with_pooled_quality(
    scored_df: DataFrame, host: Column, path: Column, min_score: float = 0.5
) -> DataFrame:
    """Combine the output of ``with_evidence`` with a prior estimated from the other documents of the same site.

    Adds or overwrites ``site_prior``, the posterior ``score`` and ``kept``. The input is not materialized and is
    scanned twice, once for the site totals. For web pages, pass ``url_host`` and ``url_section`` of their URL.

    Priors are leave-one-out: a document is excluded from its own prior, and a path from the host rate it is shrunk
    towards. A null host or path is treated as a regular key. Rows with null evidence score 0 and do not contribute
    to any prior. Duplicate rows are all counted and preserved. The ``min_score`` threshold is inclusive.
    """
    site_key = struct(host.alias("host"), path.alias("path"))
    path_stats = scored_df.groupBy(site_key.alias("site")).agg(
        count("*").alias("rows"),
        count("text_score").cast("double").alias("n"),
        F.sum("text_score").alias("good"),
    )
    path_stats = materialize(path_stats, "paths")
    priors_df, path_strength = _compute_path_priors(path_stats.where("n > 0"))
    joined_df = salted_lookup(
        scored_df,
        site_key,
        priors_df,
        "site_prior",
        WIDE_ROW_HOT_KEY_THRESHOLD,
        path_stats.select("site", "rows"),
    )

    site_stats = col("site_prior")
    evidence = col("evidence")
    leave_one_out_totals = site_stats["good"] - col("text_score"), site_stats["n"] - 1
    prior = _clip_probability(
        _posterior_mean(*leave_one_out_totals, site_stats["host_share"], path_strength)
    )
    score = when(evidence.isNull(), 0.0).otherwise(
        _sigmoid(evidence + log(prior / (1 - prior)))
    )
    output_columns = {
        "site_prior": when(evidence.isNotNull(), prior),
        "score": score,
        "kept": score >= min_score,
    }
    return joined_df.withColumns(output_columns)


def _compute_path_priors(path_stats: DataFrame) -> tuple[DataFrame, float]:
    """Return each path's totals with its host's leave-one-out posterior rate, and the prior strength of that rate."""
    path_stats = path_stats.withColumn("host", struct("site.host"))
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    total_count, good_count = path_stats.agg(F.sum("n"), F.sum("good")).first()
    total_count, global_rate = total_count or 1.0, (
        good_count / total_count if total_count else 0.5
    )
    host_strength = _estimate_prior_strength(
        host_stats.select("host_n", "host_good", lit(total_count), lit(global_rate))
    )

    path_stats = path_stats.join(host_stats, "host")
    path_strength = _estimate_prior_strength(
        path_stats.selectExpr("n", "good", "host_n", "host_good / host_n")
    )
    leave_one_out_totals = col("host_good") - col("good"), col("host_n") - col("n")
    host_rate = _posterior_mean(
        *leave_one_out_totals, lit(global_rate), host_strength
    ).alias("host_share")
    return (
        materialize(path_stats.select("site", "n", "good", host_rate), "priors"),
        path_strength,
    )


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the prior strength as a pseudo-count, given rows of (size, good count, parent size, parent rate).

    Sampling noise explains part of the variance of group rates around their parent rates. The excess is attributed
    to intraclass correlation, which is 1 / (k + 1) for a beta prior of strength k.
    """
    moments = group_stats.toDF("n", "good", "parent_n", "share").selectExpr(
        "sum(n * pow(good / n - share, 2) - share * (1 - share) * (1 - n / parent_n))",
        "sum(share * (1 - share) * (1 - n / parent_n) * (n - 1))",
    )
    excess_variance, normalizer = moments.first()
    correlation = excess_variance / normalizer if normalizer else 0.0
    return 1 / min(max(correlation, PROBABILITY_EPSILON), 1 - PROBABILITY_EPSILON) - 1


def _posterior_mean(
    good_count: Column, size: Column, prior_mean: Column, prior_strength: float
) -> Column:
    return (good_count + prior_strength * prior_mean) / (size + prior_strength)


def _clip_probability(probability: Column) -> Column:
    return least(
        greatest(probability, lit(PROBABILITY_EPSILON)), lit(1 - PROBABILITY_EPSILON)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
