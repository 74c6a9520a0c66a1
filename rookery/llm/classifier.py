"""Document classifiers: one logistic regression model per defect, using text statistics and marker words."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    log1p,
    regexp_replace,
    size,
    split,
    sqrt,
    xxhash64,
    zip_with,
)

from rookery.llm.corpus import normalized_words
from rookery.llm.markers import learn_markers, marked_words
from rookery.operators.columns import with_columns_evaluated_once
from rookery.storage.scratch import Workspace

MAX_LABELS = 20_000
RIDGE_PENALTY = 0.3
TOLERANCE = 1e-8


@dataclass(frozen=True)
class DefectModel:
    """Binary classifier for one defect. `base_rate` is the defect's smoothed rate in the training data."""

    markers: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]
    base_rate: float

    def log_odds(self) -> Column:
        """Return the log-odds of the defect for a row produced by `with_features`."""
        features = _feature_values(size(marked_words(self.markers)))
        return sum(
            (weight * value for weight, value in zip(self.weights, features)),
            lit(self.intercept),
        )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> dict[str, DefectModel]:
    """Fit a model for each column of `labels` except `doc_id`, where true or 1 indicates the defect.

    Training uses at most `max_labels` distinct labelled texts, sampled by a hash of `doc_id`. Null labels
    and labels with no matching document are ignored, and conflicting labels for a text are averaged.
    With no examples, or only one class, a model predicts its base rate.
    """
    defects = [name for name in labels.columns if name != "doc_id"]
    targets = [f"target_{i}" for i in range(len(defects))]
    averages = [avg(col(target).cast("double")).alias(target) for target in targets]
    valid_labels = (
        labels.select("doc_id", *defects)
        .toDF("doc_id", *targets)
        .dropna("all", subset=targets)
    )
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(*averages)
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    deduplicated = (
        labelled.groupBy("text")
        .agg(*averages)
        .withColumn("example_id", xxhash64("text"))
    )

    with Workspace(docs.sparkSession, "classifier") as workspace:
        examples = workspace.store(with_features(deduplicated), "examples")
        return {
            defect: _fit_defect_model(
                examples.dropna(subset=target).withColumn("target", col(target)),
                max_labels,
                workspace,
            )
            for defect, target in zip(defects, targets)
        }


def with_features(docs: DataFrame) -> DataFrame:
    """Replace `text` with its distinct words (`vocabulary`) and its character, word and line statistics."""
    text = coalesce("text", lit(""))
    lines = array_remove(split(text, "\n"), "")
    tokenized = with_columns_evaluated_once(
        docs, {"words": normalized_words(text), "lines": lines}
    )
    next_words = F.slice("words", 2, size("words"))
    features = {
        "vocabulary": array_distinct("words"),
        "n_chars": length(text),
        "n_words": size("words"),
        "n_pairs": size(
            array_distinct(zip_with("words", next_words, lambda a, b: F.hash(a, b)))
        ),
        "n_lines": size("lines"),
        "n_distinct_lines": size(array_distinct("lines")),
        "n_upper": _count_chars(text, r"\p{Lu}"),
        "n_digits": _count_chars(text, r"\p{N}"),
        "n_symbols": _count_chars(text, r"[^\p{L}\p{M}\p{N}\s.,]"),
    }
    return with_columns_evaluated_once(tokenized, features).drop(
        "text", "words", "lines"
    )


def _count_chars(text: Column, char_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{char_class}+", ""))


def _feature_values(n_markers: Column) -> list[Column]:
    def safe_ratio(numerator: Column, denominator: Column | str) -> Column:
        return numerator / greatest(denominator, lit(1))

    n_words = col("n_words")
    n_lines = col("n_lines")
    return [
        F.pow(n_words + 1, -0.5),
        log1p(safe_ratio(col("n_chars"), "n_words")),
        safe_ratio(n_words - size("vocabulary"), "n_words"),
        safe_ratio(n_words - col("n_pairs"), "n_words"),
        safe_ratio(n_lines - col("n_distinct_lines"), "n_lines"),
        *(
            sqrt(safe_ratio(col(name), "n_chars"))
            for name in ("n_upper", "n_digits", "n_symbols")
        ),
        log1p(n_markers),
        sqrt(safe_ratio(n_markers, size("vocabulary"))),
    ]


def _fit_defect_model(
    examples: DataFrame, max_rows: int, workspace: Workspace
) -> DefectModel:
    markers, marker_counts = learn_markers(examples, workspace)
    values = marker_counts.select(
        array("target", *_feature_values(col("n_markers"))).alias("values")
    )
    rows = np.array(
        [row[0] for row in values.orderBy(xxhash64("values")).limit(max_rows).collect()]
    )
    if not len(rows):
        return DefectModel((), 0.0, (), 0.5)
    targets, features = rows[:, 0], rows[:, 1:]
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    intercept, *weights = _fit_logistic_regression((features - mean) / scale, targets)
    weights = weights / scale
    base_rate = (targets.sum() + 0.5) / (len(targets) + 1)
    unscaled_intercept = float(intercept - mean @ weights)
    return DefectModel(
        markers, unscaled_intercept, tuple(weights.tolist()), float(base_rate)
    )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the intercept and ridge-penalised weights on centred features using Newton's method.

    A pseudo-observation at the origin with target 0.5 keeps the intercept finite on single-class data.
    """
    design = np.pad(
        np.pad(features, ((0, 1), (0, 0))), ((0, 0), (1, 0)), constant_values=1
    )
    targets = np.append(targets, 0.5)
    penalty = np.diag([0.0] + [RIDGE_PENALTY] * features.shape[1])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + weights @ penalty @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T @ (design * (probabilities * (1 - probabilities))[:, None])
            + penalty
        )
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + penalty @ weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < TOLERANCE:
            return weights - step
        weights = weights - step
