"""Jobs for model training and batch inference on games tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rookery.models import computers, forecast, length, opening_codes, outcome, styles
from rookery.storage.files import require_paths_absent, write_table
from rookery.storage.scratch import checkpoint


class ModelKind(NamedTuple):
    """A model's `fit` and `predict` functions, plus a `summarize` aggregation for player-level models."""

    fit: Callable[[DataFrame, str], None]
    predict: Callable[[DataFrame, str], DataFrame]
    summarize: Callable[[DataFrame], DataFrame] | None = None

    def rows(self, games: DataFrame) -> DataFrame:
        """Prepare the input DataFrame for `fit` and `predict`."""
        return checkpoint(self.summarize(games)) if self.summarize else games


MODEL_KINDS = {
    "outcome": ModelKind(outcome.fit, outcome.predict),
    "length": ModelKind(length.fit, length.predict),
    "opening-codes": ModelKind(opening_codes.fit, opening_codes.predict),
    "computers": ModelKind(
        computers.fit, computers.predict, computers.summarize_players
    ),
    "styles": ModelKind(styles.fit, styles.predict, styles.family_shares),
    "forecast": ModelKind(forecast.fit, forecast.predict),
}


def fit_model(spark: SparkSession, games: str, output: str, kind: str) -> None:
    """Train a model on a games table and save it."""
    require_paths_absent(spark, output)
    MODEL_KINDS[kind].fit(MODEL_KINDS[kind].rows(spark.read.parquet(games)), output)


def apply_model(
    spark: SparkSession, games: str, output: str, kind: str, model: str
) -> DataFrame:
    """Apply a saved model to a games table and write its per-game or per-player predictions."""
    require_paths_absent(spark, output)
    return write_table(
        MODEL_KINDS[kind].predict(
            MODEL_KINDS[kind].rows(spark.read.parquet(games)), model
        ),
        output,
    )
