"""Predict game length in plies (half-moves) using ridge regression."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from rookery.models.features import (
    to_feature_vector,
    clock_features,
    build_training_examples,
    pairing_features,
)
from rookery.operators.games import filter_finished_games, filter_rated_games

TYPICAL_PLY = 70
# Ply counts above this limit are treated as data errors.
MAX_PLY = 1000


def _features() -> list[Column]:
    return [*pairing_features(), *clock_features()]


def filter_valid_length_games(games: DataFrame) -> DataFrame:
    """Return finished games between rated players with a ply count between 0 and `MAX_PLY`."""
    return filter_rated_games(filter_finished_games(games)).filter(
        col("ply_count").between(0, MAX_PLY)
    )


def fit(games: DataFrame, path: str) -> None:
    """Train in a single pass on the output of `filter_valid_length_games` and save the model to `path`."""
    train_df = build_training_examples(
        filter_valid_length_games(games),
        col("ply_count"),
        _features(),
        prior=[TYPICAL_PLY],
    )
    LinearRegression(solver="normal", regParam=0.5).fit(train_df).save(path)


def predict(games: DataFrame, path: str) -> DataFrame:
    """Add `predicted_ply`, using only the ratings, computer flags and time control."""
    scored = LinearRegressionModel.load(path).transform(
        games.select("*", to_feature_vector(_features()))
    )
    return scored.select(
        *games.columns, greatest("prediction", lit(0.0)).alias("predicted_ply")
    )
