"""Predict the probabilities of a White win, a draw and a Black win using multinomial logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rookery.functions.chess import white_score
from rookery.models.features import (
    to_feature_vector,
    build_training_examples,
    pairing_features,
)
from rookery.operators.games import filter_finished_games, filter_rated_games

# Probability columns, ordered by class label. The label is twice White's score.
CHANCES = ("p_black", "p_draw", "p_white")


def fit(games: DataFrame, path: str) -> None:
    """Train on finished games between rated players and save the model to `path`."""
    label = white_score(col("result")) * 2
    train_df = build_training_examples(
        filter_rated_games(filter_finished_games(games)),
        label,
        pairing_features(),
        prior=[0, 1, 2],
    )
    LogisticRegression(family="multinomial", regParam=0.001, tol=1e-4).fit(
        train_df
    ).save(path)


def predict(games: DataFrame, path: str) -> DataFrame:
    """Add `p_black`, `p_draw` and `p_white`, using only the ratings and computer flags."""
    scored = LogisticRegressionModel.load(path).transform(
        games.select("*", to_feature_vector(pairing_features()))
    )
    probs = vector_to_array(col("probability"))
    return scored.select(
        *games.columns,
        *(probs[label].alias(name) for label, name in enumerate(CHANCES))
    )
