"""Detect computer accounts using logistic regression on per-player game statistics.

Computers tend to have high ratings, play long games and rarely lose on time.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expm1,
    log1p,
    tanh,
    when,
)

from rookery.functions.moves import closing_reason
from rookery.models.features import (
    TYPICAL_RATING,
    to_feature_vector,
    build_training_examples,
    scale_rating_difference,
)
from rookery.models.length import TYPICAL_PLY
from rookery.operators.aggregates import score_counts
from rookery.operators.sides import get_player_sides


def summarize_players(games: DataFrame) -> DataFrame:
    """Aggregate games with a non-null date to one row per player, with model inputs and label `is_comp`."""
    lost_on_time = (col("score") == 0) & closing_reason(col("movetext")).contains(
        "time"
    )
    return (
        get_player_sides(games.dropna(subset="game_date"))
        .groupBy("player")
        .agg(
            count("*").alias("n_games"),
            F.min("game_date").alias("first_date"),
            bool_or(col("is_comp").eqNullSafe(True)).alias("is_comp"),
            avg(when(col("elo") > 0, col("elo"))).alias("mean_elo"),
            expm1(avg(log1p("ply_count"))).alias("usual_ply"),
            *score_counts(),
            count_if(lost_on_time).alias("time_losses"),
        )
    )


def _features() -> list[Column]:
    wins = col("wins")
    losses = col("losses")
    time_losses = col("time_losses")
    return [
        scale_rating_difference(col("mean_elo") - TYPICAL_RATING),
        col("mean_elo").isNull(),
        (wins - losses) / (wins + losses + 4),
        tanh(col("usual_ply") / TYPICAL_PLY - 1),
        time_losses / (losses + 1),
        when(time_losses == 0, log1p(losses)),
    ]


def fit(players: DataFrame, path: str) -> None:
    """Train on the output of `summarize_players` and save the model to `path`."""
    train_df = build_training_examples(
        players, col("is_comp"), _features(), prior=[0, 1]
    )
    LogisticRegression(regParam=0.001, tol=1e-4).fit(train_df).save(path)


def predict(players: DataFrame, path: str) -> DataFrame:
    """Add `p_comp`, the probability that a player is a computer, to the output of `summarize_players`."""
    scored = LogisticRegressionModel.load(path).transform(
        players.select("*", to_feature_vector(_features()))
    )
    return scored.select(
        *players.columns, vector_to_array(col("probability"))[1].alias("p_comp")
    )
