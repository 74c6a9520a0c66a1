"""Per-player hypothesis tests with multiple testing correction."""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    least,
    pandas_udf,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from rookery.functions.chess import are_distinct_players
from rookery.operators.games import filter_finished_games
from rookery.operators.joins import attach_key_total, attach_total
from rookery.operators.ordering import with_running_aggregate
from rookery.operators.sides import explode_sides
from rookery.storage.scratch import store

# Smaller p-values lose precision as doubles and are reported as 0.
MIN_P_VALUE = 1e-300


def color_advantage_tests(games: DataFrame, min_games: int = 10) -> DataFrame:
    """Test whether each player's mean score differs between White and Black, using a pooled-variance z-test.

    Only players with at least `min_games` finished games in each colour, excluding self-play, are tested.
    """
    sides = explode_sides(
        filter_finished_games(games).where(
            are_distinct_players(col("white"), col("black"))
        )
    )
    score = col("score")
    is_white = col("color") == "white"
    player_stats = sides.groupBy("player").agg(
        count_if(is_white).alias("white_games"),
        count_if(~is_white).alias("black_games"),
        (avg(when(is_white, score)) - avg(when(~is_white, score))).alias("score_gap"),
        # Sums of 0.5 and 0.25 are exact in floating point, so identical results give identical variances
        # and constant scores give exactly 0.
        try_divide(
            F.sum(score * score) - F.sum(score) * avg(score), count("*") - 1
        ).alias("variance"),
    )
    standard_error = sqrt(
        col("variance") * (1 / col("white_games") + 1 / col("black_games"))
    )
    eligible = player_stats.where(least("white_games", "black_games") >= min_games)
    eligible = eligible.withColumn(
        "z", zeroifnull(try_divide("score_gap", standard_error))
    ).drop("variance")
    return with_q_values(eligible.withColumn("p_value", _two_sided_p_value(col("z"))))


def with_q_values(tests: DataFrame) -> DataFrame:
    """Add `q_value`, the `p_value` adjusted for the false discovery rate (Benjamini and Hochberg, 1995)."""
    tests = store(tests, "tests")
    ranked = with_running_aggregate(
        tests.groupBy("p_value").count(), ["p_value"], F.sum, "count", "rank"
    )
    ranked = attach_total(ranked, tests.agg(count("*").alias("n_tests")))
    scaled = ranked.withColumn("rate", col("p_value") * col("n_tests") / col("rank"))
    q_values = with_running_aggregate(
        scaled, [desc("p_value")], F.min, "rate", "q_value"
    )
    return attach_key_total(
        tests, q_values.select("p_value", "count", "q_value"), ["p_value"]
    ).drop("count")


def _two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of a z-score. Uses a pandas UDF because Spark has no built-in `erfc`."""

    @pandas_udf("double")
    def compute_p_values(z_scores: pd.Series) -> pd.Series:
        p_values = (z_scores.abs() / math.sqrt(2)).map(math.erfc)
        return p_values.where(p_values >= MIN_P_VALUE, 0.0)

    return compute_p_values(z)
