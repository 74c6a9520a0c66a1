"""Game outcome statistics, broken down by game attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping_id, pmod, year

from rookery.functions import chess
from rookery.functions.moves import closing_reason
from rookery.operators.aggregates import count_by_key, with_group_share
from rookery.operators.games import (
    classify_result,
    filter_finished_games,
    filter_rated_games,
)


def outcome_share_cube(games: DataFrame) -> DataFrame:
    """Build a cube of outcome counts and shares over year, time control and number of computer players.

    `rolled_up` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively), which distinguishes
    subtotal nulls from nulls in the data.
    """
    dimensions = ["game_year", "time_control", "computers"]
    computer_flags = [
        col(name).eqNullSafe(True).cast("int")
        for name in ("white_is_comp", "black_is_comp")
    ]
    enriched_games = classify_result(games).withColumns(
        {"game_year": year("game_date"), "computers": sum(computer_flags)}
    )
    # Pre-aggregate so that the cube's eightfold row expansion applies to groups rather than games.
    cube = (
        count_by_key(enriched_games, ["outcome", *dimensions])
        .cube("outcome", *dimensions)
        .agg(grouping_id().cast("int").alias("rolled_up"), F.sum("n").alias("n"))
        .filter(col("outcome").isNotNull())
    )
    group_cols = ["rolled_up", *dimensions]
    return with_group_share(cube.select(*group_cols, "outcome", "n"), group_cols)


def rating_gap_outcomes(games: DataFrame, band: int = 50) -> DataFrame:
    """Compute White's actual and expected score, bucketed by White's rating advantage.

    Each bucket has width `band` and lower bound `gap_from`.
    """
    elo_gap = col("white_elo").cast("bigint") - col("black_elo")
    result = col("result")
    return (
        filter_rated_games(filter_finished_games(games))
        .groupBy((elo_gap - pmod(elo_gap, band)).alias("gap_from"))
        .agg(
            count("*").alias("n_games"),
            avg(chess.white_score(result)).alias("white_score"),
            avg((result == chess.DRAW).cast("int")).alias("draw_rate"),
            avg(chess.expected_score(elo_gap)).alias("expected_score"),
        )
    )


def ending_reasons(games: DataFrame) -> DataFrame:
    """Compute closing comment frequencies per standard result. `reason` is null if there is no comment."""
    valid_games = games.filter(col("result").isin(*chess.STANDARD_RESULTS))
    reasons = valid_games.withColumn("reason", closing_reason(col("movetext")))
    return with_group_share(count_by_key(reasons, ["result", "reason"]), ["result"])
