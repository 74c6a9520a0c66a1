"""Per-player time series.

Windows run over daily or monthly aggregates, so partition size is bounded by the date range rather than
the game count. Streaks need every game in order, so they are computed per block and then merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    lead,
    sequence,
    struct,
    unix_date,
    when,
)

from rookery.functions.calendar import is_time_of_day, month_index, month_start
from rookery.operators.aggregates import SCORE_COUNTS, tally_scores
from rookery.operators.games import filter_finished_games
from rookery.operators.rates import RATE_COLUMNS, counts_to_rates
from rookery.operators.runs import longest_runs
from rookery.operators.sides import get_player_sides


def _filter_valid_start_times(games: DataFrame) -> DataFrame:
    return games.filter(col("game_date").isNotNull() & is_time_of_day(col("game_time")))


def player_streaks(games: DataFrame) -> DataFrame:
    """Find each player's longest winning, losing and unbeaten streaks in finished games with a start time.

    Ties on start time are broken by `game_no`, then by score ascending (losses, draws, wins).
    """
    order_cols = ["game_date", "game_time", asc_nulls_last("game_no"), "score"]
    score = col("score")
    streak_conditions = {
        "win_streak": score == 1,
        "loss_streak": score == 0,
        "unbeaten_streak": score > 0,
    }
    sides = get_player_sides(_filter_valid_start_times(filter_finished_games(games)))
    sides = sides.select("player", "game_date", "game_time", "game_no", "score")
    return longest_runs(
        sides, "player", order_cols, streak_conditions
    ).withColumnRenamed("n", "n_games")


def rolling_player_rates(games: DataFrame, days: int = 30) -> DataFrame:
    """Compute rates over a trailing window of `days` days for each player and date with a finished game."""
    sides = get_player_sides(filter_finished_games(games).dropna(subset="game_date"))
    rolling_window = (
        Window.partitionBy("player")
        .orderBy(unix_date("game_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_counts = tally_scores(sides, ["player", "game_date"]).select(
        "player",
        "game_date",
        col("n_games").alias("day_games"),
        F.sum("n_games").over(rolling_window).alias("window_games"),
        *(F.sum(name).over(rolling_window).alias(name) for name in SCORE_COUNTS),
    )
    rates = counts_to_rates(rolling_counts, denominator="window_games")
    return rates.select(
        "player", "game_date", "day_games", "window_games", *RATE_COLUMNS
    )


def month_end_ratings(games: DataFrame) -> DataFrame:
    """Return each player's latest rating in every month from their first to their last rated game.

    Inactive months have `n_games` 0 and a forward-filled rating. Ties on start time are broken
    by taking the highest rating.
    """
    monthly_ratings = (
        get_player_sides(_filter_valid_start_times(games))
        .filter(col("elo") > 0)
        .groupBy("player", month_index(col("game_date")).alias("active_month"))
        .agg(
            count("*").alias("n_games"),
            F.max(struct("game_date", "game_time", "elo")).getField("elo").alias("elo"),
        )
    )
    player_window = Window.partitionBy("player").orderBy("active_month")
    rating_intervals = monthly_ratings.withColumns(
        {
            "last_month": coalesce(
                lead("active_month").over(player_window) - 1, "active_month"
            ),
            "elo_change": col("elo") - lag("elo").over(player_window),
        }
    )
    is_inactive = col("month") > col("active_month")
    return rating_intervals.withColumn(
        "month", explode(sequence("active_month", "last_month"))
    ).select(
        "player",
        month_start(col("month")).alias("month"),
        when(is_inactive, 0).otherwise(col("n_games")).alias("n_games"),
        "elo",
        when(is_inactive, 0).otherwise(col("elo_change")).alias("elo_change"),
    )


def cohort_retention(games: DataFrame) -> DataFrame:
    """Compute active players and retention by first active month (`cohort`) and `months_since` then."""
    player_months = (
        get_player_sides(games.dropna(subset="game_date"))
        .groupBy("player")
        .agg(collect_set(month_index(col("game_date"))).alias("months"))
        .select(
            array_min("months").alias("first_month"), explode("months").alias("month")
        )
    )
    active_counts = player_months.groupBy(
        month_start(col("first_month")).alias("cohort"),
        (col("month") - col("first_month")).alias("months_since"),
    ).agg(count("*").alias("n_players"))
    cohort_size = F.max("n_players").over(Window.partitionBy("cohort"))
    return active_counts.withColumn("retention", col("n_players") / cohort_size)
