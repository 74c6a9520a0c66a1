"""Elo ratings computed from game results only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, lit, zeroifnull

from rookery.functions.calendar import month_index
from rookery.functions.chess import expected_score
from rookery.graph.records import (
    PAIR_COLUMNS,
    explode_by_player,
    head_to_head_records,
    with_lead,
)
from rookery.operators.joins import find_hot_keys
from rookery.storage.scratch import LoopState, store

START_RATING = 1500.0
# A rating changes by at most K_FACTOR per game and MONTHLY_LIMIT per month.
K_FACTOR = 20.0
MONTHLY_LIMIT = 400.0


def rating_replay(games: DataFrame) -> DataFrame:
    """Recompute Elo ratings by replaying results month by month, ignoring the stored ratings.

    All games in a month use the ratings from the start of that month. Returns each player's `n_games`,
    final `rating` and `peak_rating`.
    """
    month = month_index(col("game_date")).alias("month")
    monthly = head_to_head_records(games.dropna(subset="game_date"), month).hint(
        "rebalance", "month"
    )
    records = store(monthly, "monthly-records", "month")
    months = sorted(row.month for row in records.select("month").distinct().collect())
    hot_keys = find_hot_keys(records, PAIR_COLUMNS)

    start_rating = lit(START_RATING)
    players = records.select(explode(array(*PAIR_COLUMNS)).alias("player")).distinct()
    initial_values = {
        "played": lit(0).cast("bigint"),
        "rating": start_rating,
        "peak_rating": start_rating,
    }
    ratings = LoopState(players.withColumns(initial_values), "ratings")

    score_diff = col("points") - col("n_games") * expected_score(col("lead"))
    player_results = explode_by_player(surplus=(score_diff, -score_diff))
    # Merge each player's previous state with the month's results in a single aggregation.
    rating_delta = least(lit(K_FACTOR), MONTHLY_LIMIT / F.sum("n_games")) * F.sum(
        "surplus"
    )
    rating = F.max("rating") + zeroifnull(rating_delta)
    agg_exprs = [
        (F.max("played") + zeroifnull(F.sum("n_games"))).alias("played"),
        rating.alias("rating"),
        greatest(F.max("peak_rating"), rating).alias("peak_rating"),
    ]
    for current_month in months:
        current_ratings = ratings.table.select("player", "rating")
        matchups = with_lead(
            records.filter(col("month") == current_month), current_ratings, hot_keys
        )
        combined = ratings.table.unionByName(
            matchups.select(player_results), allowMissingColumns=True
        )
        ratings.advance(combined.groupBy("player").agg(*agg_exprs))
    return ratings.table.withColumnRenamed("played", "n_games")
