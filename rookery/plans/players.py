"""Per-player summaries. Games are aggregated before the shuffle to avoid skew from very active players."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    trunc,
    when,
)

from rookery.functions import chess
from rookery.operators.aggregates import score_counts, top_per_group
from rookery.operators.games import filter_valid_eco_games, filter_finished_games
from rookery.operators.joins import attach_key_total
from rookery.operators.sides import (
    games_played,
    get_pairings,
    player_outcomes,
    get_player_sides,
)
from rookery.plans.reports import SIDE_KEYS
from rookery.storage.scratch import store


def outcomes_with_totals(games: DataFrame) -> DataFrame:
    """Return one row per game and side, with its outcome and the player's `games_played` in that colour."""
    sides = player_outcomes(games).select(
        "game_no", *SIDE_KEYS, "win", "loss", "draw", "score"
    )
    totals = store(
        games_played(games).withColumnRenamed("games", "games_played"), "games-played"
    )
    return attach_key_total(sides, totals, SIDE_KEYS)


def player_profiles(games: DataFrame) -> DataFrame:
    """Summarise each player's career: results, score by colour, opponent count, peak rating and date range."""
    sides = get_player_sides(games)
    score_by_color = [
        avg(when(col("color") == color, col("score"))).alias(f"{color}_score")
        for color in ("white", "black")
    ]
    is_valid_opponent = chess.are_distinct_players(col("player"), col("opponent"))
    return sides.groupBy("player").agg(
        count("*").alias("n_games"),
        *score_counts(),
        *score_by_color,
        count_distinct(when(is_valid_opponent, col("opponent"))).alias("opponents"),
        F.max(when(col("elo") > 0, col("elo"))).alias("peak_elo"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )


def monthly_leaderboard(
    games: DataFrame, top: int = 10, min_games: int = 5
) -> DataFrame:
    """Return each month's `top` players by mean score, among those with at least `min_games` finished games."""
    monthly_scores = (
        get_player_sides(filter_finished_games(games).dropna(subset="game_date"))
        .groupBy(trunc("game_date", "month").alias("month"), "player")
        .agg(count("*").alias("n_games"), avg("score").alias("score"))
        .filter(col("n_games") >= min_games)
    )
    ranked = top_per_group(
        monthly_scores, ["month"], [desc("score"), desc("n_games"), "player"], top
    )
    return ranked.select("month", "position", "player", "n_games", "score")


def head_to_head(games: DataFrame) -> DataFrame:
    """Aggregate results for each pair of opponents, regardless of colour. `player_a` sorts before `player_b`."""
    a_score = col("a_score")
    return (
        get_pairings(games)
        .groupBy("player_a", "player_b")
        .agg(
            count("*").alias("n_games"),
            count_if(a_score == 1).alias("a_wins"),
            count_if(a_score == 0).alias("b_wins"),
            count_if(a_score == 0.5).alias("draws"),
            count_if(a_score.isNull()).alias("unfinished"),
            F.max("game_date").alias("last_date"),
        )
    )


def player_repertoire(games: DataFrame, top: int = 3) -> DataFrame:
    """Return the `top` openings per player and colour, with their share of the group's games and mean score."""
    opening_stats = (
        get_player_sides(filter_valid_eco_games(filter_finished_games(games)))
        .groupBy(*SIDE_KEYS, "eco")
        .agg(count("*").alias("n_games"), avg("score").alias("score"))
        .withColumn(
            "share",
            col("n_games") / F.sum("n_games").over(Window.partitionBy(*SIDE_KEYS)),
        )
    )
    ranked = top_per_group(opening_stats, SIDE_KEYS, [desc("n_games"), "eco"], top)
    return ranked.select(*SIDE_KEYS, "position", "eco", "n_games", "share", "score")
