"""Operators that reshape games into per-player rows. A side is one player's record of a game."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from rookery.functions import chess
from rookery.operators.games import filter_finished_games

# Maps each side column to its source columns in the games table, for White and for Black.
_SIDE_COLUMNS = {
    "player": ("white", "black"),
    "opponent": ("black", "white"),
    "elo": ("white_elo", "black_elo"),
    "opponent_elo": ("black_elo", "white_elo"),
    "is_comp": ("white_is_comp", "black_is_comp"),
}


def explode_sides(games: DataFrame) -> DataFrame:
    """Explode each game into two rows, adding `color`, `score` (null if unfinished), `player` and `opponent`.

    `elo`, `opponent_elo` and `is_comp` are also added if their source columns are present.
    """
    is_white = col("color") == "white"
    columns = {
        name: when(is_white, col(white_source)).otherwise(col(black_source))
        for name, (white_source, black_source) in _SIDE_COLUMNS.items()
        if {white_source, black_source} <= set(games.columns)
    }
    white_score = chess.white_score(col("result"))
    columns["score"] = when(is_white, white_score).otherwise(1 - white_score)
    return games.withColumn("color", explode(lit(["white", "black"]))).withColumns(
        columns
    )


def get_player_sides(games: DataFrame) -> DataFrame:
    """Return the sides with a known player, whose name is not null, empty or `?`."""
    return explode_sides(games).filter(chess.is_known_player(col("player")))


def player_outcomes(games: DataFrame) -> DataFrame:
    """Return the sides of games with a reportable result, adding `win`, `loss` and `draw` as 0/1 flags.

    All three are 0 for an unfinished game. Null player names are dropped, but empty names are kept.
    """
    sides = explode_sides(games.filter(chess.is_reportable_result(col("result"))))
    flags = {
        name: col("score").eqNullSafe(points).cast("int")
        for name, points in (("win", 1.0), ("loss", 0.0), ("draw", 0.5))
    }
    return sides.filter(col("player").isNotNull()).withColumns(flags)


def player_scores(games: DataFrame) -> DataFrame:
    """Return the sides of finished games with a non-null `player`, each with a `score` of 1, 0.5 or 0."""
    return explode_sides(filter_finished_games(games)).filter(col("player").isNotNull())


def games_played(games: DataFrame) -> DataFrame:
    """Count `games` per `player` and `color`, including unfinished games."""
    return (
        player_outcomes(games).groupBy("player", "color").agg(count("*").alias("games"))
    )


def player_keys(df: DataFrame, black_label: str = "black") -> DataFrame:
    """Add each side's report `key`: `player` and the color label, separated by a space."""
    label = when(col("color") == "black", black_label).otherwise(col("color"))
    return df.withColumn("key", concat("player", lit(" "), label))


def get_pairings(games: DataFrame) -> DataFrame:
    """Return the games between two distinct players, with the pair normalized regardless of color.

    Adds the names in byte order as `player_a` and `player_b`, and `a_score` (null if unfinished).
    """
    white, black = col("white"), col("black")
    white_score = chess.white_score(col("result"))
    return games.filter(chess.are_distinct_players(white, black)).withColumns(
        {
            "player_a": least(white, black),
            "player_b": greatest(white, black),
            "a_score": when(white < black, white_score).otherwise(1 - white_score),
        }
    )
