"""ML queries that train a model on earlier games, save and reload it, and score the remaining data.

Models are saved to `save_model`, which must not already exist, for later use with `apply-model`.
If it is omitted, they are saved to the scratch directory.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rookery.functions.chess import is_opening_code
from rookery.models import (
    computers,
    forecast,
    length,
    neighbors,
    opening_codes,
    outcome,
    styles,
)
from rookery.operators.games import filter_finished_games, filter_rated_games
from rookery.sources.tables import read_table
from rookery.storage.files import require_paths_absent
from rookery.storage.scratch import checkpoint, new_scratch_path

# Inclusive holdout start dates. Games are split by game date, players by the date of their first game.
HELD_OUT_GAMES = date(2023, 7, 1)
HELD_OUT_PLAYERS = date(2023, 1, 1)


def _resolve_model_path(spark: SparkSession, chosen: str | None, label: str) -> str:
    require_paths_absent(spark, chosen)
    return chosen or new_scratch_path(spark, label)


def _is_before_holdout() -> Column:
    return col("game_date") < HELD_OUT_GAMES


def outcome_prediction(
    spark: SparkSession, tables: str, save_model: str | None = None
) -> DataFrame:
    """Predict pre-game outcome probabilities for holdout games, with actual results for evaluation."""
    games = filter_rated_games(
        filter_finished_games(read_table(spark, tables, "games"))
    )
    path = _resolve_model_path(spark, save_model, "outcome-model")
    outcome.fit(games.filter(_is_before_holdout()), path)
    return outcome.predict(games.filter(~_is_before_holdout()), path).select(
        "game_no", "white_elo", "black_elo", "result", "p_white", "p_draw", "p_black"
    )


def game_length_prediction(
    spark: SparkSession, tables: str, save_model: str | None = None
) -> DataFrame:
    """Predict holdout game lengths from pre-game features, with actual lengths for evaluation."""
    games = length.filter_valid_length_games(read_table(spark, tables, "games"))
    path = _resolve_model_path(spark, save_model, "length-model")
    length.fit(games.filter(_is_before_holdout()), path)
    predictions = length.predict(games.filter(~_is_before_holdout()), path)
    return predictions.select("game_no", "time_control", "ply_count", "predicted_ply")


def opening_code_prediction(
    spark: SparkSession, tables: str, save_model: str | None = None
) -> DataFrame:
    """Impute missing ECO codes from the moves. Holdout games are also scored, for evaluation."""
    games = read_table(spark, tables, "games")
    is_training = (_is_before_holdout() & is_opening_code(col("eco"))).eqNullSafe(True)
    path = _resolve_model_path(spark, save_model, "opening-book")
    opening_codes.fit(games.filter(is_training), path)
    return opening_codes.predict(games.filter(~is_training), path).select(
        "game_no", "eco", "predicted_eco"
    )


def computer_player_detection(
    spark: SparkSession, tables: str, save_model: str | None = None
) -> DataFrame:
    """Score how likely each recent account is to be an engine, to select accounts for review."""
    players = checkpoint(
        computers.summarize_players(read_table(spark, tables, "games"))
    )
    is_training = col("first_date") < HELD_OUT_PLAYERS
    path = _resolve_model_path(spark, save_model, "computer-model")
    computers.fit(players.filter(is_training), path)
    return computers.predict(players.filter(~is_training), path).select(
        "player", "n_games", "is_comp", "p_comp"
    )


def player_style_clusters(
    spark: SparkSession, tables: str, save_model: str | None = None
) -> DataFrame:
    """Group frequent players into five clusters by opening preference."""
    shares = checkpoint(styles.family_shares(read_table(spark, tables, "games")))
    path = _resolve_model_path(spark, save_model, "style-model")
    styles.fit(shares, path)
    return styles.predict(shares, path)


def opening_forecast(
    spark: SparkSession, tables: str, save_model: str | None = None
) -> DataFrame:
    """Predict five likely openings per frequent player, blending their history with that of all players."""
    path = _resolve_model_path(spark, save_model, "forecast-model")
    forecast.fit(read_table(spark, tables, "games").filter(_is_before_holdout()), path)
    return forecast.predict_openings(spark, path)


def similar_repertoires(spark: SparkSession, tables: str) -> DataFrame:
    """Find up to five nearest neighbours for each frequent player by opening repertoire."""
    return neighbors.similar_repertoires(read_table(spark, tables, "games"))
