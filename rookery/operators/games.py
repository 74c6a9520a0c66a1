"""Operators that parse, classify, filter and validate games."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    explode,
    lit,
    nullif,
    sequence,
    size,
    when,
)

from rookery.functions import chess
from rookery.functions.moves import opening_moves
from rookery.functions.pgn import GAME_COLUMNS, parse_game_column
from rookery.operators.columns import with_columns_evaluated_once

REPORT_FIELDS = ("white", "black", "ply_count", "result")


def parse_games(
    df: DataFrame, col: str = "pgn", columns: Sequence[str] = GAME_COLUMNS
) -> DataFrame:
    """Add typed columns of the games table by parsing the PGN text of one game per row.

    Only the requested `columns` are parsed. Invalid values become null instead of raising an error.
    """
    return with_columns_evaluated_once(
        df, {name: parse_game_column(F.col(col), name) for name in columns}
    )


def classify_result(
    games: DataFrame, other: Literal["keep", "star_as_draw"] = "keep"
) -> DataFrame:
    """Add `outcome`: `White`, `Black` or `Draw` for a finished game.

    With `keep`, any other reportable result is used as is. With `star_as_draw`, `*` counts as a draw.
    Games without an outcome are dropped.
    """
    result = F.col("result")
    if other == "keep":
        has_outcome = chess.is_reportable_result(result)
        fallback = result
    elif other == "star_as_draw":
        has_outcome = result.isin(*chess.STANDARD_RESULTS)
        fallback = lit(chess.OUTCOMES[chess.DRAW])
    else:
        raise ValueError(f"other must be 'keep' or 'star_as_draw', not {other!r}")
    return games.filter(has_outcome).withColumn(
        "outcome", coalesce(chess.result_to_outcome(result), fallback)
    )


def filter_finished_games(games: DataFrame) -> DataFrame:
    """Keep the games that were won or drawn."""
    return games.filter(chess.is_finished(F.col("result")))


def filter_valid_eco_games(games: DataFrame) -> DataFrame:
    """Keep the games with a valid ECO code. There are only 500 codes, so a window over them is bounded."""
    return games.filter(chess.is_opening_code(F.col("eco")))


def filter_rated_games(games: DataFrame) -> DataFrame:
    """Keep the games in which both sides have a rating. Null and 0 mean unrated."""
    return games.filter((F.col("white_elo") > 0) & (F.col("black_elo") > 0))


def opening_positions(games: DataFrame, depth: int, from_depth: int = 1) -> DataFrame:
    """Explode each game into one row per `depth` reached, up to the limit, with its opening `moves`.

    Games without moves are dropped.
    """
    openings = with_columns_evaluated_once(
        games, {"moves": opening_moves(F.col("movetext"), depth)}
    )
    depths = sequence(lit(from_depth), size("moves"))
    return openings.filter(size("moves") > 0).withColumn("depth", explode(depths))


def with_rejection_reason(
    games: DataFrame, required_cols: Sequence[str] = REPORT_FIELDS
) -> DataFrame:
    """Add `reason`: a comma-separated list of the required columns that are null, or null if none are."""
    missing_cols = concat_ws(
        ",", *(when(F.col(name).isNull(), name) for name in required_cols)
    )
    return games.withColumn("reason", nullif(missing_cols, lit("")))


def split_malformed(
    games: DataFrame, required_cols: Sequence[str] = REPORT_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Split games into valid rows (no null required columns) and rejected rows with their `reason`."""
    validated = with_rejection_reason(games, required_cols)
    is_valid = F.col("reason").isNull()
    return validated.filter(is_valid).drop("reason"), validated.filter(~is_valid)
