"""Data quality checks for issues in the games table that distort the reports."""

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    count,
    count_distinct,
    explode,
    min_by,
    pandas_udf,
    struct,
    when,
    xxhash64,
)

from rookery.functions.chess import STANDARD_RESULTS, is_known_player
from rookery.functions.moves import closing_result, moves_of
from rookery.functions.text import trim_blanks
from rookery.operators.columns import with_columns_evaluated_once
from rookery.operators.joins import attach_key_total
from rookery.storage.scratch import checkpoint, store

DUPLICATE_CANDIDATE_KEYS = ("white", "black", "game_date", "game_time")


def game_consistency_audit(games: DataFrame) -> DataFrame:
    """Validate tags against the moves and each other, returning one row per game and failed check (`fault`)."""
    movetext = col("movetext")
    result = col("result")
    movetext_result = col("closing")
    parsed_games = with_columns_evaluated_once(
        games,
        {
            "closing": closing_result(movetext),
            "n_moves": array_size(moves_of(movetext)),
        },
    )
    is_standard = result.isNotNull() & result.isin(*STANDARD_RESULTS)
    checks = {
        "bad_result": ~is_standard,
        "result_mismatch": is_standard & (result != movetext_result),
        "no_closing_result": movetext_result.isNull(),
        "ply_mismatch": col("ply_count") != col("n_moves"),
        "self_play": is_known_player(col("white")) & (col("white") == col("black")),
    }
    violation = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return parsed_games.select(
        "game_no", "white", "black", violation.alias("fault")
    ).dropna(subset="fault")


def repeated_games(games: DataFrame) -> DataFrame:
    """Find duplicate games with the same players, start date and time, and moves, ignoring other columns.

    A first pass over four narrow key columns finds duplicate candidates. Only their moves are
    parsed and compared.
    """
    keyed_games = games.dropna(subset=DUPLICATE_CANDIDATE_KEYS).withColumn(
        "occasion", xxhash64(*DUPLICATE_CANDIDATE_KEYS)
    )
    duplicate_keys = store(
        keyed_games.groupBy("occasion").count().where("count > 1"), "occasions"
    )
    candidates = attach_key_total(keyed_games, duplicate_keys, ["occasion"])
    parsed_games = with_columns_evaluated_once(
        candidates, {"moves": array_join(moves_of(col("movetext")), " ")}
    )
    game_counts = (
        parsed_games.where(col("moves") != "")
        .groupBy(*DUPLICATE_CANDIDATE_KEYS, "moves")
        .agg(
            count("*").alias("copies"),
            count_distinct("game_no").alias("n_numbers"),
            count_distinct("result").alias("n_results"),
            F.min("game_no").alias("first_game_no"),
        )
    )
    return game_counts.where("copies > 1")


def _normalize_name(name: Column) -> Column:
    """Trim, NFC-normalise and lower-case a name. Spark has no built-in for Unicode normalisation."""

    @pandas_udf("string")
    def normalize_and_lower(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), na_action="ignore"
        )

    return normalize_and_lower(trim_blanks(name))


def player_name_variants(games: DataFrame) -> DataFrame:
    """Map names that differ only in surrounding whitespace, case or Unicode form to their most common spelling."""
    names = games.select(explode(array("white", "black")).alias("name")).dropna()
    name_counts = names.groupBy("name").agg(count("*").alias("n_sides"))
    normalized = checkpoint(
        name_counts.withColumn("folded", _normalize_name(col("name")))
    )
    spellings = normalized.where(is_known_player(col("folded")))
    name_groups = spellings.groupBy("folded").agg(
        count("*").alias("n_spellings"),
        min_by("name", struct(-col("n_sides"), "name")).alias("main_name"),
        F.sum("n_sides").alias("group_sides"),
    )
    variants = attach_key_total(
        spellings, name_groups.where("n_spellings > 1"), ["folded"]
    )
    return variants.select("name", "main_name", "n_sides", "group_sides")
