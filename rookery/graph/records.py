"""Head-to-head records: game counts and points per player pair, used to compute ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack

from rookery.operators.games import filter_finished_games
from rookery.operators.joins import salted_join
from rookery.operators.sides import get_pairings

PAIR_COLUMNS = ("player_a", "player_b")


def head_to_head_records(games: DataFrame, *group_cols: Column) -> DataFrame:
    """Aggregate finished games into `n_games` and `player_a`'s `points`, by player pair and `group_cols`."""
    pairs = get_pairings(filter_finished_games(games)).groupBy(
        *PAIR_COLUMNS, *group_cols
    )
    return pairs.agg(count("*").alias("n_games"), F.sum("a_score").alias("points"))


def with_lead(
    records: DataFrame, ratings: DataFrame, hot_keys: Sequence[str]
) -> DataFrame:
    """Add `lead`: `player_a`'s rating minus `player_b`'s, looked up in a (player, rating) table."""
    for join_key in PAIR_COLUMNS:
        records = salted_join(
            records, ratings.toDF(join_key, f"{join_key}_level"), join_key, hot_keys
        )
    return records.withColumn("lead", col("player_a_level") - col("player_b_level"))


def explode_by_player(**column_pairs: tuple[Column, Column]) -> Column:
    """Unpivot each record into one row per `player`, with `n_games` and their value from each column pair."""
    a_cols, b_cols = zip(*column_pairs.values())
    stacked = stack(
        lit(2), "player_a", "n_games", *a_cols, "player_b", "n_games", *b_cols
    )
    return stacked.alias("player", "n_games", *column_pairs)
