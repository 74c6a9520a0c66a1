"""Standard reports: game outcomes, player rates, game length distribution and word counts.

The game reports need only the columns `white`, `black`, `ply_count` and `result`. Games are not
deduplicated. The optional `weight` column holds the number of games each row represents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.aggregates import count_by_key, tally_scores, with_share
from rookery.operators.games import classify_result
from rookery.operators.rates import (
    RATE_COLUMNS,
    counts_to_rates,
    round_half_even,
    round_half_up,
)
from rookery.operators.sides import player_outcomes, player_scores
from rookery.operators.text import tokenize

SIDE_KEYS = ("player", "color")


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """Count occurrences (`n`) of each `word`, preserving case and punctuation."""
    return count_by_key(tokenize(df.select(col), col).toDF("word"), ["word"])


def result_counts(games: DataFrame, weight: str | None = None) -> DataFrame:
    """Count games (`n`) per `outcome`, treating `*` as a draw and excluding other unfinished games."""
    return count_by_key(classify_result(games, "star_as_draw"), ["outcome"], weight)


def count_by_outcome(games: DataFrame, weight: str | None = None) -> DataFrame:
    """Count games (`n`) per `outcome`, keeping each unfinished result, such as `*`, as its own outcome."""
    return count_by_key(classify_result(games), ["outcome"], weight)


def with_rounded_share(counts: DataFrame) -> DataFrame:
    """Add each row's `share` of the total `n`, rounded to two decimal places."""
    return round_half_even(with_share(counts), ["share"])


def result_share(games: DataFrame) -> DataFrame:
    """Return `count_by_outcome` with each outcome's `share` of all results."""
    return with_rounded_share(count_by_outcome(games))


def filter_has_finished_games(counts: DataFrame) -> DataFrame:
    """Filter a `tally_scores` result to rows with at least one win, loss or draw."""
    return counts.filter(F.col("wins") + F.col("losses") + F.col("draws") > 0)


def with_rates_over_all_games(counts: DataFrame) -> DataFrame:
    """Add rates, rounded half-even, to a `tally_scores` result, dropping keys without a finished game."""
    return round_half_even(
        counts_to_rates(filter_has_finished_games(counts), denominator="n_games"),
        RATE_COLUMNS,
    )


def with_rates_over_finished_games(counts: DataFrame) -> DataFrame:
    """Add rates, rounded half-up, to a `tally_scores` result."""
    return round_half_up(counts_to_rates(counts), RATE_COLUMNS)


def player_rates(games: DataFrame) -> DataFrame:
    """Compute win, loss and draw rates per player and colour.

    The denominator includes unfinished games, so the rates can sum to less than 1.
    """
    return with_rates_over_all_games(
        tally_scores(player_outcomes(games), SIDE_KEYS)
    ).select(*SIDE_KEYS, *RATE_COLUMNS)


def player_rates_finished(games: DataFrame) -> DataFrame:
    """Compute win, loss and draw rates per player and colour over finished games."""
    return with_rates_over_finished_games(
        tally_scores(player_scores(games), SIDE_KEYS)
    ).select(*SIDE_KEYS, *RATE_COLUMNS)


def ply_counts(games: DataFrame) -> DataFrame:
    """Count games (`n`) per `ply_count`, regardless of result."""
    return count_by_key(games.filter(F.col("ply_count") >= 0), ["ply_count"])


def with_percent(histogram: DataFrame) -> DataFrame:
    """Add `pct`, each row's percentage of the total `n`, rounded to four decimal places."""
    percentages = with_share(histogram, scale=100).withColumnRenamed("share", "pct")
    return round_half_even(percentages, ["pct"], places=4)


def ply_distribution(games: DataFrame) -> DataFrame:
    """Compute the percentage (`pct`) of games at each `ply_count`, among games with a valid length."""
    return with_percent(ply_counts(games)).drop("n")
