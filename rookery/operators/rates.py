"""Operators that convert counts to rates, then round or format them."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, try_divide

from rookery.functions.numbers import format_decimal, half_even, half_up

RATE_COLUMN_BY_COUNT = {"wins": "win_rate", "losses": "loss_rate", "draws": "draw_rate"}
RATE_COLUMNS = tuple(RATE_COLUMN_BY_COUNT.values())


def counts_to_rates(
    df: DataFrame,
    cols: Mapping[str, str] = RATE_COLUMN_BY_COUNT,
    denominator: str | None = None,
) -> DataFrame:
    """Add a rate for each count in `cols`, which maps count columns to rate columns.

    Counts are divided by the `denominator` column, or by their sum by default. Division by zero gives null.
    """
    total = col(denominator) if denominator else sum(col(name) for name in cols)
    return df.withColumns(
        {rate_col: try_divide(count_col, total) for count_col, rate_col in cols.items()}
    )


def round_half_up(df: DataFrame, cols: Iterable[str], places: int = 2) -> DataFrame:
    """Round columns using half-up rounding: 5/8 becomes 0.63."""
    return df.withColumns({name: half_up(col(name), places) for name in cols})


def round_half_even(df: DataFrame, cols: Iterable[str], places: int = 2) -> DataFrame:
    """Round columns using half-even rounding: 5/8 becomes 0.62."""
    return df.withColumns({name: half_even(col(name), places) for name in cols})


def format_decimals(
    df: DataFrame, cols: Iterable[str], places: int, suffix: str = ""
) -> DataFrame:
    """Format columns with at most `places` decimals and no trailing zeros: `0.5`, `1`, `12.5%`."""
    return df.withColumns(
        {name: concat(format_decimal(col(name), places), lit(suffix)) for name in cols}
    )
