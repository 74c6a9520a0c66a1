"""Expressions for parsing, rounding and formatting numbers.

The reports use two rounding modes, both applied to the binary value of a double. Spark's `round` and
`bround` use its shortest decimal representation instead, so results differ for fractions like 1/40.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    regexp_extract,
    rint,
    signum,
    when,
)

# Multiplier for splitting a double into high and low parts of at most 26 bits each (Dekker, 1971).
_SPLITTER = float(2**27 + 1)


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse `text` as an unsigned integer. Return null unless it is all ASCII digits and fits `data_type`."""
    return regexp_extract(text, r"\A[0-9]++\z", 0).try_cast(data_type)


def half_up(value: Column, places: int) -> Column:
    """Round to `places` decimals by scaling, rounding half-up and scaling back: 5/8 gives 0.63."""
    scale = float(10**places)
    return floor(value * scale + 0.5) / scale


def half_even(value: Column, places: int) -> Column:
    """Round the exact binary value, ties to even: 5/8 gives 0.62, but 1/40 gives 0.03.

    Scaling can introduce a false tie. The floating-point error of that multiplication is computed
    exactly (for up to 11 places) and used as the tiebreaker.
    """
    scale = float(10**places)
    scaled = value * scale
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    tiebreaker = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) * 0.25
    ).otherwise(0.0)
    return rint(scaled + tiebreaker) / scale


def format_decimal(value: Column, places: int) -> Column:
    """Format `value` with at most `places` decimals, rounded half-even, without trailing zeros."""
    pattern = "0." + "#" * places if places else "0"
    return call_function("format_number", half_even(value, places), lit(pattern))
