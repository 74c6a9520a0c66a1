"""Expressions for chess results, players, ratings, openings and time controls."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    lit,
    regexp_extract,
    substring,
    when,
)

WHITE_WIN = "1-0"
BLACK_WIN = "0-1"
DRAW = "1/2-1/2"
UNFINISHED = "*"
STANDARD_RESULTS = (WHITE_WIN, BLACK_WIN, DRAW, UNFINISHED)

# Report labels for the results of finished games.
OUTCOMES = {WHITE_WIN: "White", BLACK_WIN: "Black", DRAW: "Draw"}

OPENING_FAMILIES = "ABCDE"
N_OPENING_CODES = 100 * len(OPENING_FAMILIES)


def is_finished(result: Column) -> Column:
    """Check whether `result` exactly matches a win for either side or a draw."""
    return result.isin(*OUTCOMES)


def is_decisive(result: Column) -> Column:
    """Check whether `result` exactly matches a win for either side."""
    return result.isin(WHITE_WIN, BLACK_WIN)


def is_reportable_result(result: Column) -> Column:
    """Check whether reports count `result`. Values with lowercase letters, like `unknown`, are excluded."""
    return ~result.rlike("[a-z]")


def result_to_outcome(result: Column) -> Column:
    """Map `result` to `White`, `Black` or `Draw`, or null for an unfinished game."""
    return coalesce(
        *(when(result == value, label) for value, label in OUTCOMES.items())
    )


def white_score(result: Column) -> Column:
    """Return White's score (1, 0.5 or 0), or null for an unfinished game."""
    return (
        when(result == WHITE_WIN, 1.0)
        .when(result == BLACK_WIN, 0.0)
        .when(result == DRAW, 0.5)
    )


def outcome_counts(result: Column) -> list[Column]:
    """Return aggregate expressions for `white_wins`, `black_wins` and `draws`."""
    return [
        count_if(result == WHITE_WIN).alias("white_wins"),
        count_if(result == BLACK_WIN).alias("black_wins"),
        count_if(result == DRAW).alias("draws"),
    ]


def is_known_player(name: Column) -> Column:
    """Check that `name` is not null, empty or the placeholder `?`."""
    return name.isNotNull() & ~name.isin("", "?")


def are_distinct_players(white: Column, black: Column) -> Column:
    """Check whether `white` and `black` are two different known players."""
    return is_known_player(white) & is_known_player(black) & (white != black)


def expected_score(rating_gap: Column) -> Column:
    """Return the expected Elo score of a player rated `rating_gap` above the opponent."""
    return 1 / (1 + F.pow(lit(10.0), -rating_gap / 400))


def is_opening_code(eco: Column) -> Column:
    """Check whether `eco` is one of the 500 ECO codes from `A00` to `E99`."""
    return eco.rlike(r"\A[A-E][0-9]{2}\z")


def opening_family(eco: Column) -> Column:
    """Return the leading letter of an ECO code, one of `OPENING_FAMILIES`."""
    return substring(eco, 1, 1)


def opening_index(eco: Column) -> Column:
    """Return the index of an ECO code, from 0 for `A00` to 499 for `E99`."""
    return (F.ascii(eco) - ord("A")) * 100 + substring(eco, 2, 2).try_cast("int")


def parse_time_control(time_control: Column) -> tuple[Column, Column]:
    """Parse `seconds+increment` into base time and increment. Both are null for any other format."""
    pattern = r"\A([0-9]{1,9})\+([0-9]{1,9})\z"
    return (
        regexp_extract(time_control, pattern, 1).try_cast("double"),
        regexp_extract(time_control, pattern, 2).try_cast("double"),
    )
