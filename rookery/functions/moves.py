"""Expressions over movetext such as `1. d4 g6 2. c4!? {Black resigns} 1-0`.

Moves are taken as written. Whether they are legal chess is not checked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

from rookery.functions.text import WHITESPACE, first_match

_COMMENT = r"\{[^}]*+\}?+"
_SPACE = f"[{WHITESPACE}]*+"
_TOKEN_CHAR = f"[^{WHITESPACE}{{]"
# Matches everything up to the next move: whitespace, comments, and tokens that start with a non-letter.
_NON_MOVE_TEXT = f"{_SPACE}(?:(?:{_COMMENT}|[^A-Za-z]{_TOKEN_CHAR}*+){_SPACE})*+"
_NEXT_MOVE = rf"\G{_NON_MOVE_TEXT}({_TOKEN_CHAR}*[^{WHITESPACE}{{!?])"
_RESULT_AT_END = rf"(1-0|0-1|1/2-1/2|\*){_SPACE}\z"


def moves_of(movetext: Column) -> Column:
    """Extract the half-moves in order: tokens that start with a letter, without trailing `!` and `?`.

    Comments are skipped. An unterminated comment extends to the end of the text.
    """
    return regexp_extract_all(movetext, lit(_NEXT_MOVE), 1)


def opening_moves(movetext: Column, depth: int) -> Column:
    """Extract the first `depth` half-moves (see `moves_of`), regardless of their offset in the text."""
    return moves_of(
        regexp_extract(
            movetext, rf"\A(?:{_NON_MOVE_TEXT}{_TOKEN_CHAR}++){{0,{depth}}}+", 0
        )
    )


def opening_line(moves: Column, depth: Column | int) -> Column:
    """Join the first `depth` moves with spaces."""
    return array_join(F.slice(moves, 1, depth), " ")


def moved_piece(move: Column) -> Column:
    """Return the letter of the moved piece, using `K` for castling and `P` for a pawn."""
    letter = substring(move, 1, 1)
    return when(letter.isin(*"KQRBN"), letter).when(letter == "O", "K").otherwise("P")


def closing_result(movetext: Column) -> Column:
    """Return the last token if it is one of the four standard results, otherwise null."""
    # The greedy prefix consumes the whole text, so the regex backtracks from the end.
    return first_match(movetext, rf"(?s)\A.*(?<![^{WHITESPACE}]){_RESULT_AT_END}", 1)


def closing_reason(movetext: Column) -> Column:
    """Extract the comment just before the final result, without a leading `White ` or `Black `."""
    comment_pattern = r"\{(?:White |Black )?([^{}]*+)\}"
    return first_match(movetext, comment_pattern + _SPACE + _RESULT_AT_END, 1)
