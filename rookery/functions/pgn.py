"""Expressions for parsing and serializing PGN games.

A game consists of tag lines, an empty line and movetext. A tag line starts with an unindented
`[Name "value"]`; the rest of the line is ignored. Within the value, a backslash escapes the next
character, and escape sequences are preserved verbatim. Line endings may be LF, CRLF or CR.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from rookery.functions.numbers import whole_number
from rookery.functions.text import replace_line_breaks

GAME_START = "[Event "
TAG_VALUE = r'[^"\\\r\n]*+(?:\\[^\r\n][^"\\\r\n]*+)*+'
TAG = rf'\[([A-Za-z0-9_]++) "({TAG_VALUE})"\]'


class TagColumn(NamedTuple):
    """Source PGN tag and data type for a column of the games table."""

    tag: str
    data_type: str


# The tag columns of the games table, in serialization order.
TAG_COLUMNS = {
    "event": TagColumn("Event", "string"),
    "site": TagColumn("Site", "string"),
    "game_no": TagColumn("FICSGamesDBGameNo", "bigint"),
    "white": TagColumn("White", "string"),
    "black": TagColumn("Black", "string"),
    "white_elo": TagColumn("WhiteElo", "int"),
    "black_elo": TagColumn("BlackElo", "int"),
    "white_is_comp": TagColumn("WhiteIsComp", "boolean"),
    "black_is_comp": TagColumn("BlackIsComp", "boolean"),
    "time_control": TagColumn("TimeControl", "string"),
    "game_date": TagColumn("Date", "date"),
    "game_time": TagColumn("Time", "string"),
    "white_clock": TagColumn("WhiteClock", "string"),
    "black_clock": TagColumn("BlackClock", "string"),
    "eco": TagColumn("ECO", "string"),
    "ply_count": TagColumn("PlyCount", "int"),
    "result": TagColumn("Result", "string"),
}
GAME_COLUMNS = (*TAG_COLUMNS, "movetext")


def game_schema(columns: tuple[str, ...] = GAME_COLUMNS) -> str:
    """Return the DDL schema for the given columns of the games table."""
    types = {name: column.data_type for name, column in TAG_COLUMNS.items()}
    return ", ".join(f"{name} {types.get(name, 'string')}" for name in columns)


def extract_tag_value(pgn: Column, tag: str) -> Column:
    """Extract the value of the first `tag` line, or null if there is none. Empty values are preserved."""
    # A literal prefix enables Boyer-Moore search, about six times faster than checking for a line
    # start first. Capturing the opening quote distinguishes an empty value from a missing tag.
    pattern = rf'\[{tag} (?<![^\r\n]\[{tag} )("{TAG_VALUE})"\]'
    return substr(nullif(regexp_extract(pgn, pattern, 1), lit("")), lit(2))


def has_tag_line(pgn: Column) -> Column:
    """Check whether `pgn` contains a tag line and therefore counts as a game."""
    return pgn.rlike(rf"(?<![^\r\n]){TAG}")


def movetext(pgn: Column) -> Column:
    """Join the non-empty, non-tag lines with spaces. Return null if there are none."""
    non_tag_line_pattern = rf"\G(?:[\r\n]++|{TAG}[^\r\n]*+)*+([^\r\n]++)"
    lines = regexp_extract_all(pgn, lit(non_tag_line_pattern), 3)
    return nullif(array_join(lines, " "), lit(""))


def pgn_date(text: Column) -> Column:
    """Parse `text` as a `yyyy.MM.dd` date. Return null if it is malformed or not a valid date."""
    date_str = regexp_extract(text, r"\A(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z", 0)
    return replace(date_str, lit("."), lit("-")).try_cast("date")


def parse_game_column(pgn: Column, name: str) -> Column:
    """Parse one typed column of the games table. Values that cannot be cast become null."""
    if name == "movetext":
        return movetext(pgn)
    tag, data_type = TAG_COLUMNS[name]
    value = extract_tag_value(pgn, tag)
    if data_type == "boolean":
        return value.eqNullSafe("Yes")
    if data_type == "date":
        return pgn_date(value)
    return value if data_type == "string" else whole_number(value, data_type)


def split_games(text: Column) -> Column:
    """Split `text` before each line that starts a game, preserving line endings."""
    chunks = split(text, r"(?<=[\r\n])(?=\[Event )")
    return when(text.contains(GAME_START), chunks).otherwise(array(text))


def ensure_event_tag(pgn: Column) -> Column:
    """Prepend `[Event "?"]` if the game has no leading Event line, so it is not parsed as part of another."""
    return when(pgn.startswith(GAME_START), pgn).otherwise(
        concat(lit('[Event "?"]\n'), pgn)
    )


def _render_tag_line(name: str) -> Column:
    tag, data_type = TAG_COLUMNS[name]
    if data_type == "boolean":
        value = when(col(name), "Yes")
    elif data_type == "date":
        value = date_format(name, "yyyy.MM.dd")
    else:
        value = replace_line_breaks(col(name).cast("string"))
    if tag == "Event":
        value = coalesce(value, lit("?"))
    return concat(lit(f'[{tag} "'), value, lit('"]\n'))


def render_game() -> Column:
    """Serialize a row of the games table as PGN. Nulls are omitted, but the Event line is always written."""
    moves = replace_line_breaks(col("movetext"))
    return concat_ws(
        "", *map(_render_tag_line, TAG_COLUMNS), lit("\n"), moves, lit("\n")
    )
