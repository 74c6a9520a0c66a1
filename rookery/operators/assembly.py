"""Operators that assemble the numbered lines of archive files into games.

Input rows have `file_name`, `line_no` and `value`; `line_no` may have gaps. A file is split into pieces
before every line that starts with `[Event `, and each piece containing a tag line is a game.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    floor,
    lit,
    min_by,
    rtrim,
    sort_array,
    struct,
    when,
)

from rookery.functions.pgn import (
    GAME_START,
    TAG_COLUMNS,
    has_tag_line,
    extract_tag_value,
)
from rookery.operators.columns import with_columns_evaluated_once
from rookery.operators.joins import for_joining, materialize_with_size
from rookery.operators.ordering import (
    BLOCK_ROWS,
    forward_fill_across_blocks,
    carry_forward,
    cumulative_window,
)


def _start_line() -> Column:
    return when(col("value").startswith(GAME_START), col("line_no"))


def with_sections(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add `section`, which splits each file at game boundaries into chunks of about `block_rows` lines.

    Its value is the section's first line number, or null before the file's first Event line.
    """
    keys = ["file_name", "_block"]
    block_lines = lines.withColumn("_block", floor(col("line_no") / block_rows))
    first_start = F.min(_start_line())
    blocks, size = materialize_with_size(
        block_lines.groupBy(*keys).agg(*map(first_start.alias, ("_own", "_earlier")))
    )
    boundaries = for_joining(
        forward_fill_across_blocks(
            blocks, size.rows, ["_earlier"], ["file_name"], "_block"
        ),
        size,
    )
    section = when(col("line_no") >= col("_own"), col("_own")).otherwise(
        col("_earlier")
    )
    return block_lines.join(boundaries, keys).select(
        *lines.columns, section.alias("section")
    )


def assemble_pieces(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return `file_name`, `first_line` and `pgn` for every piece, including those that are not games.

    `pgn` is the piece's lines joined by LF. The lines are shuffled only once.
    """
    keys = ["file_name", "section"]
    start_line = F.max(_start_line()).over(cumulative_window(keys, ["line_no"]))
    pieces = (
        with_sections(lines, block_rows)
        .withColumn("_start", start_line)
        .groupBy(*keys, "_start")
        .agg(
            F.min("line_no").alias("first_line"),
            collect_list(struct("line_no", "value")).alias("_lines"),
        )
    )
    pgn = array_join(sort_array("_lines").getField("value"), "\n")
    return with_columns_evaluated_once(pieces, {"pgn": pgn}).select(
        "file_name", "first_line", "pgn"
    )


def filter_games(pieces: DataFrame) -> DataFrame:
    """Keep the pieces that contain a tag line and strip their trailing empty lines."""
    games = pieces.filter(has_tag_line(col("pgn")))
    return games.withColumn("pgn", rtrim("pgn", lit("\n")))


def assemble_games(lines: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return `file_name`, `first_line` and `pgn` for every game."""
    return filter_games(assemble_pieces(lines, block_rows))


def first_tags(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract the first value of each requested tag per game, as a string.

    Games with none of the tags are dropped. A game's lines are never collected into one row or task.
    """
    tags = {
        name: extract_tag_value(col("value"), TAG_COLUMNS[name].tag) for name in columns
    }
    tag_lines = lines.filter(col("value").startswith("[")).withColumns(
        {"_start": _start_line(), **tags}
    )
    relevant_lines = tag_lines.drop("value").dropna(
        how="all", subset=["_start", *columns]
    )
    first_values = [
        min_by(name, when(col(name).isNotNull(), col("line_no"))).alias(name)
        for name in columns
    ]
    filled = carry_forward(relevant_lines, ["_start"], ["file_name"], ["line_no"])
    return (
        filled.groupBy("file_name", "_start")
        .agg(*first_values)
        .select(*columns)
        .dropna(how="all")
    )
