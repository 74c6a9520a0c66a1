"""Read games from PGN files.

Files are split before every line that starts with `[Event `. The text reader's record delimiter
handles nearly all of these boundaries, so each task gets whole games from any split of a large file
without a shuffle. The remaining boundaries (after a lone CR, or at an Event line without its opening
quote) are handled within each record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    when,
)

from rookery.functions.pgn import split_games
from rookery.functions.text import (
    BYTE_ORDER_MARK,
    count_line_feeds,
    normalize_line_endings,
)
from rookery.operators.assembly import filter_games
from rookery.operators.columns import with_columns_evaluated_once
from rookery.operators.games import parse_games
from rookery.operators.ordering import offset_position
from rookery.operators.scan_order import running_sum_in_split
from rookery.sources.names import Paths
from rookery.sources.tables import create_file_stream_reader
from rookery.sources.text import (
    SPLIT_KEYS,
    compute_split_offsets,
    read_with_file_start_flag,
    read_splits,
)

_EVENT_PREFIX = '[Event "'
_SEPARATOR = "\n" + _EVENT_PREFIX


def _restore_event_prefix(text: Column, follows_separator: Column) -> Column:
    """Prepend the Event prefix to `text` where the reader consumed it as part of the separator."""
    return when(follows_separator, concat(lit(_EVENT_PREFIX), text)).otherwise(text)


def scan_chunks(spark: SparkSession, path: Paths, multipart: bool = False) -> DataFrame:
    """Return `file_name`, `first_line` and `pgn` for every chunk, including non-game text.

    Line endings in `pgn` are normalized to LF. With `multipart`, each folder is one logical file,
    split into numbered parts at game boundaries. A first pass counts the lines in each split.
    """
    records = read_splits(spark, path, _SEPARATOR).withColumns(
        {
            "ends_line": col("value").endswith("\n"),
            "value": normalize_line_endings(concat("value", lit("\n"))),
        }
    )
    chunk = posexplode(split_games(col("value"))).alias("piece", "pgn")
    chunks = records.select(*SPLIT_KEYS, "ends_line", chunk)
    with_line_counts = chunks.withColumn("n_lines", count_line_feeds(col("pgn")))
    with_offsets = with_line_counts.withColumn(
        "offset", running_sum_in_split("n_lines")
    )

    # No separator follows the last record of a file, so the line feed appended to it may be redundant.
    is_last_split = col("split_start") == F.max("split_start").over(
        Window.partitionBy("path")
    )
    splits = (
        with_offsets.groupBy(SPLIT_KEYS)
        .agg(
            F.sum("n_lines").alias("n_counted"),
            max_by("ends_line", "offset").alias("is_padded"),
        )
        .withColumn(
            "n", col("n_counted") - (is_last_split & col("is_padded")).cast("int")
        )
    )
    offset, pgn = col("offset"), col("pgn")
    unpadded_pgn = when(
        offset + col("n_lines") > col("n"), left(pgn, length(pgn) - 1)
    ).otherwise(pgn)
    follows_separator = (col("piece") == 0) & (col("split_start") + offset > 0)
    output_columns = {
        "first_line": offset_position(offset + 1, col("n_counted"), col("before")),
        "pgn": _restore_event_prefix(unpadded_pgn, follows_separator),
    }
    joined = with_offsets.join(
        compute_split_offsets(splits, path, multipart), SPLIT_KEYS, "left"
    )
    return with_columns_evaluated_once(joined, output_columns).select(
        "file_name", *output_columns
    )


def scan_game_texts(
    spark: SparkSession, path: Paths, multipart: bool = False
) -> DataFrame:
    """Return `file_name`, `first_line` and `pgn` (the game's lines joined by LF) for every game."""
    return filter_games(scan_chunks(spark, path, multipart))


def scan_games(spark: SparkSession, path: Paths, multipart: bool = False) -> DataFrame:
    """Return the typed games table, with each game's source `file_name` and `first_line`."""
    return parse_games(scan_game_texts(spark, path, multipart)).drop("pgn")


def scan_game_tags(
    spark: SparkSession, path: Paths, columns: Sequence[str]
) -> DataFrame:
    """Read the given tag columns in a single pass, dropping games that have none of them.

    This is the fast path for reports because it skips line numbering.
    """
    if "movetext" in columns:
        raise ValueError("movetext is no tag: use scan_games")
    records = read_with_file_start_flag(spark, path, _SEPARATOR)
    return _parse_tag_columns(
        records.select(
            _restore_event_prefix(col("value"), ~col("opens_file")).alias("value")
        ),
        columns,
    )


def stream_game_tags(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Stream the given tag columns from uploads that arrive under `path`.

    A stream cannot number its records, so each upload is read as a whole file. This suits uploads,
    which are small; use `GameAssembler` for archive files that are large or still growing.
    """
    uploads = create_file_stream_reader(spark).text(path, wholetext=True)
    text = regexp_replace("value", rf"\A{BYTE_ORDER_MARK}", "")
    return _parse_tag_columns(uploads.select(text.alias("value")), columns)


def _parse_tag_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    chunks = records.select(explode(split_games(col("value"))).alias("pgn"))
    return parse_games(chunks, columns=columns).select(*columns).dropna(how="all")
