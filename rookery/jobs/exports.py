"""Jobs that export stored tables to other formats and layouts."""

from pyspark.sql import DataFrame, SparkSession

from rookery.functions.pgn import render_game
from rookery.operators.ordering import sort_numeric_key
from rookery.plans import moves, stored_reports
from rookery.sinks.pgn import write_pgn
from rookery.sinks.reports import write_partitioned_reports
from rookery.sinks.unpack import unpack_files, export_archive_lines
from rookery.storage.files import require_paths_absent, write_table
from rookery.storage.ordered import read_ordered, write_ordered
from rookery.storage.scratch import checkpoint


def export_pgn(spark: SparkSession, games: str, output: str) -> DataFrame:
    """Write a games table as PGN files that the raw-text jobs can read."""
    game_texts = spark.read.parquet(games).select("game_no", render_game().alias("pgn"))
    write_pgn(game_texts, output)
    return game_texts


def export_moves(spark: SparkSession, games: str, output: str) -> DataFrame:
    """Write a table with one row for each half-move of a games table."""
    return write_table(moves.game_moves(spark.read.parquet(games)), output)


def sort_by_length(spark: SparkSession, games: str, output: str) -> DataFrame:
    """Write games sorted by descending length, then by game number. File names follow the sort order."""
    write_ordered(
        sort_numeric_key(spark.read.parquet(games), "ply_count", then_by=["game_no"]),
        output,
    )
    return read_ordered(spark, output).drop("folder")


def unpack_archive(spark: SparkSession, pgn_lines: str, output: str) -> None:
    """Write a table of archive lines as text, with one directory of numbered part files per source file."""
    require_paths_absent(spark, output)
    export_archive_lines(spark.read.parquet(pgn_lines), output)


def unpack_uploads(spark: SparkSession, pgn_files: str, output: str) -> None:
    """Write a table of uploads as a directory of plain and gzip files."""
    require_paths_absent(spark, output)
    unpack_files(spark.read.parquet(pgn_files), output)


def merge_reports(spark: SparkSession, report_lines: str, output: str) -> DataFrame:
    """Sum the count reports in a table of report lines and write one report per subject."""
    require_paths_absent(spark, output)
    merged = checkpoint(
        stored_reports.merge_count_reports(spark.read.parquet(report_lines))
    )
    write_partitioned_reports(merged, output, by="subject", key="report_key", value="n")
    return merged
