"""Jobs that build text reports in a single pass over a directory of raw text.

Each job fails before reading any input if its output directory already exists.
"""

from pyspark.sql import DataFrame, SparkSession

from rookery.operators.joins import materialize_with_size
from rookery.operators.reports import render_report
from rookery.plans import reports
from rookery.sinks.reports import write_report
from rookery.sources.pgn import scan_game_tags
from rookery.sources.text import scan_lines
from rookery.storage.files import require_paths_absent

SINGLE_PARTITION_BYTES = 4 * 1024 * 1024
_PLAYER_TAGS = ("white", "black", "result")


def publish_report(result: DataFrame, layout: str, path: str | None) -> DataFrame:
    """Materialize `result` and write it as a report if `path` is set. Return it for reuse either way."""
    if path is not None:
        result, size = materialize_with_size(result)
        # Coalesce small reports to one partition so the sort needs no sampling or shuffle.
        entries = (
            result.coalesce(1) if size.n_bytes <= SINGLE_PARTITION_BYTES else result
        )
        write_report(render_report(entries, layout), path)
    return result


def word_count(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report how often each word occurs in text files."""
    require_paths_absent(spark, output)
    return publish_report(
        reports.word_count(scan_lines(spark, source)), "count", output
    )


def result_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report the counts of White wins, Black wins and draws in PGN files."""
    require_paths_absent(spark, output)
    games = scan_game_tags(spark, source, ["result"])
    return publish_report(reports.result_counts(games), "count", output)


def result_share(
    spark: SparkSession, source: str, output: str, tally: str | None = None
) -> DataFrame:
    """Report the count and share of games per outcome; `tally` is an optional output path for the counts."""
    require_paths_absent(spark, output, tally)
    games = scan_game_tags(spark, source, ["result"])
    counts = publish_report(reports.count_by_outcome(games), "count", tally)
    return publish_report(reports.with_rounded_share(counts), "share", output)


def player_rates(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report win, loss and draw rates per player and colour over all games."""
    require_paths_absent(spark, output)
    games = scan_game_tags(spark, source, _PLAYER_TAGS)
    return publish_report(reports.player_rates(games), "rates", output)


def player_rates_finished(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report win, loss and draw rates per player and colour over finished games."""
    require_paths_absent(spark, output)
    games = scan_game_tags(spark, source, _PLAYER_TAGS)
    return publish_report(reports.player_rates_finished(games), "rates_tabbed", output)


def ply_distribution(
    spark: SparkSession, source: str, output: str, histogram: str | None = None
) -> DataFrame:
    """Report the percentage of games at each length; `histogram` is an optional output path for the counts."""
    require_paths_absent(spark, output, histogram)
    games = scan_game_tags(spark, source, ["ply_count"])
    counts = publish_report(reports.ply_counts(games), "count", histogram)
    return publish_report(reports.with_percent(counts).drop("n"), "percent", output)
