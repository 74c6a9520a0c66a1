"""Jobs that build legacy-compatible reports from a directory of raw text; see `rookery.plans.legacy`.

Player names are forward-filled across lines within a file. With `parted`, each input directory is
treated as one logical file split into numbered parts, and names are forward-filled across parts too.
"""

from pyspark.sql import DataFrame, SparkSession

from rookery.jobs.reports import publish_report
from rookery.plans import legacy
from rookery.sources.text import read_splits, scan_lines
from rookery.storage.files import require_paths_absent


def result_counts_compat(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report the legacy outcome counts, which omit actual draws."""
    require_paths_absent(spark, output)
    return publish_report(
        legacy.result_counts_compat(scan_lines(spark, source)), "count", output
    )


def result_share_compat(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report the legacy outcome shares, which count lines rather than games."""
    require_paths_absent(spark, output)
    return publish_report(
        legacy.result_share_compat(scan_lines(spark, source)), "share", output
    )


def ply_distribution_compat(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report the legacy game length distribution, keyed on the raw ply count string."""
    require_paths_absent(spark, output)
    return publish_report(
        legacy.ply_distribution_compat(scan_lines(spark, source)), "percent", output
    )


def player_rates_compat(
    spark: SparkSession, source: str, output: str, parted: bool = False
) -> DataFrame:
    """Report the legacy player rates, which attribute results for unusual names to the previous player."""
    require_paths_absent(spark, output)
    lines = read_splits(spark, source)
    return publish_report(legacy.player_rates_compat(lines, parted), "rates", output)


def player_rates_finished_compat(
    spark: SparkSession, source: str, output: str, parted: bool = False
) -> DataFrame:
    """Report the legacy finished-game rates, with double-counted draws and inconsistent denominators."""
    require_paths_absent(spark, output)
    records = read_splits(spark, source, "}")
    return publish_report(
        legacy.player_rates_finished_compat(records, parted), "rates_tabbed", output
    )
