"""Aggregations over previously generated reports, without reprocessing the source archives.

Input lines have the columns `report_id`, `subject`, `layout`, `written_at`, `line_no` and `value`. Lines
that do not match their layout are skipped, and keys are deduplicated per report, keeping the first line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lower,
    min_by,
    substring_index,
)

from rookery.operators.aggregates import with_group_share
from rookery.operators.filters import filter_equals, filter_regex
from rookery.operators.ordering import carry_forward, with_range_blocks
from rookery.operators.reports import parse_report_lines
from rookery.storage.scratch import checkpoint


def _parse_valid_lines(lines: DataFrame, *layouts: str) -> DataFrame:
    return parse_report_lines(filter_equals(lines, "layout", layouts)).filter("valid")


def merge_count_reports(lines: DataFrame) -> DataFrame:
    """Sum `n` per subject and key across all count reports, and add its share of the subject total."""
    merged = (
        _parse_valid_lines(lines, "count")
        .groupBy("subject", "report_key", "report_id")
        .agg(min_by("n", "line_no").alias("n"))
        .groupBy("subject", "report_key")
        .agg(F.sum("n").alias("n"), count("*").alias("n_reports"))
    )
    return with_group_share(merged, ["subject"])


def report_rate_history(lines: DataFrame) -> DataFrame:
    """Return each reported win rate with the previous one for the same layout, player and colour."""
    partition_cols = ["layout", "player", "color"]
    order_cols = ["written_at", "report_id"]
    key = col("report_key")
    rates = _parse_valid_lines(lines, "rates", "rates_tabbed")
    deduplicated = (
        filter_regex(rates, "report_key", r" (?:white|black|Black)\z")
        .groupBy(
            "report_id",
            "layout",
            left(key, length(key) - len(" white")).alias("player"),
            lower(substring_index(key, " ", -1)).alias("color"),
        )
        .agg(
            *(
                min_by(name, "line_no").alias(name)
                for name in ("written_at", "win_rate")
            )
        )
    )
    lag_cols = {
        "previous_report_id": col("report_id"),
        "previous_win_rate": col("win_rate"),
    }
    partitioned = checkpoint(
        with_range_blocks(deduplicated, [*partition_cols, *order_cols])
    ).withColumns(lag_cols)
    history = carry_forward(
        partitioned,
        list(lag_cols),
        partition_cols,
        order_cols,
        col("block"),
        current=False,
    )
    return history.select("report_id", *partition_cols, "win_rate", *lag_cols)
