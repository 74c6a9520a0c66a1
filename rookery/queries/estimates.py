"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from rookery.plans import estimates
from rookery.sources.names import relative_path
from rookery.sources.tables import read_table, get_table_path


def approx_active_players(spark: SparkSession, tables: str) -> DataFrame:
    """Count games and estimate distinct players and pairings by month, by year and overall."""
    return estimates.approx_active_players(read_table(spark, tables, "games"))


def approx_opening_variety(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct opening lines at each depth up to 20."""
    return estimates.approx_opening_variety(read_table(spark, tables, "games"))


def approx_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate game length percentiles for each 200-point rating bucket."""
    return estimates.approx_length_quantiles(read_table(spark, tables, "games"))


def approx_frequent_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Use a frequent-items sketch to find tokens that make up at least 0.1% of the raw text."""
    return estimates.approx_frequent_tokens(read_table(spark, tables, "pgn_lines"))


def sampled_result_share(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate outcome shares with 95% margins of error from a deterministic 10% sample."""
    file_path = relative_path(
        spark, get_table_path(tables, "games"), col("_metadata.file_path")
    )
    row_id = struct(file_path, "_metadata.row_index")
    return estimates.sampled_result_share(
        read_table(spark, tables, "games"), row_id=row_id
    )
