"""Game length statistics. Games are pre-aggregated into histograms to keep window partitions small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, sqrt, try_divide, when

from rookery.operators.aggregates import count_by_key
from rookery.operators.games import classify_result, filter_finished_games
from rookery.operators.ordering import cumulative_window


def _build_length_histogram(games: DataFrame, group_col: str) -> DataFrame:
    return count_by_key(games.filter(col("ply_count") >= 0), [group_col, "ply_count"])


def length_by_time_control(
    games: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact mean, sample standard deviation, quantiles and maximum of length per time control.

    Quantiles are nearest-rank: `p90` is the smallest length with at least 90 percent of games at or below it.
    """
    n, length = col("n"), col("ply_count")
    group_window = Window.partitionBy("time_control")
    histogram = _build_length_histogram(games, "time_control").withColumns(
        {
            "up_to": F.sum(n).over(cumulative_window(["time_control"], [length])),
            "total": F.sum(n).over(group_window),
            "mean": F.sum(n * length.cast("double")).over(group_window)
            / F.sum(n).over(group_window),
        }
    )
    variance = try_divide(F.sum(n * F.pow(length - col("mean"), 2)), F.sum(n) - 1)
    quantiles = [
        F.min(when(col("up_to") * 100 >= col("total") * percent, length)).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    return histogram.groupBy("time_control").agg(
        F.sum(n).alias("n_games"),
        F.max("mean").alias("mean_ply"),
        sqrt(variance).alias("stddev_ply"),
        *quantiles,
        F.max(length).alias("max_ply"),
    )


def ply_survival(games: DataFrame) -> DataFrame:
    """Count games per outcome and length, ranked longest first, with the share lasting at least that long."""
    length_desc_window = cumulative_window(["outcome"], [desc("ply_count")])
    cumulative_count = F.sum("n").over(length_desc_window)
    return _build_length_histogram(
        classify_result(filter_finished_games(games)), "outcome"
    ).withColumns(
        {
            "position": row_number().over(length_desc_window),
            "at_least": cumulative_count,
            "survival": cumulative_count
            / F.sum("n").over(Window.partitionBy("outcome")),
        }
    )
