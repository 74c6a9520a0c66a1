"""Find the longest runs of consecutive rows without shuffling all rows of a key to one task.

The ordered rows are split into blocks. Each block is summarized by its longest run, its leading run
and the position of its last non-matching row, which is enough to merge runs that span blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    row_number,
    struct,
    when,
    zeroifnull,
)

from rookery.operators.ordering import cumulative_window, with_range_blocks


def longest_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return the row count `n` and the length of the longest run matching each condition, per `key`.

    Conditions must be non-null and must evaluate identically for rows that tie in `order_by`.
    """
    blocks = _summarize_blocks(
        with_range_blocks(df, [key, *order_by]), key, order_by, conditions
    )
    preceding_window = cumulative_window([key], ["block"], current=False)
    offset = col("offset")

    def get_longest_run(name: str) -> Column:
        last_break = zeroifnull(
            F.max(offset + col(name)["last_break"]).over(preceding_window)
        )
        return greatest(
            col(name)["longest"], offset + col(name)["opening"] - last_break
        )

    return (
        blocks.withColumn("offset", zeroifnull(F.sum("n").over(preceding_window)))
        .withColumns({name: get_longest_run(name) for name in conditions})
        .groupBy(key)
        .agg(F.sum("n").alias("n"), *(F.max(name).alias(name) for name in conditions))
    )


def _summarize_blocks(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    window = cumulative_window([key, "block"], order_by)
    position = col("place")
    breaks = {
        name: when(~condition, position) for name, condition in conditions.items()
    }
    run_lengths = {
        name: position - zeroifnull(F.max(break_pos).over(window))
        for name, break_pos in breaks.items()
    }
    summaries = [
        struct(
            F.max(name).alias("longest"),
            coalesce(F.min(break_pos) - 1, count("*")).alias("opening"),
            F.max(break_pos).alias("last_break"),
        ).alias(name)
        for name, break_pos in breaks.items()
    ]
    return (
        df.withColumn("place", row_number().over(window))
        .withColumns(run_lengths)
        .groupBy(key, "block")
        .agg(count("*").alias("n"), *summaries)
    )
