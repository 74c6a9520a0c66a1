"""Operators that depend on row order.

A plain window shuffles all rows of a file or player to a single task. These operators instead process
blocks of consecutive rows and propagate only one summary row per block to later blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    count,
    floor,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from rookery.operators.joins import for_joining, materialize_with_size
from rookery.storage.scratch import checkpoint, store

BLOCK_ROWS = 50_000
MAX_WINDOW_ROWS = 50_000


def cumulative_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str], current: bool = True
) -> WindowSpec:
    """Return a window over all preceding rows, including the current row if `current` is true."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, 0 if current else -1)


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` into blocks of similar size and add the partition ID as `block`.

    Even large groups of duplicate rows are distributed across blocks. Range boundaries are sampled,
    so checkpoint the result before reading it twice.
    """
    partitioned = df.withColumn(
        "_copy", monotonically_increasing_id()
    ).repartitionByRange(*order_by, "_copy")
    return partitioned.withColumn("block", spark_partition_id()).drop("_copy")


def carry_forward(
    df: DataFrame,
    cols: Sequence[str],
    partition_by: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
    current: bool = True,
) -> DataFrame:
    """Forward-fill each of `cols` with its last non-null value within `partition_by`.

    `block` splits the rows into ranges that are filled in parallel, and must be non-decreasing in
    `order_by`. By default it is derived by treating the last sort column as a row counter. If
    `current` is false, only preceding rows are considered. `df` is scanned twice.
    """
    if block is None:
        block = struct(*order_by[:-1], floor(F.col(order_by[-1]) / BLOCK_ROWS))
    rows = df.withColumn("_block", block)
    keys = [*partition_by, "_block"]
    blocks, size = materialize_with_size(_get_last_values(rows, cols, keys, order_by))
    seeds = forward_fill_across_blocks(blocks, size.rows, cols, partition_by, "_block")
    return _forward_fill_from_seeds(rows, seeds, cols, keys, order_by, current).select(
        *df.columns
    )


def forward_fill_across_blocks(
    blocks: DataFrame,
    n_blocks: int,
    cols: Sequence[str],
    partition_by: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Replace `cols` with their last non-null values from preceding blocks.

    `blocks` must be materialized, with one row per block. Very large or sparsely numbered input has too
    many blocks for a single window, so they are range-partitioned and the fill is repeated across ranges.
    """
    if n_blocks <= MAX_WINDOW_ROWS:
        return _forward_fill_over_window(
            blocks.coalesce(1),
            cols,
            cumulative_window(partition_by, [order_by], current=False),
        )
    partitioned = checkpoint(with_range_blocks(blocks, [*partition_by, order_by]))
    keys = [*partition_by, "block"]
    last_values = _get_last_values(partitioned, cols, keys, [order_by])
    seeds = _forward_fill_over_window(
        last_values, cols, cumulative_window(partition_by, ["block"], current=False)
    )
    return _forward_fill_from_seeds(
        partitioned, seeds, cols, keys, [order_by], current=False
    ).select(*blocks.columns)


def _get_last_values(
    rows: DataFrame, cols: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sort_key = struct(*order_by)
    last_values = [
        max_by(name, when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in cols
    ]
    return rows.groupBy(*keys).agg(*last_values)


def _forward_fill_from_seeds(
    rows: DataFrame,
    seeds: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
    current: bool,
) -> DataFrame:
    """Forward-fill each block after prepending a seed row with the values from preceding blocks."""
    seeded = rows.withColumn("_is_row", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    seed_first_window = cumulative_window(
        keys, [asc_nulls_first("_is_row"), *order_by], current
    )
    return _forward_fill_over_window(seeded, cols, seed_first_window).filter("_is_row")


def _forward_fill_over_window(
    df: DataFrame, cols: Sequence[str], window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in cols}
    )


def with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    agg_func: Callable[..., Column],
    col: str,
    output: str,
) -> DataFrame:
    """Add a running `F.sum`, `F.min` or `F.max` of `col` over the whole table. `order_by` must have no ties."""
    partitioned = store(with_range_blocks(df, order_by), "ranged")
    # One row per shuffle partition.
    blocks = partitioned.groupBy("block").agg(agg_func(col).alias(col))
    seeds = blocks.withColumn(
        col, agg_func(col).over(cumulative_window([], ["block"], current=False))
    )
    seeded = partitioned.withColumn("_is_row", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    running_agg = agg_func(col).over(
        cumulative_window(["block"], [asc_nulls_first("_is_row"), *order_by])
    )
    return (
        seeded.withColumn(output, running_agg)
        .filter("_is_row")
        .select(*df.columns, output)
    )


def offset_position(position: Column, block_size: Column, before: Column) -> Column:
    """Offset a 1-based `position` by `before`. Fail if it is outside the `block_size` from an earlier pass."""
    input_changed_error = raise_error(
        lit("the input changed while its rows were being numbered")
    )
    return when(position.between(1, block_size), before + position).otherwise(
        input_changed_error
    )


def with_row_numbers(
    df: DataFrame,
    partition_by: Sequence[str],
    block_by: Sequence[str],
    counter_col: str,
    output: str,
) -> DataFrame:
    """Number rows from 1 within `partition_by`, given a `counter_col` that is consecutive in each block.

    The first pass computes block offsets in `block_by` order; the second applies them to each block's
    counter. The rows are not shuffled unless there are too many blocks to broadcast.
    If the blocks change between passes, the job fails instead of producing incorrect row numbers.
    """
    keys = [*partition_by, *block_by]
    blocks = df.groupBy(*keys).agg(
        F.min(counter_col).alias("_first"), count("*").alias("_rows")
    )
    preceding_rows = F.sum("_rows").over(
        cumulative_window(partition_by, block_by)
    ) - F.col("_rows")
    offsets = for_joining(
        *materialize_with_size(blocks.withColumn("_before", preceding_rows))
    )

    row_number = offset_position(
        F.col(counter_col) - F.col("_first") + 1, F.col("_rows"), F.col("_before")
    )
    return df.join(offsets, keys, "left").select(*df.columns, row_number.alias(output))


def sort_text_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Sort lexicographically by the UTF-8 bytes of `key`, so that `118` precedes `37`.

    The sort is global. Spark chooses the number of partitions unless `partitions` is given.
    """
    sort_key = F.col(key).cast("string")
    if partitions is None:
        return df.orderBy(sort_key)
    return df.repartitionByRange(partitions, sort_key).sortWithinPartitions(sort_key)


def sort_numeric_key(
    df: DataFrame, key: str, descending: bool = True, then_by: Sequence[str] = ()
) -> DataFrame:
    """Sort by `key` as an integer, then ascending by `then_by`. Nulls and non-numeric keys sort last.

    Tied rows may be distributed across several partitions to avoid skew.
    """
    numeric_key = F.col(key).try_cast("bigint")
    primary_order = (
        numeric_key.desc_nulls_last() if descending else numeric_key.asc_nulls_last()
    )
    with_tiebreaker = df.withColumn("_copy", monotonically_increasing_id())
    return with_tiebreaker.orderBy(
        primary_order, *map(asc_nulls_last, then_by), "_copy"
    ).drop("_copy")
