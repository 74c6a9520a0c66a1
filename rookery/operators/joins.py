"""Broadcast and salted join helpers that keep tasks balanced on large or skewed input."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from rookery.storage.scratch import store

BROADCAST_BYTES = 256 * 1024 * 1024
HOT_KEYS = 1000
HOT_ROWS = 10_000
SALTS = 256
MIN_SALT_ROWS = 32
ALL_SALTS = 16_384


class TableSize(NamedTuple):
    """Row count and estimated size in bytes of a table with a flat schema."""

    rows: int
    n_bytes: int


def _size_aggregates(df: DataFrame) -> list[Column]:
    var_width_cols = [
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    ]
    row_bytes = sum(
        (zeroifnull(octet_length(name)) for name in var_width_cols),
        lit(16 * len(df.columns)),
    )
    return [count("*").alias("rows"), zeroifnull(F.sum(row_bytes)).alias("n_bytes")]


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, TableSize]:
    """Materialize `df` and measure its size in the same job."""
    observation = Observation()
    return store(df.observe(observation, *_size_aggregates(df)), "measured"), TableSize(
        **observation.get
    )


def for_joining(
    df: DataFrame, size: TableSize, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if `size` is within `max_bytes`. Otherwise leave `df` for a shuffle join."""
    return broadcast(df) if size.n_bytes <= max_bytes else df


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Measure `df` and pass it to `for_joining`. This scans `df` once, so materialize or cache it first."""
    return for_joining(df, TableSize(*df.agg(*_size_aggregates(df)).first()), max_bytes)


def attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Add the scalar value in `total` to every row, keeping its column name."""
    return df.withColumn(total.columns[0], total.scalar())


def attach_key_total(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Join per-key `totals` onto `df` using a salted, null-safe join.

    `totals` has one row per key, and its first non-key column is that key's row count in `df`. The top
    `hot_keys` keys by count are salted, so no task gets more than 1/`hot_keys` of the rows from one key.
    `df` is scanned once. Its unmatched rows are dropped unless `how` is `left`.
    """
    measures = [name for name in totals.columns if name not in keys]
    key_aliases = {key: f"_total_{key}" for key in keys}
    keys_match = reduce(
        operator.and_, (col(a).eqNullSafe(col(b)) for a, b in key_aliases.items())
    )
    # Allocate salts in proportion to each key's row count, so `totals` grows by at most ALL_SALTS rows.
    rows_per_salt = greatest(
        totals.agg(F.sum(measures[0])).scalar() / ALL_SALTS, lit(MIN_SALT_ROWS)
    )
    n_salts = greatest(ceil(col(measures[0]) / rows_per_salt), lit(1))
    totals = totals.withColumnsRenamed(key_aliases).withColumn("_salts", n_salts)
    skewed_keys = totals.filter("_salts > 1").select("_salts", *key_aliases.values())
    top_skewed_keys = broadcast(
        skewed_keys.orderBy(desc("_salts"), *key_aliases.values()).limit(hot_keys)
    )
    # Hashing the partition ID distributes even duplicate rows and, unlike rand(), is stable across retries.
    integer_cols = (
        name for name, data_type in df.dtypes if data_type in ("int", "bigint")
    )
    salt = pmod(F.hash(spark_partition_id(), *integer_cols), coalesce("_salts", lit(1)))
    salted = df.join(top_skewed_keys, keys_match, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_totals = totals.withColumn(
        "_copy", explode(sequence(lit(0), col("_salts") - 1))
    )
    joined = salted.join(
        replicated_totals, keys_match & (col("_salt") == col("_copy")), how
    )
    return joined.select(*df.columns, *measures)


def find_hot_keys(
    df: DataFrame, cols: Sequence[str], n_rows: int | None = None
) -> list:
    """Return the skewed key values across `cols` of a materialized table.

    A hot key occurs at least `HOT_ROWS` times and makes up at least 1/`HOT_KEYS` of all values, so at
    most `HOT_KEYS` are returned. Pass `n_rows` to avoid counting the rows.
    """
    n_values = len(cols) * (df.count() if n_rows is None else n_rows)
    if n_values < HOT_ROWS:
        return []
    counts = df.select(explode(array(*cols)).alias("key")).groupBy("key").count()
    hot_keys = counts.filter(col("count") >= max(HOT_ROWS, n_values / HOT_KEYS))
    return [row.key for row in hot_keys.collect()]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    hot_keys: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` with few rows per key, salting `hot_keys` to distribute them across tasks.

    Intended for iterative jobs that find their hot keys once and join repeatedly. `hot_keys` holds values
    of the first join key in `on` and may include None. `how` is `inner` or one of the left join types.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not hot_keys:
        return df.join(lookup, keys, how)
    key = col(keys[0])
    n_salts = when(
        key.isin(list(hot_keys)) | (key.isNull() & (None in hot_keys)), SALTS
    ).otherwise(1)
    salted = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *df.columns), n_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
