"""Operators that rely on the rows of a text scan still being in file order.

Input comes from `read_splits` and may be filtered, projected or exploded, but not shuffled. With
`multipart`, each directory is one logical file, stored as numbered part files such as `part-00007`.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from rookery.operators.ordering import carry_forward
from rookery.storage.scratch import store

_SPLIT_KEYS = ("_file", "_part", "split_start")


def extract_part_number(path: Column | str) -> Column:
    """Extract the first number in the basename of `path`, defaulting to 0."""
    return zeroifnull(
        regexp_extract(substring_index(path, "/", -1), "[0-9]+", 0).try_cast("bigint")
    )


def running_sum_in_split(size: Column | str) -> Column:
    """Sum `size` over the preceding rows of the same split. Only numeric columns are sent to Python."""

    @arrow_udf("long")
    def running_sum(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last_split, running_total = 0, 0
        for splits, sizes in (map(np.asarray, batch) for batch in batches):
            offsets = np.cumsum(sizes, dtype=np.int64) - sizes + running_total
            is_first = splits != np.append(last_split, splits[:-1])
            offsets -= np.maximum.accumulate(np.where(is_first, offsets, 0))
            last_split = splits[-1]
            running_total = offsets[-1] + sizes[-1]
            yield pa.array(offsets)

    return running_sum.asNondeterministic()(xxhash64("path", "split_start"), size)


def forward_fill_in_scan_order(
    df: DataFrame, cols: Sequence[str], predicate: Column, multipart: bool = False
) -> DataFrame:
    """Forward-fill `cols` within each file and return the rows matching `predicate`.

    Each task fills its rows during the scan. Only the few rows at batch boundaries are stored separately
    and passed to `carry_forward`, so the files are read once and very little data is shuffled.
    """
    output_cols = df.drop("path", "split_start").columns
    parent_dir = left("path", length("path") - length(substring_index("path", "/", -1)))
    helper_cols = {
        "_file": xxhash64(parent_dir if multipart else "path"),
        "_part": extract_part_number("path") if multipart else lit(0),
        "_counter": monotonically_increasing_id(),
        "_is_wanted": predicate.eqNullSafe(True),
        "_is_last": lit(False),
    }
    filled = _forward_fill_batches(df.withColumns(helper_cols).drop("path"), cols)
    row_kind = when(greatest("_is_last", *map(isnull, cols)), "edge").otherwise("inner")
    materialized = store(filled.withColumn("row_kind", row_kind), "filled", "row_kind")
    edge_rows = materialized.filter("row_kind = 'edge'")
    filled_edges = carry_forward(
        edge_rows, cols, ["_file"], ["_part", "split_start", "_counter"]
    )
    return (
        materialized.filter("row_kind = 'inner'")
        .unionByName(filled_edges)
        .filter("_is_wanted")
        .select(output_cols)
    )


def _forward_fill_batches(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Forward-fill each split's segment of an Arrow batch, keeping its `_is_wanted` rows and its last row."""

    def forward_fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_first = np.zeros(len(batch), dtype=bool)
            for split_key in batch.select(_SPLIT_KEYS).columns:
                is_first[1:] |= np.asarray(pc.not_equal(split_key[1:], split_key[:-1]))
            is_last = np.append(is_first[1:], True)
            output_indices = np.flatnonzero(is_last | np.asarray(batch["_is_wanted"]))

            columns = {
                name: batch[name].take(output_indices) for name in batch.schema.names
            }
            for name in cols:
                is_source = is_first | np.asarray(batch[name].is_valid())
                source_indices = np.maximum.accumulate(
                    np.where(is_source, np.arange(len(batch)), 0)
                )
                columns[name] = batch[name].take(source_indices[output_indices])
            yield pa.record_batch(
                {**columns, "_is_last": is_last[output_indices]}, schema=batch.schema
            )

    return df.mapInArrow(forward_fill, df.schema)
