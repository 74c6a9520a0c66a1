"""Projection helpers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but each expression is evaluated only once per row.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which re-evaluates
    every regular expression. A single-row generator acts as an optimization barrier that prevents this.
    """
    if not columns:
        return df
    passthrough_cols = [name for name in df.columns if name not in columns]
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, inline(array(row)))
