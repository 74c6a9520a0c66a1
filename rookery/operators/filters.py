"""Row filters on a text column. All are case-sensitive and do not trim whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.text import first_contained


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows where the Java regex `pattern` matches anywhere in `col`."""
    return df.filter(F.col(col).rlike(pattern))


def filter_contains(df: DataFrame, col: str, substrings: Sequence[str]) -> DataFrame:
    """Keep rows containing any of `substrings`, adding the first match in list order as `matched`."""
    with_match = df.withColumn("matched", first_contained(F.col(col), substrings))
    return with_match.filter(F.col("matched").isNotNull())


def filter_equals(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Keep rows where `col` equals one of `values`."""
    return df.filter(F.col(col).isin(list(values)))
