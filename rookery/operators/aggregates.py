"""Count, sum and share aggregations. All use partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, get, row_number, try_divide

from rookery.operators.joins import attach_key_total, attach_total
from rookery.storage.scratch import checkpoint

SCORE_COUNTS = {"wins": 1.0, "losses": 0.0, "draws": 0.5}


def count_by_key(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows per key as `n`. If `weight` is given, sum it instead to merge existing counts."""
    measure = F.sum(weight) if weight else count("*")
    return df.groupBy(*keys).agg(measure.alias("n"))


def count_matches(
    df: DataFrame, conditions: Column | Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Count the rows matching each named condition in one pass. An unnamed condition is aliased `total`."""
    named_conditions = (
        {"total": conditions} if isinstance(conditions, Column) else conditions
    )
    return df.groupBy(*keys).agg(
        *(count_if(cond).alias(name) for name, cond in named_conditions.items())
    )


def score_counts() -> list[Column]:
    """Return the `wins`, `losses` and `draws` aggregate expressions over the `score` column."""
    return [
        count_if(F.col("score") == points).alias(name)
        for name, points in SCORE_COUNTS.items()
    ]


def tally_scores(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_games`, `wins`, `losses` and `draws` per key. Null scores count only toward `n_games`."""
    return scores.groupBy(*keys).agg(count("*").alias("n_games"), *score_counts())


def sum_vectors(
    df: DataFrame, keys: Sequence[str], col: str, size: int = 3
) -> DataFrame:
    """Sum the arrays of length `size` in `col` element-wise for each key."""
    sums = [F.sum(get(col, index)) for index in range(size)]
    return df.groupBy(*keys).agg(array(*sums).alias(col))


def with_share(counts: DataFrame, col: str = "n", scale: float = 1) -> DataFrame:
    """Add `share`: `col` multiplied by `scale` and divided by the grand total of `col`."""
    with_total = attach_total(counts, counts.agg(F.sum(col).alias("_total")))
    return with_total.withColumn(
        "share", try_divide(F.col(col) * float(scale), "_total")
    ).drop("_total")


def share_of_total(df: DataFrame, keys: Sequence[str], scale: float = 1) -> DataFrame:
    """Compute each key's row count `n` and `share`. The total reuses the counts to avoid a second scan."""
    return with_share(count_by_key(df, keys), scale=scale)


def with_group_share(
    counts: DataFrame, group_by: Sequence[str], col: str = "n"
) -> DataFrame:
    """Add `share`: `col` divided by its group total, or null if that is 0. Handles groups of any size."""
    counts = checkpoint(counts)
    totals = counts.groupBy(*group_by).agg(
        count("*").alias("_rows"), F.sum(col).alias("_total")
    )
    with_total = attach_key_total(counts, totals, group_by)
    return with_total.select(*counts.columns, try_divide(col, "_total").alias("share"))


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number in `position`.

    Spark applies the group limit within each partition before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
