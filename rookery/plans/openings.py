"""Opening popularity and outcome statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    split,
    stack,
    trunc,
    try_divide,
    when,
)

from rookery.functions.chess import outcome_counts, white_score
from rookery.functions.moves import opening_line
from rookery.operators.aggregates import count_by_key, top_per_group, with_share
from rookery.operators.games import (
    filter_valid_eco_games,
    filter_finished_games,
    opening_positions,
)
from rookery.storage.scratch import checkpoint


def opening_outcomes(games: DataFrame) -> DataFrame:
    """Aggregate finished games by ECO code: outcome counts, White's mean score, mean length and share."""
    length = col("ply_count")
    opening_stats = (
        filter_valid_eco_games(filter_finished_games(games))
        .groupBy("eco")
        .agg(
            count("*").alias("n_games"),
            *outcome_counts(col("result")),
            avg(white_score(col("result"))).alias("white_score"),
            avg(when(length >= 0, length)).alias("mean_ply"),
        )
    )
    return with_share(checkpoint(opening_stats), "n_games")


def opening_trends(games: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's `top` openings, with their share of games in that month and the previous one.

    `previous_share` is 0 if the opening was not played in the previous month, and null if it has no games.
    """
    dated_games = (
        filter_valid_eco_games(games)
        .withColumn("month", trunc("game_date", "month"))
        .dropna(subset="month")
    )
    n, zero = col("n"), lit(0).cast("bigint")
    # Emit each count twice: for its own month, and as the previous count of the following month.
    stacked = stack(lit(2), "month", n, zero, add_months("month", 1), zero, n)
    counts = (
        count_by_key(dated_games, ["month", "eco"])
        .select("eco", stacked.alias("month", "n_games", "n_before"))
        .groupBy("month", "eco")
        .agg(F.sum("n_games").alias("n_games"), F.sum("n_before").alias("n_before"))
    )
    month_window = Window.partitionBy("month")
    shares = counts.withColumns(
        {
            "share": try_divide("n_games", F.sum("n_games").over(month_window)),
            "previous_share": try_divide(
                "n_before", F.sum("n_before").over(month_window)
            ),
        }
    )
    ranked = top_per_group(
        shares.filter("n_games > 0"), ["month"], [desc("n_games"), "eco"], top
    )
    return ranked.select(
        "month", "position", "eco", "n_games", "share", "previous_share"
    )


def opening_tree(games: DataFrame, depth: int = 12, min_games: int = 3) -> DataFrame:
    """Count outcomes for each opening `line` of up to `depth` moves with at least `min_games` finished games.

    `branch_share` is the fraction of the parent node's games that continue with this line.
    """
    nodes = (
        opening_positions(filter_finished_games(games), depth, from_depth=0)
        .groupBy(opening_line(col("moves"), col("depth")).alias("line"), "depth")
        .agg(count("*").alias("n_games"), *outcome_counts(col("result")))
        .filter(col("n_games") >= min_games)
    )
    # Emit each node twice: as the parent in its own window partition and as a child in its parent's.
    # A partition has one child row per distinct next move. The root is the empty line at depth 0.
    is_parent = col("is_parent")
    parent_line = opening_line(split("line", " "), col("depth") - 1)
    parent_window = Window.partitionBy(
        when(is_parent, col("line")).otherwise(parent_line)
    )
    return (
        nodes.withColumn("is_parent", explode(lit([True, False])))
        .filter(is_parent | (col("depth") > 0))
        .withColumn(
            "branch_share", col("n_games") / F.max("n_games").over(parent_window)
        )
        .filter(~is_parent)
        .drop("is_parent")
    )
