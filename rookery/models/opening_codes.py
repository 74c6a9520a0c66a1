"""Predict ECO opening codes from moves.

The model is an opening book: a lookup table from opening lines (move prefixes) to their most frequent
ECO code. A line is extended as long as its games have different codes. Prediction is a longest-prefix
match of a game's moves against the book.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, split, struct, when

from rookery.functions.moves import opening_line
from rookery.operators.aggregates import count_by_key
from rookery.operators.games import filter_valid_eco_games
from rookery.operators.joins import attach_key_total
from rookery.operators.move_tree import (
    build_tree_layers,
    explode_opening_lines,
    with_moves,
)
from rookery.storage.scratch import Workspace, store


def fit(games: DataFrame, path: str) -> None:
    """Build the book from games with a valid ECO code, pruning lines with the same code as their parent."""
    with Workspace(games.sparkSession, "book") as workspace:
        train_df = workspace.store(
            with_moves(filter_valid_eco_games(games)).select("moves", "eco"), "games"
        )
        layers = build_tree_layers(train_df, "eco", workspace)
        code_counts = reduce(DataFrame.union, (layer.votes for layer in layers))
        lines = code_counts.groupBy("line", "depth").agg(
            F.sum("n").alias("n_games"),
            min_by("eco", struct(-col("n"), "eco")).alias("eco"),
        )
        lines = workspace.store(lines, "lines")
        parent = opening_line(split("line", " "), col("depth") - 1)
        children = lines.withColumn("parent", when(col("depth") > 0, parent))
        parents = lines.select(col("line").alias("parent"), "eco")
        book = children.join(parents, ["parent", "eco"], "left_anti")
        book.select("line", "depth", "n_games", "eco").write.parquet(path)


def predict(games: DataFrame, path: str) -> DataFrame:
    """Return games with at least one move, adding `predicted_eco` (null only if the book is empty)."""
    book = games.sparkSession.read.parquet(path)
    max_depth = book.agg(F.max("depth")).first()[0]
    if max_depth is None:
        return with_moves(games).select(
            *games.columns, lit(None).cast("string").alias("predicted_eco")
        )
    # Moves beyond the book's maximum depth cannot change the match.
    truncated = with_moves(games).withColumn("moves", F.slice("moves", 1, max_depth))
    truncated = store(truncated, "opened")
    prefixes = explode_opening_lines(count_by_key(truncated, ["moves"]), 0, max_depth)
    matches = attach_key_total(prefixes, book.drop("depth"), ["line"])
    codes = matches.groupBy("moves", "n").agg(
        max_by("eco", "depth").alias("predicted_eco")
    )
    return attach_key_total(truncated, store(codes, "codes"), ["moves"]).select(
        *games.columns, "predicted_eco"
    )
