"""A prefix tree of opening lines, expanded for as long as deeper lines can distinguish games."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from rookery.functions.moves import moves_of, opening_line
from rookery.operators.columns import with_columns_evaluated_once
from rookery.operators.joins import attach_key_total
from rookery.storage.scratch import Workspace

FIRST_LAYER_DEPTH = 12


class TreeLayer(NamedTuple):
    """A range of tree depths. `visits` has a row per game and `line`; `votes` has `n` games per line and label."""

    visits: DataFrame
    votes: DataFrame


def with_moves(games: DataFrame) -> DataFrame:
    """Add the full `moves` array and drop games without moves."""
    return with_columns_evaluated_once(
        games, {"moves": moves_of(col("movetext"))}
    ).filter(F.size("moves") > 0)


def explode_opening_lines(
    games: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Explode each game into one row per `depth` reached from `min_depth` to `max_depth`, with its `line`."""
    depths = sequence(lit(min_depth), least(F.size("moves"), lit(max_depth)))
    visits = games.filter(F.size("moves") >= min_depth).withColumn(
        "depth", explode(depths)
    )
    return visits.withColumn("line", opening_line(col("moves"), col("depth")))


def build_tree_layers(
    games: DataFrame, label_col: str, workspace: Workspace, *measures: Column
) -> Iterator[TreeLayer]:
    """Yield tree layers starting at the root (the empty line), doubling the maximum depth each time.

    A line is expanded in the next layer only if its games differ in both `label_col` and their moves.
    Most games have a unique line after a dozen moves, so deep layers are small.

    `games` is scanned several times, so it should be materialized. `votes`, including any extra
    aggregates in `measures`, is recomputed on every read.
    """
    min_depth, max_depth = 0, FIRST_LAYER_DEPTH
    while True:
        visits = explode_opening_lines(games, min_depth, max_depth)
        yield TreeLayer(
            visits,
            visits.groupBy("line", "depth", label_col).agg(
                count("*").alias("n"), *measures
            ),
        )

        frontier = games.filter(F.size("moves") >= max_depth).withColumn(
            "line", opening_line(col("moves"), max_depth)
        )
        expandable_lines, size = workspace.measure(
            _find_expandable_lines(frontier, label_col), "tips"
        )
        if not size.rows:
            return
        remaining_games = attach_key_total(
            frontier.filter(F.size("moves") > max_depth), expandable_lines, ["line"]
        )
        games = workspace.store(remaining_games.select(games.columns), "games")
        min_depth = max_depth + 1
        max_depth = 2 * max_depth


def _find_expandable_lines(games: DataFrame, label_col: str) -> DataFrame:
    """Return each `line` whose games differ in both `label_col` and their moves, with its game count."""
    hashed = games.select(
        "line", xxhash64(label_col).alias("_label"), xxhash64("moves").alias("_course")
    )
    is_expandable = (F.min("_label") < F.max("_label")) & (
        F.min("_course") < F.max("_course")
    )
    lines = hashed.groupBy("line").agg(
        count("*").alias("_games"), is_expandable.alias("is_open")
    )
    return lines.filter("is_open").drop("is_open")
