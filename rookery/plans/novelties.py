"""Opening novelty detection: the first move at which a game diverges from all earlier games."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    min_by,
    monotonically_increasing_id,
    size,
    substring_index,
    when,
)

from rookery.operators.aggregates import top_per_group
from rookery.operators.joins import attach_key_total
from rookery.operators.move_tree import TreeLayer, build_tree_layers, with_moves
from rookery.storage.scratch import Workspace, store


def opening_novelties(games: DataFrame) -> DataFrame:
    """For each dated game with moves, find the first move that reaches a line not seen on an earlier date.

    `known_plies` counts the moves before that `novelty`, `player` is who played it, and `n_followers`
    counts games on later dates with the same move prefix, including the novelty. `novelty`, `player`
    and `n_followers` are null if the game has no novelty.
    """
    dated_games = games.dropna(subset="game_date")
    parsed_games = with_moves(dated_games).select(
        "game_no", "game_date", "white", "black", "moves"
    )
    with Workspace(games.sparkSession, "novelties") as workspace:
        games_with_ids = parsed_games.withColumns(
            {"row_id": monotonically_increasing_id(), "n_plies": size("moves")}
        )
        parsed_games = workspace.store(games_with_ids, "played")
        min_row_id = F.min("row_id").alias("witness")
        layers = list(
            build_tree_layers(
                parsed_games.select("row_id", "game_date", "moves"),
                "game_date",
                workspace,
                min_row_id,
            )
        )
        # Repartition first: with about one row per game, map-side aggregation would only waste memory.
        moves_by_game = (
            _find_first_day_moves(layers, workspace)
            .repartition("row_id")
            .groupBy("row_id")
        )
        novelties = moves_by_game.agg(
            F.min("depth").alias("depth"),
            min_by("move", "depth").alias("novelty"),
            min_by("n_later", "depth").alias("n_followers"),
        )
        depth = col("depth")
        game_novelties = parsed_games.join(novelties, "row_id", "left").select(
            "game_no",
            "game_date",
            coalesce(depth - 1, "n_plies").alias("known_plies"),
            "novelty",
            when(depth % 2 == 1, col("white"))
            .when(depth % 2 == 0, col("black"))
            .alias("player"),
            "n_followers",
        )
        return store(game_novelties, "novelties")


def _find_first_day_moves(
    layers: Sequence[TreeLayer], workspace: Workspace
) -> DataFrame:
    """Return moves that reach a line on its first-seen date, including each game's earliest such move.

    A line ending in a novelty is the shortest new line of every game that plays it on that date, including
    its representative game (`witness`). It is therefore enough to keep the shortest line per `witness`.
    """
    first_occurrences = reduce(
        DataFrame.union, map(_summarize_first_occurrences, layers)
    )
    shortest_lines = top_per_group(first_occurrences, ["witness"], ["depth"], 1)
    lines = workspace.store(
        shortest_lines.select("game_date", "line", "n_first", "depth", "n_later"),
        "debuts",
    )
    visits = reduce(DataFrame.union, (layer.visits for layer in layers)).filter(
        "depth > 0"
    )
    first_day_visits = attach_key_total(
        visits.select("row_id", "game_date", "line"), lines, ["game_date", "line"]
    )
    return first_day_visits.select(
        "row_id", "depth", substring_index("line", " ", -1).alias("move"), "n_later"
    )


def _summarize_first_occurrences(layer: TreeLayer) -> DataFrame:
    """Return each line's first-seen date and its game counts on and after that date.

    `witness` is the row ID of a representative game from the first-seen date.
    """
    n_first = min_by("n", "game_date")
    return (
        layer.votes.filter("depth > 0")
        .groupBy("line", "depth")
        .agg(
            F.min("game_date").alias("game_date"),
            n_first.alias("n_first"),
            (F.sum("n") - n_first).alias("n_later"),
            min_by("witness", "game_date").alias("witness"),
        )
    )
