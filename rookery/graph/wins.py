"""Graph algorithms on the directed win graph, whose edges connect winners to losers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    min_by,
    stack,
    struct,
    try_divide,
    when,
)

from rookery.functions.chess import WHITE_WIN, are_distinct_players, is_decisive
from rookery.operators.joins import find_hot_keys, salted_join
from rookery.storage.scratch import LoopState, store

# Shortest paths in a real archive's win graph rarely exceed this length.
TYPICAL_DEPTH = 10


def _count_defeats(games: DataFrame) -> DataFrame:
    """Count decisive games per (`winner`, `loser`) pair as `n`."""
    white = col("white")
    black = col("black")
    result = col("result")
    decisive_games = games.filter(
        are_distinct_players(white, black) & is_decisive(result)
    )
    pairs = decisive_games.groupBy(
        when(result == WHITE_WIN, white).otherwise(black).alias("winner"),
        when(result == WHITE_WIN, black).otherwise(white).alias("loser"),
    )
    return store(pairs.agg(count("*").alias("n")), "defeats")


def _player_totals(edges: DataFrame) -> DataFrame:
    """Aggregate total `wins` and `losses` per `player`."""
    zero = lit(0).cast("bigint")
    unpivoted = stack(lit(2), "winner", "n", zero, "loser", zero, "n").alias(
        "player", "wins", "losses"
    )
    players = edges.select(unpivoted).groupBy("player")
    return store(
        players.agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses")),
        "players",
    )


def win_graph_rank(
    games: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank, where each loss contributes an equal share of the loser's `score` to the winner.

    The scores of undefeated players (dangling nodes) are redistributed uniformly. Scores sum to 1.
    """
    edges = _count_defeats(games)
    hot_keys = find_hot_keys(edges, ["loser"])
    players = _player_totals(edges)
    uniform_score = 1 / max(players.count(), 1)

    dangling_mass = F.sum(when(col("losses") == 0, col("score")))
    ranks = LoopState(
        players.withColumn("score", lit(uniform_score)), "ranks", unbeaten=dangling_mass
    )
    score_per_loss_cols = [
        col("player").alias("loser"),
        try_divide("score", "losses").alias("stake"),
    ]
    contribution_cols = [
        col("winner").alias("player"),
        (damping * col("n") * col("stake")).alias("score"),
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("wins", "losses", "score")]
    for _ in range(iterations):
        base_score = (
            1 - damping + damping * (ranks.measured["unbeaten"] or 0)
        ) * uniform_score
        contributions = salted_join(
            edges, ranks.table.select(*score_per_loss_cols), "loser", hot_keys
        ).select(*contribution_cols)
        partial_scores = players.withColumn("score", lit(base_score)).unionByName(
            contributions, allowMissingColumns=True
        )
        ranks.advance(partial_scores.groupBy("player").agg(*sum_exprs))
    return ranks.table.select("player", "wins", "score")


def win_chain_distance(games: DataFrame) -> DataFrame:
    """Compute the shortest path of wins from each player to the champion (the player with the most wins).

    `via` is the next hop: a defeated opponent one step closer to the champion, with ties broken by
    name. Both `via` and `distance` are null if no path of any length exists.
    """
    edges = _count_defeats(games)
    hot_keys = find_hot_keys(edges, ["winner", "loser"])
    players = _player_totals(edges)
    champion = players.orderBy(desc("wins"), "player").limit(1).select("player")
    distances = _breadth_first_search(edges.drop("n"), champion, hot_keys)

    opponent_distances = salted_join(
        edges, distances.toDF("loser", "distance"), "loser", hot_keys
    )
    next_hops = opponent_distances.groupBy(col("winner").alias("player")).agg(
        min_by("loser", struct("distance", "loser")).alias("closest")
    )
    via = when(col("distance") > 0, col("closest")).alias("via")
    player_paths = players.join(distances, "player", "left").join(
        next_hops, "player", "left"
    )
    return player_paths.select("player", "distance", via)


def _breadth_first_search(
    paths: DataFrame, start: DataFrame, hot_keys: list[str]
) -> DataFrame:
    """Return the shortest `distance` for each `player` with a path of wins to `start`.

    `paths` holds the endpoints of paths of exactly `stride` edges, so each iteration covers that many
    levels. In unusually deep graphs, the stride doubles as long as doing so does not grow the table.
    """
    visited = LoopState(
        start.withColumn("distance", lit(0)), "reached", farthest=F.max("distance")
    )
    depth, stride = 0, 1
    while visited.measured["farthest"] == depth:
        frontier = visited.table.filter(col("distance") > depth - stride).toDF(
            "loser", "distance"
        )
        is_deep = depth >= TYPICAL_DEPTH
        if is_deep:
            visited_players = visited.table.select(col("player").alias("winner"))
            paths = store(
                salted_join(paths, visited_players, "winner", hot_keys, "left_anti"),
                "chains",
            )
            hot_keys = find_hot_keys(paths, ["winner", "loser"])
        discovered = salted_join(paths, frontier, "loser", hot_keys).select(
            "winner", col("distance") + stride
        )
        visited.advance(
            visited.table.union(discovered)
            .groupBy("player")
            .agg(F.min("distance").alias("distance"))
        )
        depth += stride
        if is_deep and (doubled_paths := _double_chains(paths, hot_keys)) is not None:
            paths, stride = doubled_paths, stride * 2
    return visited.table


def _double_chains(paths: DataFrame, hot_keys: list[str]) -> DataFrame | None:
    """Self-join `paths` to double their length. Return None if there are none or the row count would grow."""
    degrees = _player_totals(paths.withColumn("n", lit(1).cast("bigint")))
    row_growth = degrees.agg(F.sum((col("wins") - 1.0) * col("losses"))).first()[0]
    if row_growth is None or row_growth > 0:
        return None
    left = paths.withColumnRenamed("loser", "middle")
    right = paths.withColumnRenamed("winner", "middle")
    return (
        salted_join(left, right, "middle", hot_keys)
        .select("winner", "loser")
        .distinct()
    )
