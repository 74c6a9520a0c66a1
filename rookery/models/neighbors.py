"""Find players with similar repertoires by approximate nearest-neighbour search on ECO code counts.

All-pairs cosine similarity is quadratic, so players are compared within small buckets (the `circle` column):
first with players who share their highest-weighted codes, then with neighbours of neighbours (NN-Descent;
Dong, Charikar and Li, 2011). Bucket size and buckets per player are bounded regardless of code or player
skew. Exact search on a sample gives the ground truth, and iteration stops when it reaches the target recall.
"""

import itertools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from rookery.functions.chess import N_OPENING_CODES, opening_index
from rookery.operators.aggregates import count_by_key, top_per_group
from rookery.operators.games import filter_valid_eco_games
from rookery.operators.joins import attach_key_total
from rookery.operators.sides import get_player_sides
from rookery.storage.scratch import Workspace, store

# Serialise this module's helpers with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIRS = "player string, neighbor string, similarity double"
_TIE = 1e-9
_SORT_CODES = 5
# Number of players held as dense vectors at a time, regardless of Spark's batch size.
_SLICE_PLAYERS = 1000


def similar_repertoires(
    games: DataFrame,
    top: int = 5,
    min_games: int = 20,
    recall: float = 0.9,
    margin: float = 0.04,
) -> DataFrame:
    """Return up to `top` neighbours, ranked by `position`, per player with at least `min_games` games.

    Only games with a valid ECO code count. Similarities are exact and positive. To meet the target `recall`,
    sample recall must exceed it by `margin`; the sample is sized so that `margin` is three standard errors.
    """
    with Workspace(games.sparkSession, "neighbors") as workspace:
        vectors = workspace.store(_unit_vectors(games, min_games), "vectors")
        sample_size = max(math.ceil(9 * recall * (1 - recall) / margin**2), 1)
        ground_truth, metrics = workspace.measure(
            _sample_ground_truth(vectors, sample_size, top), "truth", n=F.sum("n_true")
        )
        n_missed, max_missed = math.inf, (metrics.n or 0) * max(1 - recall - margin, 0)

        graph, max_degree = games.sparkSession.createDataFrame([], _PAIRS), 3 * top
        buckets = _buckets_by_code(vectors, max_degree)
        while True:
            candidates = _compare(
                workspace.store(buckets, "circles"), vectors, 2 * top
            ).union(graph)
            deduped = candidates.groupBy("player", "neighbor").agg(
                F.max("similarity").alias("similarity")
            )
            graph = workspace.store(
                _best(deduped, max_degree).drop("position"), "graph"
            )
            prev_missed, n_missed = n_missed, _count_missed_neighbours(
                graph, ground_truth
            )
            if n_missed <= max_missed:
                ranked = _best(graph, top).select(
                    "player", "position", "neighbor", "similarity"
                )
                return store(ranked, "similar")
            buckets = _buckets_by_neighbourhood(graph, max_degree)
            if n_missed > 0.9 * prev_missed:
                # Recall has plateaued because the neighbour lists are too short, so widen the search.
                max_degree *= 2
                buckets = buckets.union(_buckets_by_code(vectors, max_degree))


def _unit_vectors(games: DataFrame, min_games: int) -> DataFrame:
    """Return each eligible `player`'s counts as an L2-normalised sparse vector of `codes` and `weights`."""
    sides = get_player_sides(filter_valid_eco_games(games)).withColumn(
        "code", opening_index(col("eco"))
    )
    players = (
        count_by_key(sides, ["player", "code"])
        .groupBy("player")
        .agg(
            sort_array(collect_list(struct("code", "n"))).alias("counts"),
            sqrt(F.sum(F.pow("n", 2))).alias("length"),
            F.sum("n").alias("n_games"),
        )
    )
    return players.filter(col("n_games") >= min_games).select(
        "player",
        col("counts.code").alias("codes"),
        transform("counts.n", lambda n: n / col("length")).alias("weights"),
    )


def _top_k_neighbours(
    queries: pa.StructArray, candidates: pa.StructArray, top: int
) -> pa.RecordBatch:
    """Return the `top` most similar candidates for each query, excluding self-matches."""
    query_names = queries.field("player")
    candidate_names = candidates.field("player")
    similarities = _to_matrix(queries) @ _to_matrix(candidates).T
    self_idx = pc.index_in(query_names, candidate_names).fill_null(-1).to_numpy()
    similarities[self_idx >= 0, self_idx[self_idx >= 0]] = 0
    top_idx = np.argsort(-similarities, axis=1)[:, :top]
    rows, ranks = np.nonzero(np.take_along_axis(similarities, top_idx, axis=1))
    pairs = [
        query_names.take(rows),
        candidate_names.take(top_idx[rows, ranks]),
        similarities[rows, top_idx[rows, ranks]],
    ]
    return pa.record_batch(pairs, names=["player", "neighbor", "similarity"])


def _to_matrix(players: pa.StructArray) -> np.ndarray:
    codes = players.field("codes")
    weights = players.field("weights")
    matrix = np.zeros((len(players), N_OPENING_CODES))
    rows = np.repeat(np.arange(len(players)), codes.value_lengths())
    matrix[rows, codes.flatten().to_numpy()] = weights.flatten().to_numpy()
    return matrix


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SLICE_PLAYERS):
            yield batch.slice(start, _SLICE_PLAYERS)


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.StructArray]]:
    """Yield lists of complete buckets. Input rows must be sorted by the bucket id, `circle`."""
    pending = []
    for players in _slice_batches(batches):
        rows = pa.concat_arrays([*pending, players.to_struct_array()])
        bucket_ids = rows.field("circle").to_numpy()
        boundaries = [0, *(np.flatnonzero(bucket_ids[1:] != bucket_ids[:-1]) + 1)]
        pending = [rows[boundaries[-1] :]]
        if len(boundaries) > 1:
            yield [rows[start:end] for start, end in itertools.pairwise(boundaries)]
    if pending:
        yield pending


def _best(pairs: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        pairs, ["player"], [desc("similarity"), xxhash64("player", "neighbor")], count
    )


def _sample_ground_truth(vectors: DataFrame, size: int, top: int) -> DataFrame:
    """Return the true neighbour count and minimum similarity (`weakest`) for `size` sampled players."""
    sample_df = vectors.orderBy(xxhash64("player")).limit(size)
    queries = sample_df.select(struct("*")).toArrow()[0].combine_chunks()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _top_k_neighbours(queries, players.to_struct_array(), top)
            for players in _slice_batches(batches)
        )

    ground_truth = _best(vectors.mapInArrow(search_partition, _PAIRS), top).groupBy(
        "player"
    )
    return ground_truth.agg(
        F.count("*").alias("n_true"), F.min("similarity").alias("weakest")
    )


def _count_missed_neighbours(graph: DataFrame, ground_truth: DataFrame) -> int:
    hits = graph.join(broadcast(ground_truth), "player").filter(
        col("similarity") > col("weakest") - _TIE
    )
    counts = ground_truth.join(hits.groupBy("player").count(), "player", "left")
    return (
        counts.agg(
            F.sum(greatest(col("n_true") - zeroifnull("count"), lit(0)))
        ).first()[0]
        or 0
    )


def _buckets_by_code(vectors: DataFrame, max_degree: int) -> DataFrame:
    """Sort players by their highest-weighted codes and group them into buckets of `2 * max_degree`.

    This is repeated for several seeds, each of which randomly perturbs the code weights.
    """

    def perturb_weight(weight: Column, code: Column) -> Column:
        return struct(
            weight * F.pow(2, F.hash("seed", code) / 2**31), code.alias("code")
        )

    sorted_codes = sort_array(zip_with("weights", "codes", perturb_weight), asc=False)[
        "code"
    ]
    seeded = vectors.withColumn("seed", explode(sequence(lit(0), lit(max_degree // 3))))
    keyed = seeded.select(
        "seed", F.slice(sorted_codes, 1, _SORT_CODES).alias("codes"), "player"
    )
    bucket_id = xxhash64(
        "seed", call_function("div", monotonically_increasing_id(), lit(2 * max_degree))
    )
    return keyed.orderBy("seed", "codes", F.hash("seed", "player")).select(
        bucket_id.alias("circle"), "player"
    )


def _buckets_by_neighbourhood(graph: DataFrame, max_degree: int) -> DataFrame:
    """Bucket each player with their neighbours and their `max_degree` closest reverse neighbours."""
    reverse_edges = _best(
        graph.toDF("neighbor", "player", "similarity"), max_degree
    ).select(graph.columns)
    members = explode(array("player", "neighbor")).alias("member")
    buckets = graph.union(reverse_edges).select(xxhash64("player"), members)
    return buckets.distinct().toDF("circle", "player")


def _compare(circles: DataFrame, vectors: DataFrame, top: int) -> DataFrame:
    """Return each player's `top` matches within each of their buckets in `circles`.

    Players are sent to Python one per row. Spark limits batches by row count, so one row per bucket
    would produce very large batches.
    """
    members = attach_key_total(
        circles, circles.groupBy("player").count().join(vectors, "player"), ["player"]
    )
    ordered = (
        members.select("circle", *vectors.columns)
        .repartition("circle")
        .sortWithinPartitions("circle")
    )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in _iter_complete_buckets(batches):
            yield pa.concat_batches(
                [_top_k_neighbours(players, players, top) for players in buckets]
            )

    return ordered.mapInArrow(search_buckets, _PAIRS)
