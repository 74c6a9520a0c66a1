"""Exact top-k inner-product search with block-max pruning (Mallia et al., 2024).

Each vector dimension is treated as a term. Candidates are hash-partitioned into shards and queries into
batches, both of bounded size, and each task searches one shard for one batch. Neither side is broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from rookery.llm.batches import expand_runs, list_lengths

SHARD_CELLS = 1 << 20
SHARD_ROWS = 1 << 14
TILES_PER_CORE = 4
# Size of one vectorised scoring step: the number of queries and the number of blocks per query.
QUERIES_PER_STEP = 64
BLOCKS_PER_STEP = 8
NO_SCORE = np.iinfo(np.int64).min


def quantise(vector: Column | str, scale: int = 1024) -> Column:
    """Map each component x to floor(`scale` * x). Return null for a null vector or null or non-finite components."""
    is_valid = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_rows: int = 16,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ties are broken by
    ascending `vec_id`, and a query returns fewer than `k` rows if there are too few candidates.

    Rows with a null id, vector or component are dropped, as are duplicate rows. Different vectors with
    the same id are separate candidates, but share one ranking as queries. Shorter vectors, including
    empty ones, are zero-padded. An error is raised if a score could overflow a long.
    """
    if min(k, block_rows, shard_rows) < 1:
        raise ValueError("k and all sizes must be at least 1")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    shapes = [
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    ]
    n_dims = max(dims or 1 for _, dims in shapes)
    target_rows = min(shard_rows, math.ceil(SHARD_CELLS / n_dims))
    n_batches, n_shards = (max(math.ceil(n / target_rows), 1) for n, _ in shapes)
    n_shards = max(
        n_shards,
        TILES_PER_CORE
        * queries.sparkSession.sparkContext.defaultParallelism
        // n_batches,
    )

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        partitioned = df.withColumn(
            partition_col, pmod(F.hash("vec_id", "vector"), lit(n_partitions))
        )
        replicated = partitioned.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.toDF(*replicated.columns).groupBy("batch", "shard")

    def search_tile(batch: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.zeros((3, 0), np.int64)]
        if len(batch) and len(shard):
            index = BlockIndex(*_to_matrix(shard.sort_by("vec_id"), n_dims), block_rows)
            hits += index.search(*_to_matrix(batch, n_dims), k, skip_own_id)
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    batches = group_by_tile(queries, "batch", n_batches, "shard", n_shards)
    shards = group_by_tile(candidates, "shard", n_shards, "batch", n_batches)
    tile_hits = batches.cogroup(shards).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class BlockIndex:
    """A forward index of id-sorted vectors split into blocks, with each dimension's min and max per block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        row_indices = np.arange(math.ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        self._is_padding = row_indices >= len(ids)
        row_indices = np.minimum(row_indices, len(ids) - 1)
        self._ids = ids[row_indices]
        self._forward = vectors[row_indices]
        self._maxima, self._minima = self._forward.max(axis=1), self._forward.min(
            axis=1
        )
        self._magnitudes = np.abs(vectors.astype(float)).max(axis=0)
        self.blocks_scored = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ) -> Iterator[np.ndarray]:
        """Yield the top `k` hits per query as arrays with three rows: query ids, candidate ids and scores."""
        if (np.abs(queries.astype(float)) @ self._magnitudes).max() >= 2.0**63:
            raise OverflowError(
                "inner products may not fit 64 bits; quantise with a smaller scale"
            )
        for start in range(0, len(ids), QUERIES_PER_STEP):
            chunk = slice(start, start + QUERIES_PER_STEP)
            best_ids, scores = self._best(ids[chunk], queries[chunk], k, skip_own_id)
            rows, ranks = np.nonzero(scores != NO_SCORE)
            yield np.stack(
                [ids[chunk][rows], best_ids[rows, ranks], scores[rows, ranks]]
            )

    def _best(self, ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool):
        # For a negative query weight, the upper bound comes from the dimension's minimum.
        upper_bounds = (
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        block_order = np.argsort(~upper_bounds, axis=1)
        best_ids = np.zeros((len(ids), k), np.int64)
        best_scores = np.full((len(ids), k), NO_SCORE)
        active = np.arange(len(ids))
        for offset in range(0, block_order.shape[1], BLOCKS_PER_STEP):
            # Don't prune a block whose bound equals the kth score: it may contain a tie with a smaller id.
            active = active[
                upper_bounds[active, block_order[active, offset]]
                >= best_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = block_order[active, offset : offset + BLOCKS_PER_STEP]
            self.blocks_scored += blocks.size
            scores = np.einsum("qbrt,qt->qbr", self._forward[blocks], queries[active])
            is_self_match = skip_own_id & (self._ids[blocks] == ids[active, None, None])
            scores[self._is_padding[blocks] | is_self_match] = NO_SCORE
            scores = np.hstack([best_scores[active], scores.reshape(len(active), -1)])
            candidate_ids = np.hstack(
                [best_ids[active], self._ids[blocks].reshape(len(active), -1)]
            )
            top_indices = np.lexsort((candidate_ids, ~scores), axis=1)[:, :k]
            best_ids[active] = np.take_along_axis(candidate_ids, top_indices, axis=1)
            best_scores[active] = np.take_along_axis(scores, top_indices, axis=1)
        return best_ids, best_scores


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    ).distinct()


def _to_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(table), n_dims), np.int64)
    matrix[expand_runs(list_lengths(vectors))] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), matrix
