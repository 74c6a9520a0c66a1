"""Tests for top-k vector search against a brute-force pairwise reference."""

import math
import random

import numpy as np
import pytest

from rookery.llm.search import BlockIndex, quantise, top_k_search
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_clashing_columns

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k_search(
    queries, candidates, k: int, skip_own_id: bool = True
) -> list[tuple]:
    def get_distinct_valid_rows(rows):
        return {
            (n, tuple(v))
            for n, v in rows
            if n is not None and v is not None and None not in v
        }

    scores = {}
    for query_id, query in get_distinct_valid_rows(queries):
        for vec_id, vector in get_distinct_valid_rows(candidates):
            if vec_id != query_id or not skip_own_id:
                scores.setdefault(query_id, []).append(
                    (-sum(a * b for a, b in zip(query, vector)), vec_id)
                )
    return [
        (query_id, rank, vec_id, -score)
        for query_id, scored_candidates in scores.items()
        for rank, (score, vec_id) in enumerate(sorted(scored_candidates)[:k], 1)
    ]


@pytest.mark.parametrize(
    ("block_rows", "shard_rows", "skip_own_id"), [(16, 10_000, True), (1, 25, False)]
)
def test_search_matches_reference_with_ties_and_edge_case_rows(
    spark, block_rows, shard_rows, skip_own_id
):
    rng = random.Random(1)
    rows = [(n - 20, [rng.randint(-2, 2) for _ in range(4)]) for n in range(300)]
    rows += [(n, [2, 2, -1, 0]) for n in range(300, 450)]
    edge_cases = [
        (None, [9]),
        (500, None),
        (501, [9, None]),
        (502, []),
        (503, [3]),
        (504, [1] * 300),
        (505, [2**30] * 4),
    ]
    edge_cases += [(506, [2, 2, 2, 2])] * 2 + [(507, [3, 0, 0, 3]), (507, [0, 3, 3, 0])]
    queries = rows[::10] + edge_cases
    candidates = rows + edge_cases
    input_dfs = (
        with_clashing_columns(spark.createDataFrame(side, SCHEMA), "score", "rank")
        for side in (queries, candidates)
    )
    actual = top_k_search(*input_dfs, 7, skip_own_id, block_rows, shard_rows).collect()
    assert_same_rows(
        actual, reference_top_k_search(queries, candidates, 7, skip_own_id)
    )


def test_handles_small_and_empty_tables(spark):
    small_df = spark.createDataFrame([(1, [1]), (2, [-3])], SCHEMA)
    empty_df = spark.createDataFrame([], SCHEMA)
    assert_same_rows(
        top_k_search(small_df, small_df).collect(), [(1, 1, 2, -3), (2, 1, 1, -3)]
    )
    assert (
        top_k_search(small_df, empty_df).collect()
        == top_k_search(empty_df, small_df).collect()
        == []
    )


def test_prunes_blocks_by_score_upper_bound():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-100, 100, (100, 16)), 64, axis=0) + rng.integers(
        -5, 5, (6400, 16)
    )
    ids = np.arange(len(vectors))
    index = BlockIndex(ids, vectors, block_rows=16)
    _, actual, _ = np.hstack(
        list(index.search(ids[::100], vectors[::100], 10, skip_own_id=False))
    )
    expected = np.argsort(-vectors[::100] @ vectors.T, axis=1, kind="stable")[:, :10]
    assert np.array_equal(actual.reshape(-1, 10), expected)
    assert index.blocks_scored < 0.05 * 64 * 400


def test_raises_when_scores_may_overflow():
    ids = np.arange(2)
    vectors = np.full((2, 4), 2**31)
    with pytest.raises(OverflowError):
        list(BlockIndex(ids, vectors, 16).search(ids, vectors, 1, True))


def test_quantise_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.0001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    actual = (
        spark.createDataFrame(zip(vectors), "v array<float>")
        .select(quantise("v"))
        .collect()
    )
    assert [row[0] for row in actual] == [[512, -1], [], None, None, None, None, None]
