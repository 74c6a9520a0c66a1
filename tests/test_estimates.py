"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest

from rookery.queries import estimates
from rookery.queries import sql_parts as sql
from tests.builders import write_rows
from tests.comparison import select

# Sketches are exact at low cardinality, so these tests use the largest sample dataset.
parametrize_table_sets = pytest.mark.parametrize("table_set", ["large", "odd"])


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3)


@parametrize_table_sets
def test_active_players(spark, tables):
    exact = select(
        tables,
        f"""SELECT period, count(*) // 2, count(DISTINCT player) FILTER (player NOT IN ('', '?')),
            count(DISTINCT (player, opponent))
                FILTER (player < opponent AND player NOT IN ('', '?') AND opponent <> '?')
        FROM (
            SELECT *, unnest([strftime(game_date, '%Y-%m'), strftime(game_date, '%Y'), 'all']) AS period
            FROM {sql.explode_sides("games")} WHERE game_date IS NOT NULL)
        GROUP BY 1 ORDER BY 1""",
    )
    actual = sorted(
        map(tuple, estimates.approx_active_players(spark, str(tables)).collect())
    )
    assert actual == [
        (period, n, approx_count(players), approx_count(pairs))
        for period, n, players, pairs in exact
    ]


@parametrize_table_sets
def test_opening_variety(spark, tables):
    games = [
        moves or []
        for (moves,) in select(tables, f"SELECT {sql.MOVES}[:20] FROM games")
    ]
    prefixes_by_depth = defaultdict(list)
    for moves in games:
        for depth in range(1, len(moves) + 1):
            prefixes_by_depth[depth].append(tuple(moves[:depth]))
    actual = sorted(
        map(tuple, estimates.approx_opening_variety(spark, str(tables)).collect())
    )
    assert actual == [
        (depth, len(prefixes), approx_count(len(set(prefixes))))
        for depth, prefixes in prefixes_by_depth.items()
    ]


@parametrize_table_sets
def test_length_quantiles(spark, tables):
    lengths_by_band = dict(
        select(
            tables,
            """SELECT (white_elo::BIGINT + black_elo) // 400 * 200, list(ply_count) FROM games
            WHERE white_elo > 0 AND black_elo > 0 AND ply_count >= 0 GROUP BY 1""",
        )
    )
    quantiles = defaultdict(list)
    actual = estimates.approx_length_quantiles(spark, str(tables)).collect()
    for band, percentile, n_games, length in sorted(actual):
        lengths = lengths_by_band[band]
        assert n_games == len(lengths) and length in lengths
        assert (
            sum(other < length for other in lengths)
            <= (percentile + 1) / 100 * n_games + 1
        )
        assert (
            sum(other <= length for other in lengths)
            >= (percentile - 1) / 100 * n_games - 1
        )
        quantiles[band].append(length)
    assert quantiles.keys() == lengths_by_band.keys()
    assert all(
        len(values) == 6 and values == sorted(values) for values in quantiles.values()
    )


@parametrize_table_sets
def test_frequent_tokens(spark, tables, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 2**20)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tokens_sql = f"(SELECT unnest({sql.words('value')}) AS token FROM pgn_lines)"
    exact = dict(select(tables, f"SELECT token, count(*) FROM {tokens_sql} GROUP BY 1"))
    total = sum(exact.values())
    actual = estimates.approx_frequent_tokens(spark, str(tables)).collect()
    assert {row.token for row in actual} >= {
        token for token, n in exact.items() if n >= 0.001 * total
    }
    for token, n, n_tokens in actual:
        assert n_tokens == total and exact[token] >= 0.0005 * total
        assert abs(n - exact[token]) <= 0.0002 * total


def assert_representative_sample(actual, tables):
    exact = dict(
        select(
            tables,
            f"SELECT {sql.OUTCOME}, count(*) FROM games WHERE {sql.FINISHED} GROUP BY 1",
        )
    )
    sample_size = sum(row.n_sampled for row in actual)
    assert sorted(row.outcome for row in actual) == ["Black", "Draw", "White"]
    for outcome, n_games, n_sampled, share, margin in actual:
        n = exact.get(outcome, 0)
        assert n_games == sum(exact.values())
        assert n_sampled <= n and abs(n_sampled - n / 10) <= 1.5 * math.sqrt(n) + 3
        assert share == n_sampled / sample_size
        assert margin == pytest.approx(
            1.96 * math.sqrt(share * (1 - share) / sample_size)
        )


@parametrize_table_sets
def test_sample_is_representative_and_independent_of_partitioning(
    spark, tables, set_conf
):
    actual = estimates.sampled_result_share(spark, str(tables)).collect()
    assert_representative_sample(actual, tables)
    set_conf("spark.sql.files.maxPartitionBytes", 2**17)
    assert estimates.sampled_result_share(spark, str(tables)).collect() == actual


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    write_rows(
        tmp_path / "games.parquet", "games", [{"game_no": 1, "result": "1-0"}] * 5000
    )
    assert_representative_sample(
        estimates.sampled_result_share(spark, str(tmp_path)).collect(), tmp_path
    )


def test_partitions_with_same_file_name_are_sampled_independently(spark, tmp_path):
    for day in range(300):
        write_rows(
            tmp_path / f"games.parquet/day={day}/part-0.parquet",
            "games",
            [{"result": "1-0"}] * 2,
        )
    assert_representative_sample(
        estimates.sampled_result_share(spark, str(tmp_path)).collect(), tmp_path
    )
