"""Test DataFrame operators against plain Python, using tiny blocks to cover every boundary case."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, lit, nullif, repeat, spark_partition_id

from rookery.operators import (
    aggregates,
    assembly,
    filters,
    games,
    joins,
    ordering,
    rates,
    runs,
    sides,
    text,
)
from rookery.queries.archive import SCAN_GAMES_SQL
from rookery.sources.tables import read_table
from tests.builders import make_games_df
from tests.comparison import assert_matches_sql, assert_same_rows


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark, set_conf):
    """Return a DataFrame with key 0 in half its rows, and disable automatic broadcast joins and AQE."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", "false")
    return spark.range(8000, numPartitions=8).withColumn(
        "key", col("id") % 2 * (col("id") % 1000)
    )


@pytest.fixture(params=[20, 10**6])
def window_limit(request, monkeypatch, set_conf):
    """Parametrize MAX_WINDOW_ROWS. The low limit forces a second level of blocks within each file."""
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", request.param)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.mark.parametrize("current", [True, False])
def test_carry_forward_crosses_blocks_but_not_partitions(spark, window_limit, current):
    rng = random.Random(3)
    positions = itertools.product(("a", "b", None), range(-40, 90))
    rows = [(file, n, rng.choice([None] * 12 + ["", str(n)])) for file, n in positions]
    expected = []
    for _, lines in itertools.groupby(rows, key=lambda row: row[0]):
        latest = None
        for file, n, value in lines:
            previous = latest
            latest = latest if value is None else value
            expected.append((file, n, latest if current else previous))
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "file string, n int, value string"
    )
    filled_df = ordering.carry_forward(
        df, ["value"], ["file"], ["n"], floor(col("n") / 4), current
    )
    assert_same_rows(filled_df.collect(), expected)


def test_longest_runs_merge_across_blocks(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", 40)
    rng = random.Random(4)
    sequences = {
        "always": "W" * 120,
        "never": "L" * 30,
        "once": "W",
        "late": "L" + "W" * 60,
    }
    sequences["mixed"] = "".join(rng.choices("WL", [9, 1], k=300))
    rows = [
        (key, n, letter)
        for key, sequence in sequences.items()
        for n, letter in enumerate(sequence)
    ]
    df = spark.createDataFrame(
        [*rows, *[("copies", 0, "W")] * 200], "key string, at int, letter string"
    )
    runs_df = runs.longest_runs(df, "key", ["at"], {"wins": col("letter") == "W"})
    expected = [
        (key, len(sequence), max(map(len, sequence.split("L"))))
        for key, sequence in sequences.items()
    ]
    assert_same_rows(runs_df.collect(), [*expected, ("copies", 200, 200)])


@pytest.mark.parametrize("block_rows", [1, 7, 10**15])
def test_assemble_games_is_independent_of_block_size(
    spark, odd_tables, window_limit, block_rows
):
    texts_df = assembly.assemble_games(
        read_table(spark, str(odd_tables), "pgn_lines"), block_rows
    )
    assert_matches_sql(
        games.parse_games(texts_df).drop("pgn").toArrow(), SCAN_GAMES_SQL, odd_tables
    )


def test_lexicographic_and_numeric_sort_order(spark):
    df = spark.createDataFrame([("37",), ("x",), ("118",), ("9",)], "key string")
    assert [row.key for row in ordering.sort_text_key(df, "key", 2).collect()] == [
        "118",
        "37",
        "9",
        "x",
    ]
    assert [row.key for row in ordering.sort_numeric_key(df, "key").collect()] == [
        "118",
        "37",
        "9",
        "x",
    ]
    ascending_df = ordering.sort_numeric_key(df, "key", descending=False)
    assert [row.key for row in ascending_df.collect()] == ["9", "37", "118", "x"]


def test_sort_distributes_duplicate_keys_across_partitions(skewed):
    partition_sizes = (
        ordering.sort_numeric_key(skewed.select("key"), "key")
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_attach_key_total_is_correct_and_avoids_skew(skewed):
    df = skewed.withColumn("key", nullif("key", lit(1)))
    totals = Counter(row.key for row in df.collect())
    joined_df = joins.attach_key_total(
        df, aggregates.count_by_key(df, ["key"]), ["key"], hot_keys=3
    )
    assert_same_rows(
        joined_df.collect(), [(*row, totals[row.key]) for row in df.collect()]
    )
    assert largest_partition_share(joined_df) < 0.2


def test_salted_join_is_correct_and_avoids_skew(skewed, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 100)
    lookup_df = aggregates.count_by_key(skewed.filter("key < 500"), ["key"])
    hot_keys = joins.find_hot_keys(skewed, ["key"])
    assert hot_keys == [0]
    joined_df = joins.salted_join(skewed, lookup_df, "key", hot_keys, "left")
    assert_same_rows(
        joined_df.collect(), skewed.join(lookup_df, "key", "left").collect()
    )
    assert largest_partition_share(joined_df.filter("n > 0 OR key >= 500")) < 0.25


def test_only_small_tables_are_broadcast(spark, skewed):
    lookup_df = spark.range(100).select(
        col("id").alias("key"), repeat(lit("x"), 1000).alias("note")
    )
    for max_bytes, is_broadcast in ((200_000, True), (100_000, False)):
        joined_df = skewed.join(joins.broadcast_if_small(lookup_df, max_bytes), "key")
        assert (
            "BroadcastHashJoin" in joined_df._jdf.queryExecution().simpleString()
        ) == is_broadcast


def test_count_matches_returns_zero_for_empty_input(spark):
    assert aggregates.count_matches(spark.range(0), col("id") > 1).first().total == 0
    assert aggregates.count_matches(spark.range(5), col("id") > 1).first().total == 3


def test_rates_are_null_when_total_is_zero(spark):
    counts_df = spark.createDataFrame(
        [(0, 0, 0), (1, 1, 2)], "wins int, losses int, draws int"
    )
    rates_df = rates.counts_to_rates(counts_df).select(*rates.RATE_COLUMNS)
    assert_same_rows(rates_df.collect(), [[None] * 3, [0.25, 0.25, 0.5]])


def test_delimiters_are_treated_as_literals(spark):
    df = spark.createDataFrame([("a]^b\\-",)], "value string")
    assert [
        row.token for row in text.tokenize_delimited(df, "value", "^]-\\").collect()
    ] == list("a]^b\\-")
    assert [
        row.token
        for row in text.tokenize_delimited(df, "value", "^]-\\", False).collect()
    ] == ["a", "b"]


def test_filter_contains_without_substrings_returns_no_rows(spark):
    assert filters.filter_contains(
        spark.createDataFrame([("a",)], "value string"), "value", []
    ).isEmpty()


def test_split_malformed_separates_valid_and_rejected_games(spark):
    games_df = make_games_df(spark, [("", "bob", "1-0"), (None, "bob", None)])
    valid_df, rejected_df = games.split_malformed(
        games_df, ["white", "black", "result"]
    )
    assert [row.white for row in valid_df.collect()] == [""]
    assert [row.reason for row in rejected_df.collect()] == ["white,result"]


def test_player_keys_accepts_custom_black_label(spark):
    keyed_df = sides.player_keys(
        sides.player_scores(make_games_df(spark, [("ann", "", "1-0")])), "Black"
    )
    assert dict(keyed_df.select("key", "score").collect()) == {
        "ann white": 1,
        " Black": 0,
    }


def test_classify_result_rejects_unknown_rule(spark):
    with pytest.raises(ValueError, match="star_as_draw"):
        games.classify_result(make_games_df(spark, []), "guess")
