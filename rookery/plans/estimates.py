"""Approximate analytics using sketches and sampling, in a single pass with bounded shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_format,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from rookery.functions import chess
from rookery.operators.games import (
    filter_finished_games,
    opening_positions,
    filter_rated_games,
)
from rookery.operators.text import tokenize

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_BITS = 14
# Pre-merge token sketches in this many groups so that no single task receives all of them.
_MERGE_GROUPS = 256
# Critical z-value for a two-sided 95 percent confidence interval.
_Z_95 = 1.96


def approx_active_players(games: DataFrame) -> DataFrame:
    """Count games and estimate distinct players and pairings per month, per year and overall (`all`)."""
    white, black = col("white"), col("black")
    pair_hash = xxhash64(least(white, black), greatest(white, black))
    white_sketch, black_sketch = (
        hll_sketch_agg(when(chess.is_known_player(name), name), HLL_BITS)
        for name in (white, black)
    )
    monthly_sketches = (
        games.dropna(subset="game_date")
        .groupBy(trunc("game_date", "month").alias("month"))
        .agg(
            count("*").alias("n_games"),
            hll_union(white_sketch, black_sketch).alias("players"),
            hll_sketch_agg(
                when(chess.are_distinct_players(white, black), pair_hash), HLL_BITS
            ).alias("pairs"),
        )
    )
    periods = array(
        date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_games").alias("n_games"),
            hll_sketch_estimate(hll_union_agg("players")).alias("n_players"),
            hll_sketch_estimate(hll_union_agg("pairs")).alias("n_pairs"),
        )
    )


def approx_opening_variety(games: DataFrame, depth: int = 20) -> DataFrame:
    """Count the games that reach each `depth` and estimate the distinct opening lines at that depth."""
    line_sketch = hll_sketch_agg(xxhash64(F.slice("moves", 1, "depth")), HLL_BITS)
    return (
        opening_positions(games, depth)
        .groupBy("depth")
        .agg(
            count("*").alias("n_games"),
            hll_sketch_estimate(line_sketch).alias("n_lines"),
        )
    )


def approx_length_quantiles(
    games: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    band: int = 200,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate game length quantiles per mean-rating bucket of width `band`, starting at `elo_from`."""
    mean_elo = (col("white_elo").cast("bigint") + col("black_elo")) / 2
    probabilities = [percent / 100 for percent in percents]
    bucket_stats = (
        filter_rated_games(games)
        .filter(col("ply_count") >= 0)
        .groupBy((floor(mean_elo / band) * band).cast("int").alias("elo_from"))
        .agg(
            count("*").alias("n_games"),
            percentile_approx("ply_count", probabilities, round(1 / rank_error)).alias(
                "lengths"
            ),
        )
    )
    quantiles = explode(map_from_arrays(lit(list(percents)), "lengths"))
    exploded = bucket_stats.select(
        "elo_from", "n_games", quantiles.alias("percent", "ply_count")
    )
    return exploded.select("elo_from", "percent", "n_games", "ply_count")


def approx_frequent_tokens(
    lines: DataFrame, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Return every token that makes up at least `share` of `n_tokens`, with its estimated count `n`.

    Estimates are within `error * n_tokens` of the true count; this bound is deterministic. The result
    may include false positives whose share is up to `2 * error` below `share`.
    """
    # A Misra-Gries sketch with c counters has an error below 3 / c of the total item count.
    n_counters = lit(round(3 / error))
    threshold = share - error
    partial_sketches = (
        tokenize(lines.select("value"), "value")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            call_function("approx_top_k_accumulate", "token", n_counters).alias(
                "sketch"
            ),
            count("*").alias("n_tokens"),
        )
    )
    # Group by a constant so that input without tokens yields no rows instead of an untyped sketch.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", n_counters).alias("sketch"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    estimates = inline(call_function("approx_top_k_estimate", "sketch", n_counters))
    token_counts = merged_sketch.select(estimates.alias("token", "n"), "n_tokens")
    return token_counts.filter(col("n") >= col("n_tokens") * threshold)


def sampled_result_share(
    games: DataFrame, row_id: Column, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate outcome shares and 95 percent margins of error from a sample of finished games.

    Rows are sampled by a hash of `row_id`, so the sample does not depend on partitioning.
    Duplicate rows need distinct `row_id` values, or they are all included or excluded together.
    """
    is_sampled = shiftrightunsigned(xxhash64(lit(seed), row_id), 11) < fraction * 2**53
    outcome_aggs = [
        struct(
            lit(outcome).alias("outcome"),
            count_if(is_sampled & (col("result") == result)).alias("n_sampled"),
        )
        for result, outcome in chess.OUTCOMES.items()
    ]
    sample_counts = filter_finished_games(games).agg(
        count("*").alias("n_games"),
        count_if(is_sampled).alias("size"),
        array(*outcome_aggs).alias("drawn"),
    )
    share = try_divide("n_sampled", "size")
    margin = _Z_95 * sqrt(try_divide(share * (1 - share), "size"))
    return sample_counts.select("n_games", "size", inline("drawn")).select(
        "outcome", "n_games", "n_sampled", share.alias("share"), margin.alias("margin")
    )
