"""Analyses of individual moves and move sequences (n-grams)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    count_if,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    split,
    transform,
    when,
)

from rookery.functions.moves import moves_of, moved_piece
from rookery.operators.columns import with_columns_evaluated_once
from rookery.session import default_settings
from rookery.storage.scratch import store

# Target movetext size per sequence-counting task: about a million moves.
TASK_BYTES = 6_000_000


def game_moves(games: DataFrame) -> DataFrame:
    """Explode games into one row per half-move, with its `ply`, colour, piece, and capture and check flags."""
    moves = games.select(
        "game_no", posexplode(moves_of(col("movetext"))).alias("index", "move")
    )
    move = col("move")
    return moves.select(
        "game_no",
        (col("index") + 1).alias("ply"),
        when(col("index") % 2 == 0, "white").otherwise("black").alias("color"),
        move,
        moved_piece(move).alias("piece"),
        move.contains("x").alias("is_capture"),
        (move.endswith("+") | move.endswith("#")).alias("is_check"),
    )


def move_sequence_counts(
    games: DataFrame, length: int = 3, min_count: int = 5, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Count sequences of `length` moves that occur at least `min_count` times, at any ply across all games.

    `n` counts occurrences, `n_games` counts games containing the sequence, and `first_ply` is its
    earliest starting ply.

    Most sequences are rare, so the aggregation state is many times larger than the input. To limit memory
    use, both the partial and final aggregations get one task per `task_bytes` of movetext.
    """
    spark = games.sparkSession
    n_bytes = games.agg(F.sum(octet_length("movetext"))).first()[0] or 0
    n_tasks = max(
        math.ceil(n_bytes / task_bytes), spark.sparkContext.defaultParallelism
    )
    n_partitions = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }

    parsed_games = with_columns_evaluated_once(
        games, {"moves": moves_of(col("movetext"))}
    )
    lines = parsed_games.filter(size("moves") >= length).select(
        array_join("moves", " ").alias("line")
    )
    # Strings are smaller to shuffle than arrays. Including the partition ID reduces skew from duplicate games.
    repartitioned = lines.repartition(n_tasks, "line", spark_partition_id())
    counts = _count_sequences(
        with_columns_evaluated_once(repartitioned, {"moves": split("line", " ")}),
        length,
    )
    with default_settings(spark, aqe_settings):
        return store(counts.filter(col("n") >= min_count), "sequences")


def _count_sequences(games: DataFrame, length: int) -> DataFrame:
    """Compute `n`, `n_games` and `first_ply` per `sequence`. Each game must have at least `length` `moves`."""
    start_plies = sequence(lit(1), size("moves") - (length - 1))
    sequences = transform(
        start_plies, lambda ply: array_join(F.slice("moves", ply, length), " ")
    )
    game_sequences = with_columns_evaluated_once(games, {"sequences": sequences})

    # Emit all of a game's sequences, followed by its distinct sequences. Games can then be counted with
    # a plain sum, without shuffling a game ID along with every occurrence.
    exploded = game_sequences.select(
        size("sequences").alias("n_sequences"),
        posexplode(concat("sequences", array_distinct("sequences"))).alias(
            "index", "sequence"
        ),
    )
    is_occurrence = col("index") < col("n_sequences")
    return exploded.groupBy("sequence").agg(
        count_if(is_occurrence).alias("n"),
        count_if(~is_occurrence).alias("n_games"),
        (F.min("index") + 1).alias("first_ply"),
    )
