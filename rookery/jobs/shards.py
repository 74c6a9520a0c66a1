"""Reshard an archive with skewed file sizes into evenly sized PGN files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
)

from rookery.functions.pgn import GAME_START, has_tag_line, ensure_event_tag
from rookery.operators.joins import attach_key_total
from rookery.operators.ordering import with_running_aggregate
from rookery.sources.pgn import scan_chunks
from rookery.sources.text import read_text
from rookery.storage.files import require_paths_absent, write_table
from rookery.storage.scratch import Workspace

_LOCATION_COLUMNS = ["file_name", "first_line"]


def reshard_archive(
    spark: SparkSession, source: str, output: str, shards: int, parted: bool = False
) -> DataFrame:
    """Rewrite PGN files as evenly sized shards without splitting games, and index each game's location."""
    require_paths_absent(spark, output)
    return write_shards(scan_chunks(spark, source, parted), output, shards)


def write_shards(chunks: DataFrame, output: str, n_shards: int) -> DataFrame:
    """Write `<output>/pgn/shard=<n>` and `<output>/index`, validate that they match, and return the index.

    `chunks` has `file_name`, `first_line` and a `pgn` whose lines all end in LF. Games stay in file and
    line order. The total bytes are divided into equal ranges, one per shard, and each game is assigned
    to the range that contains its first byte.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    games = chunks.filter(has_tag_line(col("pgn"))).withColumn(
        "pgn", ensure_event_tag(col("pgn"))
    )
    sized_games = games.withColumn("n_bytes", octet_length("pgn").cast("bigint"))
    with Workspace(chunks.sparkSession, "shards") as workspace:
        sized_games, metrics = workspace.measure(
            sized_games, "games", n_bytes=F.sum("n_bytes")
        )
        index = write_table(
            _build_index(sized_games.drop("pgn"), metrics.n_bytes, n_shards),
            f"{output}/index",
        )
        sharded_games = (
            sized_games.join(index, _LOCATION_COLUMNS)
            .repartition("shard")
            .sortWithinPartitions("shard", "byte_offset")
        )
        # Strip the trailing line feed, since the text writer appends one to each row.
        game_texts = sharded_games.select("shard", left("pgn", length("pgn") - 1))
        game_texts.write.option("maxRecordsPerFile", 0).partitionBy("shard").text(
            f"{output}/pgn"
        )
    _validate_shards(index, f"{output}/pgn")
    return index


def _build_index(
    game_sizes: DataFrame, total_bytes: int | None, n_shards: int
) -> DataFrame:
    start = col("end") - col("n_bytes")
    shard = call_function(
        "div", start.cast("decimal(20, 0)") * n_shards, lit(total_bytes or 1)
    ).cast("int")
    assignments = with_running_aggregate(
        game_sizes, _LOCATION_COLUMNS, F.sum, "n_bytes", "end"
    ).withColumns({"start": start, "shard": shard})
    shard_stats = assignments.groupBy("shard").agg(
        count("*").alias("n_games"), F.min("start").alias("shard_start")
    )
    offset = (col("start") - col("shard_start")).alias("byte_offset")
    return attach_key_total(assignments, shard_stats, ["shard"]).select(
        *_LOCATION_COLUMNS, "shard", offset, "n_bytes"
    )


def _validate_shards(index: DataFrame, shards_path: str) -> None:
    lines = read_text(index.sparkSession, shards_path).select("value", "_metadata.*")
    file_stats = lines.groupBy("file_path", "file_size").agg(
        count_if(col("value").startswith(GAME_START))
    )
    shard = regexp_extract("file_path", r"=([0-9]+)/[^/]+\z", 1).cast("int")
    actual = file_stats.withColumn("file_path", shard)
    expected = index.groupBy("shard").agg(F.sum("n_bytes"), count("*"))
    combined = actual.union(expected).toDF("shard", "n_bytes", "n_games")
    if (
        mismatch := combined.groupBy(combined.columns)
        .count()
        .filter("count <> 2")
        .first()
    ):
        raise RuntimeError(
            f"shard {mismatch.shard} in {shards_path} does not match the index"
        )
