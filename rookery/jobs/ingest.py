"""Jobs that ingest PGN files into typed games tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rookery.operators.games import parse_games, with_rejection_reason
from rookery.sources.pgn import scan_game_texts
from rookery.storage.files import require_paths_absent, write_table


def write_games(game_texts: DataFrame, output: str) -> DataFrame:
    """Parse rows of `file_name`, `first_line` and `pgn`, then write and return the games table."""
    return write_table(parse_games(game_texts).drop("pgn"), output)


def write_checked_games(game_texts: DataFrame, output: str) -> DataFrame:
    """Like `write_games`, but partition the output into `status=valid` and `status=rejected`.

    A game is rejected if it lacks a field required by the reports. Rejected rows include the `reason`
    and the raw text in `pgn`. A single write produces both partitions, so each game is in exactly one.
    """
    is_rejected = col("reason").isNotNull()
    validated_games = with_rejection_reason(parse_games(game_texts)).withColumns(
        {
            "pgn": when(is_rejected, col("pgn")),
            "status": when(is_rejected, "rejected").otherwise("valid"),
        }
    )
    return write_table(validated_games, output, "status")


def load_games(
    spark: SparkSession, source: str, output: str, parted: bool = False
) -> DataFrame:
    """Parse PGN files into a Parquet table of games."""
    require_paths_absent(spark, output)
    return write_games(scan_game_texts(spark, source, parted), output)


def check_games(
    spark: SparkSession, source: str, output: str, parted: bool = False
) -> DataFrame:
    """Parse PGN files into a table of valid games and quarantine the rejected ones."""
    require_paths_absent(spark, output)
    return write_checked_games(scan_game_texts(spark, source, parted), output)
