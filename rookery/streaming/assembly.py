"""Incrementally assemble games from archive files that are still growing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.functions.pgn import game_schema
from rookery.operators.assembly import assemble_pieces, filter_games
from rookery.operators.games import parse_games
from rookery.operators.joins import broadcast_if_small
from rookery.sources.tables import read_table_stream
from rookery.storage.scratch import cached
from rookery.storage.tables import BatchTable, UpsertTable
from rookery.streaming.job import StreamingJob


class GameAssembler(StreamingJob):
    """Assemble typed games from lines that arrive in file order, in batches that may end mid-game.

    A game is complete once the next Event line of its file arrives, and is then appended to `games`.
    Until then its text is buffered in `open_games`, one row per file. Spark's state store is not used,
    because keying state by file would send all new lines of a large file through a single task.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        location_schema = "file_name string, first_line bigint"
        self.games = BatchTable(
            spark, f"{path}/games", f"{location_schema}, {game_schema()}"
        )
        self.open_games = UpsertTable(
            spark, f"{path}/open_games", f"{location_schema}, pgn string", ["file_name"]
        )

    def watch(self, source: str) -> DataFrame:
        return read_table_stream(self.spark, source, "pgn_lines")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Treat each buffered text as one long line, using its `first_line` as the line number.
        buffered = self.open_games.read(
            batch_id, matching=batch.select("file_name").distinct()
        )
        lines = batch.unionByName(buffered.toDF("file_name", "line_no", "value"))
        with cached(assemble_pieces(lines)) as chunks:
            last_chunk_keys = chunks.groupBy("file_name").agg(
                F.max("first_line").alias("first_line")
            )
            last_chunk_keys = broadcast_if_small(last_chunk_keys)
            complete_chunks = chunks.join(
                last_chunk_keys, last_chunk_keys.columns, "left_anti"
            )
            self.open_games.upsert(
                batch_id,
                chunks.join(last_chunk_keys, last_chunk_keys.columns, "left_semi"),
            )
            self.games.write(batch_id, parse_games(filter_games(complete_chunks)))

    def result(self) -> DataFrame:
        """Return all complete games plus each file's last game, which may still be partial."""
        next_batch_id = max(self.games.batch_ids(), default=-1) + 1
        buffered_games = parse_games(
            filter_games(self.open_games.read(next_batch_id))
        ).drop("pgn")
        return self.games.read(next_batch_id).unionByName(buffered_games)
