"""Streaming aggregations, maintained in Spark's state store and written after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rookery.operators.aggregates import tally_scores
from rookery.operators.games import parse_games
from rookery.operators.sides import player_scores
from rookery.plans import reports
from rookery.sources.pgn import stream_game_tags
from rookery.sources.tables import read_table_stream
from rookery.storage.tables import BatchTable, UpsertTable
from rookery.streaming.job import StreamingJob


class LiveWordCount(StreamingJob):
    """Maintain running word counts over a stream of documents."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = UpsertTable(
            spark, f"{path}/counts", "word string, n bigint", ["word"]
        )

    def watch(self, source_path: str) -> DataFrame:
        return reports.word_count(
            read_table_stream(self.spark, source_path, "documents"), "text"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.counts.read()


class LivePlayerRates(StreamingJob):
    """Maintain win, loss and draw rates per player and colour over finished games in a PGN stream."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "player string, color string, n_games bigint, "
            "win_rate double, loss_rate double, draw_rate double"
        )
        self.rates = UpsertTable(spark, f"{path}/rates", schema, reports.SIDE_KEYS)

    def watch(self, source_path: str) -> DataFrame:
        games_df = stream_game_tags(
            self.spark, source_path, ["white", "black", "result"]
        )
        return tally_scores(player_scores(games_df), reports.SIDE_KEYS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rates.upsert(batch_id, reports.with_rates_over_finished_games(batch_df))

    def result(self) -> DataFrame:
        return self.rates.read()


class LivePlyDistribution(StreamingJob):
    """Maintain the distribution of game lengths over a stream of archive lines.

    Each PlyCount tag line is counted independently, so lines may arrive in any order.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "ply_count int, n bigint, pct double"
        self.distribution = BatchTable(spark, f"{path}/distribution", schema)

    def watch(self, source_path: str) -> DataFrame:
        lines_df = read_table_stream(self.spark, source_path, "pgn_lines")
        tag_lines_df = lines_df.filter(col("value").startswith('[PlyCount "'))
        return reports.ply_counts(parse_games(tag_lines_df, "value", ["ply_count"]))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.distribution.write(batch_id, reports.with_percent(batch_df))

    def result(self) -> DataFrame:
        return self.distribution.read_latest()
