"""Streaming jobs that ingest and monitor game feed deliveries.

These jobs avoid watermarks: which rows a watermark drops depends on micro-batch boundaries, and a
single far-future timestamp would advance it past on-time rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    sha2,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rookery.functions.calendar import gap_exceeds, period_start
from rookery.functions.chess import is_finished, outcome_counts
from rookery.operators.aggregates import top_per_group
from rookery.operators.games import parse_games
from rookery.sources.tables import SCHEMAS
from rookery.storage.tables import BatchTable, UpsertTable
from rookery.streaming.job import FeedJob

ALLOWED_DELAY = timedelta(hours=2)


def is_late() -> Column:
    """Return whether a delivery exceeded the allowed delay, or null if `sent_at` is null."""
    return gap_exceeds(col("received_at"), col("sent_at"), ALLOWED_DELAY)


def get_sent_at_bounds(
    df: DataFrame, margin: timedelta = timedelta()
) -> tuple[Column, Column]:
    """Return the min and max `sent_at`, widened by `margin`, as literals for file pruning."""
    sent_at_micros = unix_micros("sent_at")
    margin_micros = margin // timedelta(microseconds=1)
    lower, upper = df.agg(
        F.min(sent_at_micros) - margin_micros, F.max(sent_at_micros) + margin_micros
    ).first()
    return timestamp_micros(lit(lower).cast("bigint")), timestamp_micros(
        lit(upper).cast("bigint")
    )


class DeliveryDeduplicator(FeedJob):
    """Deduplicate feed messages across batches, with no time limit on redelivery.

    The deduplication key is `game_no`, `sent_at` and the SHA-256 of `pgn`, so a corrected game is
    treated as a new message.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"{SCHEMAS['game_feed']}, digest string, result string"
        self.messages = BatchTable(spark, f"{path}/messages", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sent_at = col("sent_at")
        dedup_key = struct("game_no", sent_at, "digest").alias("message")
        keyed_df = batch_df.withColumn("digest", sha2("pgn", 256)).select(
            "*", dedup_key
        )
        deduplicated_df = top_per_group(
            keyed_df, ["message"], ["received_at", "delivery_id"], 1
        )
        existing_df = self.messages.read(batch_id).filter(
            sent_at.isNull() | sent_at.between(*get_sent_at_bounds(batch_df))
        )
        new_df = deduplicated_df.join(
            existing_df.select(dedup_key), "message", "left_anti"
        )
        self.messages.write(batch_id, parse_games(new_df, columns=["result"]))

    def result(self) -> DataFrame:
        return self.messages.read().drop("digest")


class HourlyOutcomes(FeedJob):
    """Count game outcomes per UTC hour of `sent_at` and write late deliveries to a separate table."""

    _COUNTS = ("white_wins", "black_wins", "draws", "n_other", "n_late")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in self._COUNTS)]
        )
        self.hours = UpsertTable(spark, f"{path}/hours", schema, ["hour_start"])
        self.late = BatchTable(spark, f"{path}/late", SCHEMAS["game_feed"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late.write(batch_id, batch_df.filter(is_late()))
        on_time_result = when(~is_late(), coalesce("result", lit("")))
        hourly_counts_df = (
            parse_games(batch_df.dropna(subset="sent_at"), columns=["result"])
            .groupBy(
                period_start(col("sent_at"), timedelta(hours=1)).alias("hour_start")
            )
            .agg(
                *outcome_counts(on_time_result),
                count_if(~is_finished(on_time_result)).alias("n_other"),
                count_if(is_late()).alias("n_late"),
            )
        )
        self.hours.add(batch_id, hourly_counts_df)

    def result(self) -> DataFrame:
        return self.hours.read()
