"""Sessionization of player activity from the game feed.

Spark's `session_window` emits a session only after the watermark passes it, and processes all of a
player's events in one task. This module instead pre-aggregates events into time slots the length of
the session gap, so a slot never spans two sessions. Only slots and stored sessions are merged per
player, and their number is bounded by the time range regardless of the player's event volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from rookery.functions.calendar import gap_exceeds, period_start
from rookery.functions.chess import is_known_player
from rookery.operators.games import parse_games
from rookery.operators.ordering import cumulative_window
from rookery.storage.tables import BatchTable, UpsertTable
from rookery.streaming.deliveries import is_late, get_sent_at_bounds
from rookery.streaming.job import FeedJob

SESSION_GAP = timedelta(minutes=30)


class PlayerSessions(FeedJob):
    """Sessionize each player's on-time deliveries, splitting on gaps of more than 30 minutes.

    An out-of-order event can extend a stored session or merge two. A session merged into another
    remains in the table as a tombstone (`n_events` = 0) and is excluded from the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.events = BatchTable(
            spark, f"{path}/events", "player string, sent_at timestamp"
        )
        schema = "player string, first_at timestamp, last_at timestamp, n_events bigint"
        self.sessions = UpsertTable(
            spark, f"{path}/sessions", schema, ["player", "first_at"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = batch_df.filter(~is_late())
        lower_bound, upper_bound = get_sent_at_bounds(on_time_df, margin=SESSION_GAP)
        existing_events_df = self.events.read(batch_id).filter(
            col("sent_at").between(lower_bound, upper_bound)
        )
        self.events.write(
            batch_id,
            _to_player_events(on_time_df).join(
                existing_events_df, ["player", "sent_at"], "left_anti"
            ),
        )

        slots_df = _aggregate_time_slots(self.events.read_batches([batch_id]))
        # `last_at` never decreases between versions of a session, so it is safe to prune all versions by it.
        overlaps_batch = (col("last_at") >= lower_bound) & (
            col("first_at") <= upper_bound
        )
        sessions_df = self.sessions.read(batch_id, where=overlaps_batch).filter(
            "n_events > 0"
        )
        self.sessions.upsert(batch_id, _merge_sessions(sessions_df, slots_df))

    def result(self) -> DataFrame:
        return self.sessions.read().filter("n_events > 0")


def _to_player_events(deliveries_df: DataFrame) -> DataFrame:
    games_df = parse_games(deliveries_df, columns=["white", "black"])
    events_df = games_df.select(
        explode(array("white", "black")).alias("player"), "sent_at"
    )
    return events_df.filter(is_known_player(col("player"))).distinct()


def _aggregate_time_slots(events_df: DataFrame) -> DataFrame:
    grouped_events = events_df.groupBy(
        "player", period_start(col("sent_at"), SESSION_GAP).alias("slot")
    )
    return grouped_events.agg(
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        count("*").alias("n_events"),
    ).drop("slot")


def _merge_sessions(sessions_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Return sessions containing a new slot, plus tombstones for stored sessions merged into them."""
    intervals_df = sessions_df.withColumn("is_new", lit(False)).unionByName(
        slots_df.withColumn("is_new", lit(True))
    )
    first_at = col("first_at")
    previous_end = F.max("last_at").over(
        cumulative_window(["player"], [first_at], current=False)
    )
    is_session_start = coalesce(
        gap_exceeds(first_at, previous_end, SESSION_GAP), lit(True)
    )
    session_start = F.max(when(col("opens"), first_at)).over(
        cumulative_window(["player"], [first_at])
    )
    session_window = Window.partitionBy("player", "opened_at")
    merged_df = (
        intervals_df.withColumn("opens", is_session_start)
        .withColumn("opened_at", session_start)
        .withColumns(
            {
                "last_at": F.max("last_at").over(session_window),
                "n_events": when(
                    col("opens"), F.sum("n_events").over(session_window)
                ).otherwise(0),
                "is_changed": F.max("is_new").over(session_window),
            }
        )
    )
    return merged_df.filter(col("is_changed") & (col("opens") | ~col("is_new")))
