"""Queries that replay a stored table through a streaming job, stopping the job after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from rookery.queries import sql_parts as sql
from rookery.queries.reports import WORD_COUNT_SQL
from rookery.sinks.unpack import unpack_files
from rookery.sources.tables import read_table
from rookery.storage.scratch import new_scratch_path
from rookery.streaming.assembly import GameAssembler
from rookery.streaming.counts import LivePlayerRates, LivePlyDistribution, LiveWordCount
from rookery.streaming.deliveries import DeliveryDeduplicator, HourlyOutcomes
from rookery.streaming.job import FeedJob
from rookery.streaming.replay import replay
from rookery.streaming.revisions import GameUpserts, LiveResultShare, PlayerTotals
from rookery.streaming.sessions import PlayerSessions

_IS_NEWEST = "row_number() OVER (PARTITION BY game_no ORDER BY sent_at DESC, delivery_id DESC) = 1"


def _replay_feed(job: FeedJob, tables: str) -> DataFrame:
    return replay(
        job, read_table(job.spark, tables, "game_feed"), unix_micros("received_at")
    )


def feed_upsert_games(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the feed's new and corrected games into a copy of the games table and return it."""
    job = GameUpserts(spark, new_scratch_path(spark, "games"))
    job.seed(read_table(spark, tables, "games"))
    merged_df = _replay_feed(job, tables)
    return merged_df.select(
        "game_no", "white", "black", "ply_count", "result", "delivery_id"
    )


FEED_UPSERT_GAMES_SQL = f"""
WITH newest AS (
    SELECT game_no, white, black, ply_count, result, delivery_id FROM {sql.DELIVERIES}
    WHERE game_no IS NOT NULL AND sent_at IS NOT NULL AND white || black || result IS NOT NULL
    QUALIFY {_IS_NEWEST}
)
SELECT * FROM newest
UNION ALL
SELECT game_no, white, black, ply_count, result, NULL FROM games ANTI JOIN newest USING (game_no)"""


def player_totals_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Update the stored totals per player and color with the feed's new games and corrected results."""
    job = PlayerTotals(spark, new_scratch_path(spark, "totals"))
    job.seed(read_table(spark, tables, "games"))
    return _replay_feed(job, tables)


PLAYER_TOTALS_REFRESH_SQL = f"""
WITH merged AS ({FEED_UPSERT_GAMES_SQL})
SELECT player, color, {sql.SCORE_COUNTS}
FROM {sql.explode_sides("merged")} WHERE player IS NOT NULL AND {sql.COUNTABLE} GROUP BY 1, 2"""


def stream_result_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute running outcome counts and shares over the latest version of each game in the feed."""
    return _replay_feed(
        LiveResultShare(spark, new_scratch_path(spark, "shares")), tables
    )


STREAM_RESULT_SHARE_SQL = f"""
SELECT {sql.OUTCOME} AS outcome, count(*) AS n,
    {sql.half_even("count(*) / sum(count(*)) OVER ()")} AS share
FROM (
    SELECT result FROM {sql.DELIVERIES}
    WHERE game_no IS NOT NULL AND sent_at IS NOT NULL AND result IS NOT NULL QUALIFY {_IS_NEWEST})
WHERE {sql.COUNTABLE} GROUP BY 1"""


def stream_hourly_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Count outcomes per hourly `sent_at` window. Late deliveries are counted separately and quarantined."""
    return _replay_feed(HourlyOutcomes(spark, new_scratch_path(spark, "hours")), tables)


STREAM_HOURLY_OUTCOMES_SQL = f"""
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, {sql.OUTCOME_COUNTS},
    count(*) FILTER (NOT is_late) - white_wins - black_wins - draws AS n_other,
    count(*) FILTER (is_late) AS n_late
FROM (SELECT * REPLACE (if(is_late, NULL, result) AS result) FROM {sql.DELIVERIES})
WHERE sent_at IS NOT NULL GROUP BY 1"""


def stream_first_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest each feed message exactly once, dropping redeliveries and keeping revisions."""
    deduplicated_df = _replay_feed(
        DeliveryDeduplicator(spark, new_scratch_path(spark, "messages")), tables
    )
    return deduplicated_df.drop("pgn")


STREAM_FIRST_DELIVERIES_SQL = f"""
SELECT delivery_id, game_no, sent_at, received_at, result FROM {sql.DELIVERIES}
QUALIFY row_number() OVER (PARTITION BY game_no, sent_at, pgn ORDER BY received_at, delivery_id) = 1"""


def stream_player_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each player's games, starting a new session after a gap of more than 30 minutes."""
    return _replay_feed(
        PlayerSessions(spark, new_scratch_path(spark, "sessions")), tables
    )


STREAM_PLAYER_SESSIONS_SQL = f"""
WITH events AS (
    SELECT DISTINCT unnest([white, black]) AS player, sent_at FROM {sql.DELIVERIES} WHERE NOT is_late
), paused AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY player ORDER BY sent_at) + INTERVAL 30 MINUTE
        AS after_pause
    FROM events WHERE player NOT IN ('', '?')
)
SELECT player, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_events
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY player ORDER BY sent_at) AS session
    FROM paused)
GROUP BY player, session"""


def stream_player_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Update finished-game rates per player and color as files arrive in a monitored folder."""
    job = LivePlayerRates(spark, new_scratch_path(spark, "rates"))
    return replay(
        job,
        read_table(spark, tables, "pgn_files"),
        unix_micros("uploaded_at"),
        unpack_files,
    )


STREAM_PLAYER_RATES_SQL = f"""
WITH uploaded AS {sql.UPLOAD_GAMES}
SELECT player, color, n_games, {sql.rates(sql.half_up)}
FROM (
    SELECT player, color, {sql.SCORE_COUNTS} FROM {sql.explode_sides("uploaded")}
    WHERE player IS NOT NULL AND {sql.FINISHED} GROUP BY 1, 2)"""


def stream_ply_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Update the ply count distribution as archive lines arrive."""
    job = LivePlyDistribution(spark, new_scratch_path(spark, "lengths"))
    return replay(job, read_table(spark, tables, "pgn_lines"), col("line_no"))


STREAM_PLY_DISTRIBUTION_SQL = f"""
SELECT {sql.parse_unsigned_int(sql.tag("value", "PlyCount"))} AS ply_count, count(*) AS n,
    {sql.half_even("count(*) * 100 / sum(count(*)) OVER ()", 4)} AS pct
FROM pgn_lines WHERE ply_count IS NOT NULL GROUP BY 1"""


def stream_game_assembly(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble games from streamed archive lines, including games that span batch boundaries."""
    job = GameAssembler(spark, new_scratch_path(spark, "games"))
    games = replay(job, read_table(spark, tables, "pgn_lines"), col("line_no"))
    return games.select(
        "file_name", "first_line", "white", "black", "ply_count", "result"
    )


STREAM_GAME_ASSEMBLY_SQL = f"""
SELECT file_name, first_line, white, black, ply_count, result FROM {sql.ARCHIVE_GAMES}"""


def stream_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Update word counts as documents arrive."""
    job = LiveWordCount(spark, new_scratch_path(spark, "words"))
    return replay(job, read_table(spark, tables, "documents"), col("doc_id"))


STREAM_WORD_COUNT_SQL = WORD_COUNT_SQL
