"""Data quality checks on the games table, and the deduplicated master table."""

from pyspark.sql import DataFrame, SparkSession

from rookery.jobs import master
from rookery.plans import quality
from rookery.queries import sql_parts as sql
from rookery.queries.archive import SCAN_GAMES_SQL
from rookery.queries.uploads import SCAN_UPLOAD_GAMES_SQL
from rookery.sources.tables import read_table
from rookery.storage.scratch import new_scratch_path


def game_consistency_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Flag games with invalid or conflicting results, ply count mismatches or self-play."""
    return quality.game_consistency_audit(read_table(spark, tables, "games"))


GAME_CONSISTENCY_AUDIT_SQL = f"""
WITH inspected AS (
    SELECT *, {sql.words("movetext")}[-1] AS closing, len({sql.MOVES}) AS n_moves,
        coalesce(result IN ('1-0', '0-1', '1/2-1/2', '*'), false) AS good_result,
        coalesce(closing IN ('1-0', '0-1', '1/2-1/2', '*'), false) AS good_closing
    FROM games
)
SELECT * FROM (
    SELECT game_no, white, black, unnest([
        if(NOT good_result, 'bad_result', NULL),
        if(good_result AND good_closing AND result <> closing, 'result_mismatch', NULL),
        if(NOT good_closing, 'no_closing_result', NULL),
        if(ply_count <> n_moves, 'ply_mismatch', NULL),
        if(white = black AND white NOT IN ('', '?'), 'self_play', NULL)]) AS fault
    FROM inspected
) WHERE fault IS NOT NULL"""


def repeated_games(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate games by content, ignoring game number and comments. The reports do not deduplicate."""
    return quality.repeated_games(read_table(spark, tables, "games"))


REPEATED_GAMES_SQL = f"""
SELECT white, black, game_date, game_time, array_to_string({sql.MOVES}, ' ') AS moves,
    count(*) AS copies, count(DISTINCT game_no) AS n_numbers, count(DISTINCT result) AS n_results,
    min(game_no) AS first_game_no
FROM games
WHERE white IS NOT NULL AND black IS NOT NULL AND game_date IS NOT NULL AND game_time IS NOT NULL
    AND moves <> ''
GROUP BY ALL HAVING count(*) > 1"""


def player_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Build an alias table mapping name variants such as `ann ` and `Ann` to their most common spelling.

    The reports match names exactly, so without this mapping a player's games are split across variants.
    """
    return quality.player_name_variants(read_table(spark, tables, "games"))


PLAYER_NAME_VARIANTS_SQL = r"""
WITH spellings AS (
    SELECT name, count(*) AS n_sides,
        lower(nfc_normalize(regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) AS folded
    FROM (SELECT unnest([white, black]) AS name FROM games) GROUP BY name
)
SELECT name, first(name) OVER (PARTITION BY folded ORDER BY n_sides DESC, name) AS main_name,
    n_sides, (sum(n_sides) OVER (PARTITION BY folded))::BIGINT AS group_sides
FROM spellings WHERE folded NOT IN ('', '?') QUALIFY count(*) OVER (PARTITION BY folded) > 1"""


def consolidate_games(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate games across the feed, uploads, archive and games table, with a copy count per game."""
    games = master.consolidate_games(spark, tables, new_scratch_path(spark, "master"))
    return games.select("source", *master.PREFERENCE, "copies", "n_sources")


_CANDIDATE = "game_no, game_date, white, black, result, ply_count, game_time, movetext"
CONSOLIDATE_GAMES_SQL = rf"""
WITH RECURSIVE feed AS (
    SELECT *, {sql.parse_pgn_date(sql.tag("pgn", "Date"))} AS game_date, {sql.tag("pgn", "Time")} AS game_time,
        array_to_string([l FOR l IN regexp_split_to_array(pgn, '\r\n|\r|\n')
            IF NOT regexp_matches(l, {sql.TAG_LINE_PATTERN})], ' ') AS movetext
    FROM {sql.DELIVERIES} WHERE game_no || sent_at::TEXT || white || black || result IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_no ORDER BY sent_at DESC, delivery_id DESC) = 1
), accepted AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *, nullif(array_to_string({sql.MOVES}, ' '), '') AS moves FROM (
        SELECT 1 AS rank, 'feed' AS source, {_CANDIDATE} FROM feed
        UNION ALL SELECT 2, 'upload', {_CANDIDATE} FROM ({SCAN_UPLOAD_GAMES_SQL})
        UNION ALL SELECT 3, 'archive', {_CANDIDATE} FROM ({SCAN_GAMES_SQL})
        UNION ALL SELECT 4, 'table', {_CANDIDATE} FROM games
    ) WHERE white || black || result IS NOT NULL
), links AS (
    SELECT a.id AS a, b.id AS b FROM accepted a JOIN accepted b USING (game_no)
    UNION SELECT a.id, b.id FROM accepted a JOIN accepted b USING (white, black, game_date, game_time, moves)
), reached(id, other) AS (
    SELECT id, id FROM accepted UNION SELECT id, links.b FROM reached JOIN links ON links.a = other
), grouped AS (
    SELECT * FROM accepted JOIN (SELECT id, min(other) AS master FROM reached GROUP BY 1) USING (id)
)
SELECT source, game_no, game_date, white, black, result, ply_count, count(*) OVER same AS copies,
    (count(DISTINCT source) OVER same)::INT AS n_sources
FROM grouped WINDOW same AS (PARTITION BY master)
QUALIFY row_number() OVER (same ORDER BY rank, game_no, game_date, white, black, result, ply_count) = 1"""
