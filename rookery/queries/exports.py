"""Queries that export the games table in other formats and layouts."""

from pyspark.sql import DataFrame, SparkSession

from rookery.jobs import exports as jobs
from rookery.queries import sql_parts as sql
from rookery.sources.tables import get_table_path
from rookery.storage.scratch import new_scratch_path


def export_games_pgn(spark: SparkSession, tables: str) -> DataFrame:
    """Write the games as PGN files and return each game's PGN text."""
    return jobs.export_pgn(
        spark, get_table_path(tables, "games"), new_scratch_path(spark, "pgn")
    )


EXPORT_GAMES_PGN_SQL = r"""
WITH tagged AS (
    SELECT game_no, coalesce(movetext, '') AS movetext, [
        ['Event', coalesce(event, '?')], ['Site', site], ['FICSGamesDBGameNo', game_no::VARCHAR],
        ['White', white], ['Black', black],
        ['WhiteElo', white_elo::VARCHAR], ['BlackElo', black_elo::VARCHAR],
        ['WhiteIsComp', if(white_is_comp, 'Yes', NULL)],
        ['BlackIsComp', if(black_is_comp, 'Yes', NULL)],
        ['TimeControl', time_control], ['Date', strftime(game_date, '%Y.%m.%d')],
        ['Time', game_time], ['WhiteClock', white_clock], ['BlackClock', black_clock],
        ['ECO', eco], ['PlyCount', ply_count::VARCHAR], ['Result', result]] AS tags
    FROM games
), lined AS (
    SELECT game_no,
        ['[' || t[1] || ' "' || t[2] || '"]' FOR t IN tags IF t[2] IS NOT NULL] || ['', movetext]
            AS lines
    FROM tagged
)
SELECT game_no,
    array_to_string([regexp_replace(l, '[\r\n]', ' ', 'g') || chr(10) FOR l IN lines], '') AS pgn
FROM lined"""


def game_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Write a table with one row per half-move of every game, and return it."""
    return jobs.export_moves(
        spark, get_table_path(tables, "games"), new_scratch_path(spark, "moves")
    )


GAME_MOVES_SQL = f"""
SELECT game_no, ply::INT AS ply, if(ply % 2 = 1, 'white', 'black') AS color, move,
    CASE WHEN move[1] IN ('K', 'Q', 'R', 'B', 'N') THEN move[1] WHEN move[1] = 'O' THEN 'K'
        ELSE 'P' END AS piece,
    contains(move, 'x') AS is_capture, move[-1] IN ('+', '#') AS is_check
FROM (
    SELECT game_no, unnest(moves) AS move, generate_subscripts(moves, 1) AS ply
    FROM (SELECT game_no, {sql.MOVES} AS moves FROM games))"""


def sort_numeric_key(spark: SparkSession, tables: str) -> DataFrame:
    """Write the games globally sorted by descending length and return each game's position."""
    sorted_df = jobs.sort_by_length(
        spark, get_table_path(tables, "games"), new_scratch_path(spark, "sorted")
    )
    return sorted_df.select("position", "ply_count", "game_no")


SORT_NUMERIC_KEY_SQL = """
SELECT row_number() OVER (ORDER BY ply_count DESC NULLS LAST, game_no NULLS LAST) AS position,
    ply_count, game_no
FROM games"""
