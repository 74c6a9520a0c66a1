"""Queries that parse, validate and search the raw archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from rookery.jobs.ingest import write_checked_games, write_games
from rookery.jobs.shards import write_shards
from rookery.operators.assembly import assemble_games, assemble_pieces
from rookery.plans import archive
from rookery.queries import sql_parts as sql
from rookery.sources.tables import read_table
from rookery.storage.scratch import new_scratch_path

N_SHARDS = 32
PROMOTION = "[a-h][18]=[QRBN]"
KEYWORDS = ("White ", "Black ", "Result")
PLAIN_RESULT_LINES = ('[Result "1-0"]', '[Result "0-1"]', '[Result "*"]')


def scan_games(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the archive's lines into a typed games table, write it and return it."""
    raw_games = assemble_games(read_table(spark, tables, "pgn_lines"))
    return write_games(raw_games, new_scratch_path(spark, "games"))


TYPED_COLUMNS = rf"""
    file_name, first_line, tags['Event'] AS event, tags['Site'] AS site,
    {sql.parse_unsigned_int("tags['FICSGamesDBGameNo']", "BIGINT")} AS game_no, white, black,
    {sql.parse_unsigned_int("tags['WhiteElo']")} AS white_elo,
    {sql.parse_unsigned_int("tags['BlackElo']")} AS black_elo,
    coalesce(tags['WhiteIsComp'] = 'Yes', false) AS white_is_comp,
    coalesce(tags['BlackIsComp'] = 'Yes', false) AS black_is_comp,
    tags['TimeControl'] AS time_control,
    {sql.parse_pgn_date("tags['Date']")} AS game_date,
    tags['Time'] AS game_time, tags['WhiteClock'] AS white_clock, tags['BlackClock'] AS black_clock,
    tags['ECO'] AS eco, ply_count, result, movetext"""
SCAN_GAMES_SQL = f"SELECT {TYPED_COLUMNS} FROM {sql.ARCHIVE_GAMES}"


def split_malformed(spark: SparkSession, tables: str) -> DataFrame:
    """Write valid games, quarantine those missing a required field, and return each game's status."""
    raw_games = assemble_games(read_table(spark, tables, "pgn_lines"))
    checked_games = write_checked_games(raw_games, new_scratch_path(spark, "games"))
    return checked_games.select("file_name", "first_line", "status", "reason")


SPLIT_MALFORMED_SQL = f"""
SELECT file_name, first_line, if(lacking = '', 'valid', 'rejected') AS status,
    nullif(lacking, '') AS reason
FROM (
    SELECT *, concat_ws(',', if(white IS NULL, 'white', NULL), if(black IS NULL, 'black', NULL),
        if(ply_count IS NULL, 'ply_count', NULL), if(result IS NULL, 'result', NULL)) AS lacking
    FROM {sql.ARCHIVE_GAMES})"""


def archive_search(spark: SparkSession, tables: str) -> DataFrame:
    """Search the archive for promotions (regex), keywords (substring) and result lines (exact match).

    Each match includes its file and line number, so report anomalies can be traced to the source text.
    """
    lines = read_table(spark, tables, "pgn_lines")
    return archive.search_lines(lines, PROMOTION, KEYWORDS, PLAIN_RESULT_LINES)


ARCHIVE_SEARCH_SQL = f"""
SELECT * FROM (
    SELECT file_name, line_no, 'pattern' AS search, regexp_extract(value, '{PROMOTION}') AS matched
    FROM pgn_lines
    UNION ALL
    SELECT file_name, line_no, 'contains', [k FOR k IN {list(KEYWORDS)} IF contains(value, k)][1]
    FROM pgn_lines
    UNION ALL
    SELECT file_name, line_no, 'equals', value FROM pgn_lines WHERE value IN {PLAIN_RESULT_LINES}
) WHERE matched <> ''"""


def tag_census(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the archive's PGN tags.

    Shows which tags are worth adding to the games table and which are mostly empty or constant.
    """
    return archive.tag_census(read_table(spark, tables, "pgn_lines"))


TAG_CENSUS_SQL = f"""
WITH tags AS (
    SELECT file_name, regexp_extract(value, {sql.TAG_LINE_PATTERN}, 1) AS tag,
        regexp_extract(value, {sql.TAG_LINE_PATTERN}, 2) AS content
    FROM pgn_lines WHERE tag <> ''
)
SELECT tag, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
    count(DISTINCT content) AS n_values, count(*) FILTER (content = '') AS n_empty,
    first(content ORDER BY n DESC, content) AS top_value
FROM (SELECT *, count(*) OVER (PARTITION BY tag, content) AS n FROM tags) GROUP BY 1"""


def carry_forward(spark: SparkSession, tables: str) -> DataFrame:
    """Forward-fill player names onto each Result line within a file.

    If a game is missing a name, this shows the earlier player a naive parser would credit with its result.
    """
    return archive.attach_players_to_results(read_table(spark, tables, "pgn_lines"))


CARRY_FORWARD_SQL = f"""
SELECT file_name, line_no,
    last_value({sql.tag("value", "White")} IGNORE NULLS) OVER so_far AS white,
    last_value({sql.tag("value", "Black")} IGNORE NULLS) OVER so_far AS black,
    result
FROM (SELECT *, {sql.tag("value", "Result")} AS result FROM pgn_lines)
WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY result IS NOT NULL"""


def reshard_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Reshard the archive into 32 evenly sized PGN files and return each game's shard and byte offset."""
    pieces = assemble_pieces(read_table(spark, tables, "pgn_lines"))
    newline_terminated = pieces.withColumn("pgn", concat("pgn", lit("\n")))
    return write_shards(newline_terminated, new_scratch_path(spark, "shards"), N_SHARDS)


RESHARD_ARCHIVE_SQL = f"""
WITH sized AS (
    SELECT file_name, first_line, strlen(array_to_string(lines, chr(10))) + 1
        + if(starts_with(lines[1], '[Event '), 0, strlen('[Event "?"]') + 1) AS n_bytes
    FROM {sql.ARCHIVE_GAMES}
), placed AS (
    SELECT *, sum(n_bytes) OVER (ORDER BY file_name, first_line) - n_bytes AS start,
        ({N_SHARDS} * start // sum(n_bytes) OVER ())::INT AS shard
    FROM sized
)
SELECT file_name, first_line, shard, (start - min(start) OVER (PARTITION BY shard))::BIGINT AS byte_offset,
    n_bytes
FROM placed"""
