"""Legacy-compatible reports and queries for diagnosing their errors."""

from pyspark.sql import DataFrame, SparkSession

from rookery.jobs import legacy as jobs
from rookery.plans.archive import legacy_matches_per_file
from rookery.plans.legacy import reconcile_rates
from rookery.queries import sql_parts as sql
from rookery.queries.reports import PLAYER_RATES_SQL
from rookery.queries.text_files import run_on_archive, run_on_texts
from rookery.sources.tables import read_table

# Tag regexes used by the legacy reports, as SQL literals.
_WHITE = r"""'\[White "([A-Za-z ]*)"\]'"""
_BLACK = r"""'\[Black "([A-Za-z ]*)"\]'"""
_RESULT = r"""'\[Result "([^a-z]*)"\]'"""
_PLY_COUNT = r"""'\[PlyCount "([0-9]*)"\]'"""
_RESULT_VALUE = f"""replace(regexp_extract_all(value, {_RESULT}, 1)[1], '"]', '')"""
_CREDITED = """
    SELECT result,
        coalesce(last_value(white IGNORE NULLS) OVER so_far, '') AS white,
        coalesce(last_value(black IGNORE NULLS) OVER so_far, '') AS black
    FROM events WINDOW so_far AS (PARTITION BY file_name ORDER BY place)
    QUALIFY result IS NOT NULL"""


def result_counts_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Reproduce the legacy outcome counts, where `Draw` actually counts unfinished games."""
    return run_on_texts(jobs.result_counts_compat, spark, tables, "pgn_lines", "value")


RESULT_COUNTS_COMPAT_SQL = """
SELECT outcome, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(value, '[/n]')) AS piece FROM pgn_lines)
JOIN (VALUES ('[Result "1-0"]', 'White'), ('[Result "0-1"]', 'Black'), ('[Result "*"]', 'Draw'))
    AS known(piece, outcome) USING (piece)
GROUP BY 1"""


def result_share_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Reproduce the legacy outcome shares, which count every Result line as a game."""
    return run_on_texts(jobs.result_share_compat, spark, tables, "pgn_lines", "value")


RESULT_SHARE_COMPAT_SQL = f"""
SELECT {sql.OUTCOME} AS outcome, count(*) AS n,
    {sql.half_even("count(*) / sum(count(*)) OVER ()")} AS share
FROM (SELECT {_RESULT_VALUE} AS result FROM pgn_lines) WHERE result IS NOT NULL GROUP BY 1"""


def ply_distribution_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Reproduce the legacy game length percentages, which treat `009` and `9` as distinct keys."""
    return run_on_texts(
        jobs.ply_distribution_compat, spark, tables, "pgn_lines", "value"
    )


PLY_DISTRIBUTION_COMPAT_SQL = f"""
SELECT regexp_extract(value, {_PLY_COUNT}, 1) AS ply_key,
    {sql.half_even("count(*) * 100 / sum(count(*)) OVER ()", 4)} AS pct
FROM pgn_lines WHERE regexp_matches(value, {_PLY_COUNT}) GROUP BY 1"""


def player_rates_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Reproduce the legacy player rates, which ignore names containing digits, accents or commas."""
    return run_on_archive(jobs.player_rates_compat, spark, tables, parted=True)


PLAYER_RATES_COMPAT_SQL = f"""
WITH events AS (
    SELECT file_name, line_no AS place,
        regexp_extract_all(value, {_WHITE}, 1)[1] || ' white' AS white,
        if(white IS NULL, regexp_extract_all(value, {_BLACK}, 1)[1] || ' black', NULL) AS black,
        if(white IS NULL AND black IS NULL, {_RESULT_VALUE}, NULL) AS result
    FROM pgn_lines
), credited AS ({_CREDITED})
SELECT key, {sql.rates(sql.half_even)}
FROM (
    SELECT player AS key, {sql.SCORE_COUNTS}
    FROM {sql.explode_sides("credited")} GROUP BY 1 HAVING count(score) > 0)"""


def player_rates_finished_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Reproduce the legacy finished-game rates, which can sum to well over 1."""
    return run_on_archive(jobs.player_rates_finished_compat, spark, tables, parted=True)


PLAYER_RATES_FINISHED_COMPAT_SQL = rf"""
WITH pieces AS (
    SELECT file_name, (line_no, piece_no) AS place, piece,
        regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
    FROM pgn_lines, unnest(string_split(value, '}}')) WITH ORDINALITY AS cut(piece, piece_no)
), events AS (
    SELECT file_name, place,
        CASE WHEN contains(piece, 'White ')
            THEN translate(replace(trimmed, 'White ', ''), '"[]', '') || ' white' END AS white,
        CASE WHEN white IS NULL AND contains(piece, 'Black ')
            THEN translate(replace(trimmed, 'Black ', ''), '"[]', '') || ' Black' END AS black,
        CASE WHEN contains(piece, 'Result')
            THEN [r FOR r IN ['0-1', '1-0', '1/2-1/2'] IF contains(piece, r)][1] END AS result
    FROM pieces
), credited AS ({_CREDITED})
SELECT key,
    {sql.half_up("wins / (wins + losses + draws)")} AS win_rate,
    {sql.half_up("losses / (win_rate + losses + draws)")} AS loss_rate,
    {sql.half_up("draws / (win_rate + loss_rate + draws)")} AS draw_rate
FROM (
    SELECT if(score = 0.5, white, player) AS key, {sql.SCORE_COUNTS}
    FROM {sql.explode_sides("credited")} GROUP BY 1)"""


def legacy_rates_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile legacy and corrected player rates to show who was misreported and by how much."""
    return reconcile_rates(read_table(spark, tables, "pgn_lines"))


LEGACY_RATES_RECONCILIATION_SQL = f"""
SELECT key,
    CASE WHEN l.key IS NULL THEN 'only_corrected' WHEN c.key IS NULL THEN 'only_legacy'
        WHEN (c.win_rate, c.loss_rate, c.draw_rate) = (l.win_rate, l.loss_rate, l.draw_rate)
        THEN 'same' ELSE 'differs' END AS status,
    c.win_rate, c.loss_rate, c.draw_rate,
    l.win_rate AS legacy_win_rate, l.loss_rate AS legacy_loss_rate, l.draw_rate AS legacy_draw_rate
FROM (SELECT *, player || ' ' || color AS key FROM ({PLAYER_RATES_SQL})) AS c
FULL JOIN ({PLAYER_RATES_COMPAT_SQL}) AS l USING (key)"""


def count_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Count the White, Black, Result and PlyCount lines that match the legacy patterns in each file.

    The four counts are equal in a well-formed file. Files with mismatched counts distort the legacy reports.
    """
    return legacy_matches_per_file(read_table(spark, tables, "pgn_lines"))


COUNT_MATCHES_SQL = f"""
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (regexp_matches(value, {_WHITE})) AS white_lines,
    count(*) FILTER (regexp_matches(value, {_BLACK})) AS black_lines,
    count(*) FILTER (regexp_matches(value, {_RESULT})) AS result_lines,
    count(*) FILTER (regexp_matches(value, {_PLY_COUNT})) AS ply_lines
FROM pgn_lines GROUP BY 1"""
