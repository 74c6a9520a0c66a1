"""Queries for the standard reports."""

from pyspark.sql import DataFrame, SparkSession

from rookery.jobs import reports as jobs
from rookery.jobs.suite import report_suite
from rookery.plans import reports as plans
from rookery.queries import sql_parts as sql
from rookery.queries.text_files import run_on_archive, run_on_texts
from rookery.sources.tables import read_table, get_table_path
from rookery.storage.scratch import new_scratch_path

# Each game report queries a CTE `g` with the columns white, black, ply_count and result.
_ARCHIVE = f"WITH g AS {sql.ARCHIVE_GAMES}"
_TYPED = "WITH g AS (SELECT * FROM games)"
_RESULT_COUNTS = f"""
SELECT if(result = '*', 'Draw', {sql.OUTCOME}) AS outcome, count(*) AS n
FROM g WHERE {sql.FINISHED} OR result = '*' GROUP BY 1"""
_RESULT_TALLY = f"""
SELECT {sql.OUTCOME} AS outcome, count(*) AS n FROM g WHERE {sql.COUNTABLE} GROUP BY 1"""
_RESULT_SHARE = f"""
SELECT *, {sql.half_even("n / sum(n) OVER ()")} AS share FROM ({_RESULT_TALLY})"""
_PLAYER_RATES = f"""
SELECT player, color, {sql.rates(sql.half_even)}
FROM (
    SELECT player, color, {sql.SCORE_COUNTS} FROM {sql.explode_sides("g")}
    WHERE player IS NOT NULL AND {sql.COUNTABLE} GROUP BY ALL HAVING count(score) > 0)"""
_PLAYER_RATES_FINISHED = f"""
SELECT player, color, {sql.rates(sql.half_up)}
FROM (
    SELECT player, color, {sql.SCORE_COUNTS} FROM {sql.explode_sides("g")}
    WHERE player IS NOT NULL AND {sql.FINISHED} GROUP BY ALL)"""
_PLY_COUNTS = "SELECT ply_count, count(*) AS n FROM g WHERE ply_count >= 0 GROUP BY 1"
_PLY_DISTRIBUTION = f"""
SELECT ply_count, {sql.half_even("n * 100 / sum(n) OVER ()", 4)} AS pct FROM ({_PLY_COUNTS})"""


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Export the documents to text files and write a report of their word counts."""
    return run_on_texts(jobs.word_count, spark, tables, "documents", "text")


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({sql.words("text")}) AS word FROM documents) GROUP BY 1"""


def result_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count White wins, Black wins and draws in the raw archive and write the report."""
    return run_on_archive(jobs.result_counts, spark, tables)


RESULT_COUNTS_SQL = f"{_ARCHIVE} {_RESULT_COUNTS}"


def result_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute outcome counts and shares from the raw archive and write the report and counts."""
    return run_on_archive(
        jobs.result_share, spark, tables, tally=new_scratch_path(spark, "tally")
    )


RESULT_SHARE_SQL = f"{_ARCHIVE} {_RESULT_SHARE}"


def player_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Write a report of rates per player and color over all games in the raw archive."""
    return run_on_archive(jobs.player_rates, spark, tables)


PLAYER_RATES_SQL = f"{_ARCHIVE} {_PLAYER_RATES}"


def player_rates_finished(spark: SparkSession, tables: str) -> DataFrame:
    """Write a report of rates per player and color over finished games in the raw archive."""
    return run_on_archive(jobs.player_rates_finished, spark, tables)


PLAYER_RATES_FINISHED_SQL = f"{_ARCHIVE} {_PLAYER_RATES_FINISHED}"


def ply_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the percentage of raw archive games per ply count and write the report and histogram."""
    histogram_path = new_scratch_path(spark, "histogram")
    return run_on_archive(
        jobs.ply_distribution, spark, tables, histogram=histogram_path
    )


PLY_DISTRIBUTION_SQL = f"{_ARCHIVE} {_PLY_DISTRIBUTION}"


def result_tally(spark: SparkSession, tables: str) -> DataFrame:
    """Count games per outcome in the typed table, listing unfinished results under their raw values."""
    return plans.count_by_outcome(read_table(spark, tables, "games"))


RESULT_TALLY_SQL = f"{_TYPED} {_RESULT_TALLY}"


def ply_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count games per ply count in the typed table."""
    return plans.ply_counts(read_table(spark, tables, "games"))


PLY_COUNTS_SQL = f"{_TYPED} {_PLY_COUNTS}"


def report_suite_run(spark: SparkSession, tables: str) -> DataFrame:
    """Write all seven game reports from the typed table, and list their entries in order."""
    return report_suite(
        spark, get_table_path(tables, "games"), new_scratch_path(spark, "reports")
    )


REPORT_SUITE_RUN_SQL = f"""
{_TYPED}, entries(report, report_key, report_value) AS (
    SELECT 'result_counts', outcome, n::VARCHAR FROM ({_RESULT_COUNTS})
    UNION ALL
    SELECT 'result_tally', outcome, n::VARCHAR FROM ({_RESULT_TALLY})
    UNION ALL
    SELECT 'result_share', outcome, n || ' ' || {sql.format_decimal("share")} FROM ({_RESULT_SHARE})
    UNION ALL
    SELECT 'player_rates', player || ' ' || color, concat_ws(' ', {sql.format_decimal("win_rate")},
        {sql.format_decimal("loss_rate")}, {sql.format_decimal("draw_rate")})
    FROM ({_PLAYER_RATES})
    UNION ALL
    SELECT 'player_rates_finished', player || ' ' || color,
        concat_ws(chr(9), win_rate, loss_rate, draw_rate)
    FROM ({_PLAYER_RATES_FINISHED})
    UNION ALL
    SELECT 'ply_counts', ply_count::VARCHAR, n::VARCHAR FROM ({_PLY_COUNTS})
    UNION ALL
    SELECT 'ply_distribution', ply_count::VARCHAR, {sql.format_decimal("pct", 4)} || '%'
    FROM ({_PLY_DISTRIBUTION})
)
SELECT *, row_number() OVER (PARTITION BY report ORDER BY report_key) AS position FROM entries"""
