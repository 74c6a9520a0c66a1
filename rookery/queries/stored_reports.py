"""Queries that parse and merge stored reports and track their history."""

from pyspark.sql import DataFrame, SparkSession

from rookery.jobs.exports import merge_reports
from rookery.operators.reports import MEASURES, parse_report_lines
from rookery.plans import stored_reports
from rookery.sources.tables import read_table, get_table_path
from rookery.storage.scratch import new_scratch_path

_PARSED = r"""(
    WITH forms(layout, form) AS (
        VALUES ('count', 'I'), ('share', 'I D'), ('rates', 'D D D'), ('rates_tabbed', 'D\tD\tD'),
            ('percent', 'D%')
    ), cut AS (
        SELECT *, if(contains(value, chr(9)), split_part(value, chr(9), 1), NULL) AS report_key,
            value[length(report_key) + 2:] AS rest,
            replace(replace(form, 'D', 'I(\.[0-9]+)?'), 'I', '[0-9]{1,10}') AS pattern,
            coalesce(regexp_full_match(rest, pattern), false) AS valid,
            if(valid, regexp_extract_all(rest, '[0-9.]+'), NULL)::DOUBLE[] AS numbers
        FROM report_lines LEFT JOIN forms USING (layout)
    )
    SELECT *,
        if(layout IN ('count', 'share'), numbers[1], NULL)::BIGINT AS n,
        if(layout = 'share', numbers[2], NULL) AS share,
        if(len(numbers) = 3, numbers[1], NULL) AS win_rate,
        if(len(numbers) = 3, numbers[2], NULL) AS loss_rate,
        if(len(numbers) = 3, numbers[3], NULL) AS draw_rate,
        if(layout = 'percent', numbers[1], NULL) AS pct
    FROM cut)"""


def scan_report(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each stored report line into a key and typed measures, flagged `valid` if it matches its layout."""
    parsed_df = parse_report_lines(read_table(spark, tables, "report_lines"))
    return parsed_df.select("report_id", "line_no", "report_key", "valid", *MEASURES)


SCAN_REPORT_SQL = f"""
SELECT report_id, line_no, report_key, valid, n, share, win_rate, loss_rate, draw_rate, pct
FROM {_PARSED}"""


def merge_count_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Sum all stored count reports, write one merged report per subject, and return the totals."""
    return merge_reports(
        spark, get_table_path(tables, "report_lines"), new_scratch_path(spark, "merged")
    )


MERGE_COUNT_REPORTS_SQL = f"""
SELECT subject, report_key, sum(n)::BIGINT AS n, count(*) AS n_reports,
    sum(n) / nullif(sum(sum(n)) OVER (PARTITION BY subject), 0) AS share
FROM (
    SELECT * FROM {_PARSED} WHERE valid AND layout = 'count'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY report_id, subject, report_key))
GROUP BY 1, 2"""


def report_rate_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each published win rate with its previous value, to help detect sudden changes."""
    return stored_reports.report_rate_history(read_table(spark, tables, "report_lines"))


REPORT_RATE_HISTORY_SQL = f"""
WITH entries AS (
    SELECT *, report_key[:-7] AS player, lower(report_key[-5:]) AS color
    FROM {_PARSED}
    WHERE win_rate IS NOT NULL AND report_key[-6:] IN (' white', ' black', ' Black')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY report_id, layout, player, color)
)
SELECT report_id, layout, player, color, win_rate,
    lag(report_id) OVER series AS previous_report_id, lag(win_rate) OVER series AS previous_win_rate
FROM entries WINDOW series AS (PARTITION BY layout, player, color ORDER BY written_at, report_id)"""
