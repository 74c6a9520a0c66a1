"""Queries that read, ingest and repartition uploaded files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from rookery.functions.text import lines_of
from rookery.jobs import uploads as jobs
from rookery.jobs.ingest import load_games
from rookery.queries import sql_parts as sql
from rookery.queries.archive import TYPED_COLUMNS
from rookery.queries.text_files import create_upload_folder
from rookery.sinks.unpack import unpack_files
from rookery.sources import text
from rookery.sources.tables import read_table
from rookery.storage.scratch import new_scratch_path

FIRST_LOAD = datetime(2023, 1, 1, tzinfo=UTC)


def scan_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Read all plain and gzip uploads as numbered lines."""
    return text.scan_lines(spark, create_upload_folder(spark, tables), ordered=True)


SCAN_LINES_SQL = f"SELECT * FROM {sql.UPLOAD_LINES}"


def scan_records(spark: SparkSession, tables: str) -> DataFrame:
    """Read all uploads as numbered records delimited by `}`, adding each record's line count."""
    records = text.scan_records(
        spark, create_upload_folder(spark, tables), "}", ordered=True
    )
    return records.withColumn("n_lines", size(lines_of(col("value"))))


SCAN_RECORDS_SQL = f"""
SELECT file_name, record_no, value,
    if(rtrim(value, chr(10)) = '', 0, len(string_split(rtrim(value, chr(10)), chr(10))))::INT
        AS n_lines
FROM (SELECT *, string_split(content, '}}') AS cut FROM {sql.UPLOADS}),
    unnest(cut) WITH ORDINALITY AS records(value, record_no)
WHERE record_no < len(cut) OR value <> ''"""


def scan_upload_games(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the uploaded files into a typed table of games, write it and return it."""
    return load_games(
        spark, create_upload_folder(spark, tables), new_scratch_path(spark, "games")
    )


SCAN_UPLOAD_GAMES_SQL = f"SELECT {TYPED_COLUMNS} FROM {sql.UPLOAD_GAMES}"


def incremental_file_load(spark: SparkSession, tables: str) -> DataFrame:
    """Return the load ledger after three incremental runs: pre-2023 uploads, the rest, then no new files."""
    uploads = read_table(spark, tables, "pgn_files")
    folder = new_scratch_path(spark, "uploads")
    loader = jobs.UploadLoader(spark, new_scratch_path(spark, "loaded"))
    in_first_load = col("uploaded_at") < FIRST_LOAD
    unpack_files(uploads.filter(in_first_load), folder)
    loader.load(folder, run=1)
    unpack_files(uploads.filter(~in_first_load), folder)
    loader.load(folder, run=2)
    loader.load(folder, run=3)
    return loader.ledger.read()


INCREMENTAL_FILE_LOAD_SQL = f"""
SELECT file_name, if(uploaded_at < TIMESTAMPTZ '{FIRST_LOAD}', 1, 2) AS load_run,
    count(first_line) AS n_games, {sql.OUTCOME_COUNTS}
FROM pgn_files LEFT JOIN {sql.UPLOAD_GAMES} USING (file_name) GROUP BY 1, 2"""


def refile_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Write uploaded games to PGN files partitioned by year and outcome, and return per-partition counts."""
    return jobs.refile_uploads(
        spark, create_upload_folder(spark, tables), new_scratch_path(spark, "refiled")
    )


REFILE_UPLOADS_SQL = rf"""
SELECT coalesce(nullif(regexp_extract(tags['Date'], '^\d\d\d\d'), ''), 'unknown') AS game_year,
    if({sql.FINISHED}, {sql.OUTCOME}, 'Other') AS outcome,
    count(*) AS n_games,
    sum(len([l FOR l IN lines IF l <> '']) + if(starts_with(lines[1], '[Event '), 0, 1))::BIGINT
        AS n_lines
FROM {sql.UPLOAD_GAMES} GROUP BY 1, 2"""
