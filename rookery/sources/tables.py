"""Schemas and readers for the archive's Parquet tables, stored in one folder as `<name>.parquet`.

- `games`: one typed row per game. All columns are nullable, and there may be duplicate rows.
- `pgn_lines`: the large archive files, one row per line. `line_no` is unique within a file and may
  have gaps; `value` contains no line breaks.
- `pgn_files`: small uploads, one row per file. A name ending in `.gz` indicates a compressed file.
- `game_feed`: the server's log, one row per delivery of a game. `sent_at` is the version timestamp.
- `report_lines`: historical text reports, one row per line.
- `documents`: plain text documents for the word count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rookery.functions.pgn import game_schema

BATCH_BYTES_SETTING = "rookery.stream.maxBatchBytes"
BATCH_BYTES = 16 * 1024**3

SCHEMAS = {
    "games": game_schema(),
    "pgn_lines": "file_name string, line_no bigint, value string",
    "pgn_files": "file_name string, uploaded_at timestamp, content string",
    "game_feed": (
        "delivery_id bigint, game_no bigint, sent_at timestamp, received_at timestamp, pgn string"
    ),
    "report_lines": (
        "report_id bigint, subject string, layout string, written_at timestamp, "
        "line_no bigint, value string"
    ),
    "documents": "doc_id bigint, text string",
}


def get_table_path(folder: str, table_name: str) -> str:
    """Return the path of an archive table."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(folder, table_name)
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively, regardless of modification time.

    By default Spark skips files a week older than the newest one, which can exclude copied files.
    A backlog is processed in micro-batches whose size in bytes is limited by `BATCH_BYTES_SETTING`.
    """
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", maxBytesPerTrigger=max_bytes
    )


def read_table_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, using the schema of `table_name`."""
    return create_file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(path)
