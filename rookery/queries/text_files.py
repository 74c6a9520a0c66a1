"""Helpers that export raw tables to text files in the shared scratch folder and run jobs on them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rookery.sinks.unpack import (
    unpack_files,
    unpack_in_order,
    export_texts,
    unpack_whole_games,
)
from rookery.sources.tables import read_table
from rookery.storage.scratch import create_scratch_folder, new_scratch_path

Job = Callable[..., DataFrame]


def _run_on_exported_files(
    job: Job, spark: SparkSession, export_fn: Callable[[str], None], **options
) -> DataFrame:
    export_folder = create_scratch_folder(spark, "unpacked")
    export_fn(f"{export_folder.path}/text")
    result = job(
        spark,
        f"{export_folder.path}/text",
        new_scratch_path(spark, job.__name__),
        **options,
    )
    export_folder.remove()
    return result


def run_on_archive(job: Job, spark: SparkSession, tables: str, **options) -> DataFrame:
    """Export `pgn_lines` to text files and run a report job on them.

    With `parted`, the export preserves line order instead of game boundaries.
    """
    lines = read_table(spark, tables, "pgn_lines")
    export_fn = unpack_in_order if options.get("parted") else unpack_whole_games
    return _run_on_exported_files(
        job, spark, lambda path: export_fn(lines, path), **options
    )


def run_on_texts(
    job: Job, spark: SparkSession, tables: str, table_name: str, text_col: str
) -> DataFrame:
    """Export a text column and run a report job on it. The job must not depend on file layout or order."""
    df = read_table(spark, tables, table_name)
    return _run_on_exported_files(
        job, spark, lambda path: export_texts(df, text_col, path)
    )


def create_upload_folder(spark: SparkSession, tables: str) -> str:
    """Export `pgn_files` to a new scratch folder and return its path."""
    folder = new_scratch_path(spark, "uploads")
    unpack_files(read_table(spark, tables, "pgn_files"), folder)
    return folder
