"""Export raw text tables back to text files.

Archive lines have the columns `file_name`, `line_no` and `value`. Each source file becomes a folder of
part files so that large files can be written in parallel.
"""

import gzip
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from rookery.functions.text import BYTE_ORDER_MARK
from rookery.operators.assembly import with_sections
from rookery.operators.ordering import BLOCK_ROWS
from rookery.sources.names import write_name_mapping, to_portable_name
from rookery.storage import files


def _escape_leading_bom(text: Column) -> Column:
    """Prepend an empty line to text starting with a byte-order mark so that readers do not strip the mark."""
    return when(text.startswith(BYTE_ORDER_MARK), concat(lit("\r"), text)).otherwise(
        text
    )


def _write_parts(lines: DataFrame, path: str, folder: Column | None = None) -> None:
    lines_with_folder = lines.withColumn(
        "folder", to_portable_name(col("file_name")) if folder is None else folder
    )
    sorted_lines = lines_with_folder.sortWithinPartitions(
        "folder", "file_name", "line_no"
    )
    output_df = sorted_lines.select("folder", _escape_leading_bom(col("value"))).toDF(
        "file_name", "value"
    )
    output_df.write.partitionBy("file_name").text(path)


def export_texts(df: DataFrame, text_col: str, path: str) -> None:
    """Write non-null `text_col` values as lines, for jobs that do not depend on file layout or order."""
    df.filter(col(text_col).isNotNull()).select(
        _escape_leading_bom(col(text_col))
    ).write.text(path)


def export_archive_lines(
    lines: DataFrame, path: str, block_rows: int = BLOCK_ROWS
) -> None:
    """Write archive lines to ordered part files split at game boundaries, suitable for any job."""
    _write_parts(
        with_sections(lines, block_rows).repartitionByRange("file_name", "section"),
        path,
    )
    write_name_mapping(lines, path)


def unpack_whole_games(lines: DataFrame, path: str) -> None:
    """Write archive lines to a few unordered files, for jobs that process each game independently.

    Lines before a file's first Event tag are written separately so that they do not merge into another game.
    """
    sections = with_sections(lines).repartition("file_name", "section")
    folder = when(
        col("section").isNull(), to_portable_name(col("file_name"))
    ).otherwise("~games")
    _write_parts(sections, path, folder)


def unpack_in_order(lines: DataFrame, path: str) -> None:
    """Write archive lines to ordered part files of similar size, for jobs that ignore game boundaries."""
    _write_parts(lines.repartitionByRange("file_name", "line_no"), path)


def unpack_files(uploads: DataFrame, folder: str) -> None:
    """Write each row's `content` to a file in `folder`, named by `to_portable_name(file_name)`.

    Files ending in `.gz` are compressed. Spark's writers cannot set file names, so each task writes
    its files directly. Each file is written to a temporary path and then renamed, so task retries are safe.
    """
    write_name_mapping(uploads, folder)
    file_system, root = files.get_file_system_and_path(uploads.sparkSession, folder)

    def write_partition(rows):
        for name, content in rows:
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(
                    gzip.compress(content, mtime=0) if name.endswith(".gz") else content
                )
            file_system.move(temp_path, f"{root}/{name}")

    output_df = uploads.select(
        to_portable_name(col("file_name")), col("content").cast("binary")
    )
    output_df.foreachPartition(write_partition)
