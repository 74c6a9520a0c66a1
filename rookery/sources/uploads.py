"""Distributed listing and reading of an upload folder.

Spark's built-in readers list all files in one process, skip names starting with `_`, and either fail
the whole read or silently ignore a corrupt file. Here the listing is a DataFrame, and every file
yields its games or a failure reason.
"""

import gzip
import io
import math
import sys
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from rookery.functions.pgn import GAME_START
from rookery.sources.names import with_original_names
from rookery.storage import files
from rookery.storage.files import SUCCESS_MARKER
from rookery.storage.scratch import Workspace

TASK_BYTES = 32 * 1024 * 1024
TASK_FILES = 2000
_BATCH_ROWS = 2000
_ENTRY_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "modified_ns": pa.int64(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "first_line": pa.int64(),
        "pgn": pa.string(),
        "reason": pa.string(),
    }
)
# Errors caused by the file itself. Any other error, such as a lost connection, fails the task so Spark retries it.
_FILE_READ_ERRORS = (
    FileNotFoundError,
    PermissionError,
    EOFError,
    gzip.BadGzipFile,
    zlib.error,
)
_UNSUPPORTED_ARCHIVE_SUFFIXES = (
    ".7z",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".xz",
    ".zip",
    ".zst",
)

# Serialize this module's helpers with the task closure so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_uploads(spark: SparkSession, folder: str, workspace: Workspace) -> DataFrame:
    """List `file_name`, `location`, `size` and `modified_ns` for all files under `folder`, even empty ones.

    Folders at the same depth are listed in parallel. Incomplete files (starting with `.` or ending in
    `._COPYING_`), success markers, and folders starting with `.` or `_` are excluded.
    """
    file_system, root = files.get_file_system_and_path(spark, folder)
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"no such upload folder: {folder}")

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = (path for batch in batches for path in batch[0].to_pylist())
        return _to_record_batches(
            (entry for path in folders for entry in _list_entries(file_system, path)),
            _ENTRY_SCHEMA,
        )

    files_by_depth, folders, n_folders = (
        [],
        spark.range(1, numPartitions=1).select(lit(root)),
        1,
    )
    while n_folders:
        listing = folders.mapInArrow(list_folders, from_arrow_schema(_ENTRY_SCHEMA))
        entries, metrics = workspace.measure(
            listing, "entries", n_folders=count_if(~col("is_file"))
        )
        files_by_depth.append(entries.where("is_file").drop("is_file"))
        n_folders = metrics.n_folders
        folders = (
            entries.where("NOT is_file")
            .select("location")
            .repartition(_compute_task_count(spark, n_folders, 0))
        )
    file_name = substr("location", lit(len(root.rstrip("/")) + 2))
    return with_original_names(
        reduce(DataFrame.union, files_by_depth).withColumn("file_name", file_name),
        folder,
    )


def read_uploads(
    folder: str, uploads: DataFrame, n_files: int, n_bytes: int
) -> DataFrame:
    """Split the listed files before Event lines and return each chunk's `file_name`, `first_line` and `pgn`.

    If a file cannot be read to the end, a row with the failure `reason` follows the chunks read so far.
    """
    file_system, _ = files.get_file_system_and_path(uploads.sparkSession, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upload_rows = (upload for batch in batches for upload in batch.to_pylist())
        return _to_record_batches(
            (
                chunk
                for upload in upload_rows
                for chunk in _read_chunks(file_system, **upload)
            ),
            _CHUNK_SCHEMA,
        )

    n_tasks = _compute_task_count(uploads.sparkSession, n_files, n_bytes)
    repartitioned = uploads.select("file_name", "location").repartition(n_tasks)
    return repartitioned.mapInArrow(read_files, from_arrow_schema(_CHUNK_SCHEMA))


def _compute_task_count(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    n_tasks_by_size = math.ceil(max(n_files / TASK_FILES, n_bytes / TASK_BYTES))
    return max(
        min(n_files, max(n_tasks_by_size, spark.sparkContext.defaultParallelism)), 1
    )


def _list_entries(file_system: FileSystem, folder: str) -> Iterator[tuple]:
    entries = filter(
        _is_upload,
        file_system.get_file_info(FileSelector(folder, allow_not_found=True)),
    )
    return (
        (entry.path, entry.is_file, entry.size, entry.mtime_ns or 0)
        for entry in entries
    )


def _is_upload(entry: FileInfo) -> bool:
    name = entry.base_name
    if not entry.is_file:
        return not name.startswith((".", "_"))
    return not (
        name.startswith(".") or name.endswith("._COPYING_") or name == SUCCESS_MARKER
    )


def _read_chunks(
    file_system: FileSystem, file_name: str, location: str
) -> Iterator[tuple]:
    if location.endswith(_UNSUPPORTED_ARCHIVE_SUFFIXES):
        yield file_name, None, None, "neither plain nor gzip"
        return
    try:
        with file_system.open_input_stream(location, compression=None) as stream:
            decompressed = (
                gzip.open(stream)
                if location.endswith(".gz")
                else io.BufferedReader(stream)
            )
            first_line, lines = 1, []
            for line in io.TextIOWrapper(
                decompressed, encoding="utf-8-sig", errors="replace"
            ):
                if lines and line.startswith(GAME_START):
                    yield file_name, first_line, "".join(lines), None
                    first_line, lines = first_line + len(lines), []
                lines.append(line)
            yield file_name, first_line, "".join(lines), None
    except _FILE_READ_ERRORS as error:
        yield file_name, None, None, f"{type(error).__name__}: {error}"


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(zip(*batch)), schema=schema)
        for batch in batched(rows, _BATCH_ROWS)
    )
