"""Arrow-based file system utilities for local disks, HDFS and object stores.

Paths follow Spark's conventions: they are not percent-encoded, and they resolve against the cluster's
default file system unless they specify another.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, lru_cache

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Captures the scheme, authority and location of a path.
PATH_PARTS = r"(?s)\A(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/]*))?(.*)"
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECT_STORES = ("s3", "gcs")


@lru_cache(maxsize=8)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value


def resolve_path(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Resolve `path` to a scheme, authority and absolute location as Spark would, without opening it."""
    scheme, authority, location = re.match(PATH_PARTS, path).groups("")
    default_scheme, default_authority, _ = re.match(
        PATH_PARTS, _default_file_system(spark)
    ).groups("")
    if scheme in ("", default_scheme):
        scheme = default_scheme
        authority = authority or default_authority
    working_dir = (
        os.getcwd() if scheme == "file" else f"/user/{spark.sparkContext.sparkUser()}"
    )
    return (
        scheme,
        authority,
        posixpath.normpath(posixpath.join(working_dir, location or "/")),
    )


@cache
def _open_file_system(scheme: str, authority: str) -> tuple[FileSystem, str]:
    if scheme == "file":
        return LocalFileSystem(), ""
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")


def get_file_system_and_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Return the file system for `path`, also usable on executors, and the location within it."""
    scheme, authority, location = resolve_path(spark, path)
    file_system, root = _open_file_system(scheme, authority)
    return file_system, root.rstrip("/") + location


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, location = get_file_system_and_path(spark, path)
    return file_system.get_file_info(location).type != FileType.NotFound


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if there is no such folder."""
    file_system, location = get_file_system_and_path(spark, folder)
    if file_system.get_file_info(location).type != FileType.Directory:
        return []
    return sorted(
        entry.base_name for entry in file_system.get_file_info(FileSelector(location))
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    file_system, location = get_file_system_and_path(spark, path)
    file_system.create_dir(location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder within one file system. On object stores, files are moved one at a time."""
    file_system, source_location = get_file_system_and_path(spark, source)
    _, target_location = get_file_system_and_path(spark, target)
    if file_system.type_name not in _OBJECT_STORES:
        file_system.move(source_location, target_location)
        return
    for entry in file_system.get_file_info(
        FileSelector(source_location, recursive=True)
    ):
        if entry.is_file:
            file_system.move(
                entry.path, target_location + entry.path.removeprefix(source_location)
            )


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast if any of the given output paths already exists."""
    for path in filter(None, paths):
        if exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def hide_path(spark: SparkSession, path: str) -> None:
    """Rename `path`, if it exists, so that readers skip it. Nothing is deleted."""
    if exists(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        move(spark, path, f"{parent}/.replaced-{uuid.uuid4().hex}-{name}")


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet to a new path and return the written table."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to `folder` completed, based on its success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_if_incomplete(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> None:
    """Call `write(folder)` unless an earlier attempt completed. Any partial output is hidden first."""
    if is_write_complete(spark, folder):
        return
    hide_path(spark, folder)
    write(folder)
    if not is_write_complete(spark, folder):
        # Some clusters disable Spark's own success marker.
        file_system, marker = get_file_system_and_path(
            spark, f"{folder}/{SUCCESS_MARKER}"
        )
        file_system.open_output_stream(marker).close()


class ManagedFolder:
    """A newly created, uniquely named folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, location = get_file_system_and_path(self._spark, self.path)
        file_system.delete_dir(location)


@contextmanager
def replacing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path that is promoted to `<output>/current` if the block succeeds.

    The previous output is first renamed to a hidden path. If a run stops between the two renames,
    the next run completes the promotion.
    """
    current_path = f"{output}/current"
    pending_path = f"{output}/.checked"

    def promote() -> None:
        if exists(spark, pending_path):
            hide_path(spark, current_path)
            move(spark, pending_path, current_path)

    promote()
    staging_folder = ManagedFolder(spark, output, ".drafts")
    try:
        yield f"{staging_folder.path}/draft"
        move(spark, f"{staging_folder.path}/draft", pending_path)
    finally:
        staging_folder.remove()
    promote()
