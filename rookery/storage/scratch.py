"""Shared scratch storage for intermediate results, so that they survive executor loss."""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from rookery.session import default_settings, is_local
from rookery.storage.files import ManagedFolder, write_table

_SETUP_LOCK = threading.Lock()
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and urlparse(configured_dir).path not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _get_local_scratch_root(spark))
    return sc.getCheckpointDir()


def _get_local_scratch_root(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="rookery-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder under the scratch root."""
    return ManagedFolder(spark, get_scratch_root(spark), label)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a path under the scratch root that does not exist yet."""
    return f"{create_scratch_folder(spark, label).path}/{label}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new folder that is deleted on exit.

    This applies to the whole application, so work in other threads must finish before the block exits.
    """
    parent = posixpath.dirname(get_scratch_root(spark))
    folder = ManagedFolder(spark, parent, "run")
    spark.sparkContext.setCheckpointDir(folder.path)
    try:
        yield
    finally:
        spark.sparkContext.setCheckpointDir(parent)
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that downstream steps can reuse it without recomputation."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block, letting AQE coalesce its partitions."""
    with default_settings(df.sparkSession, _CACHE_COALESCE_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def store(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write `df` to scratch storage and return the written table."""
    return write_table(df, new_scratch_path(df.sparkSession, label), *partition_by)


class Workspace:
    """Context manager for a job's intermediate tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_scratch_folder(spark, label)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Write `df`, clean up its upstream shuffle files, and return the written table."""
        with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return write_table(df, f"{self._folder.path}/{label}-{uuid.uuid4().hex}")

    def measure(
        self, df: DataFrame, label: str, **metrics: Column
    ) -> tuple[DataFrame, Row]:
        """Like `store`, but also return the `rows` count and other `metrics` observed during the write."""
        observation = Observation()
        aggregates = (
            expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
        )
        return self.store(df.observe(observation, *aggregates), label), Row(
            **observation.get
        )


class LoopState:
    """State of an iterative computation, stored as a Parquet table that each iteration replaces.

    A checkpoint would propagate Spark's size estimate, which multiplies with every join. A written
    table reports its actual size, so Spark broadcasts the state only while it is small.

    `metrics` are aggregates observed during each write. Their values are available in `measured`.
    """

    def __init__(self, start: DataFrame, label: str, **metrics: Column):
        self._label = label
        self._measures = {"rows": count("*"), **metrics}
        self._folder: ManagedFolder | None = None
        self.advance(start)

    def advance(self, df: DataFrame) -> None:
        """Replace the state with `df`, which may be derived from the current `table`."""
        observation = Observation()
        observed_df = df.observe(
            observation, *(expr.alias(name) for name, expr in self._measures.items())
        )
        previous_folder, self._folder = self._folder, create_scratch_folder(
            df.sparkSession, self._label
        )
        self.table = write_table(observed_df, f"{self._folder.path}/table")
        self.measured = observation.get
        if previous_folder:
            previous_folder.remove()
