"""Fault injection helpers for testing job recovery."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark.sql import SparkSession

from rookery.storage.files import SUCCESS_MARKER
from rookery.storage.tables import BatchTable


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def crash_in_write(number: int) -> Iterator[None]:
    """Fail table write `number` (1-based), leaving its data files without a success marker."""
    original_write = BatchTable.write

    def write_with_fault(table: BatchTable, batch_id: int, df) -> None:
        original_write(table, batch_id, df)
        if mock_write.call_count == number:
            Path(table.folder(batch_id), SUCCESS_MARKER).unlink()
            raise SimulatedCrash

    with mock.patch.object(
        BatchTable, "write", autospec=True, side_effect=write_with_fault
    ) as mock_write:
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss in a local session by dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
