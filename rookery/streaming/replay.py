"""Backfill a streaming job by replaying a stored table as a sequence of batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from rookery.storage.scratch import create_scratch_folder
from rookery.streaming.job import StreamingJob


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, mode="append")


def replay(
    job: StreamingJob,
    rows: DataFrame,
    arrival_order: Column,
    write_batch: Callable[[DataFrame, str], None] = _append_parquet,
    n_batches: int = 3,
) -> DataFrame:
    """Replay `rows` through `job` by `arrival_order` (numeric, non-null) and return the job's result.

    Rows are split into roughly equal batches, which `write_batch` appends to a source folder. The
    job processes each batch and stops, so every batch after the first resumes from the checkpoint.
    """
    quantiles = [(index + 1) / n_batches for index in range(n_batches)]
    upper_bounds = (
        rows.agg(percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
    )
    source_folder = create_scratch_folder(job.spark, "inbox")
    for upper_bound in sorted(set(upper_bounds[:-1])):
        write_batch(rows.filter(arrival_order <= upper_bound), source_folder.path)
        job.run(source_folder.path)
        rows = rows.filter(arrival_order > upper_bound)
    write_batch(rows, source_folder.path)
    job.run(source_folder.path)
    source_folder.remove()
    return job.result()
