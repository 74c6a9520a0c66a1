"""Helpers for collecting task I/O metrics from the Spark session's event log."""

import json
import time
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def input_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the total `Bytes Read` and `Records Read` of the block's tasks."""
    totals = Counter()
    with task_metrics(spark) as tasks:
        yield totals
    for task in tasks:
        totals.update(task["Input Metrics"])


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list populated on exit with the metrics of each task run in the block."""
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    start = _sync_event_log(spark, log_path)
    tasks = []
    yield tasks
    end = _sync_event_log(spark, log_path)
    with log_path.open("rb") as log_file:
        log_file.seek(start)
        for line in log_file.read(end - start).splitlines():
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                tasks.append(json.loads(line)["Task Metrics"])


def _sync_event_log(spark: SparkSession, log_path: Path) -> int:
    """Run a marker job and return its byte offset in the log, polling because logging is asynchronous."""
    marker = uuid.uuid4().hex
    start = log_path.stat().st_size
    spark.sparkContext.setJobDescription(marker)
    spark.range(1, numPartitions=1).collect()
    spark.sparkContext.setJobDescription(None)
    with log_path.open("rb") as log_file:
        for _ in range(1200):
            log_file.seek(start)
            if (offset := log_file.read().rfind(marker.encode())) >= 0:
                return start + offset
            time.sleep(0.05)
    raise TimeoutError("the event log does not catch up")
