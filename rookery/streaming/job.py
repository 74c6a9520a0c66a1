"""Base classes for Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rookery.session import default_settings, is_local, get_file_listing_settings
from rookery.sources.tables import read_table_stream
from rookery.storage import files
from rookery.storage.scratch import cached

# State grows with the number of words or players, so use RocksDB to keep it off the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Base class for a streaming job that stores its output tables and checkpoint under `path`.

    If the job stops before a micro-batch is committed, Spark retries it with the same ID and rows.
    `store` is idempotent as long as it writes through `rookery.storage.tables` and uses `before` to
    read those tables as of the previous batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def watch(self, source_path: str) -> DataFrame:
        """Build the job's streaming DataFrame from files arriving under `source_path`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest batch."""

    def start(
        self, source_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval`, process available data and stop."""
        checkpoint_path = f"{self.path}/_checkpoint"
        if not files.exists(self.spark, checkpoint_path) and self._has_batches(
            self.path
        ):
            # Batch IDs would restart at 0, so new batches would be mistaken for retries of old ones.
            raise FileExistsError(f"{self.path} has stored batches but no checkpoint")

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_STORE_SETTINGS)
        if is_local(self.spark):
            # Each shuffle partition has a state store, and the default of 200 is excessive in local mode.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, settings):
            return (
                self.watch(source_path)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .foreachBatch(self._process)
                .start()
            )

    def run(self, source_path: str, trigger_interval: str | None = None) -> None:
        """Start the query and block until it terminates."""
        with default_settings(self.spark, get_file_listing_settings(self.spark)):
            self.start(source_path, trigger_interval).awaitTermination()

    def _has_batches(self, folder: str) -> bool:
        names = [
            name
            for name in files.list_child_names(self.spark, folder)
            if not name.startswith(".")
        ]
        if any(name.startswith("batch=") for name in names):
            return any(name.removeprefix("batch=").isdigit() for name in names)
        return any(self._has_batches(f"{folder}/{name}") for name in names)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output_mode == "append":
            self.store(batch_df, batch_id)
            return
        with cached(batch_df):
            # Force evaluation: aggregations commit state only when computed, and a retry may skip all writes.
            batch_df.write.format("noop").mode("append").save()
            self.store(batch_df, batch_id)


class FeedJob(StreamingJob):
    """Base class for jobs that consume the server's game feed."""

    def watch(self, source_path: str) -> DataFrame:
        return read_table_stream(self.spark, source_path, "game_feed")
