"""Single-writer Parquet tables that are written in numbered batches.

Each batch is written to its own `batch=<id>` folder and is committed once that write completes.
Rewriting a committed batch is a no-op, and `before=<id>` reads the table as it was before that batch.
A job can therefore replay a batch after a crash at any point without losing or duplicating rows.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id
from pyspark.sql.types import StructType

from rookery.operators.aggregates import top_per_group
from rookery.operators.joins import broadcast_if_small, salted_join
from rookery.session import default_settings
from rookery.storage import files
from rookery.storage.scratch import cached

# Batch ID for a table's seed rows. Streaming batch IDs start at 0.
SEED_BATCH = -1
FILE_ROWS = 250_000
# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
_PRUNABLE_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class BatchTable:
    """An append-only table with one folder per batch. `file_rows` caps the rows per file (0 for no limit)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, file_rows: int = 0):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._file_rows = file_rows
        self._finished: set[int] = set()

    def folder(self, batch_id: int) -> str:
        """Return the folder path of a batch."""
        return f"{self.path}/batch={batch_id}"

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = files.list_child_names(self.spark, self.path)
        existing_ids = {
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        }
        self._finished = {
            batch_id
            for batch_id in existing_ids
            if batch_id in self._finished
            or files.is_write_complete(self.spark, self.folder(batch_id))
        }
        return sorted(
            batch_id
            for batch_id in self._finished
            if before is None or batch_id < before
        )

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        writer = rows.select(self.columns).write.option(
            "maxRecordsPerFile", self._file_rows
        )
        with default_settings(rows.sparkSession, _PRUNABLE_TIMESTAMPS):
            files.write_if_incomplete(self.spark, self.folder(batch_id), writer.parquet)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the `batch` partition column."""
        return self.read_paths([*map(self.folder, batch_ids)])

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files of the table, including the `batch` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, batch bigint")
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batch_ids(before)).drop("batch")

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch. Intended for small results that every batch writes in full."""
        return self.read_batches(self.batch_ids(before)[-1:]).drop("batch")


class SnapshotStore:
    """Versioned snapshots of a table, stored in files that are range-partitioned by `key`.

    Each snapshot is a manifest of files and their key ranges, so a new snapshot reuses all files that
    it does not rewrite. Like Spark's own file index, the manifest is held on the driver.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, file_rows: int
    ):
        self._key, self._file_rows = key, file_rows
        self._data = BatchTable(spark, f"{path}/snapshots", schema, file_rows)
        key_type = StructType.fromDDL(schema)[key].dataType.simpleString()
        manifest_schema = f"written_in bigint, name string, n_rows bigint, low {key_type}, high {key_type}"
        self._lists = BatchTable(spark, f"{path}/ranges", manifest_schema)
        self._listed = lru_cache(maxsize=2)(
            lambda version: self._lists.read_latest(version + 1).collect()
        )

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the IDs of the batches that produced a snapshot."""
        return self._lists.batch_ids(before)

    def files(self, before: int | None = None) -> list[Row]:
        """Return the manifest entries of the latest snapshot."""
        return [
            file
            for version in self.batch_ids(before)[-1:]
            for file in self._listed(version)
        ]

    def touched(self, data_files: Sequence[Row], keys: DataFrame) -> list[Row]:
        """Prune `data_files` to those whose key range may contain any of `keys`."""
        keyed_files = [file for file in data_files if file.low is not None]
        if len(data_files) <= 1 or not keyed_files:
            return keyed_files
        bounds = (
            keys.sparkSession.createDataFrame(keyed_files, self._lists.schema)
            .select("low", "high")
            .toArrow()
        )
        lower_bounds, upper_bounds = (column.to_numpy() for column in bounds.columns)

        def find_matching_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sorted_keys = np.sort(
                    batch[0].drop_null().to_numpy(zero_copy_only=False)
                )
                has_match = np.searchsorted(
                    sorted_keys, lower_bounds
                ) < np.searchsorted(sorted_keys, upper_bounds, side="right")
                yield pa.record_batch({"file": np.flatnonzero(has_match)})

        matches = (
            keys.select(self._key)
            .mapInArrow(find_matching_files, "file long")
            .distinct()
        )
        return [keyed_files[row.file] for row in matches.collect()]

    def read(self, data_files: Sequence[Row]) -> DataFrame:
        """Read the given files, including the `batch` partition column."""
        return self._data.read_paths(
            [f"{self._data.folder(file.written_in)}/{file.name}" for file in data_files]
        )

    def hot_keys(self, data_files: Sequence[Row]) -> list:
        """Return the keys, including null, that fill an entire file."""
        return list(
            {
                file.low
                for file in data_files
                if file.low == file.high and file.n_rows == self._file_rows
            }
        )

    def write(self, batch_id: int, rows: DataFrame, kept: Sequence[Row] = ()) -> None:
        """Write a snapshot consisting of `rows` and the `kept` files of the previous snapshot."""
        # The secondary sort key lets the rows of a hot key span several partitions.
        with_partition_id = rows.withColumn("_origin", spark_partition_id())
        self._data.write(batch_id, with_partition_id.orderBy(self._key, "_origin"))
        rows_by_file = self._data.read_batches([batch_id]).groupBy(
            "batch", "_metadata.file_name"
        )
        manifest = rows_by_file.agg(
            count("*"), F.min(self._key), F.max(self._key)
        ).toDF(*self._lists.columns)
        if kept:
            manifest = manifest.union(
                manifest.sparkSession.createDataFrame(kept, self._lists.schema)
            )
        self._lists.write(batch_id, manifest)

    def superseded_folders(self) -> list[str]:
        """Return the folders that the two latest snapshots no longer reference."""
        versions = self.batch_ids()
        referenced_ids = {
            file.written_in
            for version in versions[-2:]
            for file in self._listed(version)
        }
        unreferenced_ids = [
            version
            for version in self._data.batch_ids(before=versions[-2])
            if version not in referenced_ids
        ]
        return [
            *map(self._lists.folder, versions[:-2]),
            *map(self._data.folder, unreferenced_ids),
        ]


class UpsertTable:
    """A merge-on-read table in which a batch's row for a key replaces all older rows with that key.

    An upsert writes only the changed rows, and readers merge them with the latest snapshot. Snapshots
    are sorted by the first key column, so a lookup reads only the files whose range contains one of
    its keys. Every `compact_every` batches, the changes are compacted into the affected files, provided
    that rereading them in each batch has become at least as expensive as rewriting those files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
        file_rows: int = FILE_ROWS,
    ):
        self.keys = list(keys)
        self.snapshots = SnapshotStore(spark, path, schema, self.keys[0], file_rows)
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self._compact_every = compact_every

    def seed(self, rows: DataFrame) -> None:
        """Load a new table's initial rows, which may have duplicate or null keys. Repeat calls are no-ops."""
        if self.snapshots.batch_ids():
            return
        if self.changes.batch_ids():
            raise FileExistsError(
                f"too late for starting rows: {self.changes.path} already has batches"
            )
        self.snapshots.write(SEED_BATCH, rows)

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert a batch of changed rows. Keys must be unique and non-null."""
        self.changes.write(batch_id, rows)
        change_ids = self._unfolded_batches(batch_id + 1)
        if change_ids and len(change_ids) % self._compact_every == 0:
            changes = self.changes.read_batches(change_ids)
            data_files = self.snapshots.files(batch_id)
            affected_files = self.snapshots.touched(data_files, changes)
            if changes.count() * len(change_ids) >= sum(
                file.n_rows for file in affected_files
            ):
                unchanged_files = list(set(data_files) - set(affected_files))
                self.snapshots.write(
                    batch_id, self._merged(affected_files, change_ids), unchanged_files
                )

    def add(self, batch_id: int, counts: DataFrame) -> None:
        """Add a batch of counts to a table whose non-key columns are running totals."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.changes.columns
            if name not in self.keys
        ]
        with cached(counts):
            combined_counts = self.read(batch_id, matching=counts).unionByName(counts)
            self.upsert(batch_id, combined_counts.groupBy(self.keys).agg(*sum_exprs))

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, applying two optional filters before any shuffle.

        `matching` restricts the result to the keys it contains, and should be cheap to read. The
        `where` predicate must be true for a key's current row if it is true for any older version.
        """
        data_files = self.snapshots.files(before)
        if matching is not None:
            data_files = self.snapshots.touched(data_files, matching)
        return self._merged(data_files, self._unfolded_batches(before), matching, where)

    def superseded_folders(self) -> list[str]:
        """Return the folders an operator can delete because no reader or replayed batch needs them."""
        snapshot_ids = self.snapshots.batch_ids()
        if len(snapshot_ids) < 2:
            return []
        compacted_ids = self.changes.batch_ids(before=snapshot_ids[-2] + 1)
        return [
            *self.snapshots.superseded_folders(),
            *map(self.changes.folder, compacted_ids),
        ]

    def _merged(
        self,
        data_files: Sequence[Row],
        change_ids: Sequence[int],
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        snapshot = self.snapshots.read(data_files)
        hot_keys = self.snapshots.hot_keys(data_files)
        changes = self.changes.read_batches(change_ids)
        if where is not None:
            snapshot = snapshot.filter(where)
            changes = changes.filter(where)
        if matching is not None and (data_files or change_ids):
            keys = matching.select(self.keys)
            lookup_keys = broadcast_if_small(keys.distinct() if hot_keys else keys)
            snapshot = salted_join(
                snapshot, lookup_keys, self.keys, hot_keys, "left_semi"
            )
            changes = changes.join(lookup_keys, self.keys, "left_semi")

        columns = self.changes.columns
        if not change_ids:
            return snapshot.select(columns)
        latest_changes = changes
        if len(change_ids) > 1:
            latest_changes = top_per_group(changes, self.keys, [desc("batch")], 1).drop(
                "position"
            )
        if not data_files:
            return latest_changes.select(columns)
        changed_keys = broadcast_if_small(changes.select(self.keys))
        return (
            salted_join(snapshot, changed_keys, self.keys, hot_keys, "left_anti")
            .unionByName(latest_changes)
            .select(columns)
        )

    def _unfolded_batches(self, before: int | None) -> list[int]:
        last_compacted_id = max(self.snapshots.batch_ids(before), default=SEED_BATCH)
        return [
            batch_id
            for batch_id in self.changes.batch_ids(before)
            if batch_id > last_compacted_id
        ]
