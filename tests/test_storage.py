"""Tests for scratch storage, batch tables and upsert tables."""

import shutil
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rookery.session import default_settings
from rookery.storage import files, scratch, tables
from rookery.storage.tables import BatchTable, UpsertTable
from tests.comparison import assert_same_rows
from tests.faults import SimulatedCrash, crash_in_write
from tests.metrics import input_metrics

SCHEMA = "key string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    scratch.get_scratch_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_cluster_session(None))


def test_loop_state_retains_only_latest_iteration(spark, rows):
    state = scratch.LoopState(rows(("a", 1)), "doubling", most=F.max("n"))
    for _ in range(3):
        state.advance(state.table.selectExpr("key", "n * 2 AS n"))
    assert state.table.first().n == 8 and state.measured == {"rows": 1, "most": 8}
    assert (
        len(
            list(
                Path(urlparse(scratch.get_scratch_root(spark)).path).glob("doubling-*")
            )
        )
        == 1
    )


def test_scratch_space_cleans_up_only_its_own_files(spark, rows):
    outer_df = scratch.store(rows(("a", 1)), "kept")
    with scratch.scratch_space(spark):
        [part_file] = scratch.store(outer_df, "passing").inputFiles()
    assert not Path(urlparse(part_file).path).exists()
    assert scratch.checkpoint(outer_df).count() == 1


def test_default_settings_respect_user_config_and_revert_on_exit(spark, set_conf):
    set_conf("rookery.test.chosen", "mine")
    with default_settings(
        spark, {"rookery.test.chosen": "theirs", "rookery.test.open": "theirs"}
    ):
        assert spark.conf.get("rookery.test.chosen") == "mine"
        assert spark.conf.get("rookery.test.open") == "theirs"
    assert spark.conf.get("rookery.test.open", None) is None


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path, rows):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    with crash_in_write(1), pytest.raises(SimulatedCrash):
        table.write(0, rows(("lost", 1)))
    assert table.read().isEmpty()
    table.write(0, rows(("a", 1)))
    table.write(0, rows(("again", 1)))
    table.write(1, rows(("b", 2)))
    assert_same_rows(table.read().collect(), [("a", 1), ("b", 2)])
    assert_same_rows(table.read(before=1).collect(), [("a", 1)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).collect(), [("a", 1, 0), ("b", 2, 1)]
    )


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.seed(rows(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)))
    table.upsert(0, rows(("a", 5), ("c", 6)))
    table.seed(rows(("ignored", 0)))
    table.upsert(1, rows(("c", 7)))
    assert_same_rows(
        table.read().collect(), [("a", 5), ("b", 3), ("b", 3), (None, 4), ("c", 7)]
    )
    assert_same_rows(
        table.read(before=1, matching=rows(("c", 0))).collect(), [("c", 6)]
    )


def test_compaction_preserves_sums_and_idempotent_replay(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    for batch_id in range(4):
        table.add(batch_id, rows(("all", 1), (str(batch_id % 2), 10)))
    assert table.snapshots.batch_ids() == [1, 3]
    assert table.superseded_folders() == [
        table.changes.folder(0),
        table.changes.folder(1),
    ]
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    table.add(3, rows(("all", 1), ("1", 10)))
    assert_same_rows(table.read().collect(), [("all", 4), ("0", 20), ("1", 20)])
    assert_same_rows(table.read(before=3).collect(), [("all", 3), ("0", 20), ("1", 10)])


def test_small_upsert_does_not_rewrite_large_snapshot(spark, tmp_path, rows):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=1)
    table.seed(rows(*((str(key), 0) for key in range(100))))
    table.upsert(0, rows(("1", 1)))
    assert len(table.snapshots.batch_ids()) == 1


def test_batch_reads_and_rewrites_only_affected_files(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key bigint, n bigint",
        ["key"],
        compact_every=2,
        file_rows=500,
    )
    table.seed(spark.range(20_000).selectExpr("id * 7919 % 20000 AS key", "0L AS n"))
    initial_files = table.snapshots.files()
    with input_metrics(spark) as metrics:
        table.add(0, spark.sql("SELECT 12345L AS key, 1L AS n"))
    assert metrics["Records Read"] < 1000

    table.add(1, spark.range(12_000, 13_000).selectExpr("id AS key", "1L AS n"))
    assert table.snapshots.batch_ids() == [-1, 1]
    assert 2 <= len(set(initial_files) - set(table.snapshots.files())) <= 4
    assert dict(table.read().groupBy("n").count().collect()) == {
        0: 19_000,
        1: 999,
        2: 1,
    }
    assert table.superseded_folders() == []


def test_null_and_hot_keys_do_not_cause_skew_without_broadcast(
    spark, tmp_path, set_conf, monkeypatch
):
    monkeypatch.setattr(tables, "broadcast_if_small", lambda df: df)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", 64)
    set_conf("spark.sql.files.minPartitionNum", 64)
    table = UpsertTable(
        spark, str(tmp_path), "key bigint, n bigint", ["key"], file_rows=500
    )
    table.seed(
        spark.range(12_000).selectExpr(
            "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS key", "0L AS n"
        )
    )
    table.upsert(0, spark.sql("SELECT 3L AS key, 1L AS n"))
    partition_sizes = [
        size for _, size in table.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 4000
    hot_key_df = spark.sql("SELECT 7L AS key, 1L AS n")
    assert table.read(matching=hot_key_df).count() == 4000
    table.upsert(1, hot_key_df)
    assert table.read().count() == 8001


def test_path_resolution_matches_spark(spark, tmp_path, monkeypatch):
    assert files.resolve_path(spark, "s3a://bucket/a%20b/") == (
        "s3a",
        "bucket",
        "/a%20b",
    )
    files.make_folder(spark, f"file://{tmp_path}/50% é")
    assert files.list_child_names(spark, f"file:{tmp_path}") == ["50% é"]
    monkeypatch.setattr(files, "_default_file_system", lambda _: "hdfs://namenode:8020")
    assert (
        files.resolve_path(spark, "/a")
        == files.resolve_path(spark, "hdfs:///a")
        == ("hdfs", "namenode:8020", "/a")
    )
    assert files.resolve_path(spark, "file:/a") == ("file", "", "/a")
