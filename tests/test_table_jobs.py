"""Tests for the output and rerun behavior of the jobs that write tables, PGN files and report suites."""

import datetime
import gzip
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif

from rookery.cli import main
from rookery.functions.pgn import GAME_COLUMNS
from rookery.jobs import exports, ingest, master, shards, suite, uploads
from rookery.queries.archive import RESHARD_ARCHIVE_SQL, SCAN_GAMES_SQL
from rookery.queries.reports import REPORT_SUITE_RUN_SQL
from rookery.sources.tables import get_table_path
from rookery.storage import files
from tests.builders import (
    make_table_df,
    make_game_pgn,
    read_part_lines,
    write_files,
    write_rows,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.faults import SimulatedCrash, crash_in_write
from tests.metrics import input_metrics


def test_pgn_round_trip_preserves_games(spark, data_dir, tmp_path):
    table_path = get_table_path(str(data_dir / "sf0.01"), "games")
    assert main(["export-pgn", table_path, str(tmp_path / "pgn")]) == 0
    assert main(["export-pgn", table_path, str(tmp_path / "pgn")]) == 1
    loaded_df = ingest.load_games(spark, str(tmp_path / "pgn"), str(tmp_path / "games"))
    defaults = {"event": "?", "white_is_comp": False, "black_is_comp": False}
    expected_df = spark.read.parquet(table_path).fillna(defaults)
    expected_df = expected_df.withColumn("movetext", nullif("movetext", lit("")))
    assert_same_rows(
        loaded_df.select(*GAME_COLUMNS).collect(),
        expected_df.select(*GAME_COLUMNS).collect(),
    )


def test_rejected_games_include_raw_pgn_and_reason(spark, tmp_path):
    invalid_pgn = make_game_pgn(white=None, ply_count="many")
    input_dir = write_files(tmp_path / "in", {"a.pgn": make_game_pgn() + invalid_pgn})
    assert main(["check-games", input_dir, str(tmp_path / "out")]) == 0
    valid_df = spark.read.parquet(str(tmp_path / "out/status=valid"))
    rejected_df = spark.read.parquet(str(tmp_path / "out/status=rejected"))
    assert_same_rows(
        valid_df.select("first_line", "white", "ply_count").collect(), [(1, "ann", 2)]
    )
    rejected_rows = rejected_df.select("first_line", "reason", "pgn").collect()
    assert_same_rows(rejected_rows, [(9, "white,ply_count", invalid_pgn.rstrip())])


def test_sort_by_length_writes_globally_sorted_files(
    spark, odd_tables, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sorted_df = exports.sort_by_length(
        spark, get_table_path(str(odd_tables), "games"), str(tmp_path / "out")
    )
    parts = sorted((tmp_path / "out").glob("part-*"))
    rows = [
        (row["ply_count"], row["game_no"])
        for part in parts
        for row in pq.read_table(part).to_pylist()
    ]
    assert len(parts) > 1
    assert rows == sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1] is None, row[1])
    )
    positions = sorted_df.select("position", "ply_count", "game_no").collect()
    assert_same_rows(
        positions, [(position, *row) for position, row in enumerate(rows, 1)]
    )


def test_merged_reports_are_partitioned_by_subject_and_sorted_by_key(
    spark, data_dir, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table_path = get_table_path(str(data_dir / "sf0.01"), "report_lines")
    merged_rows = exports.merge_reports(
        spark, table_path, str(tmp_path / "out")
    ).collect()
    for subject in {row.subject for row in merged_rows}:
        entries = sorted(
            (row.report_key.encode(), row.n)
            for row in merged_rows
            if row.subject == subject
        )
        lines = [f"{key.decode()}\t{n}" for key, n in entries]
        assert read_part_lines(tmp_path / f"out/subject={subject}") == lines


def test_suite_rerun_rewrites_only_incomplete_report(spark, odd_tables, tmp_path):
    table_path = get_table_path(str(odd_tables), "games")
    output_dir = tmp_path / "out"
    write_report = suite.write_sorted_report

    def crash_on_result_share(entries_df, path):
        if path.endswith("/result_share"):
            write_files(output_dir / "result_share", {"part-00000": "White\t1"})
            raise SimulatedCrash
        write_report(entries_df, path)

    with mock.patch.object(
        suite, "write_sorted_report", crash_on_result_share
    ), pytest.raises(SimulatedCrash):
        suite.report_suite(spark, table_path, str(output_dir))
    assert {marker.parent.name for marker in output_dir.glob("*/_SUCCESS")} == set(
        suite.SUITE
    ) - {"result_share"}

    with mock.patch.object(
        suite, "write_sorted_report", wraps=write_report
    ) as write_spy:
        entries_df = suite.report_suite(spark, table_path, str(output_dir))
    assert write_spy.call_count == 1
    assert_matches_sql(entries_df.toArrow(), REPORT_SUITE_RUN_SQL, odd_tables)
    rows = entries_df.orderBy("position").collect()
    for name in suite.SUITE:
        lines = [
            f"{key}\t{value}".replace("\n", " ")
            for report, key, value, _ in rows
            if report == name
        ]
        assert read_part_lines(output_dir / name) == lines


def test_only_new_uploads_are_loaded(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_files(
        input_dir,
        {
            "a [1]*.pgn": make_game_pgn() * 2,
            "empty.pgn": "",
            "é 5%.gz": make_game_pgn(result="0-1"),
        },
    )
    uploads.load_uploads(spark, str(input_dir), output_dir)
    # Loaded files are never reopened; otherwise this deliberately corrupted archive would fail the run.
    (input_dir / "é 5%.gz").write_bytes(b"not gzip")
    write_files(input_dir, {"copy.pgn": make_game_pgn() * 2})
    uploads.load_uploads(spark, str(input_dir), output_dir)
    paths_before_rerun = sorted((tmp_path / "out").rglob("*"))

    expected = [
        ("a [1]*.pgn", 1, 2, 2, 0, 0),
        ("empty.pgn", 1, 0, 0, 0, 0),
        ("é 5%.gz", 1, 1, 0, 1, 0),
    ]
    ledger_df = uploads.load_uploads(spark, str(input_dir), output_dir)
    assert_same_rows(ledger_df.collect(), [*expected, ("copy.pgn", 2, 2, 2, 0, 0)])
    assert sorted((tmp_path / "out").rglob("*")) == paths_before_rerun


@pytest.mark.parametrize("write", [1, 2, 3])
def test_load_resumes_after_crash_in_any_write(spark, tmp_path, write):
    input_dir = write_files(
        tmp_path / "in", {"a.pgn": make_game_pgn(), "b.pgn": make_game_pgn()}
    )
    with crash_in_write(write), pytest.raises(SimulatedCrash):
        uploads.UploadLoader(spark, str(tmp_path / "out")).load(input_dir)
    write_files(tmp_path / "in", {"c.pgn": make_game_pgn()})
    loader = uploads.UploadLoader(spark, str(tmp_path / "out"))
    loader.load(input_dir)
    for table in (loader.games, loader.ledger):
        assert sorted(row.file_name for row in table.read().collect()) == [
            "a.pgn",
            "b.pgn",
            "c.pgn",
        ]


def test_refile_uploads_keeps_games_intact_and_overwrites_output(spark, tmp_path):
    no_event_pgn = '[Date "2021.??.??"]\r\n[Result "0-1"]\r\n\r\n1. e4'
    input_dir = write_files(
        tmp_path / "in",
        {"a.pgn": make_game_pgn(), "b.gz": no_event_pgn, "c.pgn": no_event_pgn},
    )
    current_dir = tmp_path / "out/current"
    for _ in range(2):
        counts_df = uploads.refile_uploads(spark, input_dir, str(tmp_path / "out"))
        assert_same_rows(
            counts_df.collect(), [("unknown", "White", 1, 6), ("2021", "Black", 2, 8)]
        )
    assert (
        read_part_lines(current_dir / "game_year=unknown/outcome=White")
        == make_game_pgn().splitlines()
    )
    expected_lines = ['[Event "?"]', *no_event_pgn.splitlines(), ""]
    assert (
        read_part_lines(current_dir / "game_year=2021/outcome=Black")
        == expected_lines * 2
    )
    assert main(["result-counts", str(tmp_path / "out"), str(tmp_path / "report")]) == 0
    assert read_part_lines(tmp_path / "report") == ["Black\t2", "White\t1"]


def test_refile_uploads_keeps_previous_output_on_count_mismatch(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.pgn": make_game_pgn() * 2})
    write_files(tmp_path / "out/current", {"part-0": "earlier\n"})
    write_pgn = uploads.write_pgn
    with (
        mock.patch.object(
            uploads, "write_pgn", lambda df, *args: write_pgn(df.distinct(), *args)
        ),
        pytest.raises(RuntimeError, match="holds 2 games"),
    ):
        uploads.refile_uploads(spark, input_dir, str(tmp_path / "out"))
    assert read_part_lines(tmp_path / "out/current") == ["earlier"]


def test_next_run_completes_interrupted_directory_swap(spark, tmp_path):
    write_files(tmp_path, {"current/part-0": "earlier\n"})
    move = files.move

    def crash_before_final_move(spark, source, target):
        if target.endswith("/current"):
            raise SimulatedCrash
        move(spark, source, target)

    with mock.patch.object(files, "move", crash_before_final_move), pytest.raises(
        SimulatedCrash
    ):
        uploads.refile_uploads(
            spark,
            write_files(tmp_path / "in", {"a.pgn": make_game_pgn()}),
            str(tmp_path),
        )
    assert not (tmp_path / "current").exists()
    with pytest.raises(SimulatedCrash), files.replacing(spark, str(tmp_path)):
        raise SimulatedCrash
    assert (
        read_part_lines(tmp_path / "current/game_year=unknown/outcome=White")
        == make_game_pgn().splitlines()
    )


def test_loads_uploads_with_duplicate_or_underscore_prefixed_names(spark, tmp_path):
    names = ["_club.pgn", "feb/games.pgn", "jan/deep/games.pgn", "jan/games.pgn"]
    input_dir = write_files(
        tmp_path / "in",
        dict.fromkeys([*names, ".unfinished", "_SUCCESS"], make_game_pgn()),
    )
    ledger_df = uploads.load_uploads(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(ledger_df.collect(), [(name, 1, 1, 1, 0, 0) for name in names])


def test_corrupt_and_missing_uploads_are_quarantined_without_failing_load(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    write_files(input_dir, {"good.pgn": make_game_pgn(), "gone.pgn": make_game_pgn()})
    # A deliberately truncated archive, whose first games are readable.
    (input_dir / "cut.gz").write_bytes(
        gzip.compress(make_game_pgn().encode() * 5000)[:-20]
    )
    loader = uploads.UploadLoader(spark, str(tmp_path / "out"))
    read_uploads = uploads.read_uploads

    def delete_file_then_read(*args):
        (input_dir / "gone.pgn").unlink()
        return read_uploads(*args)

    with mock.patch.object(uploads, "read_uploads", delete_file_then_read):
        loader.load(str(input_dir))
    loader.load(str(input_dir))
    errors = [
        (row.file_name, row.reason.partition(":")[0])
        for row in loader.quarantine.read().collect()
    ]
    assert_same_rows(
        errors, [("cut.gz", "EOFError"), ("gone.pgn", "FileNotFoundError")]
    )

    write_files(input_dir, {"cut.gz": make_game_pgn() * 2})
    loader.load(str(input_dir))
    assert_same_rows(
        loader.ledger.read().collect(),
        [("good.pgn", 1, 1, 1, 0, 0), ("cut.gz", 2, 2, 2, 0, 0)],
    )
    assert loader.games.read().count() == 3


def test_exported_archive_loads_and_reshards_with_original_file_names(
    spark, data_dir, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables_dir = data_dir / "sf0.001"
    export_dir = str(tmp_path / "pgn")
    exports.export_archive_lines(
        spark.read.parquet(get_table_path(str(tables_dir), "pgn_lines")),
        export_dir,
        block_rows=100,
    )
    assert main(["load-games", export_dir, str(tmp_path / "games"), "--parted"]) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "games")).toArrow(),
        SCAN_GAMES_SQL,
        tables_dir,
    )
    index_df = shards.reshard_archive(
        spark, export_dir, str(tmp_path / "shards"), 32, parted=True
    )
    assert_matches_sql(index_df.toArrow(), RESHARD_ARCHIVE_SQL, tables_dir)


def test_shard_contents_match_index(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"a": 'no game\n[Event "é"]\r\n\r\n[Event "2"]\n\n', "b.gz": '[White "w"]'},
    )
    args = ["reshard-archive", input_dir, str(tmp_path / "out"), "--shards", "3"]
    assert main(args) == 0 and main(args) == 1
    shard_contents = {
        part.parent.name: part.read_text()
        for part in (tmp_path / "out/pgn").glob("*/part-*")
    }
    assert shard_contents == {
        "shard=0": '[Event "é"]\n\n[Event "2"]\n\n',
        "shard=1": '[Event "?"]\n[White "w"]\n',
    }
    index_df = spark.read.parquet(str(tmp_path / "out/index"))
    assert_same_rows(
        index_df.collect(),
        [("a", 2, 0, 0, 14), ("a", 4, 0, 14, 13), ("b.gz", 1, 1, 0, 24)],
    )
    with pytest.raises(RuntimeError, match="shard 0"):
        shards._validate_shards(
            index_df.filter("first_line <> 4"), str(tmp_path / "out/pgn")
        )


def test_master_table_accounts_for_every_candidate_after_rerun(spark, tmp_path):
    game_rows = [
        {"game_no": 1, "white": white, "black": "bob", "result": "*"}
        for white in ("ann", "cy", None)
    ]
    rows_by_table = {
        "games": game_rows,
        "game_feed": [{"delivery_id": 5, "game_no": 2, "pgn": make_game_pgn()}],
    }
    for name in ("games", "game_feed", "pgn_lines", "pgn_files"):
        write_rows(tmp_path / f"{name}.parquet", name, rows_by_table.get(name, []))
    for _ in range(2):
        assert main(["consolidate-games", str(tmp_path), str(tmp_path / "out")]) == 0
    [game], lineage_rows, quarantine_rows = (
        spark.read.parquet(str(tmp_path / "out/current" / name)).collect()
        for name in ("master", "lineage", "quarantine")
    )
    assert (game.white, game.copies) == ("ann", 2) and set(GAME_COLUMNS) < set(
        game.asDict()
    )
    assert sorted((row.white, row.master_id) for row in lineage_rows) == [
        ("ann", game.master_id),
        ("cy", game.master_id),
    ]
    assert sorted((row.source, row.reason) for row in quarantine_rows) == [
        ("feed", "sent_at"),
        ("table", "white"),
    ]


def test_only_duplicates_with_different_game_numbers_create_graph_edges(
    spark, tmp_path
):
    def make_game(game_no, white):
        defaults = {
            "game_date": datetime.date(2020, 1, 1),
            "game_time": "10:00:00",
            "movetext": "1. e4 *",
        }
        return {
            "game_no": game_no,
            "white": white,
            "black": "bob",
            "result": "*",
            **defaults,
        }

    shared_rows = [make_game(game_no, f"p{game_no}") for game_no in range(10, 40)]
    linked_rows = [
        make_game(1, "ann"),
        make_game(2, "ann"),
        make_game(2, "cy"),
        make_game(None, "dee"),
        make_game(None, "dee"),
    ]
    rows_by_source = {
        "new": [*shared_rows, make_game(None, "cy")],
        "old": shared_rows + linked_rows,
    }
    sources = {
        source: make_table_df(spark, "games", rows)
        for source, rows in rows_by_source.items()
    }
    connected_components = master.connected_components
    edges = []

    def record_edges(edges_df, work_dir):
        edges.extend((a, b) for a, b in edges_df.collect() if a != b)
        return connected_components(edges_df, work_dir)

    with mock.patch.object(master, "connected_components", record_edges):
        master_df = master.write_master(
            sources, make_table_df(spark, "games", []), str(tmp_path / "out")
        )
    expected = [("new", None, "cy", 4, 2), ("old", None, "dee", 2, 1)]
    expected += [("new", row["game_no"], row["white"], 2, 2) for row in shared_rows]
    assert_same_rows(
        master_df.select("source", "game_no", "white", "copies", "n_sources").collect(),
        expected,
    )
    assert len(edges) == 2
    lineage_counts_df = (
        spark.read.parquet(str(tmp_path / "out/current/lineage"))
        .groupBy("master_id")
        .count()
    )
    assert_same_rows(
        lineage_counts_df.collect(), master_df.select("master_id", "copies").collect()
    )


def test_write_master_avoids_extra_scans_for_row_counts(spark, tmp_path):
    defaults = {
        "game_date": datetime.date(2020, 1, 1),
        "movetext": "1. e4 *",
        "black": "bob",
        "result": "*",
    }
    rows = [
        {"game_no": game_no, "game_time": str(game_no), "white": "ann", **defaults}
        for game_no in range(1000)
    ]
    rows += [{**rows[0], "game_no": -1}, {**rows[0], "white": None}]
    sources = {
        "table": spark.read.parquet(
            write_rows(tmp_path / "games.parquet", "games", rows)
        )
    }
    with input_metrics(spark) as metrics:
        master.write_master(
            sources, make_table_df(spark, "games", []), str(tmp_path / "out")
        )
    # One source scan plus five candidate scans: two for the edges and one for each of the three tables.
    assert metrics["Records Read"] // len(rows) == 6


def test_duplicate_and_null_key_candidates_appear_in_lineage_or_quarantine(
    spark, tmp_path
):
    minimal_row = {"white": "", "black": "bob", "result": "*"}
    rows = [
        minimal_row,
        {**minimal_row, "game_no": 1},
        {"game_no": 1, "white": "ann"},
        {},
    ] * 2
    sources = {"table": make_table_df(spark, "games", rows)}
    master_df = master.write_master(
        sources, make_table_df(spark, "games", []), str(tmp_path)
    )
    assert_same_rows(
        master_df.select("game_no", "copies").collect(), [(None, 1), (None, 1), (1, 2)]
    )
    lineage_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "current" / name))
        for name in ("lineage", "quarantine")
    )
    lineage_counts_df = lineage_df.groupBy("master_id", "game_no").count()
    assert_same_rows(
        lineage_counts_df.collect(),
        master_df.select("master_id", "game_no", "copies").collect(),
    )
    assert set(lineage_df.columns) == {
        *master.PREFERENCE,
        "game_time",
        "source",
        "master_id",
    }
    expected_reasons = [(1, "black,result"), (None, "white,black,result")] * 2
    assert_same_rows(
        quarantine_df.select("game_no", "reason").collect(), expected_reasons
    )
    assert quarantine_df.columns == [*GAME_COLUMNS, "source", "reason"]


def test_master_table_is_not_published_on_count_mismatch(spark, tmp_path, monkeypatch):
    rows = [
        {"game_no": game_no, "white": "ann", "black": "bob", "result": "*"}
        for game_no in (1, 2)
    ]
    sources = {"table": make_table_df(spark, "games", [*rows, {}])}
    select_survivors = master._survivors
    monkeypatch.setattr(
        master, "_survivors", lambda *dfs: select_survivors(*dfs).filter("game_no = 1")
    )
    with pytest.raises(RuntimeError, match="3 candidates, but 2"):
        master.write_master(sources, make_table_df(spark, "games", []), str(tmp_path))
    assert not (tmp_path / "current").exists()
