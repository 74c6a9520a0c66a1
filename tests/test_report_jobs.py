"""End-to-end tests for the report commands, from input text files to exact output lines."""

import subprocess
import sys
from pathlib import Path

import pytest

from rookery.cli import build_parser, main
from rookery.jobs import legacy
from rookery.queries import legacy as legacy_queries
from rookery.queries.catalog import get_reference_sql
from rookery.sinks.reports import write_report
from rookery.sources.reports import scan_report
from rookery.storage.scratch import get_scratch_root
from tests.builders import SAMPLE_GAMES, make_game_pgn, read_part_lines, write_files
from tests.comparison import assert_matches_sql

# Layout and expected lines of each report for SAMPLE_GAMES, computed by hand.
EXPECTED_REPORTS = {
    "result-counts": ("count", ["Black\t2", "Draw\t3", "White\t3"]),
    "result-counts-compat": ("count", ["Black\t2", "Draw\t1", "White\t3"]),
    "result-share": (
        "share",
        ["*\t1 0.12", "Black\t2 0.25", "Draw\t2 0.25", "White\t3 0.38"],
    ),
    "result-share-compat": (
        "share",
        ["*\t1 0.12", "Black\t2 0.25", "Draw\t2 0.25", "White\t3 0.38"],
    ),
    "ply-distribution": ("percent", ["100\t16.6667%", "40\t50%", "9\t33.3333%"]),
    "ply-distribution-compat": (
        "percent",
        ["\t14.2857%", "009\t14.2857%", "100\t14.2857%", "40\t42.8571%", "9\t14.2857%"],
    ),
    "player-rates": (
        "rates",
        [
            "ann black\t0.5 0.5 0",
            "ann white\t0.4 0.2 0.2",
            "bob black\t0.2 0.4 0.4",
            "bob white\t1 0 0",
            "cy white\t0 0 1",
            "dee_7 white\t0 1 0",
        ],
    ),
    "player-rates-compat": (
        "rates",
        [
            "ann black\t0.5 0.5 0",
            "ann white\t0.4 0.2 0.2",
            "bob black\t0.2 0.4 0.4",
            "bob white\t0.5 0.5 0",
            "cy white\t0 0 1",
        ],
    ),
    "player-rates-finished": (
        "rates_tabbed",
        [
            "ann black\t0.5\t0.5\t0.0",
            "ann white\t0.5\t0.25\t0.25",
            "bob black\t0.2\t0.4\t0.4",
            "bob white\t1.0\t0.0\t0.0",
            "cy white\t0.0\t0.0\t1.0",
            "dee_7 white\t0.0\t1.0\t0.0",
        ],
    ),
    "player-rates-finished-compat": (
        "rates_tabbed",
        [
            "ann Black\t0.5\t0.67\t0.0",
            "ann white\t0.4\t0.29\t0.74",
            "bob Black\t0.33\t0.86\t0.0",
            "bob white\t1.0\t0.0\t0.0",
            "cy white\t0.0\t0.0\t1.0",
            "dee_7 white\t0.0\t1.0\t0.0",
        ],
    ),
}


@pytest.fixture
def archive(spark, tmp_path) -> str:
    return write_files(
        tmp_path / "in",
        {"games.pgn": "".join(make_game_pgn(*game) for game in SAMPLE_GAMES)},
    )


@pytest.mark.parametrize("command", EXPECTED_REPORTS)
def test_report_lines(spark, archive, tmp_path, set_conf, command):
    set_conf("spark.sql.files.maxPartitionBytes", 70)
    layout, expected = EXPECTED_REPORTS[command]
    assert main([command, archive, str(tmp_path / "out")]) == 0
    assert read_part_lines(tmp_path / "out") == expected
    parsed_rows = (
        scan_report(spark, str(tmp_path / "out"), layout).filter("valid").collect()
    )
    assert sorted(row.report_key for row in parsed_rows) == [
        line.split("\t")[0] for line in expected
    ]


def test_shares_round_half_even_and_ply_counts_sort_lexicographically(spark, tmp_path):
    ply_counts = {"1-0": (181, 39, 65, 89, 37), "0-1": (118, 58, 164)}
    text = "".join(
        make_game_pgn(ply_count=n, result=result)
        for result in ply_counts
        for n in ply_counts[result]
    )
    # Simulate text saved by a word processor, with a trailing backslash on every line.
    input_dir = write_files(tmp_path / "in", {"a.pgn": text.replace("\n", "\\\n")})
    expected = {
        "result-share": ["Black\t3 0.38", "White\t5 0.62"],
        "ply-distribution": [
            f"{n}\t12.5%" for n in (118, 164, 181, 37, 39, 58, 65, 89)
        ],
        "result-counts-compat": [],
    }
    for command, lines in expected.items():
        assert main([command, input_dir, str(tmp_path / command)]) == 0
        assert read_part_lines(tmp_path / command) == lines


def test_word_count(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.txt": "a b  a\r\n\r\n", "b.gz": 'A\tb, "q"', "empty": ""}
    )
    assert main(["word-count", input_dir, str(tmp_path / "out")]) == 0
    assert read_part_lines(tmp_path / "out") == [
        '"q"\t1',
        "A\t1",
        "a\t2",
        "b\t1",
        "b,\t1",
    ]


def test_side_outputs(archive, tmp_path):
    assert (
        main(
            [
                "result-share",
                archive,
                str(tmp_path / "a"),
                "--tally",
                str(tmp_path / "tally"),
            ]
        )
        == 0
    )
    assert read_part_lines(tmp_path / "tally") == [
        "*\t1",
        "Black\t2",
        "Draw\t2",
        "White\t3",
    ]
    assert (
        main(
            [
                "ply-distribution",
                archive,
                str(tmp_path / "b"),
                "--histogram",
                str(tmp_path / "n"),
            ]
        )
        == 0
    )
    assert read_part_lines(tmp_path / "n") == ["100\t1", "40\t3", "9\t2"]


@pytest.mark.parametrize(
    "command", [*EXPECTED_REPORTS, "word-count", "load-games", "check-games"]
)
def test_existing_output_fails_without_overwriting(archive, tmp_path, capsys, command):
    output_dir = write_files(tmp_path / "out", {"keep.txt": "mine"})
    assert main([command, archive, output_dir]) == 1
    assert "already exists" in capsys.readouterr().err
    assert [path.name for path in Path(output_dir).iterdir()] == ["keep.txt"]


def test_missing_input_exits_with_status_1(tmp_path):
    command = [
        sys.executable,
        "-m",
        "rookery",
        "result-share",
        str(tmp_path / "none"),
        str(tmp_path / "out"),
    ]
    process = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
    )
    assert process.returncode == 1
    assert b"PATH_NOT_FOUND" in process.stderr
    assert not (tmp_path / "out").exists()


def test_command_preserves_scratch_root_of_active_session(spark, archive, tmp_path):
    original_root = get_scratch_root(spark)
    assert main(["result-counts", archive, str(tmp_path / "out")]) == 0
    assert get_scratch_root(spark) == original_root


def test_query_command_writes_parquet(spark, odd_tables, tmp_path):
    assert main(["query", "head_to_head", str(odd_tables), str(tmp_path / "out")]) == 0
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(
        output_df.toArrow(), get_reference_sql("head_to_head"), odd_tables
    )


@pytest.mark.parametrize("arguments", [[], ["query"], ["stream-game-upserts"]])
def test_help(arguments):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*arguments, "--help"])


def test_legacy_player_names_forward_fill_across_parts_but_not_separate_files(
    spark, tmp_path
):
    unmatched_names_pgn = make_game_pgn("a_1", "b_2", result="0-1")
    input_dir = write_files(
        tmp_path / "in", {"part-9": make_game_pgn(), "part-10": unmatched_names_pgn}
    )
    separate_df = legacy.player_rates_compat(
        spark, input_dir, str(tmp_path / "separate")
    )
    assert {row.key: row.win_rate for row in separate_df.collect()} == {
        "ann white": 1,
        "bob black": 0,
        "": 0.5,
    }
    multipart_df = legacy.player_rates_compat(
        spark, input_dir, str(tmp_path / "parted"), parted=True
    )
    assert {row.key: row.win_rate for row in multipart_df.collect()} == {
        "ann white": 0.5,
        "bob black": 0.5,
    }


@pytest.mark.parametrize(
    "name", ["player_rates_compat", "player_rates_finished_compat"]
)
def test_legacy_player_names_forward_fill_across_batches_splits_and_parts(
    spark, odd_tables, set_conf, name
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    set_conf("spark.sql.files.openCostInBytes", 1)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    result_df = getattr(legacy_queries, name)(spark, str(odd_tables))
    assert_matches_sql(result_df.toArrow(), get_reference_sql(name), odd_tables)


def test_multipart_report_is_sorted_in_byte_order(spark, tmp_path):
    keys = [*map(str, range(300)), "Z", "a", "ｚ", "\N{MAHJONG TILE RED DRAGON}"]
    entries_df = spark.createDataFrame(
        [(key, 1) for key in keys], "key string, value int"
    )
    write_report(entries_df, str(tmp_path / "out"), partitions=4)
    assert len(list((tmp_path / "out").glob("part-*"))) == 4
    assert read_part_lines(tmp_path / "out") == [
        f"{key}\t1" for key in sorted(keys, key=str.encode)
    ]
