"""Test that file readers return the same rows regardless of input splits, file packing or compression."""

import pytest

from rookery.cli import main
from rookery.operators.games import REPORT_FIELDS
from rookery.queries import sql_parts as sql
from rookery.queries.uploads import SCAN_LINES_SQL, SCAN_RECORDS_SQL
from rookery.sinks.unpack import unpack_files, unpack_in_order, export_archive_lines
from rookery.sources import pgn, text
from rookery.sources.tables import read_table
from tests.builders import (
    SAMPLE_GAMES,
    make_table_df,
    make_game_pgn,
    make_line_rows,
    read_part_lines,
    write_files,
)
from tests.comparison import assert_same_rows, select


@pytest.fixture(scope="module")
def uploads(spark, odd_tables, tmp_path_factory) -> str:
    uploads_dir = str(tmp_path_factory.mktemp("my uploads"))
    unpack_files(read_table(spark, str(odd_tables), "pgn_files"), uploads_dir)
    return uploads_dir


@pytest.fixture(params=[211, 2**27])
def split_bytes(request, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", request.param)
    set_conf("spark.sql.files.openCostInBytes", 1)


def test_numbered_lines(spark, odd_tables, uploads, split_bytes):
    lines_df = text.scan_lines(spark, uploads, ordered=True)
    assert_same_rows(lines_df.collect(), select(odd_tables, SCAN_LINES_SQL))


def test_numbered_records(spark, odd_tables, uploads, split_bytes):
    records_df = text.scan_records(spark, uploads, ordered=True)
    assert_same_rows(
        records_df.collect(), [row[:3] for row in select(odd_tables, SCAN_RECORDS_SQL)]
    )


def test_scan_game_texts_returns_text_and_first_line_number(
    spark, odd_tables, uploads, split_bytes
):
    game_text_expr = "rtrim(array_to_string(lines, chr(10)), chr(10))"
    expected = select(
        odd_tables,
        f"SELECT file_name, first_line, {game_text_expr} FROM {sql.UPLOAD_GAMES}",
    )
    assert_same_rows(pgn.scan_game_texts(spark, uploads).collect(), expected)


def test_scan_game_tags_reads_multipart_archive(
    spark, odd_tables, tmp_path, set_conf, split_bytes
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    export_archive_lines(
        read_table(spark, str(odd_tables), "pgn_lines"),
        str(tmp_path / "pgn"),
        block_rows=20,
    )
    games = select(
        odd_tables, f"SELECT {', '.join(REPORT_FIELDS)} FROM {sql.ARCHIVE_GAMES}"
    )
    tagged_games = [game for game in games if set(game) != {None}]
    assert_same_rows(
        pgn.scan_game_tags(spark, str(tmp_path / "pgn"), REPORT_FIELDS).collect(),
        tagged_games,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_scan_games_handles_split_at_any_byte_of_event_line(
    spark, tmp_path, set_conf, line_end
):
    set_conf("spark.sql.files.maxPartitionBytes", 1)
    content = line_end.join(["", '[Event "a"]', '[Event "b"]', "", '[Event "c"]'])
    games_df = pgn.scan_games(spark, write_files(tmp_path, {"a.pgn": content}))
    assert_same_rows(
        games_df.select("first_line", "event").collect(), [(2, "a"), (3, "b"), (5, "c")]
    )


def test_scan_lines_accepts_file_directory_or_glob(spark, tmp_path):
    names = ["club night.pgn", "tournée 50%+.pgn.gz", "sub/notes.txt"]
    input_dir = write_files(tmp_path, dict.fromkeys(names, "line\n"))

    def scan_file_names(path):
        return sorted(
            row.file_name
            for row in text.scan_lines(spark, path, ordered=True).collect()
        )

    assert scan_file_names(input_dir) == [
        "club night.pgn",
        "sub/notes.txt",
        "tournée 50%+.pgn.gz",
    ]
    assert scan_file_names(f"{input_dir}/*.pgn*") == names[:2]
    assert scan_file_names(f"{input_dir}/club night.pgn") == names[:1]
    assert (
        scan_file_names(f"file://{input_dir}/s*/*")
        == scan_file_names([f"{input_dir}/sub", f"{input_dir}/club*"])[1:]
        == names[2:]
    )


def test_scan_records_supports_multi_character_delimiter(spark, tmp_path):
    records_df = text.scan_records(
        spark, write_files(tmp_path, {"a": "x\ny<>é<><>"}), "<>", ordered=True
    )
    assert_same_rows(
        records_df.collect(), [("a", 1, "x\ny"), ("a", 2, "é"), ("a", 3, "")]
    )


def test_line_numbering_fails_if_file_changes_between_passes(spark, tmp_path):
    lines_df = text.scan_lines(
        spark, write_files(tmp_path, {"a": "abc\n"}), ordered=True
    )
    write_files(tmp_path, {"a": "a\nb\n"})
    with pytest.raises(Exception, match="the input changed"):
        lines_df.collect()


def test_scan_game_tags_rejects_non_tag_fields(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.pgn": make_game_pgn(*SAMPLE_GAMES[0])})
    with pytest.raises(ValueError, match="scan_games"):
        pgn.scan_game_tags(spark, input_dir, ["movetext"])


# The first file starts mid-game. In the second, tags are concatenated onto truncated Event lines.
MALFORMED_PGN_FILES = {
    "headless.pgn": '[Result "1-0"]\n[White "ann"]\n[PlyCount "2"]\n',
    "glued.pgn": make_game_pgn(black=None)
    + "".join(
        f'[Event "{embedded_tag}\n[White "ann"]\n[PlyCount "2"]\n[Result "1-0"]\n'
        for embedded_tag in ('[Result "0-1"]', '[White "eve"]', '[PlyCount "9"]')
    ),
}


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("result-counts", "White\t5"),
        ("result-share", "White\t5 1"),
        ("player-rates", "ann white\t1 0 0"),
        ("player-rates-finished", "ann white\t1.0\t0.0\t0.0"),
        ("ply-distribution", "2\t100%"),
    ],
)
@pytest.mark.parametrize("max_bytes", [13, 2**27])
def test_tag_embedded_in_event_line_is_ignored(
    spark, tmp_path, set_conf, command, expected, max_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", max_bytes)
    set_conf("spark.sql.files.minPartitionNum", 1)
    assert (
        main(
            [
                command,
                write_files(tmp_path / "in", MALFORMED_PGN_FILES),
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert read_part_lines(tmp_path / "out") == [expected]


def test_readers_do_not_modify_session(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a.pgn": make_game_pgn()})
    original_conf = spark.conf.getAll
    dfs = text.scan_lines(spark, input_dir, ordered=True), pgn.scan_game_tags(
        spark, input_dir, ["event"]
    )
    assert [df.count() for df in dfs] == [8, 1]
    assert spark.conf.getAll == original_conf and all(
        df.sparkSession is spark for df in dfs
    )


def test_special_file_names_round_trip_through_unpacking(spark, tmp_path):
    names = [
        "я" * 125,
        "я" * 124 + ".gz",
        "_club.pgn",
        ".hidden",
        "a/b",
        "x.bz2",
        "X.GZ",
        "50%",
        "~1",
        "plain.pgn",
    ]
    uploads_df = make_table_df(
        spark,
        "pgn_files",
        [{"file_name": name, "content": make_game_pgn()} for name in names],
    )
    unpack_files(uploads_df, str(tmp_path / "uploads"))
    lines_df = make_table_df(
        spark,
        "pgn_lines",
        [row for name in names for row in make_line_rows(name, make_game_pgn())],
    )
    export_archive_lines(lines_df, str(tmp_path / "archive"))
    for dir_name, is_multipart in (("uploads", False), ("archive", True)):
        games_df = pgn.scan_games(spark, str(tmp_path / dir_name), is_multipart)
        assert sorted(row.file_name for row in games_df.collect()) == sorted(names)


def test_file_without_event_lines_is_unpacked_into_multiple_parts(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = list(map(str, range(1000)))
    unpack_in_order(
        make_table_df(spark, "pgn_lines", make_line_rows("f", "\n".join(lines))),
        str(tmp_path / "out"),
    )
    partition_dir = tmp_path / "out/file_name=f"
    assert (
        len(list(partition_dir.glob("part-*"))) == 8
        and read_part_lines(partition_dir) == lines
    )
