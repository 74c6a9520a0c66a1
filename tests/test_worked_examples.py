"""Small, hand-computed test cases covering ties, nulls and boundary values in the exact queries.

All names and games are synthetic.
"""

import math
from datetime import UTC, date, datetime

import pytest

from rookery.queries.catalog import QUERIES
from rookery.sources.tables import SCHEMAS
from tests.builders import make_game_pgn, make_line_rows, write_rows
from tests.comparison import assert_same_rows

WIN, LOSS, DRAW = "1-0", "0-1", "1/2-1/2"
JAN, FEB, MAR, APR = (date(2023, month, 1) for month in range(1, 5))


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query and asserts its output rows. Unspecified tables are empty."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for name in SCHEMAS:
            write_rows(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        assert_same_rows(QUERIES[query_name](spark, str(tmp_path)).collect(), expected)

    return assert_query_result


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def test_outcome_share_cube(check):
    games = table(
        "result game_date white_is_comp",
        (WIN, JAN, True),
        ("*", JAN, None),
        ("unknown",),
        (None,),
    )
    expected = []
    for grouping_id, year in ((0, 2023), (2, 2023), (4, None), (6, None)):
        expected += [
            (grouping_id, year, None, 1, "White", 1, 1.0),
            (grouping_id, year, None, 0, "*", 1, 1.0),
        ]
        expected += [
            (grouping_id + 1, year, None, None, outcome, 1, 0.5)
            for outcome in ("White", "*")
        ]
    check("outcome_share_cube", expected, games=games)


def test_rating_gap_outcomes(check):
    valid_rows = [
        (WIN, 1500, 1501),
        (DRAW, 1500, 1500),
        (LOSS, 1500, 1500),
        (WIN, 1900, 1500),
    ]
    games = table(
        "result white_elo black_elo",
        *valid_rows,
        (WIN, 0, 1500),
        (WIN, 1500, None),
        ("*", 1500, 1500),
    )
    expected = [
        (-50, 1, 1.0, 0.0, 1 / (1 + 10 ** (1 / 400))),
        (0, 2, 0.25, 0.5, 0.5),
        (400, 1, 1.0, 0.0, 10 / 11),
    ]
    check("rating_gap_outcomes", expected, games=games)


def test_ending_reasons(check):
    movetexts = [
        "e4 {Black resigns} 1-0",
        "{resigns}\t* \n",
        "{White Black out}1-0",
        "{early} e4 1-0",
        None,
    ]
    games = table(
        "result movetext",
        *((WIN, text) for text in movetexts),
        ("*", "{} *"),
        ("0-0", "{x} 1-0"),
    )
    expected = [
        (WIN, "resigns", 2, 0.4),
        (WIN, "Black out", 1, 0.2),
        (WIN, None, 2, 0.4),
        ("*", "", 1, 1.0),
    ]
    check("ending_reasons", expected, games=games)


def test_length_by_time_control(check):
    games = table(
        "time_control ply_count",
        *(("60", n) for n in range(1, 11)),
        (None, 0),
        ("-", -1),
        ("?", None),
    )
    expected = [
        ("60", 10, 5.5, math.sqrt(82.5 / 9), 5, 9, 10, 10),
        (None, 1, 0.0, None, 0, 0, 0, 0),
    ]
    check("length_by_time_control", expected, games=games)


def test_ply_survival(check):
    games = table(
        "result ply_count",
        (WIN, 9),
        (WIN, 100),
        (WIN, 9),
        (WIN, 0),
        (DRAW, 9),
        ("*", 9),
        (LOSS, -1),
    )
    expected_white = [
        ("White", 100, 1, 1, 1, 0.25),
        ("White", 9, 2, 2, 3, 0.75),
        ("White", 0, 1, 3, 4, 1.0),
    ]
    check("ply_survival", [*expected_white, ("Draw", 9, 1, 1, 1, 1.0)], games=games)


def test_opening_outcomes(check):
    valid_rows = [
        ("A00", WIN, 10),
        ("A00", DRAW, -5),
        ("A00", WIN, 0),
        ("E99", LOSS, None),
    ]
    games = table(
        "eco result ply_count",
        *valid_rows,
        ("a00", WIN),
        ("F00", WIN),
        ("A00 ", WIN),
        ("A00", "*"),
    )
    expected = [
        ("A00", 3, 2, 0, 1, 2.5 / 3, 5.0, 0.75),
        ("E99", 1, 0, 1, 0, 0.0, None, 0.25),
    ]
    check("opening_outcomes", expected, games=games)


def test_opening_trends(check):
    january_rows = [(f"A{i:02}", date(2023, 1, 31)) for i in range(11)]
    games = table(
        "eco game_date",
        *january_rows,
        ("B00", FEB),
        ("A10", FEB),
        ("A10", APR),
        ("?", MAR),
        ("A00", None),
    )
    expected = [(JAN, i + 1, f"A{i:02}", 1, 1 / 11, None) for i in range(10)]
    expected += [
        (FEB, 1, "A10", 1, 0.5, 1 / 11),
        (FEB, 2, "B00", 1, 0.5, 0.0),
        (APR, 1, "A10", 1, 1.0, None),
    ]
    check("opening_trends", expected, games=games)


def test_opening_tree(check):
    short_games = [
        ("1. e4!? {x} e5", WIN),
        ("e4{x}e5", LOSS),
        ("e4 {open e5", DRAW),
        ("e4 e5", "*"),
        ("{none} 1-0", WIN),
    ]
    games = table("movetext result", *short_games, *[("a3 " * 13, WIN)] * 3)
    expected_a3_nodes = [
        (" ".join(["a3"] * depth), depth, 3, 3, 0, 0, 0.5 if depth == 1 else 1.0)
        for depth in range(1, 13)
    ]
    check("opening_tree", [("e4", 1, 3, 1, 1, 1, 0.5), *expected_a3_nodes], games=games)


def test_move_sequence_counts(check):
    games = table(
        "movetext",
        ("x a a a a a a",),
        ("y z a! {a} a 3. a?",),
        *[("b b b",)] * 4,
        (None,),
        ("a a",),
    )
    check("move_sequence_counts", [("a a a", 5, 2, 2)], games=games)


def test_move_sequence_counts_with_duplicate_and_malformed_games(check):
    malformed_rows = [(None, "a\u00a0b\tcé\nd {open e f")] * 5
    games = table(
        "game_no movetext",
        *[(1, "x y z")] * 6,
        *malformed_rows,
        *[(1, ""), (None, None), (2, "1. *")] * 5,
    )
    check(
        "move_sequence_counts",
        [("x y z", 6, 6, 1), ("a\u00a0b cé d", 5, 5, 1)],
        games=games,
    )


def test_opening_novelties(check):
    long_prefix = " ".join(f"m{i}" for i in range(40))
    games = table(
        "game_no game_date movetext white black",
        (1, JAN, f"{long_prefix} a", "ann", "bob"),
        (2, JAN, "m0 x", "cy", "dee"),
        (3, FEB, f"{long_prefix} {{new}} b c", "eve", "fay"),
        (4, MAR, f"{long_prefix} b d", "gil", None),
        (5, MAR, "1. m0! m1"),
        (6, APR, f"{long_prefix} a"),
        (7, None, "m0"),
        (8, JAN, "{no moves} *"),
    )
    expected = [
        (1, JAN, 0, "m0", "ann", 4),
        (2, JAN, 0, "m0", "cy", 4),
        (3, FEB, 40, "b", "eve", 1),
    ]
    expected += [
        (4, MAR, 41, "d", None, 0),
        (5, MAR, 2, None, None, None),
        (6, APR, 41, None, None, None),
    ]
    check("opening_novelties", expected, games=games)


def test_opening_novelties_with_tied_dates_and_duplicate_or_null_game_numbers(check):
    prefix = " ".join(f"m{i}" for i in range(12))
    games = table(
        "game_no game_date movetext white black",
        (1, JAN, prefix, "ann", "bob"),
        (1, FEB, f"{prefix} a b", "", "bob"),
        *[(None, FEB, f"{prefix} a c", None, "bob")] * 2,
        (2, FEB, f"{prefix} a", "cy", "bob"),
        (3, MAR, f"{prefix} a c d", "dee", "bob"),
        (4, MAR, prefix),
        (5, MAR, None),
        (6, MAR, ""),
        (None, None, None),
    )
    expected = [
        (1, JAN, 0, "m0", "ann", 6),
        (1, FEB, 12, "a", "", 1),
        (2, FEB, 12, "a", "cy", 1),
    ]
    expected += [(3, MAR, 14, "d", "dee", 0), (4, MAR, 12, None, None, None)]
    check(
        "opening_novelties", expected + [(None, FEB, 12, "a", None, 1)] * 2, games=games
    )


def test_opening_novelties_when_no_game_extends_shared_prefix(check):
    prefix = " ".join(f"m{i}" for i in range(12))
    games = table("game_no game_date movetext", (1, JAN, prefix), (2, FEB, prefix))
    check(
        "opening_novelties",
        [(1, JAN, 0, "m0", None, 1), (2, FEB, 12, None, None, None)],
        games=games,
    )


def test_game_moves(check):
    games = table(
        "game_no movetext", (1, "1. O-O+! {Qh5} $2 bxa8=Q# 2. Nf3 {open e4"), (2, None)
    )
    expected = [
        (1, 1, "white", "O-O+", "K", False, True),
        (1, 2, "black", "bxa8=Q#", "P", True, True),
    ]
    check(
        "game_moves",
        [*expected, (1, 3, "white", "Nf3", "N", False, False)],
        games=games,
    )


def test_player_outcomes(check):
    games = table(
        "game_no white black result",
        (1, "a", "a", WIN),
        (2, "a", None, "*"),
        (3, None, "", DRAW),
        (4, "a", "b", "x"),
    )
    expected = [(1, "a", "white", 1, 0, 0, 1.0, 2), (1, "a", "black", 0, 1, 0, 0.0, 1)]
    expected += [(2, "a", "white", 0, 0, 0, None, 2), (3, "", "black", 0, 0, 1, 0.5, 1)]
    check("player_outcomes", expected, games=games)


def test_player_profiles(check):
    columns = "white black result white_elo black_elo game_date"
    games = table(
        columns,
        ("a", "a", WIN, 1500, 1600, FEB),
        ("a", "?", DRAW, 0, 2000, JAN),
        ("b", "a", "*", 0),
    )
    expected = [
        ("a", 4, 1, 1, 1, 0.75, 0.0, 1, 1600, JAN, FEB),
        ("b", 1, 0, 0, 0, None, None, 1, None, None, None),
    ]
    check("player_profiles", expected, games=games)


def test_monthly_leaderboard(check):
    game_counts = {"z": 6, "few": 4, "?": 9, **dict.fromkeys("abcdefghiJ", 5)}
    games = table(
        "white result game_date",
        *((name, WIN, JAN) for name, n in game_counts.items() for _ in range(n)),
    )
    expected = [
        (JAN, rank, name, game_counts[name], 1.0)
        for rank, name in enumerate("zJabcdefgh", 1)
    ]
    check(
        "monthly_leaderboard",
        expected,
        games=games + table("white result game_date", ("few", "*", JAN)),
    )


def test_head_to_head(check):
    valid_rows = [
        ("a", "B", WIN, JAN),
        ("B", "a", LOSS, FEB),
        ("B", "a", DRAW),
        ("a", "B", None),
        ("a", "c", WIN),
    ]
    games = table(
        "white black result game_date",
        *valid_rows,
        ("a", "a", WIN),
        ("a", "?", WIN),
        ("", "a", WIN),
    )
    check(
        "head_to_head",
        [("B", "a", 4, 0, 2, 1, 1, FEB), ("a", "c", 1, 1, 0, 0, 0, None)],
        games=games,
    )


def test_player_repertoire(check):
    rows = [
        ("D00", LOSS),
        ("D00", DRAW),
        ("C00", WIN),
        ("B00", WIN),
        ("A00", LOSS),
        ("E00", "*"),
        ("?", WIN),
    ]
    games = table("black eco result", *(("a", *row) for row in rows))
    top_openings = [
        (1, "D00", 2, 0.4, 0.75),
        (2, "A00", 1, 0.2, 1.0),
        (3, "B00", 1, 0.2, 0.0),
    ]
    check(
        "player_repertoire", [("a", "black", *row) for row in top_openings], games=games
    )


def test_player_streaks(check):
    # Sort order: win; loss, draw, win (tied on time and game_no); win with a null game_no; later win.
    rows = [
        (WIN, "09:00:00", 9),
        (WIN, "10:00:00", 1),
        (DRAW, "10:00:00", 1),
        (LOSS, "10:00:00", 1),
    ]
    rows += [
        (WIN, "10:00:00", None),
        ("*", "11:00:00", 2),
        (LOSS, "11:60:00", 3),
        (WIN, "23:59:59", 4),
    ]
    games = table(
        "white game_date result game_time game_no", *(("a", JAN, *row) for row in rows)
    )
    check("player_streaks", [("a", 6, 3, 1, 4)], games=games)


def test_rolling_player_rates(check):
    day_30 = date(2023, 1, 30)
    day_31 = date(2023, 1, 31)
    games = table(
        "white black result game_date",
        ("a", "a", WIN, JAN),
        ("a", "", DRAW, day_30),
        ("?", "a", LOSS, day_31),
    )
    expected = [
        ("a", JAN, 2, 2, 0.5, 0.5, 0.0),
        ("a", day_30, 1, 3, 1 / 3, 1 / 3, 1 / 3),
    ]
    check(
        "rolling_player_rates",
        [*expected, ("a", day_31, 1, 2, 0.5, 0.0, 0.5)],
        games=games,
    )


def test_month_end_ratings(check):
    valid_rows = [
        (1700, JAN, "09:00:00"),
        (1500, JAN, "10:00:00"),
        (1510, JAN, "10:00:00"),
        (1400, MAR, "00:00:00"),
    ]
    invalid_rows = [(0, FEB, "10:00:00"), (1900, APR, "24:00:00")]
    games = table(
        "white white_elo game_date game_time",
        *(("a", *row) for row in valid_rows + invalid_rows),
    )
    expected = [
        ("a", JAN, 3, 1510, None),
        ("a", FEB, 0, 1510, 0),
        ("a", MAR, 1, 1400, -110),
    ]
    check("month_end_ratings", expected, games=games)


def test_cohort_retention(check):
    december = date(2022, 12, 1)
    games = table(
        "white black game_date",
        ("a", "b", date(2022, 12, 31)),
        ("a", "a", JAN),
        ("c", "b", MAR),
        ("d", "?"),
    )
    expected = [
        (december, 0, 2, 1.0),
        (december, 1, 1, 0.5),
        (december, 3, 1, 0.5),
        (MAR, 0, 1, 1.0),
    ]
    check("cohort_retention", expected, games=games)


def test_color_advantage_tests(check):
    games = [
        game
        for name in "ab"
        for game in [(name, "x", WIN)] * 10 + [("y", name, WIN)] * 10
    ]
    games += (
        [("c", "x", WIN)] * 6
        + [("c", "x", LOSS)] * 4
        + [("y", "c", LOSS)] * 4
        + [("y", "c", WIN)] * 6
    )
    games += [
        ("even", "x", DRAW),
        ("y", "even", DRAW),
        ("solo", "solo", WIN),
        ("few", "x", WIN),
    ] * 10
    games += [("y", "few", WIN)] * 9 + [("y", "few", "*"), ("?", "few", WIN)]
    z = math.sqrt(19)
    p_strong, p_weak = (math.erfc(value / math.sqrt(2)) for value in (z, z / 5))
    expected = [(name, 10, 10, 1.0, z, p_strong, p_strong * 4 / 2) for name in "ab"]
    expected += [
        ("c", 10, 10, 0.2, z / 5, p_weak, p_weak * 4 / 3),
        ("even", 10, 10, 0.0, 0.0, 1.0, 1.0),
    ]
    check("color_advantage_tests", expected, games=table("white black result", *games))


def test_game_consistency_audit(check):
    games = table(
        "game_no result movetext ply_count white black",
        (1, WIN, "1. e4 {e5} 1-0\n", 1, "?", "?"),
        (2, WIN, "e4 0-1", 2, "a", "a"),
        (3, None, None, 5),
        (4, "1-0 ", "e4 {x}0-1"),
    )
    expected = [
        (2, "a", "a", issue)
        for issue in ("result_mismatch", "ply_mismatch", "self_play")
    ]
    expected += [
        (game_no, None, None, issue)
        for game_no in (3, 4)
        for issue in ("bad_result", "no_closing_result")
    ]
    check("game_consistency_audit", expected, games=games)


def test_repeated_games(check):
    candidate_rows = [
        ("x", "1. e4 e5", 7, WIN),
        ("x", "e4! {hm} e5", 5, LOSS),
        ("x", "e4 e5", None, None),
        ("x", "e4", 1),
    ]
    missing_key_rows = [(None, "e4"), ("y", "{no moves}")] * 2
    columns = "white black game_date game_time movetext game_no result"
    games = table(
        columns, *(("a", "b", JAN, *row) for row in candidate_rows + missing_key_rows)
    )
    check("repeated_games", [("a", "b", JAN, "x", "e4 e5", 3, 2, 2, 5)], games=games)


def test_player_name_variants(check):
    composed, decomposed = "Zo\u00e9", "zoe\u0301"
    games = table(
        "white black",
        ("ann", "ann"),
        ("\tAnn ", None),
        (composed, decomposed),
        ("?", " ?"),
        ("bob", ""),
    )
    expected = [
        ("ann", "ann", 2, 3),
        ("\tAnn ", "ann", 1, 3),
        (composed, composed, 1, 2),
        (decomposed, composed, 1, 2),
    ]
    check("player_name_variants", expected, games=games)


def test_consolidate_games(check):
    def make_pgn(game_no: int, result: str, moves: str) -> str:
        tags = {
            "FICSGamesDBGameNo": game_no,
            "White": "a",
            "Black": "b",
            "Date": "2023.01.01",
            "Time": "t",
        }
        return (
            "".join(
                f'[{tag} "{value}"]\n'
                for tag, value in {**tags, "Result": result}.items()
            )
            + moves
        )

    earlier_ts, later_ts = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2))
    # Transitive match: feed to upload on game_no, upload to archive on moves, archive to table on game_no.
    feed_rows = [
        (9, 1, earlier_ts, make_pgn(1, WIN, "c4")),
        (8, 1, later_ts, make_pgn(77, DRAW, "d4")),
        (7, None, later_ts, make_pgn(1, WIN, "e4")),
    ]
    table_rows = [
        (2, "x", "y", WIN),
        (2, None, "y", WIN),
        (3, "x", "y", WIN, None),
        (3, "z", "y", WIN, FEB),
    ]
    expected = [
        ("feed", 1, JAN, "a", "b", DRAW, None, 4, 4),
        ("table", 3, FEB, "z", "y", WIN, None, 2, 1),
    ]
    check(
        "consolidate_games",
        expected + [("table", None, None, "p", "q", "*", None, 1, 1)] * 2,
        game_feed=table("delivery_id game_no sent_at pgn", *feed_rows),
        pgn_files=table("file_name content", ("u.gz", make_pgn(1, WIN, "e4 e5"))),
        pgn_lines=make_line_rows("f", make_pgn(2, LOSS, "1. e4 {!} e5")),
        games=table(
            "game_no white black result game_date",
            *table_rows,
            *[(None, "p", "q", "*")] * 2,
        ),
    )


def test_scan_report(check):
    lines = [
        ("share", " a\t5 0.62"),
        ("percent", "\t12%"),
        ("rates_tabbed", "k\t1\t0.0\t0.5"),
        ("count", "no tab"),
    ]
    lines += [
        ("count", "k\t-5"),
        ("count", "k\t12345678901"),
        ("share", "k\t5 0,6"),
        ("rates", "k\t1 0 0 "),
        ("x", "k\t5"),
    ]
    rows = table(
        "report_id line_no layout value",
        *((1, line_no, *line) for line_no, line in enumerate(lines)),
    )
    nulls = (None,) * 6
    expected = [
        (1, 0, " a", True, 5, 0.62, *nulls[:4]),
        (1, 1, "", True, *nulls[:5], 12.0),
    ]
    expected += [
        (1, 2, "k", True, None, None, 1.0, 0.0, 0.5, None),
        (1, 3, None, False, *nulls),
    ]
    check(
        "scan_report",
        expected + [(1, line_no, "k", False, *nulls) for line_no in range(4, 9)],
        report_lines=rows,
    )


def test_merge_count_reports(check):
    length_lines = [
        (1, 1, "48\tNaN"),
        (1, 2, "48\t2"),
        (1, 3, "48\t9"),
        (2, 1, "48\t1"),
        (2, 2, "0048\t1"),
    ]
    columns = "layout subject report_id line_no value"
    word_rows = [("count", "word", 3, 1, "\t0"), ("share", "word", 4, 1, "a\t1")]
    rows = table(
        columns, *(("count", "length", *line) for line in length_lines), *word_rows
    )
    expected = [
        ("length", "48", 3, 2, 0.75),
        ("length", "0048", 1, 1, 0.25),
        ("word", "", 0, 1, None),
    ]
    check("merge_count_reports", expected, report_lines=rows)


def test_report_rate_history(check):
    earlier_ts, later_ts = (datetime(2023, 1, day, tzinfo=UTC) for day in (1, 2))
    rows = table(
        "report_id written_at line_no layout value",
        (9, earlier_ts, 1, "rates", "a Black\t0.1 0 0"),
        (2, later_ts, 1, "rates", "a black\t0.2 0 0"),
        (2, later_ts, 2, "rates", "a Black\t0.9 0 0"),
        (3, later_ts, 1, "rates", "a black\t0.3 0 0"),
        (3, later_ts, 2, "rates", "a White\t0.3 0 0"),
        (4, later_ts, 1, "rates_tabbed", "a black\t1\t0\t0"),
    )
    history = [
        (9, "rates", 0.1, None, None),
        (2, "rates", 0.2, 9, 0.1),
        (3, "rates", 0.3, 2, 0.2),
    ]
    expected = [
        (*row[:2], "a", "black", *row[2:])
        for row in [*history, (4, "rates_tabbed", 1.0, None, None)]
    ]
    check("report_rate_history", expected, report_lines=rows)


def test_archive_search(check):
    lines = make_line_rows(
        "f",
        'Result Black White e7=Q h1=N a8=Q\n[Result "*"]\n[Result "*"] \nwhite White',
    )
    expected = [
        ("f", 1, "pattern", "h1=N"),
        ("f", 1, "contains", "White "),
        ("f", 2, "equals", '[Result "*"]'),
    ]
    check(
        "archive_search",
        expected + [("f", line_no, "contains", "Result") for line_no in (2, 3)],
        pgn_lines=lines,
    )


def test_profile_tags(check):
    lines = make_line_rows(
        "f", '[A "b"][C "x"]\n[A "B"]\n [A "b"]\n[A "cut\n[a ""]'
    ) + make_line_rows("g", r'[A "x\"]"]')
    check(
        "tag_census", [("A", 3, 2, 3, 0, "B"), ("a", 1, 1, 1, 1, "")], pgn_lines=lines
    )


def test_count_matches(check):
    text = ' [White ""][Black "A b"][White "x"]\n[White "a1"]\n'
    text += '[Result "?"]\n[Result "x"]\n[PlyCount ""]\n[PlyCount "-1"]'
    lines = make_line_rows("f", text) + make_line_rows("g", "\n")
    check(
        "count_matches", [("f", 6, 1, 1, 1, 1), ("g", 1, 0, 0, 0, 0)], pgn_lines=lines
    )


def test_legacy_rates_reconciliation(check):
    text = (
        make_game_pgn("a1", "bob", result=DRAW)
        + make_game_pgn("ann", "bob")
        + make_game_pgn("a1", None, result=LOSS)
    )
    expected = [
        ("", "only_legacy", None, None, None, 0.0, 0.0, 1.0),
        ("a1 white", "only_corrected", 0.0, 0.5, 0.5, None, None, None),
        ("ann white", "differs", 1.0, 0.0, 0.0, 0.5, 0.5, 0.0),
        ("bob black", "differs", 0.0, 0.5, 0.5, 0.33, 0.33, 0.33),
        ("cy white", "same", 1.0, 0.0, 0.0, 1.0, 0.0, 0.0),
        ("cy black", "same", 0.0, 1.0, 0.0, 0.0, 1.0, 0.0),
    ]
    check(
        "legacy_rates_reconciliation",
        expected,
        pgn_lines=make_line_rows("f", text)
        + make_line_rows("g", make_game_pgn("cy", "cy")),
    )
