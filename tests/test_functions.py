"""Unit tests for scalar column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from rookery.functions import calendar, chess, moves, numbers, pgn, text


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `cases` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", expression(col("value"))).collect()) == cases

    return assert_cases


def test_format_decimal_and_half_up_use_different_rounding(check):
    fractions = (5 / 8, 1 / 40, 3 / 40, 29 / 200, 1.0, 1 / 1000)
    formatted = ("0.62", "0.03", "0.07", "0.14", "1", "0")
    check(
        lambda x: numbers.format_decimal(x, 2),
        dict(zip(fractions, formatted)),
        "double",
    )
    check(
        lambda x: numbers.half_up(x, 2),
        dict(zip(fractions, (0.63, 0.03, 0.08, 0.14, 1, 0))),
        "double",
    )


@pytest.mark.parametrize("places", [0, 2, 4])
def test_half_even_matches_python_round_at_and_near_ties(check, places):
    ties = [(2 * step + 1) / (2 * 10**places) for step in [*range(-50, 1500), 999_999]]
    values = [
        value
        for tie in ties
        for value in (math.nextafter(tie, -1e9), tie, math.nextafter(tie, 1e9))
    ]
    check(
        lambda x: numbers.half_even(x, places),
        {value: round(value, places) for value in values},
        "double",
    )


def test_whole_number_accepts_only_ascii_digits_within_int_range(check):
    valid_cases = {"009": 9, "0" * 40: 0, "2147483647": 2147483647}
    check(
        numbers.whole_number,
        valid_cases
        | dict.fromkeys(["", "2147483648", "+1", "-1", " 1", "1\n", "1.0", "٣"]),
    )


def test_extract_tag_value_reads_first_valid_tag_line(check):
    cases = {
        '[White "ann"]\n[White "bob"]': "ann",
        '[White "cut\r[White "bob"] and more': "bob",
        '[White ""]': "",
        r'[White "a \"b\" \\"]': r"a \"b\" \\",
        ' [White "ann"]': None,
        '[Black "bob"] [White "ann"]': None,
        'x\N{LINE SEPARATOR}[White "ann"]': None,
        '[White "a\\\nb"]': None,
        '[WhiteElo "1500"]': None,
        None: None,
    }
    check(lambda value: pgn.extract_tag_value(value, "White"), cases)


def test_long_input_does_not_overflow_regex_stack(check):
    escapes = '\\"' * 100_000
    check(
        lambda value: pgn.extract_tag_value(value, "White"),
        {f'[White "{escapes}"]': escapes},
    )
    check(pgn.movetext, {'[Round "1"]\n' * 50_000 + "1. e4": "1. e4"})
    long_movetext = "{note} 1. $2 " * 50_000 + "e4 1-0"
    check(moves.moves_of, {long_movetext: ["e4"]})
    check(lambda movetext: moves.opening_moves(movetext, 12), {long_movetext: ["e4"]})
    check(moves.closing_result, {long_movetext: "1-0"})


def test_pgn_date_parses_only_valid_dates(check):
    invalid_dates = [
        "2023.02.29",
        "????.??.??",
        "2021.3.4",
        "2021-03-04",
        "0000.01.01",
        "2021.03.04 ",
    ]
    check(
        pgn.pgn_date, {"2024.02.29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)
    )


def test_movetext_concatenates_non_tag_lines(check):
    cases = {
        '[A "1"]\r\n\r\n1. e4\r\n[B "2"]\n [C "3"]\n': '1. e4  [C "3"]',
        '[A "1"] 1. e4\n\n': None,
    }
    check(pgn.movetext, cases)


def test_move_parsing_skips_numbers_annotations_and_comments(check):
    cases = {
        "1. e4!? $2 e5{a {b} 2. O-O#?! 1-0": ["e4", "e5", "O-O#"],
        "1.e4 é4 Kd1{x}Kd2 a!b {never closed Qh5": ["Kd1", "Kd2", "a!b"],
        "": [],
        None: None,
    }
    check(moves.moves_of, cases)
    openings = {
        movetext: move_list and move_list[:2] for movetext, move_list in cases.items()
    }
    check(lambda movetext: moves.opening_moves(movetext, 2), openings)


def test_closing_result_and_reason(check):
    check(
        moves.closing_result,
        {"e4 1-0 \n": "1-0", "*": "*", "{x}1-0": None, "1-0 e4": None},
    )
    cases = {
        "{a} {White resigns} 0-1": "resigns",
        "{white flag}1-0": "white flag",
        "{}*": "",
        "{mate} 1-0 $1": None,
    }
    check(moves.closing_reason, cases)


def test_text_splitting_and_trimming(check):
    check(text.words, {"a  b\tc,\fd\ve": ["a", "b", "c,", "d\ve"], " ": []})
    check(text.lines_of, {"\na\r\n\nb\n\n": ["", "a\r", "", "b"], "\n\n": [], "": []})
    check(
        text.trim_blanks,
        {"\t a  b\x00\n": "a  b", "\N{NO-BREAK SPACE}": "\N{NO-BREAK SPACE}"},
    )


def test_opening_index_covers_eco_code_range(check):
    check(chess.opening_index, {"A00": 0, "B22": 122, "E99": chess.N_OPENING_CODES - 1})


def test_month_start_inverts_month_index(check):
    cases = {date(2021, 12, 31): date(2021, 12, 1), date(2022, 1, 1): date(2022, 1, 1)}
    check(lambda day: calendar.month_start(calendar.month_index(day)), cases, "date")
