"""Bug-compatible versions of the legacy reports, for reconciling with reports already issued.

The legacy jobs processed individual lines and ignored game boundaries. Each function documents how
its result differs from its counterpart in `rookery.plans.reports`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, replace, when

from rookery.functions.chess import BLACK_WIN, DRAW, UNFINISHED, WHITE_WIN
from rookery.functions.text import first_contained
from rookery.operators.aggregates import count_by_key, tally_scores
from rookery.operators.assembly import first_tags
from rookery.operators.filters import filter_contains, filter_equals
from rookery.operators.games import parse_games
from rookery.operators.ordering import carry_forward
from rookery.operators.rates import RATE_COLUMNS, round_half_up
from rookery.operators.scan_order import forward_fill_in_scan_order
from rookery.operators.sides import player_keys, player_outcomes, player_scores
from rookery.operators.text import (
    clean_names,
    extract_tags,
    split_lines,
    tokenize_delimited,
)
from rookery.plans import reports
from rookery.storage.scratch import store

# Regexes the legacy reports use to match a tag anywhere in a line. Group 1 captures the value.
LEGACY_PATTERNS = {
    "White": r'\[White "([A-Za-z ]*)"\]',
    "Black": r'\[Black "([A-Za-z ]*)"\]',
    "Result": r'\[Result "([^a-z]*)"\]',
    "PlyCount": r'\[PlyCount "([0-9]*)"\]',
}
# Delimiter characters the legacy outcome count splits on, and the results that still match afterwards.
LEGACY_DELIMITERS = "/n"
LEGACY_RESULTS = (WHITE_WIN, BLACK_WIN, UNFINISHED)


def _extract_legacy_tags(lines: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Filter to lines matching any of `tags` and extract each tag into a column named in lower case."""
    candidates = filter_contains(lines, "value", [f'[{tag} "' for tag in tags])
    extracted = extract_tags(candidates, "value", tags, LEGACY_PATTERNS).dropna(
        how="all", subset=tags
    )
    # A greedy match can extend through the next tag, so strip any captured closing delimiters.
    return extracted.withColumns({tag.lower(): replace(tag, lit('"]')) for tag in tags})


def _attribute_results_to_players(events: DataFrame, parted: bool) -> DataFrame:
    """Return one game per result, forward-filling player names within each file (null until first seen)."""
    name_cols = ["white", "black"]
    has_result = col("result").isNotNull()
    if "split_start" in events.columns:
        scanned_events = events.select("path", "split_start", *name_cols, "result")
        return forward_fill_in_scan_order(scanned_events, name_cols, has_result, parted)
    numbered_events = store(
        events.select("file_name", "line_no", *name_cols, "result"), "legacy-lines"
    )
    return carry_forward(numbered_events, name_cols, ["file_name"], ["line_no"]).filter(
        has_result
    )


def result_counts_compat(lines: DataFrame) -> DataFrame:
    """Count outcomes, missing actual draws because lines are split on the slashes in `1/2-1/2`."""
    candidates = filter_contains(lines.select("value"), "value", ['[Result "'])
    tokens = tokenize_delimited(candidates, "value", LEGACY_DELIMITERS, keep=False)
    tags = filter_equals(
        tokens, "token", [f'[Result "{result}"]' for result in LEGACY_RESULTS]
    )
    return reports.result_counts(parse_games(tags, "token", ["result"]))


def result_share_compat(lines: DataFrame) -> DataFrame:
    """Compute outcome shares, counting every Result tag line as a game, even if indented or duplicated."""
    return reports.result_share(_extract_legacy_tags(lines, ["Result"]))


def ply_distribution_compat(lines: DataFrame) -> DataFrame:
    """Compute game length percentages by the raw string `ply_key`, so `009` and `9` are distinct keys."""
    lengths = _extract_legacy_tags(lines, ["PlyCount"]).select(
        col("plycount").alias("ply_key")
    )
    return reports.with_percent(count_by_key(lengths, ["ply_key"])).drop("n")


def player_rates_compat(lines: DataFrame, parted: bool = False) -> DataFrame:
    """Compute rates per `key`, ignoring names with characters other than ASCII letters and spaces.

    Their games are attributed to the previous player of that colour in the same file, or to the empty
    key. `lines` is a table of numbered lines or a scan from `read_splits`; for `parted` see
    `rookery.operators.scan_order`.
    """
    white, black = col("white"), col("black")
    events = _extract_legacy_tags(lines, ["White", "Black", "Result"]).withColumns(
        {
            "white": concat(white, lit(" white")),
            "black": when(white.isNull(), concat(black, lit(" black"))),
            "result": when(white.isNull() & black.isNull(), col("result")),
        }
    )
    sides = player_outcomes(
        _attribute_results_to_players(events, parted).fillna("")
    ).withColumnRenamed("player", "key")
    return reports.with_rates_over_all_games(tally_scores(sides, ["key"])).select(
        "key", *RATE_COLUMNS
    )


def player_rates_finished_compat(records: DataFrame, parted: bool = False) -> DataFrame:
    """Compute finished-game rates per `key` from a `read_splits` scan of `}`-delimited records.

    Reproduces three legacy bugs: any line containing `White ` or `Black ` is treated as a name, a draw
    counts twice for White and not for Black, and each rate replaces its count in the next denominator.
    """
    lines = filter_contains(
        split_lines(records, "value"), "line", ["White ", "Black ", "Result"]
    )
    line, matched = col("line"), col("matched")
    events = lines.withColumns(
        {
            "white": when(matched == "White ", line),
            "black": when(matched == "Black ", line),
            "result": when(
                line.contains("Result"),
                first_contained(line, [BLACK_WIN, WHITE_WIN, DRAW]),
            ),
        }
    )
    # Clean names after attribution, since most lines with `White ` are movetext that never gets a result.
    games = _attribute_results_to_players(events, parted)
    for color, tag, suffix in (
        ("white", "White", " white"),
        ("black", "Black", " Black"),
    ):
        games = clean_names(games, color, tag).withColumn(
            color, concat("player", lit(suffix))
        )
    sides = player_scores(games.fillna(""))
    attribution_key = when(col("result") == DRAW, col("white")).otherwise(col("player"))
    counts = tally_scores(sides.withColumn("key", attribution_key), ["key"])

    rates = counts.select("key", "wins", "losses", "draws").toDF("key", *RATE_COLUMNS)
    for rate in RATE_COLUMNS:
        rates = round_half_up(
            rates.withColumn(rate, col(rate) / sum(map(col, RATE_COLUMNS))), [rate]
        )
    return rates


def reconcile_rates(lines: DataFrame) -> DataFrame:
    """Full outer join the corrected and legacy rates on `key` and add a comparison `status`."""
    games = first_tags(lines, ["white", "black", "result"])
    corrected = player_keys(reports.player_rates(games)).select("key", *RATE_COLUMNS)
    legacy_rate_cols = [f"legacy_{rate}" for rate in RATE_COLUMNS]
    legacy = player_rates_compat(lines).toDF("key", *legacy_rate_cols)
    status = (
        when(col("legacy_win_rate").isNull(), "only_corrected")
        .when(col("win_rate").isNull(), "only_legacy")
        .when(array(*RATE_COLUMNS) == array(*legacy_rate_cols), "same")
        .otherwise("differs")
    )
    joined = corrected.join(legacy, "key", "full")
    return joined.select(
        "key", status.alias("status"), *RATE_COLUMNS, *legacy_rate_cols
    )
