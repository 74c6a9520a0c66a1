"""Queries that apply individual report operators to a full table.

They expose a report's intermediate rows, which helps when debugging unexpected results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get

from rookery.operators import (
    aggregates,
    filters,
    games,
    joins,
    ordering,
    rates,
    reports,
    sides,
    text,
)
from rookery.plans.legacy import LEGACY_DELIMITERS
from rookery.plans.reports import SIDE_KEYS, player_rates, ply_counts, count_by_outcome
from rookery.queries import sql_parts as sql
from rookery.queries.archive import KEYWORDS, PLAIN_RESULT_LINES, PROMOTION
from rookery.sinks import reports as report_sink
from rookery.sources.reports import scan_report
from rookery.sources.tables import read_table
from rookery.storage.ordered import read_ordered, write_ordered
from rookery.storage.scratch import checkpoint, new_scratch_path

_SIDES = f"(SELECT * FROM {sql.explode_sides('games')} WHERE player IS NOT NULL AND {sql.COUNTABLE})"
_TALLY = f"(SELECT player, color, {sql.SCORE_COUNTS} FROM {_SIDES} GROUP BY 1, 2)"
_RATES = f"(SELECT player, color, {sql.rates()} FROM {_TALLY})"
_REPORTED_RATES = f"""(
    SELECT player || ' ' || color AS key, {sql.rates(sql.half_even)}
    FROM {_TALLY} WHERE wins + losses + draws > 0)"""


def _load_player_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return sides.player_outcomes(read_table(spark, tables, "games"))


def filter_regex(spark: SparkSession, tables: str) -> DataFrame:
    """Return archive lines that contain a pawn promotion."""
    return filters.filter_regex(
        read_table(spark, tables, "pgn_lines"), "value", PROMOTION
    )


FILTER_REGEX_SQL = f"SELECT * FROM pgn_lines WHERE regexp_matches(value, '{PROMOTION}')"


def filter_contains(spark: SparkSession, tables: str) -> DataFrame:
    """Return archive lines that contain a color or result keyword, with the matched keyword."""
    return filters.filter_contains(
        read_table(spark, tables, "pgn_lines"), "value", KEYWORDS
    )


FILTER_CONTAINS_SQL = f"""
SELECT *, [k FOR k IN {list(KEYWORDS)} IF contains(value, k)][1] AS matched
FROM pgn_lines WHERE matched IS NOT NULL"""


def filter_equals(spark: SparkSession, tables: str) -> DataFrame:
    """Return archive lines that exactly match a decisive or unfinished result."""
    lines = read_table(spark, tables, "pgn_lines")
    return filters.filter_equals(lines, "value", PLAIN_RESULT_LINES)


FILTER_EQUALS_SQL = f"SELECT * FROM pgn_lines WHERE value IN {PLAIN_RESULT_LINES}"


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Split each document into one row per word."""
    return text.tokenize(read_table(spark, tables, "documents"), "text")


TOKENIZE_SQL = f"SELECT doc_id, unnest({sql.words('text')}) AS token FROM documents"


def tokenize_delimited(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize each archive line using the legacy outcome count's delimiters."""
    lines = read_table(spark, tables, "pgn_lines")
    return text.tokenize_delimited(lines, "value", LEGACY_DELIMITERS)


TOKENIZE_DELIMITED_SQL = """
SELECT file_name, line_no, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS token
FROM (SELECT *, regexp_extract_all(value, '[/n]|[^/n]+') AS tokens FROM pgn_lines)"""


def split_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Split each delivery's PGN into one row per line."""
    deliveries = read_table(spark, tables, "game_feed").select("delivery_id", "pgn")
    return text.split_lines(deliveries, "pgn")


SPLIT_LINES_SQL = """
SELECT delivery_id, (generate_subscripts(lines, 1) - 1)::INT AS pos, unnest(lines) AS line
FROM (SELECT *, string_split(nullif(rtrim(pgn, chr(10)), ''), chr(10)) AS lines FROM game_feed)"""


def extract_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each delivery's raw values for the four tags used by the reports."""
    tags = ["White", "Black", "PlyCount", "Result"]
    tags_df = text.extract_tags(read_table(spark, tables, "game_feed"), "pgn", tags)
    return tags_df.select("delivery_id", *tags).toDF(
        "delivery_id", "white", "black", "ply_text", "result"
    )


EXTRACT_TAGS_SQL = f"""
SELECT delivery_id, white, black, {sql.tag("pgn", "PlyCount")} AS ply_text, result
FROM {sql.DELIVERIES}"""


def clean_names(spark: SparkSession, tables: str) -> DataFrame:
    """Extract a player name from each line containing `White `, as the legacy finished-game rates job does."""
    lines = filters.filter_contains(
        read_table(spark, tables, "pgn_lines"), "value", ["White "]
    )
    return text.clean_names(lines, "value", "White").select(
        "file_name", "line_no", "player"
    )


CLEAN_NAMES_SQL = r"""
SELECT file_name, line_no, translate(replace(
    regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'White ', ''), '"[]', '') AS player
FROM pgn_lines WHERE contains(value, 'White ')"""


def classify_result(spark: SparkSession, tables: str) -> DataFrame:
    """Map each game's result to the outcome used by the share report."""
    classified_df = games.classify_result(read_table(spark, tables, "games"))
    return classified_df.select("game_no", "result", "outcome")


CLASSIFY_RESULT_SQL = f"""
SELECT game_no, result, {sql.OUTCOME} AS outcome FROM games WHERE {sql.COUNTABLE}"""


def player_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each player's score in every finished game."""
    return sides.player_scores(read_table(spark, tables, "games")).select(
        "game_no", *SIDE_KEYS, "score"
    )


PLAYER_SCORES_SQL = (
    f"SELECT game_no, player, color, score FROM {_SIDES} WHERE {sql.FINISHED}"
)


def games_played(spark: SparkSession, tables: str) -> DataFrame:
    """Count games per player and color, including unfinished games."""
    return sides.games_played(read_table(spark, tables, "games"))


GAMES_PLAYED_SQL = f"SELECT player, color, n_games AS games FROM {_TALLY}"


def player_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Add the report key for each player and color to the game counts."""
    return sides.player_keys(games_played(spark, tables))


PLAYER_KEYS_SQL = f"SELECT *, player || ' ' || color AS key FROM ({GAMES_PLAYED_SQL})"


def count_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Count games per site and event type."""
    return aggregates.count_by_key(
        read_table(spark, tables, "games"), ["site", "event"]
    )


COUNT_BY_KEY_SQL = "SELECT site, event, count(*) AS n FROM games GROUP BY 1, 2"


def share_of_total(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the percentage of games played at each time control."""
    return aggregates.share_of_total(
        read_table(spark, tables, "games"), ["time_control"], scale=100
    )


SHARE_OF_TOTAL_SQL = """
SELECT time_control, count(*) AS n, count(*) * 100 / sum(count(*)) OVER () AS share
FROM games GROUP BY 1"""


def tally_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Count games, wins, losses and draws per player and color."""
    return aggregates.tally_scores(_load_player_outcomes(spark, tables), SIDE_KEYS)


TALLY_SCORES_SQL = f"SELECT * FROM {_TALLY}"


def sum_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Sum each player's per-game (win, loss, draw) vectors element-wise across both colors."""
    vectors_df = _load_player_outcomes(spark, tables).withColumn(
        "record", array("win", "loss", "draw")
    )
    count_cols = [
        get("record", index).alias(name)
        for index, name in enumerate(aggregates.SCORE_COUNTS)
    ]
    return aggregates.sum_vectors(vectors_df, ["player"], "record").select(
        "player", *count_cols
    )


SUM_VECTORS_SQL = f"""
SELECT * EXCLUDE (n_games) FROM (SELECT player, {sql.SCORE_COUNTS} FROM {_SIDES} GROUP BY 1)"""


def attach_total(spark: SparkSession, tables: str) -> DataFrame:
    """Join the game counts per outcome with the grand total used to compute their shares."""
    outcome_counts = count_by_outcome(read_table(spark, tables, "games"))
    return joins.attach_total(
        outcome_counts, outcome_counts.agg(F.sum("n").alias("total"))
    )


ATTACH_TOTAL_SQL = f"""
SELECT {sql.OUTCOME} AS outcome, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
FROM games WHERE {sql.COUNTABLE} GROUP BY 1"""


def attach_key_total(spark: SparkSession, tables: str) -> DataFrame:
    """Count games per player, color and result, and join the total per player and color."""
    counts = checkpoint(
        aggregates.count_by_key(
            _load_player_outcomes(spark, tables), [*SIDE_KEYS, "result"]
        )
    )
    return joins.attach_key_total(
        counts, counts.groupBy(*SIDE_KEYS).agg(F.sum("n").alias("games")), SIDE_KEYS
    )


ATTACH_KEY_TOTAL_SQL = f"""
SELECT player, color, result, count(*) AS n,
    (sum(count(*)) OVER (PARTITION BY player, color))::BIGINT AS games
FROM {_SIDES} GROUP BY 1, 2, 3"""


def counts_to_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute unrounded win, loss and draw rates per player and color."""
    unrounded_rates = rates.counts_to_rates(
        tally_scores(spark, tables), denominator="n_games"
    )
    return unrounded_rates.select(*SIDE_KEYS, *rates.RATE_COLUMNS)


COUNTS_TO_RATES_SQL = f"SELECT * FROM {_RATES}"


def round_half_up(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rates per player and color, rounded half-up to two decimal places."""
    return rates.round_half_up(counts_to_rates(spark, tables), rates.RATE_COLUMNS)


ROUND_HALF_UP_SQL = f"SELECT player, color, {sql.rates(sql.half_up)} FROM {_TALLY}"


def format_decimals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the percentage of games per time control, formatted as in the ply distribution report."""
    return rates.format_decimals(
        share_of_total(spark, tables), ["share"], places=4, suffix="%"
    )


FORMAT_DECIMALS_SQL = f"""
SELECT time_control, n, {sql.format_decimal("share", 4)} || '%' AS share FROM ({SHARE_OF_TOTAL_SQL})"""


def render_report(spark: SparkSession, tables: str) -> DataFrame:
    """Render player rates from the typed table as report keys and values."""
    return reports.render_report(
        player_rates(read_table(spark, tables, "games")), "rates"
    )


RENDER_REPORT_SQL = f"""
SELECT key, concat_ws(' ', {sql.format_decimal("win_rate")}, {sql.format_decimal("loss_rate")},
    {sql.format_decimal("draw_rate")}) AS value
FROM {_REPORTED_RATES}"""


def sort_text_key(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ply count histogram with row positions in lexicographic report order (118 before 37)."""
    path = new_scratch_path(spark, "histogram")
    histogram = ply_counts(read_table(spark, tables, "games"))
    write_ordered(ordering.sort_text_key(histogram, "ply_count"), path)
    return read_ordered(spark, path).select("position", "ply_count", "n")


SORT_TEXT_KEY_SQL = """
SELECT row_number() OVER (ORDER BY ply_count::VARCHAR) AS position, ply_count, count(*) AS n
FROM games WHERE ply_count >= 0 GROUP BY ply_count"""


def write_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write player rates from the typed table to a text report and read it back."""
    path = new_scratch_path(spark, "player-rates")
    report_sink.write_report(render_report(spark, tables), path)
    return scan_report(spark, path, "rates")


WRITE_REPORT_SQL = rf"""
SELECT split_part(regexp_replace(key, '[\r\n]', ' ', 'g'), chr(9), 1) AS report_key,
    NOT contains(key, chr(9)) AS valid, if(valid, win_rate, NULL) AS win_rate,
    if(valid, loss_rate, NULL) AS loss_rate, if(valid, draw_rate, NULL) AS draw_rate
FROM {_REPORTED_RATES}"""
