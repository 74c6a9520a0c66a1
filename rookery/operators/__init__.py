"""Reusable table operators. Each takes DataFrames and returns DataFrames."""

from rookery.operators.aggregates import (
    count_by_key,
    count_matches,
    share_of_total,
    sum_vectors,
    tally_scores,
    top_per_group,
)
from rookery.operators.assembly import assemble_games
from rookery.operators.filters import filter_contains, filter_equals, filter_regex
from rookery.operators.games import classify_result, parse_games, split_malformed
from rookery.operators.joins import attach_key_total, attach_total
from rookery.operators.ordering import carry_forward, sort_numeric_key, sort_text_key
from rookery.operators.rates import (
    counts_to_rates,
    format_decimals,
    round_half_even,
    round_half_up,
)
from rookery.operators.reports import parse_report_lines, render_report
from rookery.operators.runs import longest_runs
from rookery.operators.sides import (
    games_played,
    player_keys,
    player_outcomes,
    player_scores,
)
from rookery.operators.text import (
    clean_names,
    extract_tags,
    split_lines,
    tokenize,
    tokenize_delimited,
)

__all__ = [
    "assemble_games",
    "attach_key_total",
    "attach_total",
    "carry_forward",
    "classify_result",
    "clean_names",
    "count_by_key",
    "count_matches",
    "counts_to_rates",
    "extract_tags",
    "filter_contains",
    "filter_equals",
    "filter_regex",
    "format_decimals",
    "games_played",
    "longest_runs",
    "parse_games",
    "parse_report_lines",
    "player_keys",
    "player_outcomes",
    "player_scores",
    "render_report",
    "round_half_even",
    "round_half_up",
    "share_of_total",
    "sort_numeric_key",
    "sort_text_key",
    "split_lines",
    "split_malformed",
    "sum_vectors",
    "tally_scores",
    "tokenize",
    "tokenize_delimited",
    "top_per_group",
]
