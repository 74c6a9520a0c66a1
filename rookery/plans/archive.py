"""Search and profiling queries over raw archive rows of `file_name`, `line_no` and `value`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    min_by,
    regexp_extract,
    struct,
    substr,
    substring_index,
    when,
)

from rookery.functions.pgn import TAG
from rookery.functions.text import first_contained, first_match
from rookery.operators.aggregates import count_matches
from rookery.operators.filters import filter_regex
from rookery.operators.games import parse_games
from rookery.operators.ordering import carry_forward
from rookery.plans.legacy import LEGACY_PATTERNS

_TAG_LINE_PATTERN = rf"\A{TAG}"


def search_lines(
    lines: DataFrame,
    pattern: str,
    substrings: Sequence[str],
    exact_values: Sequence[str],
) -> DataFrame:
    """Run three searches in one pass, returning one row per line and matching `search`.

    `matched` is the leftmost regex match for `pattern`, the first of `substrings` found (in list order)
    for `contains`, or the whole line for `equals` if it is one of `exact_values`.
    """
    line = col("value")
    searches = {
        "pattern": first_match(line, pattern),
        "contains": first_contained(line, substrings),
        "equals": when(line.isin(list(exact_values)), line),
    }
    matches = [
        struct(lit(name).alias("search"), expr.alias("matched"))
        for name, expr in searches.items()
    ]
    return lines.select("file_name", "line_no", inline(array(*matches))).dropna(
        subset="matched"
    )


def legacy_matches_per_file(lines: DataFrame) -> DataFrame:
    """Count the lines matching each legacy pattern per file. Unequal counts indicate inaccurate reports."""
    tag_by_column = {
        "white_lines": "White",
        "black_lines": "Black",
        "result_lines": "Result",
        "ply_lines": "PlyCount",
    }
    conditions = {
        name: col("value").rlike(LEGACY_PATTERNS[tag])
        for name, tag in tag_by_column.items()
    }
    return count_matches(lines, {"n_lines": lit(True), **conditions}, ["file_name"])


def tag_census(lines: DataFrame) -> DataFrame:
    """Count the lines, files, distinct values and empty values per `tag`, and find its most frequent value."""
    tags = filter_regex(lines, "value", _TAG_LINE_PATTERN).select(
        "file_name",
        substr(substring_index("value", " ", 1), lit(2)).alias("tag"),
        regexp_extract("value", _TAG_LINE_PATTERN, 2).alias("value"),
    )
    counts_by_value_or_file = tags.groupingSets(
        [["tag", "value"], ["tag", "file_name"]], "tag", "value", "file_name"
    ).agg(count("*").alias("n"))
    value, n = col("value"), col("n")
    return counts_by_value_or_file.groupBy("tag").agg(
        F.sum(when(value.isNotNull(), n)).alias("n_lines"),
        count("file_name").alias("n_files"),
        count(value).alias("n_values"),
        F.sum(when(value == "", n).otherwise(0)).alias("n_empty"),
        min_by(value, when(value.isNotNull(), struct(-n, value))).alias("top_value"),
    )


def attach_players_to_results(lines: DataFrame) -> DataFrame:
    """Return each Result tag line with the White and Black names forward-filled within its file."""
    columns = ["white", "black", "result"]
    tag_lines = filter_regex(lines, "value", r'\A\[(?:White|Black|Result) "')
    tags = parse_games(tag_lines, "value", columns).select(
        "file_name", "line_no", *columns
    )
    filled = carry_forward(tags, ["white", "black"], ["file_name"], ["line_no"])
    return filled.filter(col("result").isNotNull())
