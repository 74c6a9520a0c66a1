"""Conversion between typed results and report lines: a key, a tab and the measures."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    instr,
    lit,
    regexp_extract_all,
    substr,
    substring_index,
    when,
)

from rookery.operators.columns import with_columns_evaluated_once
from rookery.operators.rates import RATE_COLUMNS, format_decimals


class ReportLayout(NamedTuple):
    """Output format of a report's measures. Without `places`, fractions render as `1.0` or `0.25`."""

    measures: tuple[str, ...]
    separator: str = " "
    places: int | None = None
    suffix: str = ""


LAYOUTS = {
    "count": ReportLayout(("n",)),
    "share": ReportLayout(("n", "share"), places=2),
    "rates": ReportLayout(RATE_COLUMNS, places=2),
    "rates_tabbed": ReportLayout(RATE_COLUMNS, separator="\t"),
    "percent": ReportLayout(("pct",), places=4, suffix="%"),
}
MEASURES = ("n", "share", *RATE_COLUMNS, "pct")

_COUNT_PATTERN = "[0-9]{1,10}"
_FRACTION_PATTERN = rf"{_COUNT_PATTERN}(?:\.[0-9]++)?"


def render_report(df: DataFrame, layout: str) -> DataFrame:
    """Format a result as `key` and `value`. The key is the non-measure columns joined by spaces."""
    measures, separator, places, suffix = LAYOUTS[layout]
    keys = [name for name in df.columns if name not in measures]
    if places is not None:
        df = format_decimals(
            df, [name for name in measures if name != "n"], places, suffix
        )
    return df.select(
        concat_ws(" ", *keys).alias("key"),
        concat_ws(separator, *measures).alias("value"),
    )


def _matches_layout(line: Column, layout: ReportLayout) -> Column:
    pattern = layout.separator.join(
        _COUNT_PATTERN if name == "n" else _FRACTION_PATTERN for name in layout.measures
    )
    return line.rlike(rf"\A[^\t]*+\t{pattern}{layout.suffix}\z")


def _parse_measure(name: str) -> Column:
    candidates = [
        when(col("layout") == layout_name, get("_numbers", layout.measures.index(name)))
        for layout_name, layout in LAYOUTS.items()
        if name in layout.measures
    ]
    return coalesce(*candidates).try_cast("bigint" if name == "n" else "double")


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Parse rows of `layout` and `value`, adding `report_key`, `valid` and every measure.

    The key ends at the first tab. A line is valid if the remainder matches its layout exactly.
    A measure is null if the line is invalid or its layout does not include that measure.
    """
    line = col("value")
    tab_pos = instr(line, "\t")
    checks = [
        when(col("layout") == name, _matches_layout(line, layout))
        for name, layout in LAYOUTS.items()
    ]
    validated = with_columns_evaluated_once(
        lines,
        {
            "report_key": when(tab_pos > 0, substring_index(line, "\t", 1)),
            "valid": coalesce(*checks, lit(False)),
        },
    )
    numbers = when(
        col("valid"), regexp_extract_all(substr(line, tab_pos), lit("[0-9.]+"), 0)
    )
    parsed = validated.withColumn("_numbers", numbers)
    return parsed.withColumns({name: _parse_measure(name) for name in MEASURES}).drop(
        "_numbers"
    )
