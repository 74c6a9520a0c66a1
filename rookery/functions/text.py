"""Expressions for processing plain text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    when,
)

# Word delimiters. Vertical tab and Unicode spaces are excluded.
WHITESPACE = " \t\n\r\f"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def words(text: Column) -> Column:
    """Split `text` into whitespace-delimited tokens, preserving order."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)


def lines_of(text: Column) -> Column:
    """Split `text` on LF, dropping trailing empty lines."""
    trimmed = rtrim(text, lit("\n"))
    return when(trimmed == "", array()).otherwise(split(trimmed, "\n"))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return when(text.contains("\r"), normalized).otherwise(text)


def replace_line_breaks(text: Column) -> Column:
    """Replace each CR and LF with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def count_line_feeds(text: Column) -> Column:
    """Count the LF characters in `text`."""
    return array_size(split(text, "\n")) - 1


def trim_blanks(text: Column) -> Column:
    """Remove spaces and ASCII control characters (all up to U+0020) from both ends."""
    return regexp_replace(text, r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z", "")


def first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first Java regex match. Return null, not an empty string, if none matches."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def first_contained(text: Column, substrings: Sequence[str]) -> Column:
    """Return the first of `substrings`, in list order, that occurs in `text`, or null if none does."""
    matches = [when(text.contains(substring), substring) for substring in substrings]
    return coalesce(*matches, lit(None).cast("string"))
