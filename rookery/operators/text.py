"""Operators that tokenize, split and parse a text column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    translate,
)

from rookery.functions.pgn import extract_tag_value
from rookery.functions.text import first_match, lines_of, trim_blanks, words
from rookery.operators.columns import with_columns_evaluated_once


def _other_columns(df: DataFrame, col: str) -> list[str]:
    return [name for name in df.columns if name != col]


def tokenize(df: DataFrame, col: str) -> DataFrame:
    """Replace `col` with one row per whitespace-delimited `token`."""
    return df.select(
        *_other_columns(df, col), explode(words(F.col(col))).alias("token")
    )


def tokenize_delimited(
    df: DataFrame, col: str, delimiters: str, keep: bool = True
) -> DataFrame:
    """Replace `col` with one row per `pos` and `token`, splitting on each character in `delimiters`.

    If `keep` is true, each delimiter is also emitted as a token. Tokens are never empty.
    """
    escaped_chars = "".join(f"\\x{{{ord(char):x}}}" for char in delimiters)
    pattern = (
        f"[{escaped_chars}]|[^{escaped_chars}]+" if keep else f"[^{escaped_chars}]+"
    )
    tokens = regexp_extract_all(col, lit(pattern), 0)
    return df.select(*_other_columns(df, col), posexplode(tokens).alias("pos", "token"))


def split_lines(df: DataFrame, col: str) -> DataFrame:
    """Replace `col` with one row per `pos` and `line`, splitting on LF and dropping trailing empty lines."""
    return df.select(
        *_other_columns(df, col), posexplode(lines_of(F.col(col))).alias("pos", "line")
    )


def extract_tags(
    df: DataFrame,
    col: str,
    tags: Sequence[str],
    patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a column named after each tag, containing its first value or null if the tag is absent.

    `patterns` overrides the default tag parsing with one regex per tag, whose first group captures the value.
    """
    text = F.col(col)
    values = {
        tag: (
            first_match(text, patterns[tag], 1)
            if patterns
            else extract_tag_value(text, tag)
        )
        for tag in tags
    }
    return with_columns_evaluated_once(df, values)


def clean_names(df: DataFrame, col: str, tag: str) -> DataFrame:
    """Add `player` by trimming the line and removing every `<tag> `, double quote and square bracket.

    This matches the lenient parsing of the legacy reports; it does not validate that the line is a tag line.
    """
    untagged = replace(trim_blanks(F.col(col)), lit(f"{tag} "))
    return df.withColumn("player", translate(untagged, '"[]', ""))
