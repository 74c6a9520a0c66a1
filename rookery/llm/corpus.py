"""Shared helpers for the corpus operators: tokenization and unique row ids."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    monotonically_increasing_id,
    rlike,
    spark_partition_id,
    split,
    struct,
)

from rookery.storage.scratch import Workspace, store

MAX_BROADCAST_IDS = 2_000_000
STANDARD_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def extract_words(text: Column | str) -> Column:
    """Split a text into words on ASCII whitespace. A null text yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), WHITESPACE_PATTERN), "")


def normalized_words(text: Column | str) -> Column:
    """Split a text into lowercase alphanumeric tokens, dropping whitespace and punctuation."""
    return array_remove(
        split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{M}\p{N}]+"), ""
    )


def has_normalized_words(text: Column | str) -> Column:
    """Check whether a text has any `normalized_words`. Usually short-circuits at the first letter."""
    word_char = lit(r"[\p{L}\p{M}\p{N}]")
    return rlike(text, word_char) | rlike(lower(text), word_char)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inlined in a lambda, it would run once per element."""
    return F.transform(array(value), func)[0]


def shard_count(spark: SparkSession, total_size: int | None, shard_size: int) -> int:
    """Return a shard count that targets `shard_size`, with at least two shards per shuffle partition."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil((total_size or 0) / shard_size), 2 * n_partitions)


class NumberedDocuments:
    """Documents keyed by a unique, non-null `row_id` that increases with `doc_id`.

    If `doc_id` is unique and non-null, it is used directly. Otherwise a copy with a surrogate key is
    materialized, with null ids sorted last and duplicate ids ordered by text.

    `texts` contains `row_id`, `doc_id`, `text` and the `derived` columns.
    """

    def __init__(self, docs: DataFrame, **derived: Column):
        rows = docs.select(
            struct("*").alias("doc"),
            *(value.alias(name) for name, value in derived.items()),
        )
        if docs.agg(count("*") == count_distinct("doc_id")).first()[0]:
            self._rows = rows.withColumn("row_id", col("doc.doc_id").cast("long"))
        else:
            # The last sort key reduces skew by letting heavily duplicated rows span several partitions.
            salted = rows.withColumn("origin", spark_partition_id())
            ordered = salted.orderBy(
                asc_nulls_last("doc.doc_id"), "doc.text", "origin"
            ).drop("origin")
            self._rows = store(
                ordered.withColumn("row_id", monotonically_increasing_id()), "numbered"
            )
        self.texts = self._rows.select("row_id", "doc.doc_id", "doc.text", *derived)

    def joined(self, results: DataFrame) -> DataFrame:
        """Left join every input row, held in the `doc` struct, to `results` on `row_id`."""
        return join_on_row_id(self._rows.select("row_id", "doc"), results, "left")


def join_on_row_id(
    texts: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join narrow results to texts on `row_id`, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(results.hint("shuffle_hash"), "row_id", how)


def fetch_texts(
    texts: DataFrame, requests: DataFrame, workspace: Workspace
) -> DataFrame:
    """Inner join texts to `requests`. If the ids fit in a broadcast, only matching texts are shuffled."""
    requests, stats = workspace.measure(requests, "requests")
    if stats.rows <= MAX_BROADCAST_IDS:
        texts = texts.join(broadcast(requests.select("row_id")), "row_id", "semi")
    return join_on_row_id(texts, requests)


def restore_document_columns(rows: DataFrame, **added: Column) -> DataFrame:
    """Unpack the `doc` struct into the input columns, appending `added` or replacing same-named columns.

    Nesting the input in a struct prevents name collisions with an operator's intermediate columns.
    """
    names = [
        name
        for name in rows.schema["doc"].dataType.names
        if name in added or name.lower() not in added
    ]
    columns = {name: col("doc")[name] for name in names} | added
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return its rows with exactly the columns of `docs`.

    `transform` can read and modify the standard columns. Others pass through unchanged, whatever it adds.
    """
    standard = [name for name in docs.columns if name in STANDARD_COLUMNS]
    extras = [col(f"`{name}`") for name in docs.columns if name not in standard]
    result = transform(
        docs.select(*standard, *([struct(*extras).alias("extras")] if extras else []))
    )
    columns = (
        col(name) if name in standard else col("extras")[name] for name in docs.columns
    )
    return result.select(*columns).toDF(*docs.columns)
