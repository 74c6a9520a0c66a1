"""Learn markers (words and word stems that indicate a defect) from labelled examples.

A stem aggregates counts across all forms of a word and also matches forms unseen in training. This
matters for inflected languages, where a small labelled set contains each form at most once.
"""

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    lit,
    ln,
    max_by,
    regexp_extract_all,
    size,
    struct,
    substring,
    when,
    zeroifnull,
)

from rookery.storage.scratch import Workspace

MAX_MARKERS = 500
STEM_LENGTHS = range(3, 9)
# Suffix for markers that match whole words only. It never occurs inside a word.
WORD_END = "$"
# Minimum support (count and fraction of defective examples) and precision for a marker.
MIN_DOCS = 2
MIN_SHARE = 0.005
MIN_PRECISION = 0.75
# Lower than MIN_PRECISION because a stem may still qualify once a clean example is held out.
MIN_CANDIDATE_PRECISION = 0.5


def marked_words(markers: Iterable[str]) -> Column:
    """Return the words in `vocabulary` that start with a marker. Words and markers must be alphanumeric."""
    by_initial = itertools.groupby(sorted(markers), key=lambda marker: marker[0])
    branches = (
        f"{initial}(?:{'|'.join(marker[1:] for marker in group)})"
        for initial, group in by_initial
    )
    pattern = "|".join(branches).replace(WORD_END, r"(?!\S)") or "(?!)"
    return regexp_extract_all(
        concat_ws(" ", lit(""), "vocabulary"), lit(rf" ((?:{pattern})\S*)"), 1
    )


def learn_markers(
    examples: DataFrame, workspace: Workspace
) -> tuple[tuple[str, ...], DataFrame]:
    """Return up to `MAX_MARKERS` markers, and the examples with their matching word count, `n_markers`.

    `examples` is a bounded sample with a unique `example_id`, distinct words in `vocabulary`, and a
    `target` from 0 (clean) to 1 (defective). A marker's likelihood ratio against the base rate must be at
    least the number of stems tested. `n_markers` is computed leave-one-out; otherwise target leakage
    would make spurious markers look perfectly predictive.
    """
    n_words = size("vocabulary")
    target = col("target")
    totals = (zeroifnull(F.sum(term)) for term in (target, target * n_words, n_words))
    n_defective, total_hits, total_count = examples.agg(*totals).first()
    base_rate = (total_hits + 0.5) / (total_count + 1)
    stems, metrics = workspace.measure(_stem_counts(examples), "stems")
    min_llr = math.log(metrics.rows + 1)

    def is_marker(count: Column, hits: Column, n_docs: Column) -> Column:
        has_support = n_docs >= max(MIN_DOCS, MIN_SHARE * n_defective)
        is_precise = hits >= max(MIN_PRECISION, base_rate) * count
        return (
            has_support
            & is_precise
            & (_log_likelihood_ratio(count, hits, base_rate) >= min_llr)
        )

    count = col("uses")
    hits = col("hits")
    n_docs = col("n_docs")
    eligible = stems.filter(
        (hits >= MIN_CANDIDATE_PRECISION * count)
        & (hits * -math.log(base_rate) >= min_llr)
    )
    candidates = (
        _most_specific_stems(eligible).orderBy(desc("hits"), "stem").limit(MAX_MARKERS)
    )
    matches = workspace.store(_occurrences(examples, candidates), "occurrences")
    markers = (
        matches.filter(is_marker(count, hits, n_docs))
        .select("stem")
        .distinct()
        .collect()
    )

    n_held_out = size("words")
    leave_one_out = matches.filter(
        is_marker(count - n_held_out, hits - n_held_out * target, n_docs - target)
    )
    n_markers = size(array_distinct(flatten(collect_list("words")))).alias("n_markers")
    with_counts = examples.join(
        leave_one_out.groupBy("example_id").agg(n_markers), "example_id", "left"
    )
    return tuple(sorted(row.stem for row in markers)), with_counts.fillna(
        0, "n_markers"
    )


def _with_stems(words: DataFrame) -> DataFrame:
    full_word = concat("word", lit(WORD_END))
    stems = array(
        full_word, *(substring(full_word, 1, length) for length in STEM_LENGTHS)
    )
    return words.withColumn("stem", explode(array_distinct(stems)))


def _stem_counts(examples: DataFrame) -> DataFrame:
    """Count each recurring `stem` across all example vocabularies (`uses`) and defective ones (`hits`).

    `first` and `last` are the lexicographic min and max of the stem's words in defective examples, and
    `top_hits` is the highest hit count of any single word.
    """
    exploded = examples.select(explode("vocabulary").alias("word"), "target")
    word_counts = exploded.groupBy("word").agg(
        F.count("*").alias("uses"), F.sum("target").alias("hits")
    )
    sums = (F.sum(name).alias(name) for name in ("uses", "hits"))
    hit_word = when(col("hits") > 0, col("word"))
    bounds = F.min(hit_word).alias("first"), F.max(hit_word).alias("last")
    top_hits = F.max("hits").alias("top_hits")
    return (
        _with_stems(word_counts)
        .groupBy("stem")
        .agg(*sums, *bounds, top_hits)
        .filter("uses > 1")
    )


def _most_specific_stems(stems: DataFrame) -> DataFrame:
    """Drop stems that overgeneralize, so that `worthless` does not produce a marker matching `work`.

    A stem that gets most of its hits from one word is dropped in favour of that word. Among stems that
    match the same defective words, only the longest is kept.
    """
    eligible = stems.filter(
        col("stem").endswith(WORD_END) | (2 * col("top_hits") <= col("hits"))
    )
    longest = max_by(struct("stem", "uses", "hits"), F.length("stem")).alias("longest")
    return eligible.groupBy("first", "last").agg(longest).select("longest.*")


def _occurrences(examples: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the matching `words` per example and candidate stem, with its defective document count `n_docs`."""
    words = marked_words(row.stem for row in candidates.collect())
    word_stems = _with_stems(
        examples.select("example_id", "target", explode(words).alias("word"))
    )
    joined = word_stems.join(broadcast(candidates), "stem")
    matches = joined.groupBy(*joined.drop("word").columns).agg(
        collect_list("word").alias("words")
    )
    return matches.withColumn(
        "n_docs", F.sum("target").over(Window.partitionBy("stem"))
    )


def _log_likelihood_ratio(count: Column, hits: Column, base_rate: float) -> Column:
    """Return the binomial log-likelihood ratio of a stem's observed hit rate against `base_rate`."""

    def llr_term(observed: Column, rate: float) -> Column:
        return zeroifnull(observed * (ln(observed) - ln(count * rate)))

    return llr_term(hits, base_rate) + llr_term(count - hits, 1 - base_rate)
