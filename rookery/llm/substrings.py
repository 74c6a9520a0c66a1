"""Substring deduplication: remove long passages seen in earlier documents, using sharded Aho-Corasick.

Scanning every document in every shard would cost the corpus size times the number of shards. Instead,
identical windows share an anchor, which is used as the partition key to route them to a single shard:

1. Split each document into runs of consecutive windows with the same anchor. Runs whose anchor appears in
   only one document cannot be duplicates; the rest are candidate segments (the `stretch` column).
2. Deduplicate the segments. Each shard verifies which passages repeat across its segments, compiles
   them into an automaton, and scans the segments with it.
3. Map the matches back to documents and remove them from all but the earliest document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from rookery.llm.batches import row_slices
from rookery.llm.corpus import (
    NumberedDocuments,
    restore_document_columns,
    join_on_row_id,
    bind_once,
    shard_count,
    extract_words,
)
from rookery.llm.passages import HITS_SCHEMA, RUNS_SCHEMA, anchor_runs, match_shard
from rookery.operators.columns import with_columns_evaluated_once
from rookery.operators.joins import attach_key_total
from rookery.storage.scratch import Workspace, store

SHARD_BYTES = 4 * 1024 * 1024
HOT_ANCHOR_RUNS = 10_000
# Matches a word and its trailing whitespace, plus leading whitespace for the first word.
PADDED_WORD_PATTERN = r"\G[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"


def dedup_substrings(
    docs: DataFrame, window: int = 50, hot_anchor_runs: int = HOT_ANCHOR_RUNS
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalisation, always against the original
    input. Returns every input row with its remaining `text`, the `removed` spans as word positions
    (0-based, end exclusive), and the word count `n_removed`. Retained words keep their trailing whitespace.
    `hot_anchor_runs` is a skew threshold: it affects partitioning only, not the result.

    Null, empty and short texts are unchanged, as are passages repeated only within one document. Rows
    with the same `doc_id` are not deduplicated against each other, so duplicate rows get the same
    result. Rows with a null id are kept but excluded from matching. Empty input gives empty output.
    Other columns pass through; existing `removed` and `n_removed` columns are overwritten.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    numbered = NumberedDocuments(docs)
    texts = numbered.texts.filter(col("doc_id").isNotNull())
    with Workspace(docs.sparkSession, "substrings") as workspace:
        candidates = _find_candidate_runs(texts, window, hot_anchor_runs, workspace)
        total_bytes = F.sum(octet_length("stretch"))
        segments, metrics = workspace.measure(
            _extract_run_words(texts, candidates, window), "stretches", size=total_bytes
        )
        n_shards = shard_count(docs.sparkSession, metrics.size, SHARD_BYTES)
        hits = workspace.store(_match_passages(segments, n_shards, window), "hits")
        removals = store(_duplicate_spans(segments, hits), "removals")

    def remove_spans(words: Column) -> Column:
        starts = array_prepend("removed.end", lit(0).cast("long"))
        ends = array_append("removed.start", size(words).cast("long"))
        retained_slices = zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return array_join(flatten(retained_slices), "")

    text = col("doc.text")
    removed = coalesce("removed", array())
    deduped_text = bind_once(
        regexp_extract_all(text, lit(PADDED_WORD_PATTERN), 0), remove_spans
    )
    return restore_document_columns(
        numbered.joined(removals),
        text=when(col("removed").isNull(), text).otherwise(deduped_text),
        removed=removed,
        n_removed=aggregate(
            removed,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    )


def _find_candidate_runs(
    texts: DataFrame, window: int, hot_anchor_runs: int, workspace: Workspace
) -> DataFrame:
    """Return each document's `runs` of windows whose anchor also occurs in another document."""
    all_runs = texts.mapInArrow(
        lambda batches: (anchor_runs(batch, window) for batch in row_slices(batches)),
        RUNS_SCHEMA,
    )
    with Workspace(texts.sparkSession, "anchors") as anchor_workspace:
        runs = anchor_workspace.store(all_runs, "runs")
        is_shared = F.min("doc_id") < F.max("doc_id")
        anchors = runs.groupBy("anchor").agg(
            count("*").alias("n_runs"), is_shared.alias("is_shared")
        )
        shared_anchors = anchor_workspace.store(
            anchors.filter("is_shared").drop("is_shared"), "shared"
        )
        run = struct(
            "anchor",
            "start",
            "n_windows",
            (col("n_runs") > hot_anchor_runs).alias("is_hot"),
        )
        candidates = attach_key_total(runs, shared_anchors, ["anchor"])
        return workspace.store(
            candidates.groupBy("row_id").agg(collect_list(run).alias("runs")),
            "suspects",
        )


def _extract_run_words(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract the text segment of each run, with the `route` key that determines its shard.

    At the boundaries of a very common passage, one anchor can have arbitrarily many distinct segments.
    To avoid skew, runs with such a hot anchor are split into single windows, each routed by its own hash.
    """
    tokenized = with_columns_evaluated_once(
        join_on_row_id(texts, candidates), {"words": extract_words("text")}
    )
    runs = tokenized.select("row_id", "doc_id", "words", inline("runs"))
    is_hot = col("is_hot")
    last_start = col("start") + col("n_windows") - 1
    starts = when(is_hot, sequence("start", last_start)).otherwise(array("start"))
    length = when(is_hot, window).otherwise(col("n_windows") + window - 1)
    segment = array_join(F.slice("words", col("start") + 1, length), " ")
    segments = runs.withColumn("start", explode(starts)).withColumn("stretch", segment)
    shard_key = when(is_hot, xxhash64("stretch")).otherwise(col("anchor"))
    digest = unhex(sha2("stretch", 256))
    return segments.select(
        "row_id",
        "doc_id",
        "start",
        "stretch",
        shard_key.alias("route"),
        digest.alias("digest"),
    )


def _match_passages(segments: DataFrame, n_shards: int, window: int) -> DataFrame:
    """Find the repeated passages (`hits`) in each distinct segment."""
    distinct_segments = segments.groupBy("route", "digest", "stretch").agg(
        count("*").alias("n_uses"),
        F.min("doc_id").cast("long").alias("first_doc"),
        F.max("doc_id").cast("long").alias("last_doc"),
    )
    shards = distinct_segments.withColumn(
        "route", pmod(xxhash64("route"), lit(n_shards))
    ).groupBy("route")
    return shards.applyInArrow(lambda shard: match_shard(shard, window), HITS_SCHEMA)


def _duplicate_spans(segments: DataFrame, hits: DataFrame) -> DataFrame:
    """Merge each document's hits that first occur in an earlier document into sorted `removed` spans."""
    occurrences = attach_key_total(
        segments.select("row_id", "doc_id", "start", "digest"), hits, ["digest"]
    )
    duplicates = occurrences.select("row_id", "doc_id", "start", inline("hits")).filter(
        "owner < doc_id"
    )
    start = col("start") + col("offset")
    bounds = array(
        *(sort_array(collect_list(bound)) for bound in (start, start + col("length")))
    )

    def merge_intervals(bounds: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
        starts, ends = bounds[0], bounds[1]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(get(ends, i - 1) < pos, lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return duplicates.groupBy("row_id").agg(
        bind_once(bounds, merge_intervals).alias("removed")
    )
