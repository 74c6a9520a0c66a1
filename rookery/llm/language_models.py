"""Language models backed by distributed count tables, and document scoring with them.

A model maps a text to *keys* (byte n-grams or words) and assigns each key a log probability. Key counts
are pre-aggregated per batch before the shuffle. For scoring, a bounded set of the most frequent keys
is broadcast and the rest are looked up with a join, so every key gets its exact score.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from rookery.llm.batches import to_list_array, run_sums, split_words, text_slices
from rookery.llm.context_tree import (
    BRANCH_DEPTH,
    END_MARKER,
    TreeLevel,
    bit_probabilities,
    branch_levels,
    byte_grams,
    parent_level,
    weighted_level,
)
from rookery.llm.corpus import restore_document_columns, shard_count
from rookery.operators.joins import attach_key_total
from rookery.storage.scratch import Workspace, store

MAX_BROADCAST_BYTES = 24 * 1024 * 1024
SCORE_AND_OFFSET_BYTES = 12
SHARD_GRAMS = 250_000
# Each branch is processed by a single task and holds at most 256 ** (depth - 1) n-grams.
MAX_DEPTH = 4


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    `keys` extracts the keys from a batch of texts. `counts` holds the training count `n` of each `key`,
    and `n_trained` is their sum. `price` takes a DataFrame of distinct keys and adds `score` (log10
    probability) and `known` (whether the key was seen in training).
    """

    keys: Callable[[pa.Array], pa.ListArray]
    counts: DataFrame
    n_trained: int
    price: Callable[[DataFrame], DataFrame]


def fit_context_tree(docs: DataFrame, depth: int = MAX_DEPTH) -> LanguageModel:
    """Fit a context-tree weighting model with `depth` bytes of context on each document's full `text`.

    Each text is encoded as its words, ASCII-lowercased, joined by single spaces and followed by an end
    marker, so a null or blank text is just that marker. Each byte is predicted from the training counts
    only. With no training data, every byte costs eight bits.
    """
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {BRANCH_DEPTH} to {MAX_DEPTH}")
    extract_keys = partial(byte_grams, depth=depth)
    counts, n_trained, n_grams = _count_keys(docs, extract_keys, "long")
    branch = shiftright("key", 8 * (depth - BRANCH_DEPTH)).bitwiseAND(
        256**BRANCH_DEPTH - 1
    )
    shard = pmod(
        xxhash64(branch), lit(shard_count(docs.sparkSession, n_grams, SHARD_GRAMS))
    )

    def group_by_shard(grams: DataFrame):
        return (
            grams.select("key", "n", shard).toDF("key", "n", "shard").groupBy("shard")
        )

    def compute_branch_roots(train: pa.Table) -> pa.Table:
        grams = train["key"].to_numpy()
        gram_counts = train["n"].to_numpy()
        roots_by_bit = (
            branch_levels(grams, gram_counts, depth, bit)[-1] for bit in range(8)
        )
        roots = TreeLevel(*map(np.concatenate, zip(*roots_by_bit)))
        columns = [roots.nodes >> 8, *roots.counts.T, roots.log_weighted]
        return pa.table(columns, names=["parent", "zeros", "ones", "log_weighted"])

    # The top two levels are safe to collect: at most 255 bit decisions times 256 bytes, plus 255 roots.
    roots = group_by_shard(counts).applyInArrow(
        compute_branch_roots,
        "parent long, zeros double, ones double, log_weighted double",
    )
    parents = (
        roots.groupBy("parent")
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
        .sort_by("parent")
    )
    nodes, zeros, ones, log_children = (column.to_numpy() for column in parents.columns)
    root_children = weighted_level(nodes, np.column_stack([zeros, ones]), log_children)
    top_levels = [root_children, parent_level(root_children)]

    def score_shard(query: pa.Table, train: pa.Table) -> pa.Table:
        keys = query["key"].to_numpy()
        grams = train["key"].to_numpy()
        gram_counts = train["n"].to_numpy()
        scores = np.zeros(len(keys))
        for bit in range(8):
            levels = [*branch_levels(grams, gram_counts, depth, bit), *top_levels]
            scores += np.log10(bit_probabilities(levels, keys, depth, bit))
        return pa.table(
            {
                "key": keys,
                "n": query["n"],
                "score": scores,
                "known": np.isin(keys, grams),
            }
        )

    def score_keys(query: DataFrame) -> DataFrame:
        cogrouped = group_by_shard(query).cogroup(group_by_shard(counts))
        return cogrouped.applyInArrow(
            score_shard, "key long, n long, score double, known boolean"
        )

    return LanguageModel(extract_keys, counts, n_trained, score_keys)


def fit_unigrams(docs: DataFrame) -> LanguageModel:
    """Fit a baseline unigram model with add-one (Laplace) smoothing.

    The keys of a text are its ASCII-lowercased words plus one end marker. All out-of-vocabulary words
    share one extra vocabulary entry.
    """
    counts, n_trained, vocab_size = _count_keys(docs, _words_with_end_marker, "string")

    def score_keys(query: DataFrame) -> DataFrame:
        joined = query.join(counts.toDF("key", "uses"), "key", "left")
        score = log10((zeroifnull("uses") + 1) / (n_trained + vocab_size + 1))
        return joined.select(
            "key", "n", score.alias("score"), col("uses").isNotNull().alias("known")
        )

    return LanguageModel(_words_with_end_marker, counts, n_trained, score_keys)


def score_documents(
    docs: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES, **models: LanguageModel
) -> DataFrame:
    """Replace `text` with one struct of scores per model, named after the model. Text is never shuffled.

    Each struct holds `score` (log10 probability of the whole text), `n_keys`, `n_known` (keys seen in
    training) and `bits_per_key` (for a context tree, the code length per byte).
    `broadcast_bytes` caps the broadcast size per model and does not affect the result.

    Null text is scored as an empty string. Rows are scored independently, so ids may be null or
    non-unique, duplicate rows are kept, and empty input gives empty output. Other columns pass through;
    a column with the same name as a model is overwritten.
    """
    passthrough = struct(
        *(col(f"`{name}`") for name in docs.drop("text").columns)
    ).alias("doc")
    sum_cols = [
        _frequent_key_sums(model, broadcast_bytes).alias(f"sums_{i}")
        for i, model in enumerate(models.values())
    ]
    with Workspace(docs.sparkSession, "scoring") as workspace:
        with_ids = docs.select(passthrough, *sum_cols).withColumn(
            "row_id", monotonically_increasing_id()
        )
        partial_scores = joined = workspace.store(with_ids, "frequent")
        score_cols = {}
        for i, (name, model) in enumerate(models.items()):
            frequent, rare = col(f"sums_{i}"), col(f"rare_{i}")
            occurrences = partial_scores.select(
                "row_id", explode(frequent["rare"]).alias("key")
            )
            rare_sums = _rare_key_sums(occurrences, model, workspace)
            joined = joined.join(
                rare_sums.toDF("row_id", f"rare_{i}"), "row_id", "left"
            )
            score, n_known = (
                frequent[field] + zeroifnull(rare[field])
                for field in ("score", "n_known")
            )
            bits = -score * math.log2(10) / frequent["n_keys"]
            fields = {
                "score": score,
                "n_keys": frequent["n_keys"],
                "n_known": n_known,
                "bits_per_key": bits,
            }
            score_cols[name] = struct(
                *(value.alias(field) for field, value in fields.items())
            )
        return store(restore_document_columns(joined, **score_cols), "scores")


def _words_with_end_marker(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts, lower=True)
    offsets = words.offsets.to_numpy()
    n_words = len(words.values)
    indices = np.insert(np.arange(n_words), offsets[1:], n_words)
    tokens = pa.concat_arrays([words.values, pa.array([END_MARKER])]).take(indices)
    return to_list_array(offsets + np.arange(len(offsets)), tokens)


def _count_keys(
    docs: DataFrame, extract_keys: Callable, key_type: str
) -> tuple[DataFrame, int, int]:
    """Return the materialized per-key counts, their total, and the number of distinct keys."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                extract_keys(texts).values.value_counts()
                for texts in text_slices([batch["text"]])
            ]
            if chunks:
                chunk_counts = pa.Table.from_struct_array(pa.chunked_array(chunks))
                totals = chunk_counts.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                yield from totals.rename_columns(["key", "n"]).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_per_batch, f"key {key_type}, n long"
    )
    counts = store(partial_counts.groupBy("key").agg(F.sum("n").alias("n")), "counts")
    return counts, *counts.agg(zeroifnull(F.sum("n")), count("*")).first()


def _frequent_keys(counts: DataFrame, max_bytes: int) -> DataFrame:
    """Return the most frequent keys, using the lowest power-of-two count threshold that fits `max_bytes`."""
    entry_bytes = octet_length(col("key").cast("string")) + SCORE_AND_OFFSET_BYTES
    tiered = counts.withColumns({"tier": floor(log2("n")), "bytes": entry_bytes})
    tiers = tiered.groupBy("tier").sum("bytes").collect()
    top_tiers = [
        tier
        for tier, _ in tiers
        if sum(size for other, size in tiers if other >= tier) <= max_bytes
    ]
    return tiered.filter(col("tier").isin(top_tiers)).select("key", "n")


def _frequent_key_sums(model: LanguageModel, max_bytes: int) -> Column:
    """Return a struct column with each text's key count, frequent-key totals and list of `rare` keys."""
    key_scores = model.price(_frequent_keys(model.counts, max_bytes)).select(
        "key", "score"
    )
    lookup = key_scores.sparkSession.sparkContext.broadcast(key_scores.toArrow())
    extract_keys = model.keys
    key_type = dict(model.counts.dtypes)["key"]

    def score_chunk(texts: pa.Array) -> pa.StructArray:
        keys = extract_keys(texts)
        offsets = keys.offsets.to_numpy()
        encoded = keys.values.dictionary_encode()
        indices = pc.index_in(lookup.value["key"], encoded.dictionary)
        scores = np.zeros(len(encoded.dictionary))
        is_rare = np.ones(len(encoded.dictionary), bool)
        matched = indices.drop_null().to_numpy()
        key_ids = encoded.indices.to_numpy()
        scores[matched], is_rare[matched] = (
            lookup.value["score"].filter(indices.is_valid()).to_numpy(),
            False,
        )
        rare_indices = np.flatnonzero(is_rare[key_ids])
        rare_offsets = np.searchsorted(rare_indices, offsets)
        fields = {
            "n_keys": np.diff(offsets).astype(np.int64),
            "n_known": np.diff(offsets - rare_offsets),
            "score": run_sums(scores[key_ids], offsets, float),
            "rare": to_list_array(rare_offsets, keys.values.take(rare_indices)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @arrow_udf(
        f"struct<n_keys: long, n_known: long, score: double, rare: array<{key_type}>>"
    )
    def score_frequent_keys(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([score_chunk(chunk) for chunk in text_slices([texts])])

    return score_frequent_keys("text")


def _rare_key_sums(
    occurrences: DataFrame, model: LanguageModel, workspace: Workspace
) -> DataFrame:
    """Aggregate rare-key occurrences into a struct of `score` and `n_known` per `row_id`."""
    key_scores = workspace.store(
        model.price(occurrences.groupBy("key").agg(count("*").alias("n"))), "prices"
    )
    sums = struct(F.sum("score").alias("score"), count_if("known").alias("n_known"))
    scored = attach_key_total(occurrences, key_scores, ["key"])
    return workspace.store(scored.groupBy("row_id").agg(sums.alias("sums")), "rare")
