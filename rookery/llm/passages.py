"""Executor-side steps of substring deduplication: compute anchors and match text spans within a shard."""

import ahocorasick
import numpy as np
import pyarrow as pa

from rookery.llm.batches import (
    to_list_array,
    expand_runs,
    hash_words,
    list_lengths,
    run_starts,
    split_words,
    window_hashes,
    window_minima,
)

RUNS_SCHEMA = "row_id long, doc_id long, anchor long, start int, n_windows int"
HITS_SCHEMA = "digest binary, n_uses long, hits array<struct<offset: long, length: long, owner: long>>"


def anchor_runs(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return runs of consecutive windows with the same anchor, capped at `window` windows per run.

    A window's anchor is its minimizer: the smallest hash among its n-grams of half the window length.
    It depends only on the window's words, and the average run is a quarter of the window length.
    """
    words = split_words(batch["text"])
    ngram_size = (window + 1) // 2
    minima = window_minima(
        window_hashes(hash_words(words.values), ngram_size), window - ngram_size + 1
    )
    rows, starts = expand_runs(np.maximum(list_lengths(words) - window + 1, 0))
    anchors = minima[words.offsets.to_numpy()[rows] + starts]
    boundaries = np.union1d(run_starts(anchors), run_starts(rows))
    run_offsets = np.flatnonzero(
        expand_runs(np.diff(boundaries, append=len(rows)))[1] % window == 0
    )
    runs = {
        "row_id": batch["row_id"].take(rows[run_offsets]),
        "doc_id": batch["doc_id"].take(rows[run_offsets]).cast(pa.int64()),
        "anchor": anchors[run_offsets].view(np.int64),
        "start": starts[run_offsets].astype(np.int32),
        "n_windows": np.diff(run_offsets, append=len(rows)).astype(np.int32),
    }
    return pa.record_batch(runs)


def match_shard(shard: pa.Table, window: int) -> pa.Table:
    """Locate duplicate passages in the shard's text spans, with the first document (`owner`) containing each.

    Hashes are used only to generate candidates. Occurrences and owners come from the Aho-Corasick
    automaton, which compares the actual words.
    """
    words = split_words(shard["stretch"].combine_chunks())
    offsets = words.offsets.to_numpy()
    first_docs = shard["first_doc"].to_numpy()
    last_docs = shard["last_doc"].to_numpy()
    starts, lengths = _find_shared_passages(words, first_docs, last_docs, window)
    ends, passage_ids = _find_occurrences(words.values, starts, lengths).T

    rows = np.searchsorted(offsets, ends, side="right") - 1
    positions = ends + 1 - lengths[passage_ids] - offsets[rows]
    in_span = positions >= 0
    owners = _reduce_by_key(
        np.minimum, passage_ids[in_span], first_docs[rows[in_span]], len(starts)
    )[passage_ids]
    is_duplicate = in_span & (owners < last_docs[rows])
    fields = {"offset": positions, "length": lengths[passage_ids], "owner": owners}
    hits = pa.StructArray.from_arrays(
        [values[is_duplicate] for values in fields.values()], list(fields)
    )
    hit_offsets = run_starts(rows[is_duplicate])
    matched_spans = shard.select(["digest", "n_uses"]).take(
        rows[is_duplicate][hit_offsets]
    )
    return matched_spans.append_column(
        "hits", to_list_array(np.append(hit_offsets, len(hits)), hits)
    )


def _find_shared_passages(
    words: pa.ListArray, first_docs: np.ndarray, last_docs: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (in the flattened words) and length of each passage shared by multiple documents.

    A passage is a maximal chain of windows that always occur together. Every occurrence of a shared
    window therefore lies within an occurrence of its passage, so the automaton needs far fewer patterns.
    """
    rows, positions = expand_runs(list_lengths(words) - window + 1)
    window_offsets = words.offsets.to_numpy()[rows] + positions
    hashes = window_hashes(hash_words(words.values), window)[window_offsets]
    _, hash_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)

    def reduce_by_hash(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return _reduce_by_key(reducer, hash_ids, values, len(counts))[hash_ids]

    next_ids = np.where(np.roll(positions, -1) > 0, np.roll(hash_ids, -1), -1)
    is_chained = (
        reduce_by_hash(np.minimum, next_ids) == reduce_by_hash(np.maximum, next_ids)
    ) & (next_ids >= 0)
    chain_ends = np.flatnonzero(~is_chained | (counts[hash_ids] != counts[next_ids]))
    chain_starts = np.append(0, chain_ends[:-1] + 1)
    is_shared = reduce_by_hash(np.minimum, first_docs[rows]) < reduce_by_hash(
        np.maximum, last_docs[rows]
    )
    chain_ids = np.unique(hash_ids[chain_starts], return_index=True)[1]
    chain_ids = chain_ids[is_shared[chain_starts[chain_ids]]]
    return (
        window_offsets[chain_starts[chain_ids]],
        (chain_ends - chain_starts)[chain_ids] + window,
    )


def _find_occurrences(
    words: pa.StringArray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a (last word index, passage id) row for each occurrence of the passages, in text order."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    word_ids = tuple(words.dictionary_encode().indices.to_numpy().tolist())
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_id, (start, length) in enumerate(
        zip(starts.tolist(), lengths.tolist())
    ):
        automaton.add_word(word_ids[start : start + length], passage_id)
    automaton.make_automaton()
    return np.fromiter(automaton.iter(word_ids), np.dtype((np.int64, 2)))


def _reduce_by_key(
    reducer: np.ufunc, keys: np.ndarray, values: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return the minimum or maximum value for each key."""
    result = np.zeros(n_keys, values.dtype)
    result[keys] = values
    reducer.at(result, keys, values)
    return result
