"""Executor-side operations on the document-shingle incidence matrix for the Jaccard join."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from rookery.llm.batches import (
    expand_runs,
    from_bytes,
    hash_words,
    list_lengths,
    lengths_to_offsets,
    run_starts,
    splitmix64,
    slices_by_size,
    split_words,
    utf8_bytes,
    window_hashes,
)

PACKETS_SCHEMA = "shard int, lone binary, owners binary, repeated binary"
COUNTS_SCHEMA = "shard int, owners binary, counts binary"
PRIVATE_COUNTS_SCHEMA = "row_id long, n_private long"
SETS_SCHEMA = "row_id long, doc_id long, size long, digest binary, shingles array<long>"
LINKS_SCHEMA = "a long, b long"
PAIRS_SCHEMA = "a long, b long, similarity double"
LINK_COUNTS_SCHEMA = "row_id long, n_links long"

# Columns that contribute to more than this fraction of a tile's cells use dense multiplication.
DENSITY_THRESHOLD = 0.02
PRODUCTS_PER_STEP = 1 << 20


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `n`-word shingle hashes. Short texts are padded to one shingle."""
    words = split_words(texts, lower=True)
    lengths = list_lengths(words)
    ends = words.offsets.to_numpy()[1:]
    padding = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
    hashes = window_hashes(
        np.insert(hash_words(words.values), np.repeat(ends, padding), 0), n
    ).view(np.int64)
    spans = zip(
        lengths_to_offsets(lengths + padding).tolist(),
        np.maximum(lengths + padding - n + 1, 0).tolist(),
    )
    sorted_hashes = (np.sort(hashes[start : start + count]) for start, count in spans)
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def pack_shingles_by_shard(
    batch: pa.RecordBatch, n: int, n_shards: int
) -> pa.RecordBatch:
    """Pack a batch's shingles by shard: singletons (`lone`) with row ids (`owners`), the rest deduplicated."""
    sets = shingle_sets(batch["text"], n)
    shingles = np.concatenate(sets)
    row_ids = np.repeat(batch["row_id"].to_numpy(), list(map(len, sets)))
    is_singleton = _occurs_once(shingles)
    singletons = shingles[is_singleton]
    duplicates = np.sort(shingles[~is_singleton])
    repeated = duplicates[run_starts(duplicates)]
    shards = _distinct_shards(shingles, n_shards)
    packets = [
        shards,
        *_pack(shards, n_shards, singletons, row_ids[is_singleton]),
        *_pack(shards, n_shards, repeated),
    ]
    return pa.record_batch(packets, names=["shard", "lone", "owners", "repeated"])


def private_packets(packets: pa.Table, n_shards: int) -> pa.Table:
    """Count each document's private (unshared) shingles in one shard, and reshard the counts by row id."""
    singletons, row_ids, repeated = _unpack(packets)
    is_private = _occurs_once(np.concatenate([singletons, repeated]))[: len(singletons)]
    row_ids, counts = np.unique(row_ids[is_private], return_counts=True)
    shards = _distinct_shards(row_ids, n_shards)
    return pa.table(
        [shards, *_pack(shards, n_shards, row_ids, counts)],
        names=["shard", "owners", "counts"],
    )


def private_counts(packets: pa.Table) -> pa.Table:
    """Sum the packed private shingle counts for each document."""
    counts = pa.table(_unpack(packets), names=["row_id", "n"]).group_by(
        "row_id", use_threads=False
    )
    return counts.aggregate([("n", "sum")]).rename_columns(["row_id", "n_private"])


def _occurs_once(keys: np.ndarray) -> np.ndarray:
    """Flag keys that occur exactly once. Most do, so sorting uses far less memory than a hash table."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_singleton = np.ones(len(keys), bool)
    is_singleton[order[duplicate_indices]] = is_singleton[
        order[duplicate_indices + 1]
    ] = False
    return is_singleton


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (splitmix64(keys.view(np.uint64)) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )


def _distinct_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return np.flatnonzero(np.bincount(_assign_shards(keys, n_shards))).astype(np.int32)


def _pack(
    shards: np.ndarray, n_shards: int, keys: np.ndarray, *values: np.ndarray
) -> list[pa.Array]:
    """Pack each column of longs into one binary value per shard to avoid per-row shuffle overhead."""
    key_shards = _assign_shards(keys, n_shards)
    order = np.argsort(key_shards, kind="stable")
    offsets = np.append(np.searchsorted(key_shards[order], shards), len(order))
    return [
        from_bytes(column[order], column.itemsize * offsets, pa.binary())
        for column in (keys, *values)
    ]


def _unpack(packets: pa.Table) -> list[np.ndarray]:
    packed = packets.drop_columns("shard").columns
    return [
        utf8_bytes(column.combine_chunks().cast(pa.binary()))[0].view(np.int64)
        for column in packed
    ]


def candidate_sets(
    batch: pa.RecordBatch, n: int, threshold: Fraction
) -> pa.RecordBatch:
    """Return each document's set size, plus its set and digest if it shares enough to reach `threshold`."""
    sets = shingle_sets(batch["text"], n)
    sizes = np.array(list(map(len, sets)), np.int64)
    n_shared = sizes - batch["n_private"].fill_null(0).to_numpy()
    candidate_mask = (sizes > 0) & meets_threshold(n_shared, sizes, threshold)
    candidates = [
        shingles if is_candidate else None
        for shingles, is_candidate in zip(sets, candidate_mask)
    ]
    digests = [
        None if shingles is None else xxhash.xxh3_128_digest(shingles)
        for shingles in candidates
    ]
    columns = {
        "row_id": batch["row_id"],
        "doc_id": batch["doc_id"].cast(pa.int64()),
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "shingles": pa.array(candidates, pa.list_(pa.int64())),
    }
    return pa.record_batch(columns)


def meets_threshold(count, total, threshold: Fraction):
    """Check `count / total >= threshold` using integer arithmetic. Accepts arrays or columns."""
    return count * threshold.denominator >= total * threshold.numerator


def tile_pairs(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the group ids and similarity of each left-right pair in different groups that meets `threshold`."""
    sizes = tile["size"].to_numpy()
    groups = tile["group"].to_numpy()
    a, b, overlaps = _find_similar_rows(tile, threshold)
    return pa.table(
        {
            "a": groups[a],
            "b": groups[b],
            "similarity": overlaps / (sizes[a] + sizes[b] - overlaps),
        }
    )


def tile_link_counts(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Count the links between each left row's `n_docs` documents and those of right rows with lower ids.

    Each row must be its own `group`. Pairs sharing one of their `earlier_blocks` are counted there instead.
    """
    row_ids = tile["group"].to_numpy()
    n_docs = tile["n_docs"].to_numpy()
    a, b, _ = _find_similar_rows(tile, threshold)
    has_higher_id = row_ids[a] > row_ids[b]
    (left, rows), (right, columns) = (
        np.unique(side[has_higher_id], return_inverse=True) for side in (a, b)
    )
    earlier_blocks = tile["earlier_blocks"].combine_chunks()
    is_linked = np.zeros((len(left), len(right)), bool)
    is_linked[rows, columns] = True
    is_counted = is_linked & (
        overlap_counts(earlier_blocks.take(left), earlier_blocks.take(right)) == 0
    )
    return pa.table(
        {
            "row_id": row_ids[left],
            "n_links": n_docs[left] * (is_counted @ n_docs[right]),
        }
    )


def _find_similar_rows(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and overlap of each left-right pair in different groups that meets `threshold`."""
    is_left = tile["is_left"].to_numpy()
    sizes = tile["size"].to_numpy()
    groups = tile["group"].to_numpy()
    shingles = tile["shingles"].combine_chunks()
    n_shared = list_lengths(shingles).astype(np.int64)

    def is_match(
        overlaps: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        union_sizes = sizes[left, None] + sizes[right] - overlaps
        return meets_threshold(overlaps, union_sizes, threshold) & (
            groups[left, None] != groups[right]
        )

    left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    is_candidate = is_match(
        np.minimum(n_shared[left, None], n_shared[right]), left, right
    )
    left, right = left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
    overlaps = overlap_counts(shingles.take(left), shingles.take(right))
    rows, columns = np.nonzero(is_match(overlaps, left, right))
    return left[rows], right[columns], overlaps[rows, columns]


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes as the sparse matrix product of `left` and `right` transposed."""
    left_rows, right_rows = (
        expand_runs(list_lengths(side))[0] for side in (left, right)
    )
    encoded = pa.concat_arrays([left.flatten(), right.flatten()]).dictionary_encode()
    left_columns, right_columns = np.split(encoded.indices.to_numpy(), [len(left_rows)])
    n_columns = len(encoded.dictionary)
    left_nnz, right_nnz = (
        np.bincount(side, minlength=n_columns) for side in (left_columns, right_columns)
    )
    is_dense = left_nnz * right_nnz > DENSITY_THRESHOLD * len(left) * len(right)

    def build_dense_block(
        rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> np.ndarray:
        block = np.zeros((n_rows, is_dense.sum()))
        mask = is_dense[columns]
        block[rows[mask], (np.cumsum(is_dense) - 1)[columns[mask]]] = 1
        return block

    dense_left = build_dense_block(left_rows, left_columns, len(left))
    counts = (
        (dense_left @ build_dense_block(right_rows, right_columns, len(right)).T)
        .astype(np.int64)
        .ravel()
    )

    postings = right_rows[np.argsort(right_columns)]
    posting_starts = lengths_to_offsets(right_nnz)
    posting_lengths = np.where(is_dense, 0, right_nnz)[left_columns]
    for chunk in slices_by_size(posting_lengths, PRODUCTS_PER_STEP):
        entries, offsets = expand_runs(posting_lengths[chunk])
        matched_rows = postings[posting_starts[left_columns[chunk][entries]] + offsets]
        counts += np.bincount(
            left_rows[chunk][entries] * len(right) + matched_rows, minlength=len(counts)
        )
    return counts.reshape(len(left), len(right))


def spanning_forest(pairs: pa.Table) -> pa.Table:
    """Reduce `pairs` to a forest that links each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(
        [pairs[name].to_numpy() for name in "ab"], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    labels = np.arange(len(nodes))
    while np.any(labels[endpoints[0]] != labels[endpoints[1]]):
        roots = labels[endpoints]
        np.minimum.at(labels, roots.max(axis=0), roots.min(axis=0))
        while np.any(labels != labels[labels]):
            labels = labels[labels]
    is_child = labels != np.arange(len(nodes))
    return pa.table({"a": nodes[is_child], "b": nodes[labels[is_child]]})
