"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

A byte is encoded as eight binary decisions. Each decision, identified by the earlier bits of that byte, has
a context tree over the preceding bytes. A node's Krichevsky-Trofimov (KT) estimate depends only on its counts
of zeros and ones, so the trees can be built from counts aggregated in any order. A node's weighted
probability is the mean of its KT estimate and the product of its children's weighted probabilities, which
gives a mixture over all depths.

A *gram* is an integer with the encoded byte in the high bits, followed by the context, most recent byte
first. A *node* packs the decision above a context, so dropping a node's lowest byte gives its parent.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rookery.llm.batches import to_list_array, run_starts, split_words, utf8_bytes

# Terminates a text and pads its initial context. Never occurs inside a word.
END_MARKER = "\n"
# Nodes at this depth or deeper belong to a *branch*, a subtree keyed by the most recent context bytes.
# Shallower nodes form the top of the tree (the *crown*).
BRANCH_DEPTH = 2


class TreeLevel(NamedTuple):
    """The nodes at one depth in ascending order, with their counts of zeros and ones.

    `own_share` is the posterior weight of a node's own KT estimate relative to its children's estimate.
    """

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def byte_grams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return one gram per byte of each text's lowercased, space-joined words, plus one for the end marker."""
    normalized = pc.binary_join(split_words(texts, lower=True), " ")
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise(END_MARKER * depth, normalized, END_MARKER, "")
    )
    windows = np.ndarray(len(data), "<i8", np.pad(data, (0, 8)), strides=(1,))
    in_bounds = np.ones(len(data), bool)
    in_bounds[offsets[1:, None] - np.arange(1, depth + 1)] = False
    grams = windows[in_bounds] & (1 << 8 * (depth + 1)) - 1
    return to_list_array(offsets - depth * np.arange(len(offsets)), grams)


def branch_levels(
    grams: np.ndarray, gram_counts: np.ndarray, depth: int, bit: int
) -> list[TreeLevel]:
    """Build the levels of complete branches for one bit position, deepest level first."""
    leaves, outcomes = _decisions(grams, depth, bit)
    nodes, node_indices = np.unique(leaves, return_inverse=True)
    counts = np.bincount(
        2 * node_indices + outcomes, gram_counts, 2 * len(nodes)
    ).reshape(-1, 2)
    levels = [TreeLevel(nodes, counts, _log_kt(counts), np.ones(len(nodes)))]
    for _ in range(depth - BRANCH_DEPTH):
        levels.append(parent_level(levels[-1]))
    return levels


def weighted_level(
    nodes: np.ndarray, counts: np.ndarray, log_children: np.ndarray
) -> TreeLevel:
    """Build a level of internal nodes from the log product of their children's weighted probabilities."""
    log_kt = _log_kt(counts)
    log_total = np.logaddexp(log_kt, log_children)
    return TreeLevel(nodes, counts, log_total - math.log(2), np.exp(log_kt - log_total))


def parent_level(level: TreeLevel) -> TreeLevel:
    """Aggregate `level` into its parent level. It must contain all children of each parent."""
    parents = level.nodes >> 8
    starts = run_starts(parents)
    sums = (
        np.add.reduceat(values, starts) for values in (level.counts, level.log_weighted)
    )
    return weighted_level(parents[starts], *sums)


def bit_probabilities(
    levels: Sequence[TreeLevel], grams: np.ndarray, depth: int, bit: int
) -> np.ndarray:
    """Return the probability of one bit of each gram's byte, given levels ordered from leaves to root.

    This is the factor by which the root's weighted probability would change if that bit were observed.
    """
    nodes, outcomes = _decisions(grams, depth, bit)
    probabilities = np.full(len(grams), 0.5)
    for level in levels:
        indices = np.searchsorted(level.nodes, nodes)
        is_seen = np.append(level.nodes, -1)[indices] == nodes
        seen = indices[is_seen]
        estimate = (level.counts[seen, outcomes[is_seen]] + 0.5) / (
            level.counts[seen].sum(axis=1) + 1
        )
        probabilities[is_seen] += level.own_share[seen] * (
            estimate - probabilities[is_seen]
        )
        nodes = nodes >> 8
    return probabilities


def _decisions(
    grams: np.ndarray, depth: int, bit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each gram's leaf node and outcome for `bit`, where bit 0 is the most significant."""
    prefixed_bytes = grams >> 8 * depth | 256
    contexts = grams & (1 << 8 * depth) - 1
    return (
        prefixed_bytes >> (8 - bit) << 8 * depth | contexts,
        prefixed_bytes >> (7 - bit) & 1,
    )


def _log_kt(counts: np.ndarray) -> np.ndarray:
    return (
        _log_gamma(counts + 0.5).sum(axis=1)
        - _log_gamma(counts.sum(axis=1) + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float)[inverse].reshape(values.shape)
