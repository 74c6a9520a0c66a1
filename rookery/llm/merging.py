"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i packs the rank of the pair starting at symbol i into its high bits and i into its low bits. Each
internal node holds the minimum of its children, so the root identifies the leftmost lowest-rank pair. A
merge changes three leaves, and updating their ancestors takes logarithmic time: O(n log n) for n symbols.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from rookery.llm.batches import to_list_array, expand_runs, lengths_to_offsets

POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_PAIR = np.iinfo(np.int64).max
ABSENT = -1

# Same-size trees are vectorized as rows of one array when there are enough to amortize NumPy's overhead.
FOREST_MIN_TREES = 24
FOREST_LEAVES = 1 << 17


class MergeTable:
    """A vocabulary's BPE merge rules, given as (left, right, merged) token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        ranks = {
            left << POSITION_BITS | right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = np.array([*sorted(ranks), NO_PAIR], np.int64)
        self._ranks = np.array([*map(ranks.get, sorted(ranks)), 0], np.int64)
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply the merges and return each word's token ids. `offsets` delimits the words in `symbols`."""
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            bucket = np.flatnonzero(heights == height)
            for batch in np.array_split(
                bucket, min(len(bucket), (len(bucket) << height) // FOREST_LEAVES + 1)
            ):
                rows, columns = expand_runs(lengths[batch])
                indices = offsets[batch][rows] + columns
                padded = np.full((len(batch), 1 << height), ABSENT, np.int64)
                padded[rows, columns] = symbols[indices]
                if len(batch) >= FOREST_MIN_TREES:
                    self._merge_forest(padded)
                else:
                    padded = np.array(
                        [self._merge_tree(word) for word in padded.tolist()]
                    )
                symbols[indices] = padded[rows, columns]
        is_present = symbols != ABSENT
        return to_list_array(
            lengths_to_offsets(is_present)[offsets], symbols[is_present]
        )

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self._pairs[:-1].tolist(), self._ranks.tolist()))

    def _merge_tree(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word, padded to a power-of-two length with at least one `ABSENT`.

        The symbols form a circular linked list, so padding both follows the last and precedes the first.
        """
        width, pair_ranks = len(symbols), self._rank_of
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def encode_leaf(position: int) -> int:
            rank = pair_ranks.get(
                symbols[position] << POSITION_BITS | symbols[next_pos[position]]
            )
            return NO_PAIR if rank is None else rank << POSITION_BITS | position

        tree = [NO_PAIR] * width + [encode_leaf(position) for position in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while (best := tree[1]) != NO_PAIR:
            left = best & POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = (
                self._merged.item(best >> POSITION_BITS),
                ABSENT,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (prev_pos[left], left, right):
                node = width + position
                value = encode_leaf(position)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return symbols

    def _merge_forest(self, symbols: np.ndarray) -> None:
        """Apply the merges to all rows in place. Vectorized equivalent of `_merge_tree`."""
        n_words, width = symbols.shape
        positions = np.arange(width)
        next_pos, prev_pos = (
            np.tile(np.roll(positions, shift), (n_words, 1)) for shift in (-1, 1)
        )
        trees = np.empty((n_words, 2 * width), np.int64)
        trees[:, width:] = self._leaves(
            symbols, np.roll(symbols, -1, axis=1), positions
        )
        level_starts = [width >> shift for shift in range(1, width.bit_length())]
        for start in level_starts:
            children = trees[:, 2 * start : 4 * start]
            trees[:, start : 2 * start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes = trees.reshape(-1)
        rows = np.arange(n_words)
        while len(rows := rows[trees[rows, 1] != NO_PAIR]):
            best = trees[rows, 1]
            left = best & POSITION_MASK
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            symbols[rows, left], symbols[rows, right] = (
                self._merged[best >> POSITION_BITS],
                ABSENT,
            )
            next_pos[rows, left], prev_pos[rows, successor] = successor, left
            changed = np.stack([prev_pos[rows, left], left, right])
            tree_offsets = 2 * width * rows
            node = width + changed
            next_symbols = symbols[rows, next_pos[rows, changed]]
            nodes[tree_offsets + node] = self._leaves(
                symbols[rows, changed], next_symbols, changed
            )
            for _ in level_starts:
                node >>= 1
                child = tree_offsets + 2 * node
                nodes[tree_offsets + node] = np.minimum(nodes[child], nodes[child + 1])

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = left << POSITION_BITS | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs,
            self._ranks[indices] << POSITION_BITS | positions,
            NO_PAIR,
        )
