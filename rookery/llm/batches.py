"""Vectorized helpers for processing Arrow batches of text on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TEXT_SLICE_BYTES = 4 * 1024 * 1024
# Splitting and hashing the words of a slice uses many times more memory than the text itself.
ROW_SLICE_BYTES = 2 * 1024 * 1024


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return contiguous row slices whose sizes each sum to about `target_size`, without splitting rows."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(starts // target_size, prepend=-1)).tolist()
    return map(slice, boundaries, [*boundaries[1:], len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_slices(
    batches: Iterable[pa.Array], target_bytes: int = TEXT_SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in slices of about `target_bytes`, replacing nulls with empty strings."""
    for texts in batches:
        for row_slice in slices_by_size(byte_lengths(texts), target_bytes):
            yield texts[row_slice].cast(pa.string()).fill_null("")
            pa.default_memory_pool().release_unused()


def row_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield record batch slices with about `ROW_SLICE_BYTES` of `text` each."""
    for batch in batches:
        for row_slice in slices_by_size(byte_lengths(batch["text"]), ROW_SLICE_BYTES):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum `values` between each pair of consecutive offsets."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 data buffer and the offset of each text in it."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from `data` and `offsets` without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array, lower: bool = False) -> pa.ListArray:
    """Split each text into words, matching `corpus.extract_words`. `lower` applies to A-Z only."""
    texts = texts.cast(pa.string()).fill_null("")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    is_nonempty = byte_lengths(words.values) > 0
    offsets = words.offsets.to_numpy()
    return to_list_array(
        offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets),
        words.values.filter(is_nonempty),
    )


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word that is deterministic across processes."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[encoded.indices.to_numpy()]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of `width` hashes."""
    for step in _doubling_steps(width):
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow windows from 1 to `width` by merging pairs of windows from the previous step."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
