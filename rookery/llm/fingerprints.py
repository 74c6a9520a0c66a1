"""Order MinHash fingerprints (Marçais et al., 2019), using only built-in DataFrame functions.

The k-mers of a text are its sequences of k consecutive words, each tagged with its occurrence number. For
each of several random permutations, the smallest few are selected and hashed as a tuple in text order. Two
texts match on a slot only if they contain those k-mers in the same order, so the fraction of matching
slots decreases with edit distance, even where plain MinHash would see identical sets.

Each permutation is a rotation of a hash ring, so all slots of a ring share one sort. A hash and a position
are packed into one long so that the sorts run on primitive arrays.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    concat,
    flatten,
    get,
    greatest,
    length,
    lit,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from rookery.llm.corpus import bind_once, extract_words

SLOT_DIGITS = 8
_LOW_BITS_MASK = 0xFFFFFFFF


def order_minhash(
    text: Column | str,
    k: int = 5,
    tuple_size: int = 2,
    rings: int = 4,
    slots_per_ring: int = 16,
) -> Column:
    """Compute a text's fingerprint: `rings` times `slots_per_ring` slots of eight hex digits each.

    A text with fewer than `k` words is a single k-mer. Null, empty and blank texts share a fingerprint.
    Hash ties between k-mers are broken by position. Runs in O(n log n) for n words.
    """
    if min(k, tuple_size, rings, slots_per_ring) < 1:
        raise ValueError("all sizes must be at least 1")

    def compute_slots(kmers: Column) -> Column:
        ring_ids = sequence(lit(1), lit(rings))
        return transform(
            ring_ids, lambda ring: _ring_slots(kmers, ring, slots_per_ring, tuple_size)
        )

    kmers = _rehash_by_occurrence(
        bind_once(extract_words(text), lambda words: _hash_kmers(words, k))
    )
    return array_join(flatten(bind_once(kmers, compute_slots)), "")


def fingerprint_documents(docs: DataFrame, **minhash_params: int) -> DataFrame:
    """Add the `order_minhash` of `text` as `fingerprint`, without a shuffle.

    Rows are processed independently, so duplicates are kept and empty input yields empty output.
    Other columns pass through; an existing `fingerprint` column is replaced.
    """
    return docs.withColumn("fingerprint", order_minhash("text", **minhash_params))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of slots (0 to 1) on which two fingerprints match, or null if either is null."""
    width = SLOT_DIGITS // 2

    def compute_match_ratio(pair: Column) -> Column:
        starts = sequence(lit(1), length(pair[0]), lit(width))
        matches = F.filter(
            starts,
            lambda pos: substring(pair[0], pos, width)
            == substring(pair[1], pos, width),
        )
        return size(matches) / size(starts)

    return when(
        left.isNotNull() & right.isNotNull(),
        bind_once(array(unhex(left), unhex(right)), compute_match_ratio),
    )


def _pack(hash_value: Column, position: Column) -> Column:
    return shiftleft(hash_value.cast("long"), 32).bitwiseOR(position)


def _unpack_hash(packed: Column) -> Column:
    return shiftright(packed, 32)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_LOW_BITS_MASK)


def _hash_kmers(words: Column, k: int) -> Column:
    """Hash each k-mer and pack the hash with its 1-based position."""
    starts = sequence(lit(1), greatest(size(words) - (k - 1), lit(1)))
    return transform(
        starts, lambda start: _pack(F.hash(F.slice(words, start, k)), start)
    )


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence number to distinguish repeats."""

    def rehash_runs(ordered: Column, starts: Column) -> Column:
        ends = array_append(F.slice(starts, 2, size(starts)), size(ordered))
        occurrences = flatten(
            zip_with(starts, ends, lambda start, end: sequence(lit(1), end - start))
        )
        return zip_with(
            ordered,
            occurrences,
            lambda kmer, n: _pack(
                F.hash(_unpack_hash(kmer), n), _unpack_position(kmer)
            ),
        )

    def rehash_sorted(ordered: Column) -> Column:
        indices = sequence(lit(0), size(ordered) - 1)
        starts = F.filter(
            indices,
            lambda i: ~_unpack_hash(ordered[i]).eqNullSafe(
                _unpack_hash(get(ordered, i - 1))
            ),
        )
        return bind_once(starts, lambda starts: rehash_runs(ordered, starts))

    return bind_once(sort_array(kmers), rehash_sorted)


def _ring_slots(kmers: Column, ring: Column, n_slots: int, tuple_size: int) -> Column:
    """Hash the `tuple_size` k-mers that follow each of `n_slots` evenly spaced sentinels on a hash ring.

    Sentinels are identified by position 0. Sorting them with the k-mers locates the start of each slot.
    """
    sentinels = lit(
        [(-(2**31) + slot * 2**32 // n_slots) << 32 for slot in range(n_slots)]
    ).cast("array<long>")
    rehashed = transform(
        kmers,
        lambda kmer: _pack(F.hash(ring, _unpack_hash(kmer)), _unpack_position(kmer)),
    )

    def hash_slot(ordered: Column, start: Column) -> Column:
        selected = array(
            *(ordered[(start + offset) % size(ordered)] for offset in range(tuple_size))
        )
        position_keyed = transform(
            selected,
            lambda kmer: _pack(_unpack_position(kmer), shiftrightunsigned(kmer, 32)),
        )
        in_text_order = transform(
            sort_array(position_keyed), lambda kmer: kmer.bitwiseAND(_LOW_BITS_MASK)
        )
        return lpad(
            F.hex(xxhash64(in_text_order).bitwiseAND(_LOW_BITS_MASK)), SLOT_DIGITS, "0"
        )

    def hash_slots(entries: Column) -> Column:
        sentinel_indices = F.filter(
            sequence(lit(0), size(entries) - 1),
            lambda i: _unpack_position(entries[i]) == 0,
        )
        ordered = F.filter(entries, lambda entry: _unpack_position(entry) > 0)
        return bind_once(
            ordered,
            lambda ordered: transform(
                sentinel_indices, lambda index, slot: hash_slot(ordered, index - slot)
            ),
        )

    return bind_once(sort_array(concat(sentinels, rehashed)), hash_slots)
