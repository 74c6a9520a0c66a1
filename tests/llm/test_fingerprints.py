"""Test Order MinHash against a reference implementation and check its similarity properties."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from rookery.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    replace_random_words,
    plain_words,
    get_physical_plan,
    random_words,
    with_clashing_columns,
)


def compute_spark_hashes(spark, hash_expr: str, schema: str, rows) -> dict:
    """Map each distinct row to its hash, computed by evaluating `hash_expr` in Spark."""
    distinct_rows = list(set(rows))
    hash_rows = (
        spark.createDataFrame(distinct_rows, schema).selectExpr(hash_expr).collect()
    )
    return {row: hash_row[0] for row, hash_row in zip(distinct_rows, hash_rows)}


def reference_fingerprints(
    spark, texts, k: int, tuple_size: int, n_rings: int, slots_per_ring: int
) -> list[str]:
    kmers = [
        [(tuple(words[i : i + k]),) for i in range(max(len(words) - k + 1, 1))]
        for words in map(plain_words, texts)
    ]
    kmer_hashes = compute_spark_hashes(
        spark, "hash(kmer)", "kmer array<string>", sum(kmers, [])
    )
    numbered_kmers = []
    for doc in kmers:
        occurrences = Counter()
        numbered_kmers.append(
            [
                (kmer_hashes[kmer], occurrences.update([kmer]) or occurrences[kmer])
                for kmer in doc
            ]
        )
    ring_keys = [
        (ring + 1, *element)
        for doc in numbered_kmers
        for element in doc
        for ring in range(n_rings)
    ]
    ring_hashes = compute_spark_hashes(
        spark,
        "hash(ring, bigint(hash(kmer, n)))",
        "ring int, kmer long, n int",
        ring_keys,
    )

    def select_tuple(elements, ring: int, slot: int) -> tuple:
        hashes = [ring_hashes[ring + 1, *element] for element in elements]
        slot_start = -(2**31) + slot * 2**32 // slots_per_ring
        ranked_indices = (
            sorted(range(len(hashes)), key=lambda i: (hashes[i] - slot_start) % 2**32)
            * tuple_size
        )
        return (tuple(hashes[i] % 2**32 for i in sorted(ranked_indices[:tuple_size])),)

    slot_tuples = [
        [select_tuple(doc, r, s) for r in range(n_rings) for s in range(slots_per_ring)]
        for doc in numbered_kmers
    ]
    slot_hashes = compute_spark_hashes(
        spark, "xxhash64(picked)", "picked array<long>", sum(slot_tuples, [])
    )
    return [
        "".join(f"{slot_hashes[slot] % 2**32:08X}" for slot in doc)
        for doc in slot_tuples
    ]


def compute_similarities(
    spark, original: list[str], variants: list[list[str]], **minhash_params
) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(" ".join(original), " ".join(variant)) for variant in variants],
        "a string, b string",
    )
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(
                order_minhash("a", **minhash_params),
                order_minhash("b", **minhash_params),
            )
        ).collect()
    ]


@pytest.mark.parametrize("sizes", [(5, 2, 4, 16), (1, 3, 2, 5)])
def test_fingerprints_match_reference_implementation(spark, sizes):
    repetitive_text = " ".join(random.Random(1).choices("ab", k=300))
    texts = [
        None,
        "",
        " \n",
        "one",
        "a b c d e",
        "x " * 40,
        repetitive_text,
        "\t".join(random_words(1, 200)),
    ]
    rows = (
        documents(spark, enumerate(texts))
        .select(order_minhash("text", *sizes))
        .collect()
    )
    assert [row[0] for row in rows] == reference_fingerprints(spark, texts, *sizes)


def test_similarity_decreases_with_edit_distance(spark):
    original = random_words(1, 2000)
    scores = compute_similarities(
        spark,
        original,
        [replace_random_words(original, 2, n) for n in (0, 10, 60, 200, 2000)],
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[1] > 0.75
        and scores[-1] == 0
    )


def test_order_and_repetition_affect_similarity_of_identical_kmer_sets(spark):
    original = random_words(1, 500)
    assert compute_similarities(
        spark, original, [original[::-1]], k=1, tuple_size=1
    ) == [1]
    reversed_score, rotated_score, repeated_score = compute_similarities(
        spark,
        original,
        [original[::-1], original[250:] + original[:250], original * 4],
        k=1,
    )
    assert reversed_score == 0 and 0.3 < rotated_score < 0.7 and repeated_score < 0.25


def test_fingerprint_documents_handles_edge_cases(spark, capsys):
    long_text = " ".join(random_words(1, 100_000))
    texts = [None, "", long_text, long_text[:300_000], "same " * 200_000]
    docs_df = documents(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")]
    ).repartition(2)
    result_df = fingerprint_documents(with_clashing_columns(docs_df, "fingerprint"))
    rows = result_df.collect()
    fingerprints = {row.text: row.fingerprint for row in rows}
    assert len(rows) == 7 and all(
        row.fingerprint == fingerprints[row.text] and len(row.fingerprint) == 512
        for row in rows
    )
    assert (
        fingerprints[None] == fingerprints[""] and len(set(fingerprints.values())) == 5
    )
    assert_passed_through(rows)
    assert "Python" not in get_physical_plan(result_df, capsys)
    assert fingerprint_documents(documents(spark, [])).collect() == []
    assert (
        spark.range(1)
        .select(fingerprint_similarity(lit(fingerprints[""]), lit(None).cast("string")))
        .first()[0]
        is None
    )
