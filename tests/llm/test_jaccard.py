"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import itertools
import random
import tracemalloc
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from fractions import Fraction
from multiprocessing import get_context

import pyarrow as pa
import pytest
from pyspark.sql.functions import count, count_if

from rookery.llm import jaccard
from rookery.llm.batches import row_slices
from rookery.llm.incidence import (
    pack_shingles_by_shard,
    overlap_counts,
    private_counts,
    private_packets,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_passed_through,
    reference_components,
    documents,
    replace_random_words,
    sort_documents,
    plain_words,
    random_words,
    with_clashing_columns,
)

RESULT_COLUMNS = ("n_shingles", "component_id", "component_size", "is_first")


def reference_shingles(text: str | None, n: int) -> frozenset:
    words = plain_words(text, lower=True)
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words
    )


def reference_similar_pairs(
    sets: list[frozenset], threshold: float
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def reference_jaccard_clusters(rows, n: int, threshold: float) -> list[tuple]:
    rows = sort_documents(rows)
    sets = [reference_shingles(text, n) for _, text in rows]
    roots = reference_components(len(rows), reference_similar_pairs(sets, threshold))
    return [
        (rows[i][0], len(sets[i]), rows[root][0], roots.count(root), i == root)
        for i, root in enumerate(roots)
    ]


def make_varied_rows() -> list[tuple]:
    """Build documents with a similarity chain, a pair at the threshold, near-duplicates, a shared header and short texts."""
    rng = random.Random(1)
    chain = random_words("chain", 400)
    header = random_words("header", 40)
    texts = [chain[start : start + 94] for start in (*range(0, 200, 10), 201, 212)]
    texts += [chain[300:384], chain[300:368], chain[301:368]]
    for cluster in range(5):
        texts += [
            replace_random_words(
                random_words(cluster, 60 + 30 * cluster), (cluster, k), k % 5
            )
            for k in range(25)
        ]
    texts += [header + random_words(("tail", k), k % 12) for k in range(40)]
    texts += [rng.choices("abcd", k=rng.randint(1, 9)) for _ in range(120)]
    rng.shuffle(texts)
    return [(doc_id - 5, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_links_similar_sets_pairwise_and_duplicates_to_first_occurrence(spark):
    first_id_by_set, expected = {}, []
    for doc_id, text in make_varied_rows():
        if (
            first_id := first_id_by_set.setdefault(reference_shingles(text, 5), doc_id)
        ) != doc_id:
            expected.append((doc_id, first_id, 1.0))
    sets = list(first_id_by_set)
    ids = list(first_id_by_set.values())
    for a, b in reference_similar_pairs(sets, 0.8):
        expected.append(
            (ids[b], ids[a], len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        )
    assert_same_rows(
        jaccard.jaccard_links(
            documents(spark, make_varied_rows()), tile_rows=8
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(("n", "threshold", "tile_rows"), [(5, 0.8, 4), (2, 0.55, 512)])
def test_components_match_reference(spark, n, threshold, tile_rows):
    rows = make_varied_rows()
    actual = jaccard.jaccard_components(documents(spark, rows), n, threshold, tile_rows)
    assert_same_rows(
        actual.select("doc_id", *RESULT_COLUMNS).collect(),
        reference_jaccard_clusters(rows, n, threshold),
    )


def test_counts_each_linked_pair_once(spark):
    rows = make_varied_rows()
    rows = sort_documents([*rows, *rows[::3], *rows[::7], (None, None), (1000, "")])
    links = reference_similar_pairs(
        [reference_shingles(text, 2) for _, text in rows], 0.55
    )
    roots = reference_components(len(rows), links)
    link_counts = Counter(roots[a] for a, _ in links)
    actual = jaccard.jaccard_components(
        documents(spark, rows), 2, 0.55, tile_rows=16, count_links=True
    )
    expected = [(row[0], link_counts[root]) for row, root in zip(rows, roots)]
    assert_same_rows(actual.select("doc_id", "n_links").collect(), expected)


def test_handles_edge_case_rows(spark):
    long_text = random_words(1, 100_000)
    texts = [
        None,
        None,
        "",
        " ",
        "Two  Words",
        "two\nwords",
        "É",
        "é",
        " ".join(long_text),
        " ".join(long_text[9000:]),
    ]
    rows = [
        *enumerate(texts),
        (20, "twice"),
        (20, "twice"),
        (20, "other"),
        (None, "twice"),
        (None, "x"),
        (None, "x"),
    ]
    actual = jaccard.jaccard_components(
        with_clashing_columns(documents(spark, rows), *RESULT_COLUMNS)
    ).collect()
    assert_same_rows(
        [[row[name] for name in ("doc_id", *RESULT_COLUMNS)] for row in actual],
        reference_jaccard_clusters(rows, 5, 0.8),
    )
    assert_passed_through(actual)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    actual = (
        jaccard.jaccard_components(documents(spark, rows))
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert actual == [(0, 1, 1, True)] * len(rows)


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    comparison_counts = []
    original_tiles = jaccard._tiles

    def tiles_spy(sides, *args):
        blocks = sides.groupBy("block").agg(
            (count("*") * count_if("is_left")).alias("cells")
        )
        comparison_counts.extend(row.cells for row in blocks.collect())
        return original_tiles(sides, *args)

    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    rows = [
        (n, " ".join(replace_random_words(random_words("page", 200), n, 1)))
        for n in range(1500)
    ]
    actual = jaccard.jaccard_components(documents(spark, rows))
    assert actual.select("component_id", "component_size").distinct().collect() == [
        (0, 1500)
    ]
    assert sum(comparison_counts) < 20 * len(rows)


def test_overlap_counts_are_correct_for_dense_and_sparse_columns():
    rng = random.Random(1)
    rows = [
        {*rng.sample(range(10), 5), *rng.sample(range(10, 900), 30)} for _ in range(130)
    ] + [set()]
    left, right = (
        pa.array(map(list, side), pa.list_(pa.int64()))
        for side in (rows[:70], rows[60:])
    )
    assert overlap_counts(left, right).tolist() == [
        [len(a & b) for b in rows[60:]] for a in rows[:70]
    ]


def count_private_shingles(n_docs: int, n_words: int) -> tuple[list[int], int]:
    """Return the number of shingles unique to each random document, and peak Arrow plus NumPy memory in bytes."""
    rng = random.Random(1)
    words = [f"{i:04}" for i in range(10_000)]
    texts = [" ".join(rng.choices(words, k=n_words)) for _ in range(n_docs)]
    batch = pa.record_batch({"row_id": range(n_docs), "text": texts})
    tracemalloc.start()
    shard = pa.Table.from_batches(
        pack_shingles_by_shard(chunk, 5, 1) for chunk in row_slices([batch])
    )
    counts = private_counts(private_packets(shard, 1))["n_private"].to_pylist()
    return (
        counts,
        pa.default_memory_pool().max_memory() + tracemalloc.get_traced_memory()[1],
    )


def test_shingle_counting_uses_bounded_memory_on_full_shard():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        counts, peak_bytes = pool.submit(count_private_shingles, 1600, 1000).result()
    assert counts == [996] * 1600
    assert peak_bytes < 20 * jaccard.SHARD_TEXT_BYTES
