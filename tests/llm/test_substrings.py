"""Tests for substring deduplication against a reference that indexes every window."""

import random

import pytest

from rookery.llm.substrings import dedup_substrings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    replace_random_words,
    plain_words,
    random_words,
    with_clashing_columns,
)


def reference_remove_substrings(rows, window: int) -> list[tuple]:
    """Return the ID, retained words and removed word positions for each row."""
    docs = [(doc_id, plain_words(text)) for doc_id, text in rows]
    first_doc_ids, result = {}, []
    for doc_id, words in sorted(docs):
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_doc_ids.setdefault(tuple(words[i : i + window]), doc_id) < doc_id
        ]
        removed = {i + offset for i in duplicate_starts for offset in range(window)}
        result.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                sorted(removed),
            )
        )
    return result


def assert_matches_reference(spark, rows, window: int, **options) -> None:
    actual = dedup_substrings(documents(spark, rows), window, **options).collect()
    removed = [[i for span in row.removed for i in range(*span)] for row in actual]
    assert [row.n_removed for row in actual] == list(map(len, removed)) and any(removed)
    summaries = [
        (row.doc_id, plain_words(row.text), positions)
        for row, positions in zip(actual, removed)
    ]
    assert_same_rows(summaries, reference_remove_substrings(rows, window))


@pytest.mark.parametrize("hot_anchor_runs", [10_000, 3])
def test_removes_duplicate_passages_of_varying_length_and_overlap(
    spark, hot_anchor_runs
):
    rng = random.Random(1)
    passage = random_words("passage", 200)
    texts = [replace_random_words(passage, n, n % 4) for n in range(12)]
    for n in range(80):
        start = rng.randrange(100)
        texts.append(
            random_words(n, n % 7 * 9)
            + passage[start : start + rng.choice((49, 50, 51, 90))]
            + random_words(-n, n % 5)
        )
    texts += [["la"] * n for n in (49, 50, 400)] + [
        ["tick", "tock"] * 70,
        ["tock", "tick"] * 30,
        passage * 2,
    ]
    rng.shuffle(texts)
    rows = [(doc_id - 10, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert_matches_reference(spark, rows, 50, hot_anchor_runs=hot_anchor_runs)


@pytest.mark.parametrize("window", [1, 9])
def test_small_vocabulary_texts_match_reference(spark, window):
    rng = random.Random(window)
    rows = [
        (n // 2, " ".join(rng.choices("abA", k=rng.randrange(90)))) for n in range(150)
    ]
    assert_matches_reference(spark, rows, window, hot_anchor_runs=40)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(1, 100_000))
    cases = [
        (1, "a b c\n", "a b c\n", 0),
        (2, "  x\na\tb  c y\n\nz ", "  x\ny\n\nz ", 3),
        (3, "A b c, p q r p q r", "A b c, p q r p q r", 0),
        (4, None, None, 0),
        (5, "", "", 0),
        (6, "k l m a b c", "k l m ", 3),
        (6, "k l m a b c", "k l m ", 3),
        (None, "a b c u v w", "a b c u v w", 0),
        (7, "u v w", "u v w", 0),
        (8, long_text, long_text, 0),
        (9, f"{long_text} end", "end", 100_000),
    ]
    docs = with_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "removed", "n_removed"
    )
    actual = dedup_substrings(docs, window=3).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed) for row in actual],
        [(case[0], *case[2:]) for case in cases],
    )
    assert_passed_through(actual)


@pytest.mark.parametrize("rows", [[], [(1, "too short"), (2, None)]])
def test_input_without_a_full_window_is_unchanged(spark, rows):
    actual = (
        dedup_substrings(documents(spark, rows))
        .select("doc_id", "text", "removed")
        .collect()
    )
    assert_same_rows(actual, [(*row, []) for row in rows])
