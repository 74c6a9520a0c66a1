"""Tests for fuzzy line deduplication against a brute-force pairwise reference."""

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql.functions import array_join, col

from rookery.llm import segments
from rookery.llm.corpus import normalized_words
from rookery.llm.lines import (
    SIMHASH_BITS,
    _normalized_lines,
    dedup_lines,
    pigeonhole_masks,
    simhash_lines,
)
from rookery.storage.scratch import Workspace
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_passed_through,
    reference_components,
    documents,
    replace_random_words,
    sort_documents,
    random_words,
    with_clashing_columns,
)
from tests.metrics import input_metrics

SPARK_HASH_SEED = 42


def normalize_words(line: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def simhash(words) -> int:
    hashes = [xxhash.xxh64_intdigest(word, SPARK_HASH_SEED) for word in set(words)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def edit_similarity(a, b) -> float:
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(prev_row[j] + (word_a != word_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return round(1 - row[-1] / max(len(a), len(b)), 9)


def reference_deduplicate(
    rows, max_distance: int, min_similarity: float
) -> list[tuple]:
    lines = (
        normalize_words(line) for _, text in rows for line in (text or "").split("\n")
    )
    distinct_lines = list(set(filter(None, lines)))
    signatures = list(map(simhash, distinct_lines))
    links = [
        (a, b)
        for a, b in itertools.combinations(range(len(distinct_lines)), 2)
        if (signatures[a] ^ signatures[b]).bit_count() <= max_distance
        and edit_similarity(distinct_lines[a], distinct_lines[b]) >= min_similarity
    ]
    component_by_line = dict(
        zip(distinct_lines, reference_components(len(distinct_lines), links))
    )
    seen = set()
    result = []
    for doc_id, text in sort_documents(rows):
        retained_lines = []
        for line in (text or "").split("\n"):
            if (
                not normalize_words(line)
                or component_by_line[normalize_words(line)] not in seen
            ):
                retained_lines.append(line)
                seen.add(component_by_line.get(normalize_words(line)))
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                (text or "").count("\n") + 1 - len(retained_lines),
            )
        )
    return result


def make_varied_rows() -> list[tuple]:
    """Build documents from edited lines and word-order permutations, some of which are near-duplicates."""
    rng, lines = random.Random(1), []
    for cluster in range(6):
        words = random_words(cluster, 25 + 20 * cluster)
        lines += [replace_random_words(words, (cluster, n), n % 3) for n in range(25)]
        for permuted in (words[::-1], sorted(words)):
            lines += [
                permuted,
                [permuted[1], permuted[0], *permuted[2:]],
                replace_random_words(permuted, cluster, 1),
            ]
    rng.shuffle(lines)
    texts = [" ".join(line) + rng.choice(("", ".", " !\r")) for line in lines]
    return [(50 - start, "\n".join(texts[start::40])) for start in range(40)]


@pytest.mark.parametrize(("max_distance", "min_similarity"), [(3, 0.8), (6, 0.96)])
def test_deduplication_matches_reference(spark, max_distance, min_similarity):
    rows = make_varied_rows()
    actual = dedup_lines(documents(spark, rows), max_distance, min_similarity)
    expected = reference_deduplicate(rows, max_distance, min_similarity)
    assert_same_rows(
        actual.select("doc_id", "text", "n_removed_lines").collect(), expected
    )
    assert expected != reference_deduplicate(
        rows, 0, 1
    ) and expected != reference_deduplicate(rows, max_distance, 0)


def make_borderline_rows() -> list[tuple]:
    """Build documents from short line pairs with evenly spaced edits of each type, and lines with few distinct words."""
    rng, lines = random.Random(2), []
    for length, edit_type, step in itertools.product(
        range(1, 27), ("replace", "insert", "delete"), (4, 5)
    ):
        words = random_words((length, edit_type, step), length)
        edited = []
        for i, word in enumerate(words):
            edit = {"replace": ["new"], "insert": [word, "new"], "delete": []}[
                edit_type
            ]
            edited += edit if i % step == 2 else [word]
        lines += [words, edited]
    lines += [rng.choices("abc", k=rng.randint(3, 11)) for _ in range(100)]
    for cluster in range(12):
        repeated_words = [
            word
            for word in rng.choices("abcde", k=6)
            for _ in range(rng.randint(4, 12))
        ]
        lines += [
            repeated_words,
            replace_random_words(
                repeated_words, ("stutter", cluster), len(repeated_words) // 5
            ),
        ]
    rng.shuffle(lines)
    return [(start, "\n".join(map(" ".join, lines[start::30]))) for start in range(30)]


@pytest.mark.parametrize(
    ("min_similarity", "pass_words"), [(0.8, 4000), (0.6, segments.PASS_WORDS)]
)
def test_uses_only_edit_similarity_by_default(
    spark, monkeypatch, min_similarity, pass_words
):
    monkeypatch.setattr(segments, "PASS_WORDS", pass_words)
    rows = make_borderline_rows()
    actual = dedup_lines(documents(spark, rows), min_similarity=min_similarity)
    expected = reference_deduplicate(rows, SIMHASH_BITS, min_similarity)
    assert_same_rows(
        actual.select("doc_id", "text", "n_removed_lines").collect(), expected
    )
    assert expected != reference_deduplicate(rows, 12, min_similarity)


def test_finds_all_duplicates_without_leader_comparisons(spark, monkeypatch):
    original_links = segments._links
    predicates = iter(["false", "true"])
    monkeypatch.setattr(
        segments,
        "_links",
        lambda pairs, *args: original_links(pairs.filter(next(predicates)), *args),
    )
    rows = make_borderline_rows()
    actual = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_same_rows(actual.collect(), reference_deduplicate(rows, SIMHASH_BITS, 0.8))


def test_lines_sharing_only_a_phrase_are_not_candidate_pairs(spark, monkeypatch):
    original_links, pair_counts = segments._links, []

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(segments, "_links", links_spy)
    phrase = random_words("phrase", 20)
    lines = [
        [*phrase, *(f"own{line_id}x{i}" for i in range(20))] for line_id in range(150)
    ]
    lines += [["the"] * 30 + [f"again{line_id}"] * 30 for line_id in range(150)]
    lines.append([*lines[0], "more"])
    actual = dedup_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert [row.doc_id for row in actual.filter("n_removed_lines > 0").collect()] == [
        300
    ]
    assert sum(pair_counts) < 10


def test_pairs_lines_once_per_shared_passage_not_per_segment(spark, monkeypatch):
    original_links, pair_counts = segments._links, []

    def links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(segments, "_links", links_spy)
    passage = [f"common{i}" for i in range(60)]
    prefix_lengths = [12] * 200 + [16] * 10
    lines = [
        [*(f"own{line_id}x{i}" for i in range(n)), *passage]
        for line_id, n in enumerate(prefix_lengths)
    ]
    actual = dedup_lines(documents(spark, enumerate(map(" ".join, lines))))
    assert {
        row.doc_id for row in actual.filter("n_removed_lines > 0").collect()
    } == set(range(1, 200))
    assert sum(pair_counts) <= (10 + 2) * len(lines)


def test_finds_matches_across_tiles_and_late_in_long_lines(spark, monkeypatch):
    monkeypatch.setattr(segments, "TILE_LINES", 3)
    words = [f"long{i}" for i in range(2600)]
    extra_words = [f"new{i}" for i in range(651)]
    long_rows = [
        (100, words),
        (101, extra_words[:650] + words),
        (102, words + extra_words),
    ]
    rows = [
        *make_borderline_rows(),
        *((doc_id, " ".join(line)) for doc_id, line in long_rows),
    ]
    actual = dedup_lines(documents(spark, rows)).select("doc_id", "n_removed_lines")
    expected = [
        (doc_id, n)
        for doc_id, _, n in reference_deduplicate(
            make_borderline_rows(), SIMHASH_BITS, 0.8
        )
    ]
    assert_same_rows(actual.collect(), [*expected, (100, 0), (101, 1), (102, 0)])


def test_stores_words_of_duplicate_lines_once(spark, monkeypatch):
    stored_counts = []

    def similar_groups_spy(lines, *args):
        stored_counts.append(spark.read.parquet(*lines.inputFiles()).count())
        return segments.similar_groups(lines, *args)

    monkeypatch.setattr("rookery.llm.lines.similar_groups", similar_groups_spy)
    actual = dedup_lines(
        documents(spark, [(n, f"Accept all cookies\n--\npage {n}") for n in range(50)])
    )
    assert_same_rows(
        actual.select("doc_id", "n_removed_lines").collect(),
        [(n, min(n, 1)) for n in range(50)],
    )
    assert stored_counts == [51]


def test_reads_each_line_once_per_pass(spark, monkeypatch):
    original_store, records_read = Workspace.store, []
    with input_metrics(spark) as baseline:
        pass

    def store_spy(workspace, df, label):
        if label != "pass":
            return original_store(workspace, df, label)
        with input_metrics(spark) as metrics:
            stored_df = original_store(workspace, df, label)
        records_read.append((metrics - baseline)["Records Read"])
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_spy)
    lines = [random_words(seed, 30) for seed in range(50)]
    actual = dedup_lines(
        documents(spark, enumerate(map(" ".join, [*lines, ["more", *lines[0]]])))
    )
    assert [row.doc_id for row in actual.filter("n_removed_lines > 0").collect()] == [
        50
    ]
    assert records_read == [51]


def test_comparison_join_codegen_stays_within_jit_method_size_limit(
    spark, monkeypatch, capsys
):
    original_links = segments._links
    jit_method_size_limit = 8000

    def explain_links(*args):
        links_df = original_links(*args)
        links_df.collect()
        links_df.explain("codegen")
        return links_df

    monkeypatch.setattr(segments, "_links", explain_links)
    dedup_lines(documents(spark, make_varied_rows()))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= jit_method_size_limit


def test_normalized_lines_match_normalized_words(spark):
    chars = [
        chr(code_point)
        for code_point in (
            *range(10),
            *range(11, 0x400),
            0x2028,
            0x3000,
            0x10400,
            0x1F600,
        )
    ]
    lines = [
        line
        for char in chars
        for line in (char, f"  {char}A{char}b {char} c{char}{char}   d {char} ")
    ]
    docs = documents(spark, enumerate([*lines, "", None, "a1 " * 100_000]))
    actual = _normalized_lines(docs.withColumn("row_id", col("doc_id"))).select(
        "row_id", "folded"
    )
    expected = docs.select(
        "doc_id", array_join(normalized_words("text"), " ").alias("folded")
    )
    assert_same_rows(actual.collect(), expected.filter("folded <> ''").collect())


def test_handles_edge_case_rows(spark):
    long_line = random_words(1, 8000)
    many_lines = "\n".join(f"line {n}" for n in range(20_000))
    cases = [
        (
            1,
            "Accept all cookies!\n\n---\nFirst.\naccept  ALL cookies",
            "Accept all cookies!\n\n---\nFirst.",
            1,
        ),
        (2, "\n---\nACCEPT, all cookies\r\nSecond\n", "\n---\nSecond\n", 1),
        (3, None, None, 0),
        (4, "", "", 0),
        (5, "twice", "twice", 0),
        (5, "twice", "", 1),
        (6, "a tie\nshared", "a tie\nshared", 0),
        (6, "b\nshared", "b", 1),
        (None, "second\nno id", "no id", 1),
        (7, " ".join(long_line), " ".join(long_line), 0),
        (8, " ".join(replace_random_words(long_line, 2, 1)), "", 1),
        (9, many_lines + "\nline 7" * 20_000, many_lines, 20_000),
    ]
    docs = with_clashing_columns(
        documents(spark, [case[:2] for case in cases]), "n_removed_lines", "removed"
    )
    actual = dedup_lines(docs).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines) for row in actual],
        [(c[0], *c[2:]) for c in cases],
    )
    assert_passed_through(actual)


def test_handles_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_simhash_is_bitwise_majority_of_distinct_word_hashes(spark):
    lines = ["One", "one two ONE", " ".join(random_words(1, 5000))]
    docs = documents(spark, enumerate(lines)).withColumn("row_id", col("doc_id"))
    actual = {
        row.place.row_id: row.signature % 2**64 for row in simhash_lines(docs).collect()
    }
    assert actual == {
        row_id: simhash(normalize_words(line)) for row_id, line in enumerate(lines)
    }


@pytest.mark.parametrize("n_signatures", [0, 10**6, 10**9, 10**12])
def test_masks_cover_max_hamming_distance_and_widen_with_corpus_size(n_signatures):
    masks = [mask % 2**64 for mask in pigeonhole_masks(3, n_signatures)]
    for bits in itertools.combinations(range(64), 3):
        flipped = sum(1 << bit for bit in bits)
        assert any(mask & flipped == 0 for mask in masks)
    assert 2 ** min(mask.bit_count() for mask in masks) > n_signatures
