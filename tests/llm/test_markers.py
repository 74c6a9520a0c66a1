"""Tests for learning marker stems from synthetic vocabularies."""

from rookery.llm.markers import learn_markers, marked_words
from rookery.storage.scratch import Workspace
from tests.llm.corpora import random_words

COMMON_WORDS = random_words("common", 30)


def fit_example_markers(
    spark, positives: list[list[str]], negatives: list[list[str]]
) -> tuple[tuple[str, ...], list[int]]:
    """Add COMMON_WORDS to each example, then return the learned markers and per-example marker counts."""
    rows = [
        (n, COMMON_WORDS + words, float(n < len(positives)))
        for n, words in enumerate(positives + negatives)
    ]
    examples = spark.createDataFrame(
        rows, "example_id long, vocabulary array<string>, target double"
    )
    with Workspace(spark, "markers") as workspace:
        markers, counts_df = learn_markers(
            workspace.store(examples, "examples"), workspace
        )
        return markers, [row.n_markers for row in sorted(counts_df.collect())]


def collect_marked_words(spark, markers, words: list[str]) -> list[str]:
    df = spark.createDataFrame([(words,)], "vocabulary array<string>")
    return df.select(marked_words(markers)).first()[0]


def test_stems_match_prefixes_and_anchored_markers_match_whole_words(spark):
    words = ["ab", "abc", "zörk", "zörken", "unzörk", "x", "xy", "𐐨𐐩𐐪s"]
    assert collect_marked_words(spark, ["zör", "ab$", "x$", "𐐨𐐩𐐪"], words) == [
        "ab",
        "zörk",
        "zörken",
        "x",
        "𐐨𐐩𐐪s",
    ]
    assert (
        collect_marked_words(spark, [], words)
        == collect_marked_words(spark, ["ab$"], [])
        == []
    )


def test_learns_stems_from_singleton_forms_with_leave_one_out_counts(spark):
    inflected = [[f"zörk{n}{suffix}" for suffix in "ae"] for n in range(4)]
    in_two_examples = [[f"wux{n}{suffix}" for suffix in "aeiou"] for n in range(2)]
    in_one_example = [[f"vyv{n}" for n in range(20)]]
    markers, counts = fit_example_markers(
        spark, inflected + in_two_examples + in_one_example, [[]] * 60
    )
    assert collect_marked_words(
        spark, markers, ["zörkest", "wuxen", "vyv1", *COMMON_WORDS]
    ) == ["zörkest", "wuxen"]
    assert counts == [2] * 4 + [0] * 63


def test_markers_do_not_overgeneralize(spark):
    markers, _ = fit_example_markers(
        spark, [["worthless"]] * 6 + [["work"]] + [["zörken", "zörkel"]] * 3, [[]] * 60
    )
    assert collect_marked_words(
        spark, markers, ["work", "worth", "worthless", "zörn", "zörkes"]
    ) == ["worthless", "zörkes"]
