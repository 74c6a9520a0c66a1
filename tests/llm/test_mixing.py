"""Tests for Poisson resampling: copy count distribution, source proportions and shuffle order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from rookery.llm.mixing import mix_sources, mixing_rates, poisson_quantile
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    get_physical_plan,
    with_clashing_columns,
)


def reference_quantile(probability: float, mean: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 8000 + ["books"] * 1000 + [None] * 500 + ["spam"] * 500
    lengths = {"web": 10, "books": 80, None: 10, "spam": 10}
    return documents(
        spark,
        [(n, "x" * lengths[source], "en", source) for n, source in enumerate(sources)],
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    cases = [
        (u, mean)
        for u in (1e-9, 0.01, 0.3, 0.5, 0.77, 0.999999)
        for mean in (0.0, 0.02, 1.0, 7.5, 2000.0)
    ]
    df = spark.createDataFrame(cases, "u double, mean double")
    actual = df.select(poisson_quantile(col("u"), col("mean"))).collect()
    assert [row[0] for row in actual] == [reference_quantile(*case) for case in cases]


def test_sources_reach_target_byte_shares_with_poisson_copy_counts(docs):
    weights = {"web": 5, "books": 3, None: 2, "absent": 9}
    rows = mix_sources(docs, mixing_rates(docs, weights, epochs=2)).collect()
    bytes_by_source = Counter()
    for row in rows:
        bytes_by_source[row.source] += len(row.text)
    assert bytes_by_source == pytest.approx(
        {"web": 170_000, "books": 102_000, None: 68_000}, rel=0.08
    )

    copy_counts = Counter(row.doc_id for row in rows if row.source == "web")
    histogram = Counter(copy_counts[doc_id] for doc_id in range(8000))
    rate = 170_000 / 80_000
    for count in range(5):
        assert histogram[count] / 8000 == pytest.approx(
            math.exp(-rate) * rate**count / math.factorial(count), abs=0.02
        )
    assert all(
        row.copy_no < copy_counts[row.doc_id] for row in rows if row.source == "web"
    )
    assert len({(row.doc_id, row.copy_no) for row in rows}) == len(rows)


def test_temperature_upsamples_small_sources(docs):
    rates = {row.source: row for row in mixing_rates(docs, size=lit(1)).collect()}
    assert rates["spam"].rate == pytest.approx(4 * rates["web"].rate)
    assert sum(row.rate * row.n_docs for row in rates.values()) == pytest.approx(10_000)


def test_output_is_globally_shuffled_and_independent_of_partitioning(
    docs, set_conf, capsys
):
    rates = mixing_rates(docs)
    rows = mix_sources(docs, rates).collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 10
    assert mix_sources(docs, rates, seed=1).collect() != rows
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", 5)
    repartitioned_mix = mix_sources(docs.repartition(3), rates)
    assert repartitioned_mix.collect() == rows
    assert "Python" not in get_physical_plan(repartitioned_mix, capsys)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "no id", None, "a"),
        (1, None, None, "a"),
        (2, "", None, "a"),
        (3, "y" * 2_000_000, None, "a"),
    ]
    rows += [(4, "twice", None, "a")] * 2 + [(5, "", None, "hollow")]
    docs = with_clashing_columns(documents(spark, rows), "copy_no", "SHUFFLE_KEY")
    mixed = mix_sources(docs, mixing_rates(docs, epochs=12)).collect()
    copy_counts = Counter((row.doc_id, row.copy_no) for row in mixed)
    assert {doc_id for doc_id, _ in copy_counts} == {None, 1, 2, 3, 4}
    assert all(n == (2 if doc_id == 4 else 1) for (doc_id, _), n in copy_counts.items())
    assert_passed_through(mixed)


def test_empty_inputs_return_no_rows_and_negative_weights_raise(spark, docs):
    empty_df = documents(spark, [])
    assert mix_sources(empty_df, mixing_rates(empty_df)).collect() == []
    assert mix_sources(docs, mixing_rates(docs, {})).collect() == []
    with pytest.raises(ValueError):
        mixing_rates(docs, {"web": -1})
