"""Tests for the quality classifier: held-out accuracy, and shrinkage against the exact linear posterior."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, ln, pmod

from rookery.llm import quality
from rookery.llm.classifier import DefectModel, fit_classifier
from rookery.llm.queries import classify_quality, read_corpus_table
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    random_words,
    with_clashing_columns,
)

HOST, PATH = "source", "lang"


class StubClassifier(DefectModel):
    """Stub model that predicts a defect probability of n_words / 100."""

    def log_odds(self):
        return ln(col("n_words") / (100 - col("n_words")))


def classify_rows(spark, rows) -> list:
    """Classify (defect percent, path, host) rows with the stub model and return the results in input order."""
    docs = documents(
        spark, [(n, "w " * percent, *site) for n, (percent, *site) in enumerate(rows)]
    )
    models = {"junk": StubClassifier((), 0.0, (), base_rate=0.5)}
    return sorted(
        quality.classify_documents(docs, models, col(HOST), col(PATH)).collect()
    )


# The smaller sample has a lower toxic threshold: it leaves only about 35 toxic examples across four languages.
@pytest.mark.parametrize(
    ("folder", "clean", "toxic"), [("sf0.01", 0.99, 0.9), ("sf0.1", 0.99, 0.97)]
)
def test_drops_held_out_junk_and_toxic_documents_and_keeps_clean_ones(
    spark, data_dir, folder, clean, toxic
):
    docs, labels = (
        read_corpus_table(spark, str(data_dir / folder), name)
        for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), lit(3)) == 0
    predictions = classify_quality(docs, labels.filter(~is_held_out)).join(
        labels.filter(is_held_out), "doc_id"
    )
    keep_rates_df = predictions.groupBy("quality", "toxic").agg(
        avg(col("keep").cast("int"))
    )
    keep_rates = {row[:2]: row[2] for row in keep_rates_df.collect()}
    assert (
        keep_rates[1, 0] >= clean
        and 1 - keep_rates[0, 0] >= 0.97
        and 1 - keep_rates[1, 1] >= toxic
    ), keep_rates


def test_recovers_variances_and_priors_match_exact_linear_posterior(spark, monkeypatch):
    rng, rows, estimates = random.Random(1), [], []
    for host in range(150):
        host_rate = rng.gauss(50, 8)
        for path in range(rng.randint(1, 6)):
            path_rate = rng.gauss(host_rate, 5)
            rows += [
                (round(rng.gauss(path_rate, 6)), str(path), str(host))
                for _ in range(rng.choice((1, 2, 12)))
            ]
    original_estimate = quality._estimate_spread
    monkeypatch.setattr(
        quality,
        "_estimate_spread",
        lambda *args: estimates.append(original_estimate(*args)) or estimates[-1],
    )
    actual = classify_rows(spark, rows)
    [variances] = estimates
    assert variances == pytest.approx((0.5, 0.08**2, 0.05**2, 0.06**2), rel=0.25)

    for row in actual[::25]:
        same_host_rows = [
            other for other in actual if other[HOST] == row[HOST] and other != row
        ]
        paths = np.array([other[PATH] for other in same_host_rows])
        covariances = (
            variances.host
            + variances.path * (paths == paths[:, None])
            + variances.document * np.eye(len(paths))
        )
        weights = np.linalg.solve(
            covariances, variances.host + variances.path * (paths == row[PATH])
        )
        expected = variances.mean + weights @ [
            other.junk_evidence - variances.mean for other in same_host_rows
        ]
        assert row.junk_prior == pytest.approx(expected)


def test_site_prior_decides_borderline_documents_but_not_confident_ones(spark):
    borderline_rows = [
        (50, "a", "farm"),
        (50, "a", "journal"),
        (50, "ads", "journal"),
        (50, "a", "small"),
        (50, "a", "new"),
    ]
    sites = [
        (85, "a", "farm"),
        (85, "b", "farm"),
        (15, "a", "journal"),
        (15, "b", "journal"),
        (85, "ads", "journal"),
    ]
    background_rows = [
        (percent + offset, *site)
        for percent, *site in sites
        for offset in (-12, 12) * 30
    ]
    farm, journal, ads, small_site, new_site, confident, *_ = classify_rows(
        spark,
        [*borderline_rows, (1, "a", "farm"), (85, "b", "small"), *background_rows],
    )
    assert (farm.keep, journal.keep, ads.keep, confident.keep) == (
        False,
        True,
        False,
        True,
    )
    assert (
        new_site.junk_prior == pytest.approx(0.57, abs=0.01)
        and new_site.junk_prior < small_site.junk_prior < farm.junk_prior
    )


def test_handles_edge_case_rows(spark):
    clean = [(n, " ".join(random_words(n, 60)), "en", "a") for n in range(40)]
    junk = [(n, "$$$ ".join(random_words(n, 60)), "en", "a") for n in range(40, 60)]
    edge_cases = [
        (None, clean[0][1]),
        (70, None),
        (71, ""),
        (72, " ".join(random_words(72, 100_000))),
        junk[0],
    ]
    labels = [(n, n >= 40) for n in range(60)] + [
        (None, True),
        (1, None),
        (2, False),
        (999, True),
    ]
    docs = with_clashing_columns(
        documents(spark, clean + junk + edge_cases), "keep", "junk_prior"
    )
    models = fit_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, junk boolean"), max_labels=50
    )
    actual = quality.classify_documents(docs, models, col(HOST), col(PATH)).collect()
    predictions = {row.doc_id: row for row in actual}
    assert len(actual) == 65 and all(0 <= row.junk_posterior <= 1 for row in actual)
    assert (
        all(predictions[n].keep == (n < 40) for n in range(60))
        and predictions[None].keep
        and predictions[72].keep
    )
    assert predictions[70].junk_evidence == predictions[71].junk_evidence
    assert_passed_through(actual)


@pytest.mark.parametrize(
    ("rows", "marks"), [([], []), ([(1, "a")], []), ([(1, "a"), (2, "b")], [(1, 0)])]
)
def test_keeps_all_documents_when_no_labels_are_positive(spark, rows, marks):
    docs = documents(spark, rows)
    models = fit_classifier(docs, spark.createDataFrame(marks, "doc_id long, junk int"))
    actual = quality.classify_documents(docs, models, col(HOST), col(PATH)).collect()
    assert [row.keep for row in actual] == [True] * len(rows)


def test_parses_host_and_path_from_urls(spark):
    urls = [
        "https://WWW.Example.org/en/7?x=1",
        "http://example.net/page",
        "not a url",
        None,
    ]
    actual = (
        spark.createDataFrame(zip(urls), "url string")
        .select(*quality.parse_host_and_path("url"))
        .collect()
    )
    assert list(map(tuple, actual)) == [
        ("example.org", "en"),
        ("example.net", ""),
        (None, None),
        (None, None),
    ]
