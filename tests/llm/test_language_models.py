"""Tests for the context-tree and unigram models against the standard sequential algorithm and plain word counts."""

import math
import random
from collections import ChainMap, Counter

import pytest

from rookery.llm.language_models import fit_context_tree, fit_unigrams, score_documents
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    plain_words,
    random_words,
    with_clashing_columns,
)


class ReferenceContextTree:
    """Sequential context-tree weighting, updated one bit at a time. Each node holds two counts and three log probabilities."""

    def __init__(self, depth: int, texts):
        self.depth, self.nodes = depth, {}
        for text in texts:
            for decision in self.decisions(text):
                self.update(self.nodes, *decision)

    def decisions(self, text):
        data = (
            b"\n" * self.depth
            + " ".join(plain_words(text, lower=True)).encode()
            + b"\n"
        )
        for i in range(self.depth, len(data)):
            bits = f"{data[i]:08b}"
            yield from (
                (bits[:n], data[i - self.depth : i], int(bits[n])) for n in range(8)
            )

    def update(self, nodes, prefix: str, context: bytes, bit: int) -> float:
        delta = 0.0
        for start in range(self.depth + 1):
            *counts, log_kt, log_children, log_weighted = nodes.get(
                (prefix, context[start:]), (0, 0, 0.0, 0.0, 0.0)
            )
            log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            counts[bit] += 1
            log_children += delta
            log_mixture = (
                max(log_kt, log_children)
                + math.log((1 + math.exp(-abs(log_kt - log_children))) / 2)
                if start
                else log_kt
            )
            nodes[prefix, context[start:]], delta = (
                *counts,
                log_kt,
                log_children,
                log_mixture,
            ), log_mixture - log_weighted
        return delta

    def score(self, text) -> float:
        decision_counts = Counter(self.decisions(text))
        return sum(
            n * self.update(ChainMap({}, self.nodes), *decision)
            for decision, n in decision_counts.items()
        ) / math.log(10)


def random_sentence(seed, n_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(random_words("vocabulary", 25), k=n_words)
    )


TRAINING_TEXTS = [
    *(random_sentence(seed, 40) for seed in range(20)),
    None,
    "",
    "ÉA\tb\x00\n",
    "twice",
    "twice",
]


@pytest.mark.parametrize(("depth", "broadcast_bytes"), [(4, 10**7), (4, 400), (2, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, depth, broadcast_bytes
):
    unseen_texts = [
        random_sentence("new", 40),
        "漢字 zzz QQ 😀",
        " \n ",
        "ab " * 30_000,
    ]
    rows = [
        *enumerate(TRAINING_TEXTS + unseen_texts),
        (None, "no id"),
        (3, "same id"),
        (3, "same id"),
    ]
    training_docs = documents(spark, enumerate(TRAINING_TEXTS))
    models = {
        "tree": fit_context_tree(training_docs, depth),
        "base": fit_unigrams(training_docs),
    }
    docs = documents(spark, [(doc_id, text, text) for doc_id, text in rows])
    actual = score_documents(
        with_clashing_columns(docs, "tree"), broadcast_bytes, **models
    ).collect()
    assert Counter((row.doc_id, row.lang) for row in actual) == Counter(rows)
    assert_passed_through(actual)

    reference_tree = ReferenceContextTree(depth, TRAINING_TEXTS)
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*plain_words(text, lower=True), None]
    )
    assert models["base"].n_trained == counts.total()
    for row in actual:
        tokens = [*plain_words(row.lang, lower=True), None]
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row.base[:3] == pytest.approx(
            (unigram_score, len(tokens), sum(token in counts for token in tokens))
        )
        assert row.tree.score == pytest.approx(reference_tree.score(row.lang), rel=1e-9)
        assert row.tree.n_keys == len(" ".join(tokens[:-1]).encode()) + 1

    bits_per_key = {row.lang: row.tree.bits_per_key for row in actual}
    assert bits_per_key[unseen_texts[0]] < 2 and bits_per_key[unseen_texts[1]] > 8


def test_next_byte_probabilities_sum_to_one(spark):
    model = fit_context_tree(documents(spark, enumerate(TRAINING_TEXTS)))
    contexts = [
        int.from_bytes(context, "little")
        for context in (TRAINING_TEXTS[0].encode()[:4], b"\n\n\n\n", b"????")
    ]
    ngrams = [(byte << 32 | context, 1) for context in contexts for byte in range(256)]
    probability_sums = Counter()
    for row in model.price(spark.createDataFrame(ngrams, "key long, n long")).collect():
        probability_sums[row.key % 2**32] += 10**row.score
    assert probability_sums == pytest.approx(dict.fromkeys(contexts, 1))


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [])
    models = {"tree": fit_context_tree(empty_df), "base": fit_unigrams(empty_df)}
    [row] = score_documents(documents(spark, [(1, "a b")]), **models).collect()
    assert row.tree.bits_per_key == pytest.approx(8) and row.base[:3] == (0, 3, 0)
    assert score_documents(empty_df, **models).collect() == []
