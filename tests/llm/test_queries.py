"""Tests for the named queries on the sample tables and for the end-to-end corpus pipeline."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rookery.llm import queries
from rookery.llm.vocabulary import vocabulary_path
from rookery.storage.files import write_table
from rookery.storage.scratch import Workspace
from tests.comparison import assert_same_rows
from tests.faults import simulate_executor_loss
from tests.llm.corpora import (
    SCHEMA,
    assert_passed_through,
    documents,
    replace_random_words,
    plain_words,
    random_words,
    with_clashing_columns,
)

LABEL_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.register(name, pq.read_table(f"{sample}/{name}.parquet"))
    actual = query(spark, sample).toArrow()
    expected = connection.sql(statement).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.line_dedup, queries.near_duplicate_groups]
)
def test_results_are_unchanged_after_executor_loss(spark, data_dir, monkeypatch, query):
    input_dir = str(data_dir / "sf0.001")
    original_store = Workspace.store
    expected = query(spark, input_dir).collect()

    def store_after_executor_loss(workspace, df, label):
        simulate_executor_loss(spark)
        return original_store(workspace, df, label)

    monkeypatch.setattr(Workspace, "store", store_after_executor_loss)
    result = query(spark, input_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result.collect(), expected)


def test_bpe_round_trip_digests_match_reference_tokenizer(spark, sample, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.ENCODING_VOCABULARY))
    expected = []
    for doc_id, encoding in zip(
        texts, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ):
        payloads = (
            np.array(encoding.ids, "<u4"),
            tokenizer.decode(encoding.ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(encoding.ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, sample).collect(), expected)


def test_token_counts_match_reference_tokenizer(spark, sample, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.COUNTING_VOCABULARY))
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in zip(texts, counts)
    ]
    assert_same_rows(queries.token_counts(spark, sample).collect(), expected)


def test_language_model_training_excludes_held_out_fold(spark, sample, texts):
    tokens = {
        doc_id: [*plain_words(text, lower=True), None] for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()

    def reference_unigram_row(doc_id: int) -> tuple:
        frequencies = [counts[token] for token in tokens[doc_id]]
        score = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in frequencies
        )
        return (
            doc_id,
            doc_id in held_out,
            len(frequencies),
            sum(n > 0 for n in frequencies),
            total,
            score,
        )

    actual = queries.language_model_scores(spark, sample).collect()
    assert_same_rows([row[:6] for row in actual], map(reference_unigram_row, texts))
    assert all(row.score < 0 for row in actual)
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 2.5


def test_each_pipeline_stage_transforms_rows_and_preserves_columns(spark, tmp_path):
    def format_page(words: list[str], per_line: int = 20) -> str:
        return "\n".join(
            " ".join(words[i : i + per_line]) for i in range(0, len(words), per_line)
        )

    # "zorblat" is a made-up toxic word.
    clean = [
        (
            n,
            f"Accept cookies\n{format_page(random_words(n, 100))}",
            "en",
            f"site{n % 2}",
        )
        for n in range(60)
    ]
    junk = [
        (n, "$$$ ".join(random_words(n, 100)), "en", "site0") for n in range(60, 75)
    ]
    toxic = [
        (n, format_page([*random_words(n, 99), "zorblat"]), "en", "site1")
        for n in range(75, 90)
    ]
    duplicates = [
        (90, clean[5][1]),
        (91, format_page(random_words(6, 100), per_line=33)),
        clean[7],
    ]
    edge_cases = [
        (None, format_page(random_words("no id", 100))),
        (92, None),
        (93, ""),
        (94, format_page(random_words(94, 50_000))),
    ]
    labels = [
        {"doc_id": n, "quality": int(not 60 <= n < 75), "toxic": int(75 <= n < 90)}
        for n in range(94)
        if n % 5
    ]
    pq.write_table(
        pa.Table.from_pylist(labels, LABEL_SCHEMA), tmp_path / "labels.parquet"
    )

    docs = documents(spark, clean + junk + toxic + duplicates + edge_cases)
    docs = with_clashing_columns(docs, "keep", "n_removed_lines", "is_first", "copy_no")
    input_dtypes, outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_table(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        outputs.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert filtered == Counter([*range(60), 7, *range(90, 95), None])
    assert filtered - line_deduped == Counter(
        [7, 90]
    ) and line_deduped - doc_deduped == Counter([91])
    assert [
        row.doc_id for row in outputs[1] if "Accept cookies" in (row.text or "")
    ] == [0]
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in outputs[1]
    )
    assert (
        mixed == encoded
        and mixed.keys() < doc_deduped.keys()
        and max(mixed.values()) > 1
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.ENCODING_VOCABULARY))
    final_texts = {row.doc_id: row.text or "" for row in outputs[3]}
    assert all(
        row.token_ids == tokenizer.encode(final_texts[row.doc_id]).ids
        for row in outputs[4]
    )
    assert all(row.keep == "keep" and row.copy_no == "copy_no" for row in outputs[4])
    assert_passed_through(outputs[4])


def test_removes_all_similar_lines_from_near_duplicate_with_scattered_edits(
    spark, tmp_path
):
    original = [random_words(n, 10 + 10 * n) for n in range(12)]
    near_duplicate = [
        replace_random_words(line, ("copy", n), (0, 1, len(line) // 5)[n % 3])
        for n, line in enumerate(original)
    ]
    rewritten = replace_random_words(original[1], "rewritten", 5)
    extended = [
        *(
            replace_random_words(line, ("extended", n), 2)
            for n, line in enumerate(original)
        ),
        rewritten,
    ]
    pages = [
        "\n".join(map(" ".join, lines))
        for lines in (original, near_duplicate, extended)
    ]
    docs = documents(spark, enumerate(pages))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("line_dedup", "jaccard_join"):
        docs = write_table(
            stages[name](spark, docs, str(tmp_path)), str(tmp_path / name)
        )
    assert_same_rows(
        docs.select("doc_id", "text").collect(),
        [(0, pages[0]), (2, " ".join(rewritten))],
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    pq.write_table(SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(LABEL_SCHEMA.empty_table(), tmp_path / "labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result.collect() == []
