"""Tests for token encoding, decoding and counting against `tokenizers` and a reference BPE merge."""

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size
from tokenizers import Tokenizer

from rookery.llm import merging
from rookery.llm.batches import lengths_to_offsets
from rookery.llm.bpe import decode_documents, encode_documents
from rookery.llm.token_counts import count_tokens, single_token_strings
from rookery.llm.vocabulary import Vocabulary, byte_alphabet, vocabulary_path
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    get_physical_plan,
    random_words,
    with_clashing_columns,
)

BYTE_LEVEL, WORD_LEVEL = FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = (
    *" \n\t\r\v\f\x00\x1c\x85\xa0   　​﻿̸́",
    *(
        "  ",
        " \n",
        "'s",
        "'LL",
        "'",
        "a",
        "The",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "é",
        "12",
        "٣",
        "!?",
        ".",
        ",",
        "<",
        "|>",
    ),
    *(
        "漢字",
        "한",
        "😀",
        "\U00011f04",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
)


@cache
def loaded(name: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary(vocabulary_path(name)), Tokenizer.from_file(vocabulary_path(name))


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)
    ]
    long_texts = [
        " ".join(random_words(1, 100_000)),
        "a" * 70_001,
        "".join(random_words(2, 5000)),
        " " * 5000 + "x",
    ]
    rows = list(enumerate([None, "", " ", *long_texts, *random_texts]))
    return [*rows, (None, "no id"), (7, "twice"), (7, "twice")]


@pytest.mark.parametrize("name", FILES)
def test_encode_decode_and_count_match_reference_tokenizer(spark, name):
    vocabulary, tokenizer = loaded(name)
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows()), "token_ids", "decoded", "n_tokens"
    )
    decoded_df = decode_documents(encode_documents(docs, vocabulary), vocabulary)
    rows = count_tokens(decoded_df, vocabulary).toArrow().to_pylist()
    assert [(row["doc_id"], row["text"]) for row in rows] == make_edge_case_rows()
    assert_passed_through(rows)
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids)), row["text"]
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_packed_ids_round_trip_losslessly(spark):
    vocabulary, tokenizer = loaded(BYTE_LEVEL)
    packed_df = encode_documents(
        documents(spark, make_edge_case_rows()[:200]), vocabulary, packed=True
    )
    for row in decode_documents(packed_df, vocabulary).collect():
        assert (
            np.frombuffer(row.token_ids, "<u4").tolist()
            == tokenizer.encode(row.text or "").ids
        )
        assert row.decoded == (row.text or "")


@pytest.mark.parametrize("name", FILES)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(name):
    vocabulary, tokenizer = loaded(name)
    rng = random.Random(2)
    id_lists = [
        [rng.choice((rng.randrange(256), rng.randrange(55_000))) for _ in range(n)]
        for n in range(60)
    ]
    decoded = vocabulary.decode(
        pa.array([*id_lists, None, [None, -5]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    vocabulary, _ = loaded(WORD_LEVEL)
    encoded_df = encode_documents(documents(spark, rows), vocabulary, packed=True)
    result_df = count_tokens(decode_documents(encoded_df, vocabulary), vocabulary)
    assert result_df.select("token_ids", "decoded", "n_tokens").collect() == [
        (b"", "", 0)
    ] * len(rows)


def test_plan_encodes_once_without_shuffle(spark, capsys):
    vocabulary, _ = loaded(WORD_LEVEL)
    decoded_df = decode_documents(
        encode_documents(documents(spark, [(1, "a")]), vocabulary), vocabulary
    )
    plan = get_physical_plan(decoded_df.filter(size("token_ids") > 0), capsys)
    assert plan.count("encode(") == 1 and "Exchange" not in plan


def reference_bpe_merge(
    word: list[int], merges: list[tuple[int, int, int]]
) -> list[int]:
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    while candidates := [
        (ranks[pair][0], i)
        for i, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        _, i = min(candidates)
        word = [*word[:i], ranks[word[i], word[i + 1]][1], *word[i + 2 :]]
    return word


@settings(max_examples=150, deadline=None, database=None)
@given(
    merges=st.lists(st.tuples(*[st.integers(0, 3)] * 3), max_size=10),
    word=st.lists(st.integers(0, 3), max_size=40),
    copies=st.sampled_from([1, merging.FOREST_MIN_TREES]),
)
def test_merge_table_applies_leftmost_lowest_rank_merge_first(merges, word, copies):
    actual = merging.MergeTable(merges).merge(
        np.array(word * copies), lengths_to_offsets([len(word)] * copies)
    )
    assert actual.to_pylist() == [reference_bpe_merge(word, merges)] * copies


def write_modified_tokenizer(directory: Path, modify_spec) -> str:
    spec = json.loads(Path(vocabulary_path(BYTE_LEVEL)).read_text(encoding="utf-8"))
    modify_spec(spec)
    (directory / "altered.json").write_text(json.dumps(spec))
    return str(directory / "altered.json")


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(spark, tmp_path):
    def use_minimal_vocabulary(spec):
        tokens = [*byte_alphabet(), "bc", "ab", "abc"]
        spec["model"]["vocab"] = {
            token: token_id for token_id, token in enumerate(tokens)
        }
        spec["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
        spec["added_tokens"] = []

    vocabulary = Vocabulary(write_modified_tokenizer(tmp_path, use_minimal_vocabulary))
    assert set(single_token_strings(vocabulary).to_pylist()) == {
        *byte_alphabet(),
        "bc",
        "ab",
    }
    counts_df = count_tokens(documents(spark, [(1, "abc"), (2, "ab")]), vocabulary)
    assert [row.n_tokens for row in counts_df.collect()] == [2, 1]


def test_rejects_options_that_change_tokenization(tmp_path):
    path = write_modified_tokenizer(
        tmp_path, lambda spec: spec["pre_tokenizer"].update(add_prefix_space=True)
    )
    with pytest.raises(ValueError, match="pre_tokenizer"):
        Vocabulary(path)
