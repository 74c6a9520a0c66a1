"""Load a byte-level BPE vocabulary from a `tokenizers` JSON file and pre-tokenize text.

Normalisation and pre-tokenization are delegated to that library because their results depend on its
Unicode tables. BPE merging, counting and decoding are implemented here.
"""

import json
import os
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rookery.llm.batches import (
    to_list_array,
    from_bytes,
    list_lengths,
    lengths_to_offsets,
    run_sums,
    utf8_bytes,
)
from rookery.llm.merging import MergeTable

# Split patterns known never to look behind the whitespace that precedes a word.
SPLIT_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Possible first bytes of a Unicode whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


class PreTokens(NamedTuple):
    """A dictionary-encoded batch: `texts` holds chunk indices, and `chunks` holds pre-token indices.

    Pre-token indices cover the vocabulary's added tokens first, then the distinct `words`.
    """

    texts: pa.ListArray
    chunks: pa.ListArray
    words: pa.StringArray

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the pre-tokens' lists into one list per text."""
        for level in (self.chunks, self.texts):
            parts = lists.take(level.values)
            lists = to_list_array(
                parts.offsets.to_numpy()[level.offsets.to_numpy()], parts.values
            )
        return lists

    def add_up(self, counts: np.ndarray) -> np.ndarray:
        """Sum the pre-tokens' counts into one total per text."""
        for level in (self.chunks, self.texts):
            counts = run_sums(counts[level.values.to_numpy()], level.offsets.to_numpy())
        return counts


class Vocabulary:
    """The tokens, merges and preprocessing rules of a tokenizer file, loaded on the driver.

    Raises `ValueError` if the file has unsupported options that would change the tokenization.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._suffix = suffix
        self._decodes_bytes = spec["decoder"] is not None

        alphabet = byte_alphabet()
        self._symbol_ids = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for char in alphabet:
            self._symbol_ids[:, ord(char)] = vocab[char], vocab[char + suffix]
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.string()
        )
        self._decoded = (
            _tokens_to_bytes(self._tokens) if self._decodes_bytes else self._tokens
        )

        # Use an empty model: the library's vocab and merge tables are unused and never release their memory.
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    @property
    def added_ids(self) -> list[int]:
        """The ids of added tokens, such as end-of-text, which are matched before any other rule."""
        return list(self._added.values())

    def word_forms(self) -> pa.StringArray:
        """Return every pre-token whose string matches a single vocabulary token."""
        alphabet = set(byte_alphabet())
        suffixed = (
            token
            for token in self._tokens.drop_null().to_pylist()
            if token.endswith(self._suffix)
        )
        words = (token.removesuffix(self._suffix) for token in suffixed)
        return pa.array(
            [word for word in words if word and alphabet.issuperset(word)], pa.string()
        )

    def pre_tokenize(self, texts: pa.StringArray) -> PreTokens:
        """Split texts into pre-tokens, applying the tokenizer's rules once per distinct chunk."""
        chunks = self._cut_at_words(texts)
        encoded_chunks = chunks.values.dictionary_encode()
        longest_first = sorted(self._added, key=len, reverse=True)
        split_on_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        added_indices = {token: index for index, token in enumerate(self._added)}
        normalise = self._normaliser.normalize_str if self._normaliser else str
        split = self._splitter.pre_tokenize_str

        word_indices: dict[str, int] = {}
        indices, offsets = [], [0]
        for chunk in encoded_chunks.dictionary.to_numpy(zero_copy_only=False):
            for part in split_on_added(chunk):
                if part in added_indices:
                    indices.append(added_indices[part])
                    continue
                for word, _ in split(normalise(part)):
                    indices.append(
                        word_indices.setdefault(
                            word, len(added_indices) + len(word_indices)
                        )
                    )
            offsets.append(len(indices))
        return PreTokens(
            pa.ListArray.from_arrays(chunks.offsets, encoded_chunks.indices),
            to_list_array(np.array(offsets), np.array(indices, np.int32)),
            pa.array(list(word_indices), pa.string()),
        )

    def merge(self, words: pa.StringArray) -> pa.ListArray:
        """Apply BPE merges to pre-tokens encoded in the byte alphabet and return their token ids."""
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        code_points = np.frombuffer(
            utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = self._symbol_ids[0, code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._symbol_ids[1, code_points[last_indices]]
        return self._merges.merge(symbols, offsets)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._decoded.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._decoded)))
        )
        offsets = lengths_to_offsets(list_lengths(ids))
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        token_lists = to_list_array(offsets, tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, " ")
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _cut_at_words(self, texts: pa.StringArray) -> pa.ListArray:
        """Split texts into chunks that can be tokenized independently without changing the result.

        Splits before a space or line feed, unless it ends the text or may be followed by whitespace or an
        added token. Also splits between a letter and a period or comma, so more chunks are deduplicated.
        """
        data, offsets = utf8_bytes(texts)
        is_word_start = np.ones(256, bool)
        is_word_start[
            [*WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in self._added)]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        ) & is_word_start[data[1:]]
        is_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        is_boundary[1:-1] |= is_letter & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_list_array(
            np.searchsorted(boundaries, offsets),
            from_bytes(data, boundaries, pa.string()),
        )


def _tokens_to_bytes(tokens: pa.StringArray) -> pa.BinaryArray:
    """Convert tokens to raw bytes. Tokens with characters outside the byte alphabet are encoded as UTF-8."""
    char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}

    def to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    return pa.array(
        [token and to_bytes(token) for token in tokens.to_pylist()], pa.binary()
    )


def _rule_steps(rule: dict | None, sequence_key: str) -> list[dict]:
    return rule.get(sequence_key, [rule]) if rule else []


def _splits_at_words(steps: list[dict]) -> bool:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step]:
            return step.get("use_regex", True)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern in SPLIT_PATTERNS
    return False


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model.get("type") == "BPE" and not any(map(model.get, model_options)),
        "normalizer": all(
            step in NORMALISERS
            for step in _rule_steps(spec["normalizer"], "normalizers")
        ),
        "pre_tokenizer": _splits_at_words(
            _rule_steps(spec["pre_tokenizer"], "pretokenizers")
        ),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
        "added_tokens": not any(
            any(map(token.get, token_options)) or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        ),
    }
    if unsupported := [
        section for section, is_supported in supported.items() if not is_supported
    ]:
        raise ValueError(f"unsupported tokenizer options in: {', '.join(unsupported)}")
