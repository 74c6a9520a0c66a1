"""Encode documents to BPE token IDs and decode them back to text. Neither operation requires a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rookery.llm.batches import (
    to_list_array,
    byte_lengths,
    from_bytes,
    list_lengths,
    slices_by_size,
    text_slices,
    utf8_bytes,
)
from rookery.llm.vocabulary import Vocabulary

PACKED_ID = np.dtype("<i4")
DECODE_SLICE_BYTES = 1024 * 1024


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, without truncating or adding BOS/EOS tokens.

    The IDs are an array or, if `packed`, a binary of little-endian 32-bit integers that training data
    loaders can memory-map. Special token strings in the text are encoded as their special tokens.
    BPE merges run once per distinct pre-token in a batch, using the segment tree in `merging`.

    Null and empty texts produce no tokens. Ties between merges are resolved leftmost first. Rows are
    encoded independently, so duplicates are preserved and empty input produces empty output. Other
    columns pass through; an existing `token_ids` column is replaced.
    """

    @arrow_udf("binary" if packed else "array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        added_token_ids = pa.array(
            [[token_id] for token_id in vocabulary.added_ids], pa.list_(pa.int32())
        )
        for texts in text_slices(batches):
            pre_tokens = vocabulary.pre_tokenize(texts)
            ids = pre_tokens.concatenate(
                pa.concat_arrays([added_token_ids, vocabulary.merge(pre_tokens.words)])
            )
            yield _pack_ids(ids) if packed else ids

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream use of the IDs.
    return docs.withColumn("token_ids", encode.asNondeterministic()("text"))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed or unpacked `token_ids` into a `decoded` text column, keeping special tokens.

    If the vocabulary has a byte decoder, the text is restored and invalid UTF-8 is replaced with U+FFFD.
    Otherwise, tokens are joined with spaces. Null or empty `token_ids` produce an empty string, and
    out-of-vocabulary IDs are skipped. All rows and other columns pass through; an existing `decoded`
    column is replaced.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            is_array = pa.types.is_list(ids.type)
            sizes = (
                PACKED_ID.itemsize * list_lengths(ids)
                if is_array
                else byte_lengths(ids)
            )
            for row_slice in slices_by_size(sizes, DECODE_SLICE_BYTES):
                yield vocabulary.decode(
                    ids[row_slice] if is_array else _unpack_ids(ids[row_slice])
                )

    return encoded.withColumn("decoded", decode("token_ids"))


def _pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    values = ids.values.to_numpy().astype(PACKED_ID, copy=False)
    return from_bytes(values, PACKED_ID.itemsize * ids.offsets.to_numpy(), pa.binary())


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = utf8_bytes(packed.cast(pa.binary()).fill_null(b""))
    return to_list_array(offsets // PACKED_ID.itemsize, data.view(PACKED_ID))
