"""Count tokens per document without materialising the documents' token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rookery.llm.batches import list_lengths, text_slices
from rookery.llm.vocabulary import Vocabulary


def single_token_strings(vocabulary: Vocabulary) -> pa.StringArray:
    """Return the pre-tokens that encode to one token, verified by running BPE on each vocabulary string.

    Vocabulary membership is not sufficient: a lower-rank merge may split the string differently.
    """
    candidates = vocabulary.word_forms()
    return candidates.filter(list_lengths(vocabulary.merge(candidates)) == 1)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the exact token count of each untruncated `text`, without adding BOS or EOS tokens.

    Special tokens and pre-tokens in `single_token_strings` (precomputed on the driver) count as one
    token. BPE merges run only on the remaining pre-tokens. No shuffle is required.

    Null and empty texts have a count of 0. Rows are counted independently, so duplicates are kept, and
    empty input gives empty output. Other columns pass through; an existing `n_tokens` is overwritten.
    """
    single_tokens = single_token_strings(vocabulary)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n_added = len(vocabulary.added_ids)
        for texts in text_slices(batches):
            pre_tokens = vocabulary.pre_tokenize(texts)
            counts = np.ones(n_added + len(pre_tokens.words), np.int64)
            bpe_indices = pc.indices_nonzero(
                pc.invert(pc.is_in(pre_tokens.words, single_tokens))
            ).to_numpy()
            counts[n_added + bpe_indices] = list_lengths(
                vocabulary.merge(pre_tokens.words.take(bpe_indices))
            )
            yield pa.array(pre_tokens.add_up(counts))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter on the count.
    return docs.withColumn("n_tokens", count_tokens_udf.asNondeterministic()("text"))
