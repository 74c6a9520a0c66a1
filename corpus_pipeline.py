"""Pipeline from raw documents to shuffled token IDs: filter, deduplicate, mix and encode.

`sf_dir` is a directory containing the `documents` and `labels` tables (see `rookery.llm.queries`). Each
stage consumes the full output of the previous one, and all but the last preserve their input columns.
Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from rookery.llm.bpe import encode_documents
from rookery.llm.corpus import apply_preserving_columns
from rookery.llm.jaccard import jaccard_components
from rookery.llm.lines import dedup_lines
from rookery.llm.mixing import mix_sources, mixing_rates
from rookery.llm.queries import ENCODING_VOCABULARY, classify_quality, read_corpus_table
from rookery.llm.vocabulary import Vocabulary, vocabulary_path
from rookery.storage.scratch import Workspace, store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic.

    Null text is treated as empty, and duplicate rows get the same classification.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return apply_preserving_columns(
        docs, lambda df: classify_quality(df, labels).filter("keep")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents left without content, and recompute `n_chars`.

    The first occurrence of each line is kept, so duplicate rows are reduced to one. Text that was
    already null or empty is unchanged.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        should_keep = (col("n_removed_lines") == 0) | col("text").rlike(r"[\p{L}\p{N}]")
        return (
            dedup_lines(df)
            .filter(should_keep)
            .withColumn("n_chars", length("text").cast("long"))
        )

    return apply_preserving_columns(docs, deduplicate)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest ID. Documents without words are always kept."""
    return apply_preserving_columns(
        docs, lambda df: jaccard_components(df).filter("is_first")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. A document may appear zero or more times.

    A null source is treated as a separate source.
    """
    return apply_preserving_columns(docs, lambda df: mix_sources(df, mixing_rates(df)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null or empty text produces no tokens."""
    encoded = encode_documents(docs, Vocabulary(vocabulary_path(ENCODING_VOCABULARY)))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with Workspace(spark, "pipeline") as work:
        for name, stage in intermediate_stages:
            docs = work.store(stage(spark, docs, sf_dir), name)
        return store(last_stage(spark, docs, sf_dir), last_name)
