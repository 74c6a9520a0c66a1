"""Queries that run the operators with production settings on a directory of Parquet tables.

- `documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`.
- `labels`: `quality` and `toxic`, each 0 or 1, for a subset of `doc_id`s.
- `embeddings`: `vec_id` and the float array `embedding`.

Vocabulary files are read from TOKENIZER_DIR. The SQL constants are DuckDB reference queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from rookery.llm.bpe import PACKED_ID, decode_documents, encode_documents
from rookery.llm.classifier import fit_classifier
from rookery.llm.corpus import extract_words
from rookery.llm.jaccard import jaccard_components
from rookery.llm.language_models import fit_context_tree, fit_unigrams, score_documents
from rookery.llm.lines import dedup_lines
from rookery.llm.mixing import mix_sources, mixing_rates
from rookery.llm.quality import classify_documents
from rookery.llm.search import quantise, top_k_search
from rookery.llm.substrings import dedup_substrings
from rookery.llm.token_counts import count_tokens
from rookery.llm.vocabulary import Vocabulary, vocabulary_path
from rookery.operators.columns import with_columns_evaluated_once
from rookery.sources.tables import get_table_path

ENCODING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUERY_EVERY = 100
N_FOLDS, HELD_OUT_FOLD = 7, 2


def read_corpus_table(
    spark: SparkSession, tables: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table with all its columns."""
    return spark.read.parquet(get_table_path(tables, name))


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify documents for the `junk` and `toxic` defects.

    The documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    defect_labels = labels.select(
        "doc_id", (col("quality") == 0).alias("junk"), "toxic"
    )
    return classify_documents(
        docs, fit_classifier(docs, defect_labels), col("source"), col("lang")
    )


def quality_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's `keep` flag with the evidence, prior and posterior for each defect."""
    predictions = classify_quality(
        read_corpus_table(spark, tables), read_corpus_table(spark, tables, "labels")
    )
    suffixes = ("evidence", "prior", "posterior")
    return predictions.select(
        "doc_id",
        "keep",
        *(f"{defect}_{suffix}" for defect in ("junk", "toxic") for suffix in suffixes),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's byte share proportional to the square root of its size."""
    docs = read_corpus_table(spark, tables)
    return mix_sources(docs, mixing_rates(docs))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary(vocabulary_path(ENCODING_VOCABULARY))
    encoded = encode_documents(
        read_corpus_table(spark, tables), vocabulary, packed=True
    )
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        (length("token_ids") / PACKED_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under a context tree model and a unigram model.

    Both models are trained on six of seven folds. The remaining fold is flagged `held_out`.
    """
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    docs = read_corpus_table(spark, tables).select("doc_id", "text", held_out)
    train_docs = docs.filter("NOT held_out")
    unigrams = fit_unigrams(train_docs)
    return score_documents(
        docs, words=unigrams, tree=fit_context_tree(train_docs)
    ).select(
        "doc_id",
        "held_out",
        col("words.n_keys").alias("n_tokens"),
        "words.n_known",
        lit(unigrams.n_trained).cast("long").alias("train_tokens"),
        col("words.score").alias("base_score"),
        "tree.score",
        col("tree.bits_per_key").alias("bits_per_byte"),
    )


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding by quantised inner product."""
    embeddings = read_corpus_table(spark, tables, "embeddings")
    vectors = with_columns_evaluated_once(
        embeddings.select("vec_id", "embedding"), {"vector": quantise("embedding")}
    )
    return top_k_search(vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 512-token context limit."""
    with_counts = count_tokens(
        read_corpus_table(spark, tables),
        Vocabulary(vocabulary_path(COUNTING_VOCABULARY)),
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return with_counts.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return dedup_lines(read_corpus_table(spark, tables).select("doc_id", "text"))


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's word counts and a digest of the remaining text."""
    deduplicated = dedup_substrings(
        read_corpus_table(spark, tables).select("doc_id", "text")
    )
    return with_columns_evaluated_once(
        deduplicated, {"kept": extract_words("text")}
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles.

    `n_links` is the number of pairs in the cluster that meet the threshold.
    """
    components = jaccard_components(
        read_corpus_table(spark, tables).select("doc_id", "text"), count_links=True
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", "component_size", "n_links"
    )


_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""

SUBSTRING_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT doc_id, word, place,
           passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ')
         FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
    ) AS shingles FROM docs
), entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.b FROM reached JOIN links ON links.a = other
), grouped AS (
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
           count(*) AS component_size
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
), counted AS (
    SELECT component_id, count(*) AS n FROM links JOIN grouped ON a = doc_id WHERE a < b GROUP BY component_id
)
SELECT doc_id, n_shingles, component_id, component_size, coalesce(n, 0) AS n_links
FROM grouped LEFT JOIN counted USING (component_id)
"""
