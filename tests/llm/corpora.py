"""Small test corpora and pure-Python reference helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
# Intermediate column names used by the operators, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = (
    *"doc row_id key origin group size digest words lines count n rate host path extras".split(),
    *("_salt", "_total_source", "a.b"),
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from tuples in `SCHEMA` order. Missing trailing fields are null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table)


def with_clashing_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with internal and output column names, each set to its own name."""
    return docs_df.select(
        "*",
        *(lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *output_columns))
    )


def assert_passed_through(rows: Iterable) -> None:
    """Assert that the non-output columns added by `with_clashing_columns` are unchanged."""
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def random_words(seed: Hashable, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrsté", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def replace_random_words(
    words: Sequence[str], seed: Hashable, n_edits: int
) -> list[str]:
    """Return a copy of `words` with `n_edits` random substitutions."""
    edited_words = list(words)
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(words)), n_edits),
        random_words(seed, n_edits),
    ):
        edited_words[index] = word
    return edited_words


def plain_words(text: str | None, lower: bool = False) -> list[str]:
    """Tokenize `text` on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def sort_documents(rows: Iterable[Sequence]) -> list:
    """Sort documents by ID (nulls last), then by text (nulls first)."""
    return sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] is not None, row[1])
    )


def reference_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return list(map(find_root, range(n_nodes)))


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by `df.explain()`."""
    df.explain()
    return capsys.readouterr().out
