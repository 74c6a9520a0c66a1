"""Builders for small test inputs. All names and games are fictional."""

import gzip
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rookery.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

# (White, Black, PlyCount, Result) tags for games that expose differences between report definitions.
SAMPLE_GAMES = [
    ("ann", "bob", "40", "1-0"),
    ("ann", "bob", "9", "0-1"),
    ("ann", "bob", "100", "1/2-1/2"),
    ("ann", "cy", "40", "*"),
    ("bob", "ann", "40", "1-0"),
    ("dee_7", "ann", "009", "0-1"),
    ("cy", "bob", "", "1/2-1/2"),
    ("ann", "bob", None, "1-0"),
]


def make_game_pgn(white="ann", black="bob", ply_count="2", result="1-0") -> str:
    """Return the PGN for one game, followed by a blank line. Tags set to None are omitted."""
    tags = {
        "Event": "Test game",
        "White": white,
        "Black": black,
        "PlyCount": ply_count,
        "Result": result,
    }
    header = "".join(
        f'[{tag} "{value}"]\n' for tag, value in tags.items() if value is not None
    )
    return f"{header}\n1. e4 e5 {{Game over}} {result or '*'}\n\n"


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    """Write text files, compressing those ending in `.gz`, and return the folder path."""
    for file_name, text in contents.items():
        path = folder / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if file_name.endswith(".gz") else text.encode()
        )
    return str(folder)


def read_part_lines(folder: Path) -> list[str]:
    """Read all lines from a folder's part files, in file name order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`. Missing columns default to null."""
    fields = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    """Write rows to a single Parquet file with the schema of `table_name` and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the schema of `table_name`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_games_df(spark: SparkSession, games: Iterable[tuple]) -> DataFrame:
    """Build a games DataFrame from (white, black, result) tuples."""
    return make_table_df(
        spark,
        "games",
        (dict(zip(("white", "black", "result"), game)) for game in games),
    )


def make_line_rows(file_name: str, text: str, start: int = 1) -> list[dict]:
    """Build the `pgn_lines` rows for one file."""
    numbered_lines = enumerate(text.splitlines(), start)
    return [
        {"file_name": file_name, "line_no": line_no, "value": line}
        for line_no, line in numbered_lines
    ]
