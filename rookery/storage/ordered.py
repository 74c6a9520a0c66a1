"""Parquet tables whose rows are globally sorted when their files are read in name order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from rookery.operators.ordering import with_row_numbers

# Spark pads part numbers to five digits; with more parts, file names would not sort in partition order.
_MAX_PARTS = 100_000


def write_ordered(sorted_df: DataFrame, path: str) -> None:
    """Write a sorted DataFrame, preserving its row order."""
    if (
        int(sorted_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_PARTS
    ):
        raise ValueError(
            f"an ordered table needs spark.sql.shuffle.partitions of at most {_MAX_PARTS}"
        )
    sorted_df.write.parquet(path)


def read_ordered(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ordered tables, adding each table's `folder` name and a 1-based row `position` within it."""
    df = spark.read.parquet(*paths).withColumns(
        {
            "folder": regexp_extract("_metadata.file_path", r"\A.*/([^/]*+)/", 1),
            "_file": col("_metadata.file_name"),
            "_row": col("_metadata.row_index"),
        }
    )
    return with_row_numbers(df, ["folder"], ["_file"], "_row", "position").drop(
        "_file", "_row"
    )
