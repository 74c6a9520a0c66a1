"""Read plain or compressed text files as lines or delimited records.

Folders are read recursively. A leading byte-order mark is dropped. Large uncompressed files are
split across tasks, and results do not depend on the split boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
)

from rookery.operators.joins import for_joining, materialize_with_size
from rookery.operators.ordering import cumulative_window, offset_position
from rookery.operators.scan_order import extract_part_number
from rookery.session import (
    default_settings,
    get_file_listing_settings,
    get_reader_session,
)
from rookery.sources.names import (
    Paths,
    relative_path,
    get_input_root,
    with_original_names,
)

SPLIT_KEYS = ["path", "split_start"]
# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def read_text(
    spark: SparkSession, path: Paths, delimiter: str | None = None
) -> DataFrame:
    """Read one `value` per line, or per delimited record if `delimiter` is given."""
    with default_settings(spark, get_file_listing_settings(spark)):
        return spark.read.text(path, lineSep=delimiter, recursiveFileLookup=True)


def read_splits(
    spark: SparkSession, path: Paths, delimiter: str | None = None
) -> DataFrame:
    """Like `read_text`, but add each row's file `path` and its split's byte offset, `split_start`.

    Spark normally sizes splits by the cores available at each read. Pinning the minimum partition
    count keeps the splits identical across reads.
    """
    config_key = "spark.sql.files.minPartitionNum"
    n_splits = spark.conf.get(config_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return _read_with_settings(spark, path, delimiter, {config_key: n_splits})


def read_with_file_start_flag(
    spark: SparkSession, path: Paths, delimiter: str
) -> DataFrame:
    """Like `read_text`, but flag the first record of each file with `opens_file`, in a single pass.

    The file open cost is set to the maximum partition size so that no partition contains two splits.
    The first row of a partition is then the first row of its split.
    """
    settings = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    is_first = (monotonically_increasing_id() % 2**_ROW_BITS + col("split_start")) == 0
    return _read_with_settings(spark, path, delimiter, settings).select(
        "value", is_first.alias("opens_file")
    )


def _read_with_settings(
    spark: SparkSession, path: Paths, delimiter: str | None, settings: dict[str, str]
) -> DataFrame:
    """Return a scan split according to `settings`, bound to `spark` without changing its config."""
    scan_df = read_text(get_reader_session(spark, settings), path, delimiter)
    empty_df = spark.sql("SELECT '' AS value, '' AS path, 0L AS split_start LIMIT 0")
    return empty_df.union(
        scan_df.select("value", "_metadata.file_path", "_metadata.file_block_start")
    )


def compute_split_offsets(
    splits: DataFrame, path: Paths, multipart: bool = False
) -> DataFrame:
    """Add `file_name` and the offset `before` to each split of `read_splits(path)`.

    `before` is the sum of `n` over the file's preceding splits. With `multipart`, each folder is one
    logical file. The result is ready to be joined back to the rows.
    """
    root = get_input_root(splits.sparkSession, path)
    file_name = relative_path(splits.sparkSession, root, col("path"))
    if multipart:
        file_name = regexp_replace(
            file_name, r"(?<![^/])file_name=|(?:\A|/)[^/]*\z", ""
        )
    named_splits = with_original_names(splits.withColumn("file_name", file_name), root)
    running_total = F.sum("n").over(
        cumulative_window(["file_name"], [extract_part_number("path"), *SPLIT_KEYS])
    )
    return for_joining(
        *materialize_with_size(
            named_splits.withColumn("before", running_total - col("n"))
        )
    )


def _read_numbered_records(
    spark: SparkSession, path: Paths, delimiter: str | None, output_col: str
) -> DataFrame:
    """Return `file_name`, a 1-based record number within the file, and `value`.

    The files are read twice, but the records are not shuffled.
    """
    records = read_splits(spark, path, delimiter).withColumn(
        "counter", monotonically_increasing_id()
    )
    splits = records.groupBy(SPLIT_KEYS).agg(
        F.min("counter").alias("first"), count("*").alias("n")
    )
    record_number = offset_position(
        col("counter") - col("first") + 1, col("n"), col("before")
    )
    with_offsets = records.join(compute_split_offsets(splits, path), SPLIT_KEYS, "left")
    return with_offsets.select("file_name", record_number.alias(output_col), "value")


def scan_lines(spark: SparkSession, path: Paths, ordered: bool = False) -> DataFrame:
    """Read one `value` per line, split on LF, CRLF or CR. `ordered` adds `file_name` and `line_no`."""
    return (
        _read_numbered_records(spark, path, None, "line_no")
        if ordered
        else read_text(spark, path)
    )


def scan_records(
    spark: SparkSession, path: Paths, delimiter: str = "}", ordered: bool = False
) -> DataFrame:
    """Read one `value` per record, preserving line breaks. `ordered` adds `file_name` and `record_no`.

    The delimiter is removed. Text after the last delimiter forms a record only if it is non-empty.
    """
    return (
        _read_numbered_records(spark, path, delimiter, "record_no")
        if ordered
        else read_text(spark, path, delimiter)
    )
