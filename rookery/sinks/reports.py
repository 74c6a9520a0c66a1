"""Writers for text reports: tab-separated key-value lines with no header or quoting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws

from rookery.functions.text import replace_line_breaks
from rookery.operators.ordering import sort_text_key


def _format_report_line(key: str, value: str) -> Column:
    return replace_line_breaks(concat_ws("\t", key, value)).alias("_line")


def write_report(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    partitions: int | None = None,
) -> None:
    """Write one line per row, sorted bytewise by `key` across the part files in file name order.

    Line breaks in a key are replaced with spaces so that an entry never spans lines.
    """
    write_sorted_report(sort_text_key(df, key, partitions), path, key, value)


def write_sorted_report(
    ordered: DataFrame, path: str, key: str = "key", value: str = "value"
) -> None:
    """Write already sorted rows in the same format as `write_report`."""
    ordered.select(_format_report_line(key, value)).write.text(path)


def write_partitioned_reports(
    df: DataFrame, path: str, by: str, key: str, value: str
) -> None:
    """Write one report per value of the partition column `by`, into folders named `<by>=<value>`."""
    sorted_df = df.orderBy(by, col(key).cast("string"))
    sorted_df.select(by, _format_report_line(key, value)).write.partitionBy(by).text(
        path
    )
