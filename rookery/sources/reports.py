"""Read text reports back into typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rookery.operators.reports import LAYOUTS, parse_report_lines
from rookery.sources.text import Paths, read_text


def scan_report(spark: SparkSession, path: Paths, layout: str) -> DataFrame:
    """Parse each line into `report_key`, `valid` and the measures of `layout`. Malformed lines yield nulls."""
    parsed = parse_report_lines(
        read_text(spark, path).withColumn("layout", lit(layout))
    )
    return parsed.select("report_key", "valid", *LAYOUTS[layout].measures)
