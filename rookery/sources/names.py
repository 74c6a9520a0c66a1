"""File name resolution and portable name mapping.

Files are identified by their path relative to the input root, so identical names in different subfolders
do not collide. On write, names that a file system or reader might not support are replaced with a hash.
The original names are recorded under `<root>/_names` and restored on read.
"""

import posixpath
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    url_decode,
    when,
)

from rookery.operators.joins import broadcast_if_small
from rookery.storage import files

Paths = str | list[str]

NAME_MAPPING_FOLDER = "_names"
# Portable names are short, use safe characters and are not hidden. Apart from `.gz`, they have no
# suffix that readers treat specially.
_PORTABLE_NAME_PATTERN = (
    r"\A[A-Za-z0-9][A-Za-z0-9._ ,()+-]{0,199}+\z"
    r"(?:(?<=\.gz)|(?<!\.(?i:gz|gzip|bz2|deflate|lz4|snappy|zstd?|_COPYING_)))"
)


def get_input_root(spark: SparkSession, path: Paths) -> str:
    """Return the longest common path of all inputs that contains no glob characters."""
    resolved_paths = [
        files.resolve_path(spark, p)
        for p in ([path] if isinstance(path, str) else path)
    ]
    literal_prefixes = [
        re.sub(r"(?s)[^/]*[*?\[{\\].*", "", location)
        for _, _, location in resolved_paths
    ]
    scheme, authority, _ = resolved_paths[0]
    return f"{scheme}://{authority}{posixpath.commonpath(literal_prefixes)}"


def relative_path(spark: SparkSession, root: str, uri: Column) -> Column:
    """Return the URL-decoded path of `uri` relative to `root`, or its base name if it is the root itself."""
    root_depth = files.resolve_path(spark, root)[2].rstrip("/").count("/")
    absolute_path = regexp_extract(uri, files.PATH_PARTS, 3)
    encoded_name = regexp_replace(
        absolute_path, rf"\A/(?:[^/]*+/){{0,{root_depth}}}", ""
    )
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def to_portable_name(file_name: Column) -> Column:
    """Return `file_name` if it is portable, otherwise a hashed name that preserves any `.gz` suffix."""
    suffix = when(file_name.endswith(".gz"), ".gz").otherwise("")
    hashed_name = concat(lit("~"), left(sha2(file_name, 256), lit(32)), suffix)
    return when(file_name.rlike(_PORTABLE_NAME_PATTERN), file_name).otherwise(
        hashed_name
    )


def write_name_mapping(df: DataFrame, root: str) -> None:
    """Append each non-portable `file_name` and its hashed name to the mapping under `root`."""
    mapping_df = (
        df.select("file_name")
        .distinct()
        .withColumn("stored", to_portable_name(col("file_name")))
    )
    mapping_df.filter("stored <> file_name").write.parquet(
        f"{root}/{NAME_MAPPING_FOLDER}", mode="append"
    )


def with_original_names(df: DataFrame, root: str) -> DataFrame:
    """Restore original `file_name` values from the mapping under `root`, leaving unmapped names unchanged."""
    reader = df.sparkSession.read.schema("stored string, file_name string")
    try:
        mapping_df = reader.parquet(f"{root}/{NAME_MAPPING_FOLDER}/*.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return df
    lookup_df = broadcast_if_small(mapping_df.toDF("file_name", "_original").distinct())
    joined_df = df.join(lookup_df, "file_name", "left")
    return joined_df.withColumn("file_name", coalesce("_original", "file_name")).select(
        df.columns
    )
