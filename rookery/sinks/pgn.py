"""PGN file writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rookery.functions.pgn import ensure_event_tag


def write_pgn(games: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the `pgn` column with a blank line after each game. All input lines must end in LF.

    With `partition_by`, rows are rebalanced so that small partitions produce few files and large
    partitions are written by multiple tasks.
    """
    pgn_df = games.select(*partition_by, ensure_event_tag(col("pgn")).alias("pgn"))
    if partition_by:
        pgn_df = pgn_df.hint("rebalance", *partition_by)
    pgn_df.write.partitionBy(*partition_by).text(path)
