"""Connected components of the player pairing graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from rookery.graph.components import connected_components
from rookery.operators.joins import attach_key_total
from rookery.operators.sides import get_pairings, get_player_sides
from rookery.storage.scratch import Workspace, store


def label_groups(members: DataFrame, out_col: str) -> DataFrame:
    """Label each `player`'s `group` with its smallest member name in byte order, and add the group size."""
    members = store(members, "members")
    groups = members.groupBy("group").agg(
        count("*").alias(f"{out_col}_size"), F.min("player").alias(out_col)
    )
    return attach_key_total(members, groups, ["group"]).select(
        "player", out_col, f"{out_col}_size"
    )


def player_pools(games: DataFrame) -> DataFrame:
    """Return each player's `pool`: their connected component in the pairing graph.

    Rates and ratings are not comparable across pools.
    """
    with Workspace(games.sparkSession, "pools") as work:
        groups = connected_components(
            get_pairings(games).select("player_a", "player_b").distinct(), work
        )
        players = get_player_sides(games).select("player").distinct()
        members = players.join(groups.toDF("player", "group"), "player", "left")
        return label_groups(
            members.withColumn("group", coalesce("group", "player")), "pool"
        )
