"""Community detection on the player graph using the Louvain method (Blondel et al., 2008).

Nodes move to the neighbouring group with the largest modularity gain. Each group is then collapsed into
a node and the process repeats. Edges are rows of `node`, `other` and `weight`, stored in both directions.
"""

import itertools

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rookery.functions.chess import are_distinct_players
from rookery.graph.components import remap_groups
from rookery.graph.pools import label_groups
from rookery.operators.joins import find_hot_keys, salted_join
from rookery.operators.sides import get_player_sides
from rookery.storage.scratch import Workspace

# Tolerance for floating-point differences caused by summation order.
_EPSILON = 1e-12


def player_communities(games: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return each player's `community`, labelled by its smallest member name, and `community_size`.

    An edge's weight is its game count divided by the geometric mean of the two players' degrees, so
    high-degree players do not merge separate communities. The search stops when the total modularity
    gain of all remaining moves is below `tolerance`.
    """
    sides = get_player_sides(games)
    pairs = sides.filter(are_distinct_players(col("player"), col("opponent"))).groupBy(
        "player", "opponent"
    )
    with Workspace(games.sparkSession, "communities") as work:
        count_graph = _GraphLevel(pairs.count().toDF("node", "other", "weight"), work)
        edges = count_graph.with_both_ends(count_graph.links.groupBy("node").count())
        weight = col("weight") / sqrt(col("of_node") * col("of_other"))
        level = _GraphLevel(edges.select("node", "other", weight.alias("weight")), work)

        players = sides.select("player").distinct()
        members = work.store(players.withColumn("group", col("player")), "members")
        while groups := level.best_groups(tolerance):
            members = work.store(remap_groups(members, groups), "members")
            group_edges = (
                level.with_both_ends(groups)
                .groupBy("of_node", "of_other")
                .sum("weight")
            )
            level = _GraphLevel(group_edges.toDF("node", "other", "weight"), work)
        return label_groups(members, "community")


class _GraphLevel:
    """Weighted graph at one level of the Louvain hierarchy.

    Edges within a group of the previous level become self-loops. A node's `volume` is its weighted degree.
    """

    def __init__(self, links: DataFrame, work: Workspace):
        self.links, metrics = work.measure(links, "links", total=F.sum("weight"))
        self._hot_nodes = find_hot_keys(self.links, ["node"], metrics.rows)
        self._total, self._work = metrics.total, work

    def with_both_ends(self, node_values: DataFrame) -> DataFrame:
        """Join `node_values` to both endpoints of each edge, as `of_node` and `of_other`."""
        links = self.links
        for endpoint in ("node", "other"):
            links = salted_join(
                links,
                node_values.toDF(endpoint, f"of_{endpoint}"),
                endpoint,
                self._hot_nodes,
            )
        return links

    def best_groups(self, tolerance: float) -> DataFrame | None:
        """Return each `node`'s `group` once modularity converges, or None if it did not improve.

        Nodes move in parallel, but only to groups ranked higher in a random order, which prevents
        neighbours from swapping groups. An iteration that still lowers modularity is discarded, and
        the fraction of nodes allowed to move is halved.
        """
        if not self._total:
            return None
        volumes = self.links.groupBy("node").agg(F.sum("weight").alias("volume"))
        nodes, metrics = self._assess(
            volumes.withColumn("group", col("node")), hot_groups=[]
        )
        initial_modularity = metrics.modularity
        move_fraction = 1.0
        for iteration in itertools.count():
            if move_fraction * metrics.open_gain < tolerance:
                return (
                    nodes.select("node", "group")
                    if metrics.modularity > initial_modularity
                    else None
                )
            is_higher_rank = xxhash64(lit(iteration), "best") > xxhash64(
                lit(iteration), "group"
            )
            is_sampled = (
                pmod(F.hash(lit(iteration), "node"), lit(2**32)) < move_fraction * 2**32
            )
            group = when(is_higher_rank & is_sampled, col("best")).otherwise(
                col("group")
            )
            moved = nodes.select("node", "volume", group.alias("group"))
            trial_nodes, trial_metrics = self._assess(
                moved, find_hot_keys(moved, ["group"], metrics.rows)
            )
            if trial_metrics.modularity < metrics.modularity - _EPSILON:
                move_fraction /= 2
            else:
                nodes, metrics = trial_nodes, trial_metrics

    def _assess(self, nodes: DataFrame, hot_groups: list[str]) -> tuple[DataFrame, Row]:
        """Add each node's `best` group by modularity gain, and compute total modularity and remaining gain."""
        volumes = nodes.groupBy("group").agg(F.sum("volume").alias("group_volume"))
        node_attrs = salted_join(nodes, volumes, "group", hot_groups)
        edges = self.with_both_ends(
            node_attrs.select("node", struct("volume", "group", "group_volume"))
        )
        non_loop_weight = when(col("node") == col("other"), 0.0).otherwise(
            col("weight")
        )
        group_weights = edges.groupBy(
            "node", "of_node", "of_other.group", "of_other.group_volume"
        ).agg(F.sum("weight").alias("weight"), F.sum(non_loop_weight).alias("pull"))
        same_group = col("group") == col("of_node.group")
        volume_frac = col("of_node.volume") / self._total
        move_score = col("pull") - volume_frac * col("group_volume")
        candidate = when(~same_group, struct(move_score.alias("merit"), "group"))
        node_stats = group_weights.groupBy("node", "of_node").agg(
            F.max(candidate).alias("offer"),
            *(
                zeroifnull(F.sum(when(same_group, col(name)))).alias(name)
                for name in ("weight", "pull")
            ),
        )
        stay_score = col("pull") - volume_frac * (
            col("of_node.group_volume") - col("of_node.volume")
        )
        gain = greatest(2 * (col("offer.merit") - stay_score) / self._total, lit(0.0))
        scored = node_stats.select(
            "node",
            "of_node.volume",
            "of_node.group",
            when(gain > 0, col("offer.group"))
            .otherwise(col("of_node.group"))
            .alias("best"),
            gain.alias("gain"),
            (
                (col("weight") - volume_frac * col("of_node.group_volume"))
                / self._total
            ).alias("modularity"),
        )
        return self._work.measure(
            scored, "nodes", modularity=F.sum("modularity"), open_gain=F.sum("gain")
        )
