"""Connected components of a graph given as an edge list."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from rookery.operators.joins import attach_key_total
from rookery.session import default_settings
from rookery.storage.scratch import Workspace

TASK_LINKS = 100_000
# Spark estimates a join's size as the product of its inputs, so it would otherwise shuffle small joins.
_KEEP_SINGLE_PARTITIONS = {"spark.sql.maxSinglePartitionBytes": "1p"}


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Return each connected `node` with its `group`, the representative node of its component.

    `links` must have two columns of the same type and no nulls. The result is stored in `work`.

    Uses randomized contraction: each node is relabelled with the lowest-hash node in its neighbourhood
    until no edges remain. The expected number of iterations is logarithmic regardless of graph diameter,
    and the edges of high-degree nodes are spread across tasks. An iteration with at most `TASK_LINKS`
    edges fits in one task, so it skips the broadcasts and shuffles needed to handle skew.
    """
    links, metrics = work.measure(links.toDF("a", "b").filter("a <> b"), "links")
    if not metrics.rows:
        return links.toDF("node", "group")

    with default_settings(links.sparkSession, _KEEP_SINGLE_PARTITIONS):
        levels = []
        while metrics.rows:
            # The graph shrinks quickly, so coalesce to avoid scheduling empty tasks in later iterations.
            n_tasks = math.ceil(metrics.rows / TASK_LINKS)
            links = links.coalesce(n_tasks)
            parents = work.store(
                _min_hash_neighbours(links, seed=len(levels)).coalesce(n_tasks),
                "parents",
            )
            levels.append(
                (parents.select("node", col("parent").alias("group")), n_tasks)
            )
            contracted = _contract_edges(links, parents, is_small=n_tasks == 1)
            links, metrics = work.measure(contracted.coalesce(n_tasks), "links")

        # Resolve from the smallest graph back to the largest, so that each level is joined only once.
        groups, _ = levels.pop()
        for mapping, n_tasks in reversed(levels):
            resolved = remap_groups(
                mapping.coalesce(n_tasks), groups, is_small=n_tasks == 1
            )
            groups = work.store(resolved.coalesce(n_tasks), "groups")
        return groups


def merge_groups(members: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """Merge the groups of the materialized `members` table that are connected by `links`."""
    return work.store(
        remap_groups(members, connected_components(links, work)), "members"
    )


def remap_groups(
    members: DataFrame,
    new_groups: DataFrame,
    is_small: bool = False,
    is_final: bool = False,
) -> DataFrame:
    """Remap `group` in the materialized `members` using (old, new) pairs. Unmapped groups are unchanged.

    Set `is_small` if both tables are known to fit in one task. Set `is_final` if the result is written
    directly: Spark then splits skewed groups across tasks itself, which saves a pass to count the groups.
    """
    mapping = new_groups.toDF("group", "new_group")
    if is_small:
        joined = _join_small(members, mapping, "group", "left")
    elif is_final:
        joined = members.join(mapping.hint("shuffle_hash"), "group", "left")
    else:
        mapping_with_counts = members.groupBy("group").count().join(mapping, "group")
        joined = attach_key_total(members, mapping_with_counts, ["group"], "left")
    return joined.withColumn("group", coalesce("new_group", "group")).select(
        members.columns
    )


def _join_small(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return df.coalesce(1).join(lookup.coalesce(1).hint("shuffle_hash"), key, how)


def _min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Return each `node`, its `degree` and its `parent`: the lowest-hash node among it and its neighbours."""
    a, b = (
        struct(xxhash64(lit(seed), end).alias("hash"), col(end).alias("name"))
        for end in "ab"
    )
    candidates = links.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("offer")
    )
    parent = min_by("offer.name", "offer.hash")
    return candidates.groupBy("node").agg(
        count("*").alias("degree"), parent.alias("parent")
    )


def _contract_edges(links: DataFrame, parents: DataFrame, is_small: bool) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and duplicate edges."""
    for end in "ab":
        lookup = parents.toDF(end, f"degree_{end}", f"parent_{end}")
        links = (
            _join_small(links, lookup, end)
            if is_small
            else attach_key_total(links, lookup, [end])
        )
    cross_edges = links.filter(col("parent_a") != col("parent_b"))
    return cross_edges.select(
        least("parent_a", "parent_b").alias("a"),
        greatest("parent_a", "parent_b").alias("b"),
    ).distinct()
