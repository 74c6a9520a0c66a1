"""Tests for connected components and the number of Spark jobs per iteration."""

from collections import defaultdict

from rookery.graph import components
from rookery.storage.scratch import Workspace

CHAINS = [list(range(start, start + 40)) for start in (0, 100, 200)]


def compute_chain_components(spark) -> list[list[int]]:
    edges_df = spark.createDataFrame(
        [edge for chain in CHAINS for edge in zip(chain, chain[1:])], ["a", "b"]
    )
    nodes_by_component = defaultdict(list)
    with Workspace(spark, "test") as workspace:
        for row in components.connected_components(edges_df, workspace).collect():
            nodes_by_component[row.group].append(row.node)
    return sorted(map(sorted, nodes_by_component.values()))


def test_small_graph_iterations_avoid_shuffle_and_broadcast(spark, monkeypatch):
    original_store = Workspace.store
    stored_labels = []
    sc = spark.sparkContext

    def store_spy(workspace, df, label):
        stored_labels.append(label)
        sc.setLocalProperty("spark.jobGroup.id", "small steps")
        try:
            return original_store(workspace, df, label)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    monkeypatch.setattr(Workspace, "store", store_spy)
    assert compute_chain_components(spark) == CHAINS
    assert (
        0
        < len(sc.statusTracker().getJobIdsForGroup("small steps"))
        <= len(stored_labels)
    )


def test_switches_from_distributed_to_single_task_iterations(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 50)
    assert compute_chain_components(spark) == CHAINS
