"""Tests that results remain correct after executors lose all shuffle output and cached blocks."""

import pytest

from rookery.graph.pools import player_pools
from rookery.queries.catalog import QUERIES, get_reference_sql
from rookery.storage.scratch import Workspace
from tests.builders import make_games_df
from tests.comparison import assert_matches_sql
from tests.faults import simulate_executor_loss


@pytest.mark.parametrize(
    "name",
    ["player_streaks", "report_rate_history", "sort_numeric_key", "carry_forward"],
)
def test_ordered_results_are_recomputed_deterministically(
    spark, odd_tables, set_conf, name
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ordered_df = QUERIES[name](spark, str(odd_tables))
    ordered_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(ordered_df.toArrow(), get_reference_sql(name), odd_tables)


def test_iterative_algorithm_recovers_from_executor_loss_at_every_step(
    spark, monkeypatch
):
    original_store = Workspace.store

    def store_after_executor_loss(workspace, df, label):
        simulate_executor_loss(spark)
        return original_store(workspace, df, label)

    monkeypatch.setattr(Workspace, "store", store_after_executor_loss)
    pools_df = player_pools(
        make_games_df(spark, [(f"p{i}", f"p{i + 1}") for i in range(20)])
    )
    assert [row[1:] for row in pools_df.collect()] == [("p0", 21)] * 21
