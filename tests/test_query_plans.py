"""Tests for physical plans: scans, shuffles, and the absence of Python UDFs."""

import pytest

from rookery.graph.components import remap_groups
from rookery.jobs.suite import report_suite
from rookery.plans import moves, novelties, openings, players, reports, timelines
from rookery.sinks.unpack import unpack_in_order, unpack_whole_games
from rookery.sources.pgn import scan_game_tags, scan_games
from rookery.sources.tables import read_table
from rookery.storage.files import write_table
from tests.builders import SAMPLE_GAMES, make_game_pgn, write_files
from tests.metrics import input_metrics, task_metrics


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@pytest.fixture
def archive(tmp_path) -> str:
    return write_files(
        tmp_path,
        {"games.pgn": "".join(make_game_pgn(*game) for game in SAMPLE_GAMES) * 500},
    )


@pytest.fixture
def games(spark, data_dir, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    return read_table(spark, str(data_dir / "sf0.01"), "games")


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.result_counts, ["result"]),
        (reports.result_share, ["result"]),
        (reports.ply_distribution, ["ply_count"]),
        (reports.player_rates, ["white", "black", "result"]),
        (reports.player_rates_finished, ["white", "black", "result"]),
    ],
)
def test_report_scans_text_once_and_prunes_table_columns(
    spark, archive, tmp_path, games, report, columns
):
    with input_metrics(spark) as metrics:
        plan = get_final_plan(report(scan_game_tags(spark, archive, columns)))
    assert metrics["Bytes Read"] == (tmp_path / "games.pgn").stat().st_size
    assert "partial_count" in plan and "Python" not in plan
    assert (
        f"ReadSchema: {games.select(columns).schema.simpleString()}"
        in get_final_plan(report(games))
    )


def test_scan_games_does_not_shuffle(spark, archive):
    assert "ShuffleQueryStage" not in get_final_plan(scan_games(spark, archive))


def test_leaderboard_applies_window_group_limit_before_shuffle(games):
    assert "row_number(), 10, Partial" in get_final_plan(
        players.monthly_leaderboard(games)
    )


@pytest.mark.parametrize(
    "plan",
    [
        openings.opening_tree,
        openings.opening_trends,
        players.player_profiles,
        timelines.player_streaks,
        timelines.month_end_ratings,
        timelines.cohort_retention,
    ],
)
def test_no_self_join_and_no_single_partition(games, plan):
    plan_text = get_final_plan(plan(games))
    assert plan_text.count("FileScan") == 1 and "SinglePartition" not in plan_text


N_ROWS = 20_000


def test_final_remap_uses_aqe_skew_join_without_aggregation(spark, set_conf):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    members_df = spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 1) AS group"
    )
    remapped_df = remap_groups(
        members_df, spark.createDataFrame([(1, -1)]), is_final=True
    )
    plan = get_final_plan(remapped_df)
    assert "skew=true" in plan and "Aggregate" not in plan
    assert dict(remapped_df.collect()) == {
        member_id: -1 if member_id % 10 else member_id for member_id in range(N_ROWS)
    }


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (unpack_whole_games, 2),
        (unpack_in_order, 2),
        (lambda df, _: players.outcomes_with_totals(df).collect(), 2),
        (
            lambda df, output_path: report_suite(
                df.sparkSession, df.inputFiles()[0], output_path
            ),
            3,
        ),
    ],
)
def test_table_scan_count(spark, tmp_path, job, scans):
    line_exprs = ["'f' AS file_name", "id AS line_no", "'[Event ' AS value"]
    game_exprs = [
        "id AS game_no",
        "'ann' AS white",
        "'bob' AS black",
        "'1-0' AS result",
        "40 AS ply_count",
    ]
    input_df = write_table(
        spark.range(N_ROWS, numPartitions=1).selectExpr(*line_exprs, *game_exprs),
        str(tmp_path / "in"),
    )
    with input_metrics(spark) as metrics:
        job(input_df, str(tmp_path / "out"))
    assert metrics["Records Read"] // N_ROWS == scans


def test_novelty_reads_scale_with_games_not_moves(spark, tmp_path):
    game_exprs = [
        "id AS game_no",
        "DATE '2023-01-01' AS game_date",
        "'ann' AS white",
        "'bob' AS black",
    ]
    games_df = spark.range(N_ROWS).selectExpr(
        *game_exprs, "repeat(concat('m', id, ' '), 20) AS movetext"
    )
    input_df = write_table(games_df, str(tmp_path / "in"))
    with input_metrics(spark) as metrics:
        novelties_df = novelties.opening_novelties(input_df)
    assert metrics["Records Read"] // N_ROWS <= 8
    assert (
        novelties_df.filter(
            "novelty = concat('m', game_no) AND n_followers = 0"
        ).count()
        == N_ROWS
    )


@pytest.mark.parametrize("move", ["concat('m', id, ' ')", "'e4 '"])
def test_sequence_count_parallelism_scales_with_movetext_size(spark, set_conf, move):
    set_conf("spark.sql.shuffle.partitions", 1)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    n_tasks = 2 * spark.sparkContext.defaultParallelism
    movetext_expr = f"rpad(repeat({move}, 7), {n_tasks * 100}) AS movetext"
    games_df = spark.range(N_ROWS, numPartitions=1).selectExpr(movetext_expr)
    with task_metrics(spark) as tasks:
        counts_df = moves.move_sequence_counts(games_df, task_bytes=N_ROWS * 100)
    records_written = [
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        + task["Output Metrics"]["Records Written"]
        for task in tasks
        if task["Shuffle Read Metrics"]["Total Records Read"]
    ]
    assert max(records_written) < 1.5 * N_ROWS / n_tasks
    assert counts_df.groupBy().sum("n", "n_games").first() == (5 * N_ROWS, N_ROWS)
