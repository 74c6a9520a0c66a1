"""Tests for the models: holdout accuracy, valid output on edge-case rows, and no target leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from rookery.cli import main
from rookery.jobs.models import MODEL_KINDS
from rookery.models import forecast, length, neighbors, opening_codes, outcome, styles
from rookery.queries import sql_parts as sql
from rookery.sources.tables import read_table
from tests.builders import make_table_df
from tests.comparison import assert_same_rows, parametrize_query, select

TRAINING_FILTER = "game_date < DATE '2023-07-01'"
RATED_GAMES_SQL = f"games WHERE {sql.FINISHED} AND white_elo > 0 AND black_elo > 0"
TABLE_SETS = ("large", "odd")


@pytest.fixture
def is_learnable(tables, odd_tables) -> bool:
    """Return False for the edge-case tables: they are pure noise, so only output validity can be checked."""
    return tables != odd_tables


@parametrize_query("outcome_prediction", ("sample", *TABLE_SETS))
def test_outcome_prediction(found, tables, is_learnable):
    holdout = select(
        tables,
        f"SELECT game_no, white_elo, black_elo, result FROM {RATED_GAMES_SQL} AND NOT {TRAINING_FILTER}",
    )
    assert_same_rows([row[:4] for row in found], holdout)
    assert all(min(row[4:]) > 0 and math.isclose(sum(row[4:]), 1) for row in found)
    if is_learnable:
        class_counts = Counter(
            dict(
                select(
                    tables,
                    f"SELECT result, count(*) FROM {RATED_GAMES_SQL} AND {TRAINING_FILTER} GROUP BY 1",
                )
            )
        )
        probability_columns = {"1-0": "p_white", "1/2-1/2": "p_draw", "0-1": "p_black"}
        log_loss = -sum(math.log(row[probability_columns[row.result]]) for row in found)
        assert log_loss <= 0.9 * -sum(
            math.log(class_counts[row.result] / class_counts.total()) for row in found
        )


@parametrize_query("game_length_prediction", ("sample", *TABLE_SETS))
def test_length_prediction(found, tables, is_learnable):
    labeled_games_sql = f"{RATED_GAMES_SQL} AND ply_count BETWEEN 0 AND 1000"
    holdout = select(
        tables,
        f"SELECT game_no, time_control, ply_count FROM {labeled_games_sql} AND NOT {TRAINING_FILTER}",
    )
    assert_same_rows([row[:3] for row in found], holdout)
    assert all(0 <= row.predicted_ply < math.inf for row in found)
    if is_learnable:
        [(train_mean,)] = select(
            tables,
            f"SELECT avg(ply_count) FROM {labeled_games_sql} AND {TRAINING_FILTER}",
        )
        squared_error = sum((row.ply_count - row.predicted_ply) ** 2 for row in found)
        assert squared_error <= 0.96 * sum(
            (row.ply_count - train_mean) ** 2 for row in found
        )


@pytest.mark.parametrize("model", [outcome, length])
def test_saved_model_predicts_without_post_game_columns(
    spark, data_dir, tmp_path, model
):
    games_df = read_table(spark, str(data_dir / "sf0.001"), "games")
    model.fit(games_df, str(tmp_path / "model"))
    post_game_columns = ("result", "ply_count", "movetext", "eco")
    pre_game_df = model.predict(
        games_df.drop(*post_game_columns), str(tmp_path / "model")
    )
    post_game_df = model.predict(games_df, str(tmp_path / "model"))
    assert_same_rows(
        pre_game_df.collect(), post_game_df.drop(*post_game_columns).collect()
    )


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_apply_model_command_loads_fit_model_output(spark, data_dir, tmp_path, kind):
    train_path, test_path = (
        str(data_dir / scale / "games.parquet") for scale in ("sf0.01", "sf0.001")
    )
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "out")
    assert main(["fit-model", train_path, model_path, "--kind", kind]) == 0
    assert (
        main(
            [
                "apply-model",
                test_path,
                output_path,
                "--kind",
                kind,
                "--model",
                model_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() > 0


@parametrize_query("opening_code_prediction", TABLE_SETS)
def test_opening_code_prediction(found, tables, is_learnable):
    played_games_sql = f"games WHERE len({sql.MOVES}) > 0"
    is_training = f"coalesce({sql.VALID_ECO} AND {TRAINING_FILTER}, false)"
    holdout = select(
        tables, f"SELECT game_no, eco FROM {played_games_sql} AND NOT {is_training}"
    )
    assert_same_rows([row[:2] for row in found], holdout)
    assert {row[2:] for row in found} <= set(
        select(tables, f"SELECT eco FROM {played_games_sql} AND {is_training}")
    )
    if is_learnable:
        valid_codes = {
            eco
            for (eco,) in select(tables, f"SELECT eco FROM games WHERE {sql.VALID_ECO}")
        }
        assert (
            np.mean(
                [
                    row.eco == row.predicted_eco
                    for row in found
                    if row.eco in valid_codes
                ]
            )
            >= 0.8
        )


def test_opening_code_uses_longest_prefix_match(spark, tmp_path):
    examples = [
        ("e4 e5", "C20"),
        ("e4 e5", "C20"),
        ("e4 c5", "B20"),
        ("e4 c5", "B20"),
        ("e4 c5 c3", "C20"),
    ]
    train_df = make_table_df(
        spark, "games", [{"movetext": moves, "eco": eco} for moves, eco in examples]
    )
    opening_codes.fit(train_df, str(tmp_path / "book"))
    expected = {"1. e4 {!} c5? 2. a3": "B20", "e4 c5 c3 d5": "C20", "d4": "C20"}
    games_df = make_table_df(
        spark, "games", [{"movetext": moves} for moves in [*expected, "{none} 1-0"]]
    )
    predictions_df = opening_codes.predict(games_df, str(tmp_path / "book"))
    assert (
        dict(predictions_df.select("movetext", "predicted_eco").collect()) == expected
    )

    opening_codes.fit(train_df.limit(0), str(tmp_path / "empty"))
    unmatched_df = opening_codes.predict(games_df, str(tmp_path / "empty"))
    assert [row.predicted_eco for row in unmatched_df.collect()] == [None] * 3


@parametrize_query("computer_player_detection", TABLE_SETS)
def test_computer_detection(found, tables, is_learnable):
    new_players = select(
        tables,
        f"""SELECT player, count(*), bool_or(if(color = 'white', white_is_comp, black_is_comp) IS TRUE)
        FROM {sql.PLAYER_SIDES} WHERE game_date IS NOT NULL
        GROUP BY 1 HAVING min(game_date) >= DATE '2023-01-01'""",
    )
    assert_same_rows([row[:3] for row in found], new_players)
    assert all(0 <= row.p_comp <= 1 for row in found)
    if is_learnable:
        computer_scores, human_scores = (
            [row.p_comp for row in found if row.is_comp == label]
            for label in (True, False)
        )
        assert (
            np.mean(np.sign(np.subtract.outer(computer_scores, human_scores)) + 1) / 2
            >= 0.75
        )


def opening_counts(tables, min_games: int, where: str = "true") -> pd.DataFrame:
    sides = select(
        tables,
        f"SELECT player, eco FROM {sql.PLAYER_SIDES} WHERE {sql.VALID_ECO} AND {where}",
    )
    counts = pd.crosstab(*map(np.array, zip(*sides)))
    return counts[counts.sum(axis=1) >= min_games]


@parametrize_query("player_style_clusters", TABLE_SETS)
def test_style_clusters_match_or_beat_top_family_baseline(result, tables):
    family_counts = opening_counts(tables, 10).T.groupby(lambda eco: eco[0]).sum().T
    shares = family_counts.div(family_counts.sum(axis=1), axis=0).reindex(
        columns=list("ABCDE"), fill_value=0
    )
    actual = result.to_pandas().set_index("player")
    assert sorted(actual.index) == sorted(shares.index) and set(actual.cluster) <= set(
        range(5)
    )
    actual = actual.loc[shares.index]

    def compute_centroid_distances(clusters):
        return np.linalg.norm(
            shares - shares.groupby(clusters).transform("mean"), axis=1
        )

    np.testing.assert_allclose(actual[list(styles.SHARE_COLUMNS)], shares)
    np.testing.assert_allclose(
        actual.distance, compute_centroid_distances(actual.cluster), atol=1e-12
    )
    assert (
        sum(actual.distance**2)
        <= sum(compute_centroid_distances(shares.idxmax(axis=1)) ** 2) + 1e-9
    )


@parametrize_query("opening_forecast", TABLE_SETS)
def test_opening_forecast(found, tables, is_learnable):
    codes_by_player = defaultdict(list)
    for player, position, eco in sorted(found):
        codes_by_player[player].append(eco)
        assert position == len(codes_by_player[player])
    popularity = opening_counts(tables, 0, TRAINING_FILTER).sum()
    assert sorted(codes_by_player) == sorted(
        opening_counts(tables, 10, TRAINING_FILTER).index
    )
    for codes in codes_by_player.values():
        assert len(set(codes)) == len(codes) == 5 and set(codes) <= set(
            popularity.index
        )
    if is_learnable:
        holdout_counts = opening_counts(tables, 0, f"NOT {TRAINING_FILTER}")
        holdout_counts = holdout_counts.reindex(
            codes_by_player, columns=popularity.index, fill_value=0
        )
        hits = sum(
            holdout_counts.loc[player, codes].sum()
            for player, codes in codes_by_player.items()
        )
        assert hits >= 1.1 * holdout_counts[popularity.nlargest(5).index].sum().sum()


def test_forecast_pads_narrow_repertoire_with_popular_openings(spark, tmp_path):
    games = [{"white": "ann", "eco": "E99"}] * 10
    games += [{"white": "bob", "eco": eco} for eco in ("A01", "A01", "A02")]
    forecast.fit(make_table_df(spark, "games", games), str(tmp_path / "model"))
    expected = [("ann", 1, "E99"), ("ann", 2, "A01"), ("ann", 3, "A02")]
    assert_same_rows(
        forecast.predict_openings(spark, str(tmp_path / "model")).collect(), expected
    )


@parametrize_query("similar_repertoires", ("sample", *TABLE_SETS))
def test_similar_repertoires_recall_against_brute_force(result, tables):
    counts = opening_counts(tables, 20)
    vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    similarity_matrix = vectors @ vectors.T * (1 - np.eye(len(vectors)))
    actual = result.to_pandas()
    hits = 0
    for player, rows in actual.sort_values("position").groupby("player"):
        assert list(rows.position) == list(range(1, len(rows) + 1)) and len(rows) <= 5
        assert rows.neighbor.is_unique
        assert rows.similarity.is_monotonic_decreasing and min(rows.similarity) > 0
        np.testing.assert_allclose(
            rows.similarity, similarity_matrix.loc[player, rows.neighbor]
        )
        hits += sum(
            (similarity_matrix.loc[player] > similarity + 1e-9).sum() < 5
            for similarity in rows.similarity
        )
    assert hits >= 0.9 * (similarity_matrix > 0).sum().clip(upper=5).sum()


def test_players_with_identical_repertoires_get_five_distinct_neighbors(spark):
    games = [{"white": f"p{i}", "eco": "A00"} for i in range(60)]
    games.append({"white": "loner", "eco": "B00"})
    neighbors_df = neighbors.similar_repertoires(
        make_table_df(spark, "games", games), min_games=1
    )
    pairs = neighbors_df.select("player", "neighbor").collect()
    assert len(pairs) == len(set(pairs)) == 60 * 5
    assert all(player != neighbor for player, neighbor in pairs)


def test_buckets_are_fully_compared_across_small_arrow_batches(
    spark, monkeypatch, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    games_df = make_table_df(
        spark, "games", [{"white": f"p{i}", "eco": "A00"} for i in range(60)]
    )
    buckets_df = spark.range(60).selectExpr(
        "id % 3 AS circle", "concat('p', id) AS player"
    )
    original_map_in_arrow = type(buckets_df).mapInArrow
    batch_bytes = []

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [batch.nbytes]}) for batch in batches)

    def spy_map_in_arrow(df, *args):
        batch_bytes.extend(
            row.n
            for row in original_map_in_arrow(df, get_batch_sizes, "n long").collect()
        )
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(buckets_df), "mapInArrow", spy_map_in_arrow)
    actual = neighbors._compare(
        buckets_df, neighbors._unit_vectors(games_df, 1), 60
    ).collect()
    expected = [
        (f"p{a}", f"p{b}", 1.0)
        for a in range(60)
        for b in range(a % 3, 60, 3)
        if a != b
    ]
    assert_same_rows(actual, expected)
    assert max(batch_bytes) < 7 * 50


def test_comparisons_per_player_scale_sublinearly(spark, monkeypatch):
    original_compare = neighbors._compare
    comparisons_per_player = Counter()

    def spy_compare(buckets_df, vectors_df, top_k):
        n_players = vectors_df.count()
        comparisons_per_player[n_players] += (
            sum(n * n for _, n in buckets_df.groupBy("circle").count().collect())
            / n_players
        )
        return original_compare(buckets_df, vectors_df, top_k)

    monkeypatch.setattr(neighbors, "_compare", spy_compare)
    rng = np.random.default_rng(1)
    popularity = 1 / np.arange(1, 101)
    for n_players in (500, 4000):
        counts = rng.multinomial(30, rng.dirichlet(popularity, n_players))
        players, codes = (
            np.repeat(indices, counts[counts > 0]) for indices in np.nonzero(counts)
        )
        games_df = pd.DataFrame(
            {"white": players.astype(str), "eco": [f"A{code:02}" for code in codes]}
        )
        games_df = spark.createDataFrame(games_df.assign(black="?", result="*"))
        actual = neighbors.similar_repertoires(games_df).toPandas()
        vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
        fifth_best = np.partition(vectors @ vectors.T, -6, axis=1)[:, -6]
        assert (
            sum(actual.similarity > fifth_best[actual.player.astype(int)] - 1e-9)
            >= 0.9 * 5 * n_players
        )
    assert (
        comparisons_per_player[4000] < 2 * comparisons_per_player[500]
    ), comparisons_per_player


def test_games_with_long_common_prefix_get_distinct_codes(spark, tmp_path):
    prefix = [f"m{i}" for i in range(60)]
    expected = {
        " ".join([*prefix[:13], "a"]): "A13",
        " ".join([*prefix, "b"]): "B60",
        " ".join([*prefix, "c"]): "C60",
    }
    games_df = make_table_df(
        spark,
        "games",
        [{"movetext": moves, "eco": eco} for moves, eco in expected.items()],
    )
    opening_codes.fit(games_df, str(tmp_path / "book"))
    predictions_df = opening_codes.predict(games_df, str(tmp_path / "book"))
    assert (
        dict(predictions_df.select("movetext", "predicted_eco").collect()) == expected
    )


def test_query_save_model_option_writes_reusable_model(spark, data_dir, tmp_path):
    tables_dir = str(data_dir / "sf0.01")
    model_path = str(tmp_path / "model")
    assert (
        main(
            [
                "query",
                "player_style_clusters",
                tables_dir,
                str(tmp_path / "first"),
                "--save-model",
                model_path,
            ]
        )
        == 0
    )
    apply_args = [
        "apply-model",
        f"{tables_dir}/games.parquet",
        str(tmp_path / "again"),
        "--kind",
        "styles",
        "--model",
        model_path,
    ]
    assert main(apply_args) == 0
    assert_same_rows(
        *(
            spark.read.parquet(str(tmp_path / name)).collect()
            for name in ("first", "again")
        )
    )
