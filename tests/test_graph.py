"""Tests for graph algorithms against brute-force references and graphs with known results."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from rookery.graph import communities, pools, wins
from rookery.graph.strength import player_strength_fit
from rookery.operators import joins
from rookery.queries import sql_parts as sql
from tests.builders import make_games_df
from tests.comparison import assert_same_rows, parametrize_query, select

MATCHUPS_SQL = f"{sql.PLAYER_SIDES} WHERE opponent NOT IN ('', '?', player)"


@pytest.fixture
def salted(monkeypatch):
    """Lower the hot-key threshold so that players with a few dozen opponents trigger salted joins."""
    monkeypatch.setattr(joins, "HOT_ROWS", 30)


@parametrize_query("rating_replay")
def test_replay_ratings(found, tables):
    sides = select(
        tables,
        f"""SELECT date_trunc('month', game_date), player, opponent, score
        FROM {MATCHUPS_SQL} AND score IS NOT NULL AND game_date IS NOT NULL ORDER BY 1""",
    )
    n_games = Counter(side[1] for side in sides)
    rating = dict.fromkeys(n_games, 1500.0)
    peak = dict.fromkeys(n_games, 1500.0)
    for _, month_sides in itertools.groupby(sides, key=lambda side: side[0]):
        residuals = defaultdict(list)
        for _, player, opponent, score in month_sides:
            residuals[player].append(
                score - 1 / (1 + 10 ** ((rating[opponent] - rating[player]) / 400))
            )
        for player, values in residuals.items():
            rating[player] += min(20, 400 / len(values)) * sum(values)
            peak[player] = max(peak[player], rating[player])
    expected = [
        (player, n, rating[player], peak[player]) for player, n in n_games.items()
    ]
    assert_same_rows(found, expected)


def assert_strengths_fit_scores(fitted_rows, sides):
    strength = {row.player: row.strength for row in fitted_rows}
    n_games = Counter()
    points = Counter()
    expected = Counter()
    for player, opponent, score in sides:
        n_games[player] += 1
        points[player] += score
        expected[player] += 1 / (1 + math.exp(strength[opponent] - strength[player]))
    assert_same_rows(
        [row[:3] for row in fitted_rows],
        [(player, n, points[player]) for player, n in n_games.items()],
    )
    for player, n in n_games.items():
        assert abs(points[player] - expected[player] - strength[player]) <= 0.001 * (
            1 + n
        )


@parametrize_query("player_strength_fit")
def test_player_strengths_fit_observed_scores(found, tables):
    sides = select(
        tables,
        f"SELECT player, opponent, score FROM {MATCHUPS_SQL} AND score IS NOT NULL",
    )
    assert_strengths_fit_scores(found, sides)


@pytest.mark.parametrize("first_step", [0.7, 50])
def test_unbeaten_hub_strength_converges_even_with_large_initial_step(
    spark, salted, monkeypatch, first_step
):
    monkeypatch.setattr("rookery.graph.strength._FIRST_STEP", first_step)
    losers = [f"p{i % 40}" for i in range(400)]
    strengths_df = player_strength_fit(
        make_games_df(spark, [("hub", name, "1-0") for name in losers])
    )
    sides = [
        side for name in losers for side in (("hub", name, 1.0), (name, "hub", 0.0))
    ]
    assert_strengths_fit_scores(strengths_df.collect(), sides)


@parametrize_query("win_graph_rank")
def test_win_graph_pagerank(found, tables):
    win_edges = select(
        tables, f"SELECT player, opponent FROM {MATCHUPS_SQL} AND score = 1"
    )
    n_wins, n_losses = (Counter(names) for names in zip(*win_edges))
    players = n_wins.keys() | n_losses.keys()
    score = dict.fromkeys(players, 1 / len(players))
    for _ in range(20):
        contributions = dict.fromkeys(
            players,
            sum(score[name] for name in players - n_losses.keys()) / len(players),
        )
        for winner, loser in win_edges:
            contributions[winner] += score[loser] / n_losses[loser]
        score = {
            name: 0.15 / len(players) + 0.85 * contributions[name] for name in players
        }
    expected = [(name, n_wins[name], score[name]) for name in players]
    assert_same_rows(found, expected)


def reference_victory_chains(win_edges):
    n_wins = Counter(winner for winner, _ in win_edges)
    visited = frontier = {
        min(n_wins, key=lambda name: (-n_wins[name], name)): (0, None)
    }
    while frontier:
        frontier = {
            winner: (frontier[loser][0] + 1, loser)
            for winner, loser in sorted(win_edges, reverse=True)
            if loser in frontier and winner not in visited
        }
        visited = visited | frontier
    return [
        (name, *visited.get(name, (None, None)))
        for name in set(itertools.chain(*win_edges))
    ]


@parametrize_query("win_chain_distance")
def test_win_chain_distance(found, tables):
    win_edges = select(
        tables, f"SELECT player, opponent FROM {MATCHUPS_SQL} AND score = 1"
    )
    assert_same_rows(found, reference_victory_chains(win_edges))


@pytest.mark.parametrize(("length", "width"), [(600, 1), (14, 3)])
def test_long_win_chains_are_fully_traversed(spark, length, width):
    layers = [[f"p{layer}-{i}" for i in range(width)] for layer in range(length)]
    win_edges = [
        pair
        for losers, winners in itertools.pairwise(layers)
        for pair in itertools.product(winners, losers)
    ]
    win_edges += [("p0-0", "outsider")] * 9 + [
        ("branch", "p12-0"),
        ("twig", "branch"),
        ("twig", "p13-0"),
    ]
    win_edges += [("p300-0", "p250-0"), ("ring-a", "ring-b"), ("ring-b", "ring-a")]
    distances_df = wins.win_chain_distance(
        make_games_df(spark, [(*pair, "1-0") for pair in win_edges])
    )
    assert_same_rows(distances_df.collect(), reference_victory_chains(win_edges))


@parametrize_query("player_pools")
def test_player_pools(found, tables):
    pool_by_player = {
        name: {name}
        for (name,) in select(tables, f"SELECT player FROM {sql.PLAYER_SIDES}")
    }
    for player, opponent in select(
        tables, f"SELECT DISTINCT player, opponent FROM {MATCHUPS_SQL}"
    ):
        merged = pool_by_player[player] | pool_by_player[opponent]
        pool_by_player.update(dict.fromkeys(merged, merged))
    expected = [(name, min(pool), len(pool)) for name, pool in pool_by_player.items()]
    assert_same_rows(found, expected)


def test_player_pools_on_long_chain_star_and_isolated_node(spark, salted):
    chain = [(f"c{i:03}", f"c{i + 1:03}", None) for i in range(200)]
    star = [("hub", f"s{i}", "*") for i in range(50)]
    isolated = [("solo", "solo", "1-0"), ("solo", "?", "*")]
    actual = pools.player_pools(
        make_games_df(spark, [*chain, *star, *isolated])
    ).collect()
    assert Counter(row[1:] for row in actual) == {
        ("c000", 201): 201,
        ("hub", 51): 51,
        ("solo", 1): 1,
    }


def test_detects_planted_communities_despite_high_degree_hub(spark, salted):
    rng = random.Random(5)
    clubs = [[f"club{club:02}-{member}" for member in range(8)] for club in range(12)]
    players = list(itertools.chain(*clubs))
    pairs = [rng.sample(club, 2) for club in clubs for _ in range(80)]
    pairs += [rng.sample(players, 2) for _ in range(40)]
    pairs += [("hub", rng.choice(players)) for _ in range(500)] + [
        ("fan", "hub"),
        ("solo", None),
    ]
    actual = communities.player_communities(make_games_df(spark, pairs)).collect()

    members_by_community = defaultdict(list)
    for row in sorted(actual):
        members_by_community[row.community].append(row.player)
    detected = [
        [name for name in members if name not in ("fan", "hub")]
        for members in members_by_community.values()
    ]
    assert sorted(filter(None, detected)) == [*clubs, ["solo"]]
    assert any(
        {"fan", "hub"} <= set(members) for members in members_by_community.values()
    )
    assert all(name == members[0] for name, members in members_by_community.items())
    assert all(
        row.community_size == len(members_by_community[row.community]) for row in actual
    )


def modularity(edges: dict[tuple, float], community: dict) -> float:
    total, volumes = sum(edges.values()), Counter()
    for (node, _), weight in edges.items():
        volumes[community[node]] += weight / total
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    return internal_weight / total - sum(volume**2 for volume in volumes.values())


def reference_louvain_modularity(edges: dict[tuple, float]) -> float:
    """Return the modularity at which sequential Louvain converges, moving one node at a time."""
    total = sum(edges.values())
    adjacency = defaultdict(dict)
    for (a, b), weight in edges.items():
        adjacency[a][b] = weight
    degree = {node: sum(neighbors.values()) for node, neighbors in adjacency.items()}
    community = {node: node for node in adjacency}
    volumes = dict(degree)
    previous = None
    while community != previous:
        previous = dict(community)
        for node, neighbors in adjacency.items():
            volumes[community[node]] -= degree[node]
            weights = Counter({community[node]: 1e-12})
            for neighbor, weight in neighbors.items():
                weights[community[neighbor]] += weight * (neighbor != node)
            community[node] = max(
                weights,
                key=lambda label: weights[label]
                - degree[node] * volumes[label] / total,
            )
            volumes[community[node]] += degree[node]
    if len(set(community.values())) == len(community):
        return modularity(edges, community)
    aggregated_edges = Counter()
    for (a, b), weight in edges.items():
        aggregated_edges[community[a], community[b]] += weight
    return reference_louvain_modularity(aggregated_edges)


@parametrize_query("player_communities")
def test_communities_assign_each_player_once_and_match_louvain_modularity(
    found, tables
):
    players = select(tables, f"SELECT DISTINCT player FROM {sql.PLAYER_SIDES}")
    assert_same_rows([row[:1] for row in found], players)
    n_games = Counter(
        sorted(select(tables, f"SELECT player, opponent FROM {MATCHUPS_SQL}"))
    )
    degree = Counter(player for player, _ in n_games)
    edges = {
        (a, b): n / math.sqrt(degree[a] * degree[b]) for (a, b), n in n_games.items()
    }
    assert modularity(
        edges, {row.player: row.community for row in found}
    ) >= 0.98 * reference_louvain_modularity(edges)
