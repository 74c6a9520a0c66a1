"""Rating, ranking and clustering queries on the player graph."""

from pyspark.sql import DataFrame, SparkSession

from rookery.graph import communities, pools, ratings, strength, wins
from rookery.sources.tables import read_table


def rating_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute Elo ratings from the game history, including players the server left unrated."""
    return ratings.rating_replay(read_table(spark, tables, "games"))


def player_strength_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each player's strength, adjusted for the strength of their opponents."""
    return strength.player_strength_fit(read_table(spark, tables, "games"))


def win_graph_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Run PageRank on the win graph, so that wins over successful players carry more weight."""
    return wins.win_graph_rank(read_table(spark, tables, "games"))


def win_chain_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the shortest-path distance in the win graph from each player to the top winner."""
    return wins.win_chain_distance(read_table(spark, tables, "games"))


def player_pools(spark: SparkSession, tables: str) -> DataFrame:
    """Find the player graph's connected components. Ratings are comparable only within a component."""
    return pools.player_pools(read_table(spark, tables, "games"))


def player_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect player communities, such as clubs or groups of friends, from repeated pairings."""
    return communities.player_communities(read_table(spark, tables, "games"))
