"""Predict the openings a player is most likely to play next.

The model is a two-level Dirichlet-multinomial. A player's distribution over the five opening families is
smoothed with `FAMILY_PRIOR` pseudo-counts from the global distribution. Their ECO code counts are smoothed
with `CODE_PRIOR` pseudo-counts, weighted by that player's family probability and the code's share within it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc, explode, lit

from rookery.functions.chess import opening_family
from rookery.operators.aggregates import count_by_key, top_per_group, with_share
from rookery.operators.games import filter_valid_eco_games
from rookery.operators.joins import attach_total
from rookery.operators.sides import get_player_sides
from rookery.storage.files import require_paths_absent, write_table

FAMILY_PRIOR = 10
CODE_PRIOR = 30


def fit(games: DataFrame, path: str) -> None:
    """Save per-player opening counts and global opening shares from games with a valid ECO code."""
    require_paths_absent(games.sparkSession, path)
    player_counts = count_by_key(
        get_player_sides(filter_valid_eco_games(games)), ["player", "eco"]
    )
    saved_counts = write_table(player_counts, f"{path}/players")
    family_window = Window.partitionBy(opening_family(col("eco")))
    shares = with_share(count_by_key(saved_counts, ["eco"], weight="n")).drop("n")
    shares.withColumn("family_share", F.sum("share").over(family_window)).write.parquet(
        f"{path}/codes"
    )


def predict(games: DataFrame, path: str) -> DataFrame:
    """Return `predict_openings` for the players who appear in `games`, such as upcoming pairings."""
    players = get_player_sides(games).select("player").distinct()
    return predict_openings(games.sparkSession, path).join(
        players, "player", "left_semi"
    )


def predict_openings(
    spark: SparkSession, path: str, top_k: int = 5, min_games: int = 10
) -> DataFrame:
    """Return the `top_k` codes, ranked by `position`, per player with at least `min_games` training games."""
    counts = spark.read.parquet(f"{path}/players")
    codes = spark.read.parquet(f"{path}/codes")
    family = opening_family(col("eco"))
    # Unplayed codes rank by popularity within their family, so only each family's top codes can qualify.
    top_codes = top_per_group(
        codes.withColumn("family", family), ["family"], [desc("share"), "eco"], top_k
    )
    eligible_players = count_by_key(counts, ["player"], weight="n").filter(
        col("n") >= min_games
    )
    eligible_players = attach_total(
        eligible_players, top_codes.agg(collect_list("eco").alias("popular"))
    )
    zero_counts = eligible_players.select(
        "player", explode("popular").alias("eco"), lit(0).alias("n")
    )
    candidates = count_by_key(
        counts.unionByName(zero_counts).repartition("player"), ["player", "eco"], "n"
    )

    n_games = F.sum("n").over(Window.partitionBy("player"))
    n_family_games = F.sum("n").over(Window.partitionBy("player", family))
    family_prob = (n_family_games + FAMILY_PRIOR * col("family_share")) / (
        n_games + FAMILY_PRIOR
    )
    weight = col("n") + CODE_PRIOR * family_prob * col("share") / col("family_share")
    # Safe to broadcast: there are at most 500 ECO codes.
    weighted = candidates.join(broadcast(codes), "eco").withColumns(
        {"weight": weight, "n_games": n_games}
    )
    ranked = top_per_group(
        weighted.filter(col("n_games") >= min_games),
        ["player"],
        [desc("weight"), "eco"],
        top_k,
    )
    return ranked.select("player", "position", "eco")
