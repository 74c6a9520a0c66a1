"""Build a deduplicated master table from the feed, uploads, archive and stored games."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from rookery.functions.moves import moves_of
from rookery.functions.pgn import GAME_COLUMNS
from rookery.graph.components import connected_components, remap_groups
from rookery.operators.aggregates import top_per_group
from rookery.operators.assembly import assemble_games
from rookery.operators.columns import with_columns_evaluated_once
from rookery.operators.games import parse_games, split_malformed, with_rejection_reason
from rookery.operators.joins import attach_key_total
from rookery.plans.quality import DUPLICATE_CANDIDATE_KEYS
from rookery.session import default_settings
from rookery.sinks.unpack import unpack_files
from rookery.sources.pgn import scan_games
from rookery.sources.tables import read_table
from rookery.storage.files import replacing, write_table
from rookery.storage.scratch import Workspace, create_scratch_folder

REQUIRED = ("white", "black", "result")
# Tie-breakers for duplicates with equal source priority: keep the row that sorts first by these columns.
PREFERENCE = ("game_no", "game_date", "white", "black", "result", "ply_count")

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def consolidate_games(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Merge games from the feed, uploads, archive and games table, in that order of priority.

    Only the latest valid feed delivery of each game is used. Returns the master table.
    """
    deliveries = parse_games(read_table(spark, tables, "game_feed"), columns=REQUIRED)
    valid, malformed = split_malformed(deliveries, ["game_no", "sent_at", *REQUIRED])
    latest = top_per_group(
        valid, ["game_no"], [desc("sent_at"), desc("delivery_id")], 1
    )
    feed_games = parse_games(
        latest,
        columns=[name for name in GAME_COLUMNS if name not in ("game_no", *REQUIRED)],
    )

    uploads_dir = create_scratch_folder(spark, "uploads")
    unpack_files(read_table(spark, tables, "pgn_files"), uploads_dir.path)
    sources = {
        "feed": feed_games.select("delivery_id", *GAME_COLUMNS),
        "upload": scan_games(spark, uploads_dir.path),
        "archive": parse_games(
            assemble_games(read_table(spark, tables, "pgn_lines"))
        ).drop("pgn"),
        "table": read_table(spark, tables, "games"),
    }
    master = write_master(sources, malformed.withColumn("source", lit("feed")), output)
    uploads_dir.remove()
    return master


def write_master(
    sources: Mapping[str, DataFrame], malformed: DataFrame, output: str
) -> DataFrame:
    """Replace `<output>/current` with the `master`, `lineage` and `quarantine` tables, and return `master`.

    `sources` holds games tables, highest priority first, with optional provenance columns. Duplicates
    match on `game_no` or on players, start time and moves, and matching is transitive. `master_id` links
    each duplicate to its master record. Games missing a `REQUIRED` field are quarantined along with the
    `malformed` rows.
    """
    spark = malformed.sparkSession
    ranked_sources = (
        games.withColumns({"source": lit(source), "rank": lit(rank)})
        for rank, (source, games) in enumerate(sources.items())
    )
    with Workspace(spark, "master") as workspace, replacing(
        spark, output
    ) as staging_path:
        candidates, metrics = workspace.measure(
            _with_dedup_keys(reduce(_union, ranked_sources)), "candidates"
        )
        accepted = (
            candidates.filter("reason IS NULL")
            .drop("reason")
            .withColumn("group", _identity_key())
        )
        components = connected_components(_links(accepted, workspace), workspace)
        accepted_obs = Observation()
        rejected_obs = Observation()
        deduplicated = _survivors(accepted, components).observe(
            accepted_obs, F.sum("copies").alias("n")
        )
        with default_settings(spark, _FREE_SHUFFLE_FILES):
            master = write_table(deduplicated, f"{staging_path}/master")
        temp_cols = ("rank", "row_id", "content_key")
        provenance = accepted.drop(
            *temp_cols, *set(GAME_COLUMNS) - {*PREFERENCE, *DUPLICATE_CANDIDATE_KEYS}
        )
        lineage = remap_groups(provenance, components, is_final=True).withColumnRenamed(
            "group", "master_id"
        )
        lineage.write.parquet(f"{staging_path}/lineage")
        rejected = candidates.filter("reason IS NOT NULL").observe(
            rejected_obs, count("*").alias("n")
        )
        _union(rejected.drop(*temp_cols), malformed).write.parquet(
            f"{staging_path}/quarantine"
        )

        n_processed = (accepted_obs.get["n"] or 0) + rejected_obs.get["n"]
        if n_processed != metrics.rows:
            raise RuntimeError(
                f"{metrics.rows} candidates, but {n_processed} copies and rejected games"
            )
    return spark.read.schema(master.schema).parquet(f"{output}/current/master")


def _with_dedup_keys(candidates: DataFrame) -> DataFrame:
    """Add a `row_id`, a rejection `reason`, and a `content_key` hash of the players, start time and moves."""
    validated = with_rejection_reason(candidates, REQUIRED)
    with_moves = with_columns_evaluated_once(
        validated, {"moves": moves_of(col("movetext"))}
    )
    is_comparable = ~greatest(*map(isnull, DUPLICATE_CANDIDATE_KEYS)) & (
        size("moves") > 0
    )
    keys = {
        "row_id": monotonically_increasing_id(),
        "content_key": when(
            is_comparable,
            unhex(sha2(to_json(struct(*DUPLICATE_CANDIDATE_KEYS, "moves")), 256)),
        ),
    }
    return with_moves.withColumns(keys).drop("moves")


def _game_number_key(game_no: str) -> Column:
    return concat(lit("no:"), game_no)


def _identity_key() -> Column:
    """Build the initial grouping key: the game number, falling back to the content hash, then the row ID."""
    row_key = concat_ws(":", lit("row"), "row_id")
    return coalesce(_game_number_key("game_no"), lower(F.hex("content_key")), row_key)


def _links(accepted: DataFrame, workspace: Workspace) -> DataFrame:
    """Build edges from each `group` to the lowest game number with the same `content_key`.

    Duplicates with the same game number already share a group, so most games never enter the graph.
    """
    keyed_games = accepted.filter("content_key IS NOT NULL").select(
        "content_key", "game_no", "group"
    )
    content_stats = keyed_games.groupBy("content_key").agg(
        count("*").alias("n_copies"),
        F.min("game_no").alias("lowest"),
        expr(
            "min(game_no) < max(game_no) OR count(game_no) BETWEEN 1 AND count(*) - 1"
        ).alias("is_split"),
    )
    multi_group_keys = workspace.store(
        content_stats.filter("is_split").drop("is_split"), "split"
    )
    return (
        attach_key_total(keyed_games, multi_group_keys, ["content_key"])
        .select("group", _game_number_key("lowest"))
        .distinct()
    )


def _survivors(accepted: DataFrame, merged: DataFrame) -> DataFrame:
    """Select the highest-priority game per group. Only groups listed in `merged` are shuffled a second time."""
    nulls_last_keys = (
        key
        for name in PREFERENCE
        for key in (isnull(f"game.{name}"), col(f"game.{name}"))
    )
    preferred_game = F.min(struct("game.rank", *nulls_last_keys, "game"))["game"].alias(
        "game"
    )
    games = accepted.select(
        "group", struct("rank", "source", *GAME_COLUMNS).alias("game")
    )
    groups = games.groupBy("group").agg(
        preferred_game,
        count("*").alias("copies"),
        collect_set("game.rank").alias("ranks"),
    )
    master_ids = merged.toDF("group", "master_id").hint("shuffle_hash")
    # Both joins reuse the same shuffle of the games, as long as Spark knows `group` is non-nullable.
    unmerged_groups = groups.join(master_ids, "group", "anti")
    ranks = array_distinct(flatten(collect_set("ranks")))
    merged_groups = (
        groups.join(master_ids, "group")
        .groupBy("master_id")
        .agg(preferred_game, F.sum("copies").alias("copies"), ranks.alias("ranks"))
    )
    return merged_groups.union(unmerged_groups).select(
        "master_id", "game.*", "copies", size("ranks").alias("n_sources")
    )
