"""Streaming jobs that apply new games and corrections from the game feed.

A delivery is a row of `delivery_id`, `game_no`, `sent_at`, `received_at` and `pgn`. A game's current
version has the latest `sent_at`, with ties broken by the highest `delivery_id`, regardless of
out-of-order or duplicate deliveries. Each batch writes only its changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from rookery.functions.pgn import GAME_COLUMNS, game_schema
from rookery.operators.aggregates import count_by_key, tally_scores, top_per_group
from rookery.operators.games import parse_games, split_malformed
from rookery.operators.sides import player_outcomes
from rookery.plans import reports
from rookery.sources.tables import SCHEMAS
from rookery.storage.tables import BatchTable, UpsertTable
from rookery.streaming.job import FeedJob

_VERSION_COLUMNS = ("sent_at", "delivery_id")
_GAME_TAGS = ("white", "black", "result")


class CurrentGames:
    """A table that stores the latest version of each game.

    It contains the tag columns `required` for a delivery to be valid, plus any optional `columns`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        required: Sequence[str],
        columns: Sequence[str] = (),
    ):
        self._required = list(required)
        self._optional = [
            name for name in columns if name not in ("game_no", *required)
        ]
        schema = game_schema(("game_no", *required, *self._optional))
        self.table = UpsertTable(
            spark, path, f"{schema}, sent_at timestamp, delivery_id bigint", ["game_no"]
        )

    def seed(self, games_df: DataFrame) -> None:
        """Seed the table with a copy of `games_df`. Any delivery counts as newer than these rows."""
        null_version_columns = {
            "sent_at": lit(None).cast("timestamp"),
            "delivery_id": lit(None).cast("bigint"),
        }
        self.table.seed(games_df.withColumns(null_version_columns))

    def sort_out(self, deliveries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split deliveries into valid and invalid rows, adding a `reason` column to the invalid ones."""
        parsed_df = parse_games(deliveries_df, columns=self._required)
        return split_malformed(parsed_df, ["game_no", "sent_at", *self._required])

    def merge(self, deliveries_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert each game's latest valid delivery if newer than the stored row, and return the upserts."""
        valid_df, _ = self.sort_out(deliveries_df)
        existing_df = self.table.read(
            batch_id, deliveries_df, where=col("delivery_id").isNotNull()
        )
        versions_df = valid_df.unionByName(
            existing_df.select("game_no", *_VERSION_COLUMNS), allowMissingColumns=True
        )
        # Only incoming rows have `pgn`, so a stored version sorts ahead of its own redelivery.
        is_incoming = col("pgn").isNotNull()
        latest_df = top_per_group(
            versions_df, ["game_no"], [*map(desc, _VERSION_COLUMNS), is_incoming], 1
        )
        self.table.upsert(
            batch_id, parse_games(latest_df.filter(is_incoming), columns=self._optional)
        )
        return self.table.changes.read_batches([batch_id])

    def replaced_by(self, upserted_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the previous versions of the games upserted by `merge`."""
        return self.table.read(batch_id, matching=upserted_df)


def _build_count_deltas(
    added_df: DataFrame, removed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the counts in `added_df` with the negated counts in `removed_df`."""
    negated_counts = {
        name: -col(name) for name in removed_df.columns if name not in keys
    }
    return added_df.unionByName(removed_df.withColumns(negated_counts))


class GameUpserts(FeedJob):
    """Upsert the feed into a games table and quarantine invalid deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.games = CurrentGames(spark, f"{path}/games", _GAME_TAGS, GAME_COLUMNS)
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", f"{SCHEMAS['game_feed']}, reason string"
        )

    def seed(self, games_df: DataFrame) -> None:
        """Seed the games table with a copy of `games_df`, unless it is already initialized."""
        self.games.seed(games_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        _, invalid_df = self.games.sort_out(batch_df)
        self.quarantine.write(batch_id, invalid_df)
        self.games.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.games.table.read()


class PlayerTotals(FeedJob):
    """Incrementally maintain game, win, loss and draw counts per player and colour.

    Each batch adds the counts for new game versions and subtracts those for the versions they replace.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.games = CurrentGames(spark, f"{path}/games", _GAME_TAGS)
        schema = "player string, color string, n_games bigint, wins bigint, losses bigint, draws bigint"
        self.totals = UpsertTable(spark, f"{path}/totals", schema, reports.SIDE_KEYS)

    def seed(self, games_df: DataFrame) -> None:
        """Seed the games and totals tables from `games_df`, unless they are already initialized."""
        self.games.seed(games_df)
        self.totals.seed(self._tally(self.games.table.read(before=0)))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self.games.merge(batch_df, batch_id)
        replaced_df = self.games.replaced_by(upserted_df, batch_id)
        deltas_df = _build_count_deltas(
            self._tally(upserted_df), self._tally(replaced_df), reports.SIDE_KEYS
        )
        self.totals.add(batch_id, deltas_df)

    def result(self) -> DataFrame:
        return self.totals.read().filter("n_games > 0")

    @staticmethod
    def _tally(games_df: DataFrame) -> DataFrame:
        return tally_scores(player_outcomes(games_df), reports.SIDE_KEYS)


class LiveResultShare(FeedJob):
    """Maintain outcome counts and shares, retracting results that are replaced by corrections."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.games = CurrentGames(spark, f"{path}/games", ["result"])
        self.shares = BatchTable(
            spark, f"{path}/shares", "outcome string, n bigint, share double"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = self.games.merge(batch_df, batch_id)
        replaced_df = self.games.replaced_by(upserted_df, batch_id)
        deltas_df = _build_count_deltas(
            reports.count_by_outcome(upserted_df),
            reports.count_by_outcome(replaced_df),
            ["outcome"],
        )
        combined_df = (
            self.shares.read_latest(batch_id).drop("share").unionByName(deltas_df)
        )
        counts_df = count_by_key(combined_df, ["outcome"], weight="n").filter("n > 0")
        self.shares.write(batch_id, reports.with_rounded_share(counts_df))

    def result(self) -> DataFrame:
        return self.shares.read_latest()
