"""Jobs that ingest and compact an upload directory of many small PGN files, plain or gzip."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_extract,
    regexp_substr,
)

from rookery.functions.chess import outcome_counts, result_to_outcome
from rookery.functions.pgn import (
    GAME_START,
    game_schema,
    has_tag_line,
    extract_tag_value,
)
from rookery.operators.aggregates import count_matches
from rookery.operators.games import parse_games
from rookery.operators.joins import broadcast_if_small
from rookery.sinks.pgn import write_pgn
from rookery.sources.pgn import scan_game_texts
from rookery.sources.text import read_text
from rookery.sources.uploads import list_uploads, read_uploads
from rookery.storage import files
from rookery.storage.scratch import Workspace, checkpoint
from rookery.storage.tables import BatchTable

_FILE_VERSION = ["file_name", "size", "modified_ns"]


class UploadLoader:
    """Incrementally loads uploads into a games table and records per-file counts in a ledger.

    A corrupt, inaccessible or missing file is recorded in `quarantine` with the reason, and none of its
    games are loaded. It is retried when its size or modification time changes.

    The ledger is written last and commits the run. After an interruption, the next run hides the
    uncommitted output and reprocesses the same files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.games = BatchTable(
            spark,
            f"{path}/games",
            f"file_name string, first_line bigint, {game_schema()}",
        )
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            "file_name string, size bigint, modified_ns bigint, load_run int, reason string",
        )
        self.ledger = BatchTable(
            spark,
            f"{path}/ledger",
            "file_name string, load_run int, n_games bigint, "
            "white_wins bigint, black_wins bigint, draws bigint",
        )

    def load(self, source: str, run: int | None = None) -> None:
        """Load files in `source` whose names are not in the ledger. `run` defaults to the last run plus one."""
        batch_id = len(self.ledger.batch_ids())
        for table in (self.games, self.quarantine):
            files.hide_path(self.spark, table.folder(batch_id))
        if run is None:
            run = (self.ledger.read().agg(F.max("load_run")).first()[0] or 0) + 1

        with Workspace(self.spark, "uploads") as workspace:
            uploads = list_uploads(self.spark, source, workspace).withColumn(
                "load_run", lit(run)
            )
            unloaded_files = uploads.join(self.ledger.read(), "file_name", "left_anti")
            pending_files = unloaded_files.join(
                self.quarantine.read(), _FILE_VERSION, "left_anti"
            )
            new_files, metrics = workspace.measure(
                pending_files, "new", size=F.sum("size")
            )
            if metrics.rows:
                chunks = read_uploads(source, new_files, metrics.rows, metrics.size)
                games_and_errors = chunks.filter(
                    has_tag_line(col("pgn")) | col("reason").isNotNull()
                )
                self._enter(
                    batch_id,
                    new_files,
                    workspace.store(parse_games(games_and_errors).drop("pgn"), "read"),
                )

    def _enter(self, batch_id: int, new: DataFrame, parsed_records: DataFrame) -> None:
        self.quarantine.write(
            batch_id, new.join(parsed_records.filter("reason IS NOT NULL"), "file_name")
        )
        failed_files = broadcast_if_small(
            self.quarantine.read_batches([batch_id]).select("file_name")
        )
        self.games.write(
            batch_id, parsed_records.join(failed_files, "file_name", "left_anti")
        )
        file_stats = (
            self.games.read_batches([batch_id])
            .groupBy("file_name")
            .agg(count("*").alias("n_games"), *outcome_counts(col("result")))
        )
        loaded_files = new.join(failed_files, "file_name", "left_anti")
        self.ledger.write(
            batch_id, loaded_files.join(file_stats, "file_name", "left").fillna(0)
        )


def load_uploads(
    spark: SparkSession, source: str, output: str, run: int | None = None
) -> DataFrame:
    """Append games from uploads that have not been loaded yet, and return the ledger."""
    loader = UploadLoader(spark, output)
    loader.load(source, run)
    return loader.ledger.read()


def refile_uploads(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Compact all uploads into PGN files partitioned by year and outcome.

    Files are written to a staging directory and read back to validate the game count before being
    promoted to `<output>/current`. Any previous output is moved to a hidden directory. Returns the
    counts per partition.
    """
    pgn = col("pgn")
    year = regexp_substr(extract_tag_value(pgn, "Date"), lit(r"\A[0-9]{4}"))
    games = scan_game_texts(spark, source).select(
        coalesce(year, lit("unknown")).alias("game_year"),
        coalesce(
            result_to_outcome(extract_tag_value(pgn, "Result")), lit("Other")
        ).alias("outcome"),
        concat(pgn, lit("\n")).alias("pgn"),
    )
    with files.replacing(spark, output) as staging_path:
        input_obs = Observation()
        write_pgn(
            games.observe(input_obs, count("*").alias("games")),
            staging_path,
            ["game_year", "outcome"],
        )
        counts = checkpoint(_count_partitioned_games(spark, staging_path))
        n_written = counts.agg(F.sum("n_games")).first()[0] or 0
        # Observations miss empty input and double-count retried tasks, so recount on zero or a mismatch.
        is_count_verified = n_written > 0 and n_written == input_obs.get["games"]
        if not is_count_verified and (n_read := games.count()) != n_written:
            raise RuntimeError(
                f"{source} holds {n_read} games, but {n_written} were written"
            )
    return counts


def _count_partitioned_games(spark: SparkSession, folder: str) -> DataFrame:
    path = col("_metadata.file_path")
    line = col("value")
    lines = read_text(spark, folder).withColumn("path", path)
    conditions = {"n_games": line.startswith(GAME_START), "n_lines": line != ""}
    partition_pattern = r"/game_year=([^/]+)/outcome=([^/]+)/[^/]+\z"
    return (
        count_matches(lines, conditions, ["path"])
        .groupBy(
            regexp_extract("path", partition_pattern, 1).alias("game_year"),
            regexp_extract("path", partition_pattern, 2).alias("outcome"),
        )
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )
