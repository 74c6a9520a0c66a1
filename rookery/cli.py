"""Command-line interface: `rookery <command> <input> <output>`. A failed job exits with status 1."""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rookery.jobs import (
    exports,
    ingest,
    legacy,
    master,
    models,
    reports,
    shards,
    suite,
    uploads,
)
from rookery.queries.catalog import QUERIES
from rookery.session import create_spark_session
from rookery.storage.files import require_paths_absent
from rookery.storage.scratch import scratch_space
from rookery.streaming import assembly, counts, deliveries, revisions, sessions
from rookery.streaming.job import StreamingJob

BATCH_JOBS = {
    "word-count": reports.word_count,
    "result-counts": reports.result_counts,
    "result-share": reports.result_share,
    "player-rates": reports.player_rates,
    "player-rates-finished": reports.player_rates_finished,
    "ply-distribution": reports.ply_distribution,
    "result-counts-compat": legacy.result_counts_compat,
    "result-share-compat": legacy.result_share_compat,
    "player-rates-compat": legacy.player_rates_compat,
    "player-rates-finished-compat": legacy.player_rates_finished_compat,
    "ply-distribution-compat": legacy.ply_distribution_compat,
    "load-games": ingest.load_games,
    "check-games": ingest.check_games,
    "load-uploads": uploads.load_uploads,
    "refile-uploads": uploads.refile_uploads,
    "reshard-archive": shards.reshard_archive,
    "consolidate-games": master.consolidate_games,
    "report-suite": suite.report_suite,
    "merge-reports": exports.merge_reports,
    "export-pgn": exports.export_pgn,
    "export-moves": exports.export_moves,
    "sort-by-length": exports.sort_by_length,
    "unpack-archive": exports.unpack_archive,
    "unpack-uploads": exports.unpack_uploads,
    "fit-model": models.fit_model,
    "apply-model": models.apply_model,
}

STREAMING_JOBS = {
    "stream-game-upserts": revisions.GameUpserts,
    "stream-player-totals": revisions.PlayerTotals,
    "stream-result-share": revisions.LiveResultShare,
    "stream-first-deliveries": deliveries.DeliveryDeduplicator,
    "stream-hourly-outcomes": deliveries.HourlyOutcomes,
    "stream-player-sessions": sessions.PlayerSessions,
    "stream-player-rates": counts.LivePlayerRates,
    "stream-ply-distribution": counts.LivePlyDistribution,
    "stream-word-count": counts.LiveWordCount,
    "stream-game-assembly": assembly.GameAssembler,
}

# Each option is exposed as a flag on the jobs and queries that have a parameter of the same name.
_CLI_OPTIONS = {
    "tally": {"metavar": "PATH", "help": "also write the counts alone to this folder"},
    "histogram": {
        "metavar": "PATH",
        "help": "also write the games per length to this folder",
    },
    "parted": {
        "action": "store_true",
        "help": "take each folder for one file in numbered parts",
    },
    "run": {"type": int, "help": "the number under which the ledger records this run"},
    "kind": {
        "choices": list(models.MODEL_KINDS),
        "required": True,
        "help": "what the model predicts",
    },
    "model": {
        "metavar": "PATH",
        "required": True,
        "help": "where fit-model saved the model",
    },
    "save_model": {
        "metavar": "PATH",
        "help": "keep the learned model in this new folder",
    },
    "shards": {
        "type": int,
        "required": True,
        "help": "how many files of equal size to make",
    },
}


def _run_stream(
    job_type: type[StreamingJob],
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None,
    export: str | None,
    games: str | None = None,
) -> None:
    require_paths_absent(spark, export)
    job = job_type(spark, output)
    if games:
        job.seed(spark.read.parquet(games))
    job.run(source, every)
    if export:
        job.result().write.parquet(export)


def _run_query(
    name: str, spark: SparkSession, tables: str, output: str, **options
) -> None:
    require_paths_absent(spark, output)
    QUERIES[name](spark, tables, **options).write.parquet(output)


def _add_command(
    subparsers, name: str, job: Callable, action: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument("input", help="file, folder or wildcard to read")
    parser.add_argument("output", help="folder to write")
    for option in sorted(_CLI_OPTIONS.keys() & inspect.signature(job).parameters):
        parser.add_argument(f"--{option.replace('_', '-')}", **_CLI_OPTIONS[option])
    parser.set_defaults(action=action)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="rookery", description="Analytics for chess game archives."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in BATCH_JOBS.items():
        _add_command(subparsers, name, job, job)
    for name, job_type in STREAMING_JOBS.items():
        command = _add_command(
            subparsers, name, job_type, partial(_run_stream, job_type)
        )
        mode_group = command.add_mutually_exclusive_group()
        mode_group.add_argument(
            "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
        )
        mode_group.add_argument(
            "--export", metavar="PATH", help="once caught up, copy the result here"
        )
        if hasattr(job_type, "seed"):
            command.add_argument(
                "--games", metavar="PATH", help="games table to start from"
            )
    query = subparsers.add_parser(
        "query", help="Write a named query over a folder of tables as Parquet."
    )
    query_subparsers = query.add_subparsers(required=True, metavar="name")
    for name, query_fn in QUERIES.items():
        _add_command(query_subparsers, name, query_fn, partial(_run_query, name))
    return parser


@contextmanager
def _spark_session() -> Iterator[SparkSession]:
    """Yield the active Spark session, or create one that is cleaned up and stopped on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
    else:
        with create_spark_session() as spark, scratch_space(spark):
            yield spark


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    action, source, output = (
        options.pop(name) for name in ("action", "input", "output")
    )
    try:
        with _spark_session() as spark:
            action(spark, source, output, **options)
    except (FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"rookery: {error}", file=sys.stderr)
        return 1
    return 0
