"""Generate all game reports from the typed games table in a single resumable job."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rookery.operators.aggregates import count_by_key, tally_scores
from rookery.operators.ordering import sort_text_key
from rookery.operators.rates import RATE_COLUMNS
from rookery.operators.reports import render_report
from rookery.operators.sides import player_outcomes
from rookery.plans import reports
from rookery.plans.reports import SIDE_KEYS
from rookery.sinks.reports import write_sorted_report
from rookery.storage.files import is_write_complete, write_if_incomplete
from rookery.storage.ordered import read_ordered, write_ordered
from rookery.storage.scratch import cached, store

# The three base aggregates from which all reports are derived.
TALLIES = {
    "results": lambda games: count_by_key(games, ["result"]),
    "sides": lambda games: reports.filter_has_finished_games(
        tally_scores(player_outcomes(games), SIDE_KEYS)
    ),
    "lengths": reports.ply_counts,
}
# Maps each report's directory name to its (base aggregate, transform, layout).
SUITE = {
    "result_counts": ("results", lambda df: reports.result_counts(df, "n"), "count"),
    "result_tally": ("results", lambda df: reports.count_by_outcome(df, "n"), "count"),
    "result_share": (
        "results",
        lambda df: reports.with_rounded_share(reports.count_by_outcome(df, "n")),
        "share",
    ),
    "player_rates": (
        "sides",
        lambda df: reports.with_rates_over_all_games(df).select(
            *SIDE_KEYS, *RATE_COLUMNS
        ),
        "rates",
    ),
    "player_rates_finished": (
        "sides",
        lambda df: reports.with_rates_over_finished_games(df).select(
            *SIDE_KEYS, *RATE_COLUMNS
        ),
        "rates_tabbed",
    ),
    "ply_counts": ("lengths", lambda df: df, "count"),
    "ply_distribution": (
        "lengths",
        lambda df: reports.with_percent(df).drop("n"),
        "percent",
    ),
}


def report_suite(spark: SparkSession, games: str, output: str) -> DataFrame:
    """Write the seven reports for a games table, each to its own directory under `output`.

    A report is complete once its directory has a `_SUCCESS` marker. Reruns keep completed reports and
    rebuild the rest. Entries are also stored as tables under `_entries`, because the text format cannot
    distinguish a tab in a name from the delimiter. Returns the entries with their `position` in each report.
    """
    games_df = spark.read.parquet(games)
    entry_paths = {name: f"{output}/_entries/{name}" for name in SUITE}
    pending_reports = [
        name for name in SUITE if not is_write_complete(spark, entry_paths[name])
    ]

    def generate_report(name: str) -> None:
        agg_name, transform, layout = SUITE[name]
        if name in pending_reports:
            entries = render_report(transform(agg_futures[agg_name].result()), layout)
        else:
            entries = spark.read.parquet(entry_paths[name])
        with cached(sort_text_key(entries, "key")) as sorted_entries:
            write_if_incomplete(
                spark,
                entry_paths[name],
                lambda path: write_ordered(sorted_entries, path),
            )
            write_if_incomplete(
                spark,
                f"{output}/{name}",
                lambda path: write_sorted_report(sorted_entries, path),
            )

    thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(TALLIES) + len(SUITE)) as pool:
        required_aggs = {SUITE[name][0] for name in pending_reports}
        agg_futures = {
            agg_name: pool.submit(
                thread_target(store), TALLIES[agg_name](games_df), agg_name
            )
            for agg_name in required_aggs
        }
        list(pool.map(thread_target(generate_report), SUITE))
    all_entries = read_ordered(spark, *entry_paths.values()).select(
        "folder", "key", "value", "position"
    )
    return all_entries.toDF("report", "report_key", "report_value", "position")
