"""Command-line interface: ``python -m latewing <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latewing.models.catalog import standard_models
from latewing.models.store import ModelStore
from latewing.plans import (
    diagnostics,
    exploration,
    features,
    loading,
    revisions,
    scoring,
    training,
)
from latewing.plans.retraining import retrain_and_promote
from latewing.queries.catalog import all_queries
from latewing.schema import CUTOFF
from latewing.session import build_session
from latewing.sources.csv_folder import list_files
from latewing.sources.stored import read_stored_table
from latewing.sources.tables import read_reports
from latewing.streaming import csv_ingest, current, lags, quality, runner
from latewing.streaming.scoring import start_scoring

_MAX_DISPLAY_ROWS = 30
_FEED_COLUMNS = ("report_id", "filed_at")

# Each command parameter maps to the option of the same name, which is required if it has no default.
_OPTIONS = {
    "csv": {"help": "folder of CSV exports"},
    "history": {"help": "Parquet table of reports with a row_id"},
    "feed": {
        "help": "Parquet table or folder of filed reports with report_id and filed_at"
    },
    "data": {"help": "folder that holds arrivals.parquet and the other tables"},
    "output": {"help": "folder for the job's tables"},
    "table": {"help": "a table in a job's output folder"},
    "store": {"help": "folder of saved models, such as <output of train>/models"},
    "model": {"help": "name of the saved model"},
    "models": {
        "help": "the models to fit",
        "nargs": "+",
        "choices": list(standard_models()),
    },
    "name": {
        "help": "the query to run",
        "choices": list(all_queries()),
        "metavar": "NAME",
    },
    "cutoff": {
        "help": "first day that models do not learn from",
        "type": date.fromisoformat,
    },
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}


def ingest(spark: SparkSession, csv: str, output: str) -> DataFrame:
    """Load CSV exports into a typed table and return a per-file audit."""
    return loading.ingest_csv_folder(spark, csv, output).audit(list_files(spark, csv))


def prepare(spark: SparkSession, csv: str, output: str, cutoff: date = CUTOFF) -> None:
    """Load CSV exports and write the cleaned panel dataset."""
    loading.prepare_csv_folder(spark, csv, output, cutoff)


def explore(spark: SparkSession, history: str, output: str) -> None:
    """Write all exploratory analysis reports for a history table."""
    exploration.write_exploration_reports(spark, history, output)


def train(
    spark: SparkSession,
    csv: str,
    output: str,
    models: Sequence[str] = (),
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Train, save and compare the models, reusing any completed by a previous run."""
    return training.compare_models(
        spark, csv, output, _select_models(models), cutoff
    ).orderBy("place")


def diagnose(
    spark: SparkSession,
    history: str,
    output: str,
    models: Sequence[str] = (),
    cutoff: date = CUTOFF,
) -> None:
    """Write the models' predictions, residuals, metrics and feature importances."""
    model_input = features.build_model_input(read_reports(spark, history), cutoff)
    diagnostics.diagnose_models(
        features.write_model_input(model_input, output), output, _select_models(models)
    )


def score(
    spark: SparkSession,
    history: str,
    store: str,
    output: str,
    model: str = scoring.RIDGE_MODEL_NAME,
    cutoff: date = CUTOFF,
) -> None:
    """Score the months on or after the cutoff with a saved model."""
    saved_model = ModelStore(spark, store).load(model)
    scoring.score_later_months(
        saved_model, read_reports(spark, history), output, cutoff
    )


def merge(spark: SparkSession, history: str, feed: str, output: str) -> None:
    """Merge the report feed into the history table."""
    feed_df = read_reports(spark, feed, _FEED_COLUMNS)
    revisions.merge_reports(read_reports(spark, history), feed_df, output)


def refresh(
    spark: SparkSession, history: str, feed: str, output: str, cutoff: date = CUTOFF
) -> None:
    """Merge the report feed and refresh the feature table."""
    feed_df = read_reports(spark, feed, _FEED_COLUMNS)
    revisions.refresh_features(read_reports(spark, history), feed_df, output, cutoff)


def retrain(
    spark: SparkSession,
    history: str,
    feed: str,
    store: str,
    output: str,
    model: str = scoring.RIDGE_MODEL_NAME,
) -> DataFrame:
    """Retrain the ridge model on the merged reports and promote it if it beats a saved model."""
    feed_df = read_reports(spark, feed, _FEED_COLUMNS)
    saved_model = ModelStore(spark, store).load(model)
    return retrain_and_promote(
        read_reports(spark, history), feed_df, saved_model, output
    )


def stream_csv(
    spark: SparkSession, csv: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Ingest CSV exports as they arrive."""
    return csv_ingest.start_csv_ingest(spark, csv, output, interval)


def stream_reports(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest report for each carrier, airport and month."""
    return current.start_latest_reports(
        runner.read_feed_stream(spark, feed), output, interval
    )


def stream_totals(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly flight totals and delay rates."""
    return current.start_monthly_totals(
        runner.read_feed_stream(spark, feed), output, interval
    )


def stream_quality(
    spark: SparkSession, feed: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain data quality results for each filing day."""
    return quality.start_quality_monitor(
        runner.read_feed_stream(spark, feed), output, interval
    )


def stream_lags(
    spark: SparkSession,
    history: str,
    feed: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain lag features for the report feed."""
    history_df = read_reports(spark, history)
    feed_df = runner.read_feed_stream(spark, feed)
    return lags.start_route_lags(history_df, feed_df, output, interval)


def stream_scores(
    spark: SparkSession,
    history: str,
    feed: str,
    store: str,
    output: str,
    model: str = scoring.RIDGE_MODEL_NAME,
    interval: str | None = None,
) -> StreamingQuery:
    """Score the report feed with a saved model."""
    history_df = read_reports(spark, history)
    feed_df = runner.read_feed_stream(spark, feed)
    return start_scoring(
        ModelStore(spark, store).load(model), history_df, feed_df, output, interval
    )


def show(spark: SparkSession, table: str) -> DataFrame:
    """Show the first rows of a job's output table."""
    return read_stored_table(spark, table)


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query and show its first rows."""
    return all_queries()[name](spark, data)


COMMANDS: tuple[Callable[..., DataFrame | StreamingQuery | None], ...] = (
    ingest,
    prepare,
    explore,
    train,
    diagnose,
    score,
    merge,
    refresh,
    retrain,
    stream_csv,
    stream_reports,
    stream_totals,
    stream_quality,
    stream_lags,
    stream_scores,
    show,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    command = options.pop("command")
    master = options.pop("master")
    result = command(build_session(master), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="latewing", description="Flight-delay analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=_format_query_list() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
    return parser


def _format_query_list() -> str:
    entries = [
        f"  {name}\n      {query_fn.__doc__}"
        for name, query_fn in all_queries().items()
    ]
    return "\n".join(["queries:", *entries])


def _select_models(names: Sequence[str]) -> dict:
    return {
        name: model
        for name, model in standard_models().items()
        if name in names or not names
    }
