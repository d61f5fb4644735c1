"""Exactly-once streaming ingestion of CSV exports."""

import logging
import time
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewing.functions.measures import flight_aggregates
from latewing.plans.loading import LoadedLines
from latewing.sources.csv_folder import (
    stage_unsupported_files,
    parsed_lines,
    read_lines,
)
from latewing.sources.stored import StoredTable
from latewing.sources.tables import create_local_df
from latewing.streaming.runner import create_file_stream_reader, start

log = logging.getLogger(__name__)

_SECONDS_BETWEEN_COPIES = 10
_TOTALS_SCHEMA = (
    "file_name string, n_rows bigint, total_flights double, total_delayed double"
)


def start_csv_ingest(
    spark: SparkSession,
    inbox: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the typed rows and rejected lines of new CSV files to ``<output>/lines``.

    Files must be fully written when they appear in ``inbox``. Files whose names Spark cannot read
    are first staged in ``<output>/copies``.
    """
    table = StoredTable(spark, f"{output}/lines")
    copies = f"{output}/copies"
    stage_unsupported_files(spark, inbox, copies)
    lines = read_lines(
        spark, inbox, copies, create_file_stream_reader(spark, files_per_batch)
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with parsed_lines(batch_df) as parsed_df:
            table.append(parsed_df, batch_id, partition_by=["status"])

    query = start("csv_ingest", lines, load_batch, output, interval)
    if interval:
        Thread(
            target=_poll_unsupported_files,
            args=(spark, inbox, copies, query),
            daemon=True,
        ).start()
    return query


def compute_file_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return row, flight and delayed flight totals per file, for reconciliation with the source."""
    if not StoredTable(spark, f"{output}/lines").exists():
        return create_local_df(spark, [], _TOTALS_SCHEMA)
    per_file = LoadedLines.read(spark, output).reports.groupBy("file_name")
    return per_file.agg(F.count("*").alias("n_rows"), *flight_aggregates()).drop(
        "delay_rate"
    )


def _poll_unsupported_files(
    spark: SparkSession, inbox: str, copies: str, query: StreamingQuery
) -> None:
    """Periodically stage files with unsupported names, which would never trigger a micro-batch."""
    while query.isActive:
        try:
            stage_unsupported_files(spark, inbox, copies)
        except (PySparkException, Py4JError):
            log.exception("Could not copy files from %s; trying again", inbox)
        time.sleep(_SECONDS_BETWEEN_COPIES)
