"""Data quality checks on incoming reports, aggregated by filing day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewing.functions.measures import (
    cause_count_discrepancy,
    has_more_delays_than_flights,
)
from latewing.schema import REPORT_COLUMNS
from latewing.sources.stored import StoredTable, read_stored_table
from latewing.streaming.runner import start


def findings_per_day(feed: DataFrame) -> DataFrame:
    """Compute daily quality metrics for a batch or streaming feed, deduplicated by report ID.

    Reports can be redelivered at any time, so a stream keeps every report ID in its state.
    """
    checks_df = feed.select(
        "report_id",
        F.col("filed_at").cast("date").alias("filed_day"),
        F.greatest(*map(F.isnull, REPORT_COLUMNS)).alias("has_missing"),
        has_more_delays_than_flights().alias("is_impossible"),
        cause_count_discrepancy().alias("gap"),
    )
    return (
        checks_df.dropDuplicates(["report_id"])
        .groupBy("filed_day")
        .agg(
            F.count("*").alias("n_reports"),
            F.count_if("has_missing").alias("n_with_missing"),
            F.count_if("is_impossible").alias("n_delays_exceed_flights"),
            F.max("gap").alias("max_cause_count_gap"),
        )
    )


def start_quality_monitor(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily metrics table. It has only one row per day, so it is fully overwritten."""
    table = StoredTable(feed.sparkSession, f"{output}/daily_findings")

    def write_metrics(metrics_df: DataFrame, _: int) -> None:
        table.replace(metrics_df)

    return start(
        "quality_monitor",
        findings_per_day(feed),
        write_metrics,
        output,
        interval,
        "complete",
    )


def daily_findings(spark: SparkSession, output: str) -> DataFrame:
    return read_stored_table(spark, f"{output}/daily_findings")
