"""Lag features for streamed reports, recomputed whenever a late or corrected report arrives."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewing.functions.dates import is_valid_year_month
from latewing.functions.measures import delay_rate
from latewing.operators.cleaning import has_flights
from latewing.operators.revisions import LATEST_REPORT, candidates
from latewing.schema import REPORT_KEY, LAG_FEATURES, ROUTE_KEY
from latewing.sources.clusters import cluster_id
from latewing.sources.stored import KeyedTable, read_stored_table
from latewing.streaming.current import RATE_COLUMNS
from latewing.streaming.runner import latest_batch_rule, start


def start_route_lags(
    history: DataFrame, feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain lag features for the feed's latest reports, seeded with each route's ``history``.

    The history is stored on the first run. Each batch reads and updates only the routes that it
    contains.
    """
    spark = feed.sparkSession
    route_cluster = cluster_id(*ROUTE_KEY)
    rate_table = KeyedTable(
        spark, f"{output}/route_rates", LATEST_REPORT, route_cluster
    )
    lag_table = KeyedTable(
        spark, f"{output}/route_lags", latest_batch_rule(REPORT_KEY), route_cluster
    )
    if not rate_table.exists():
        rate_table.upsert(candidates(history.select(*RATE_COLUMNS, "row_id")))

    def update_lags(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = rate_table.upsert(candidates(batch_df))
        reports = rate_table.read_near(changed_df).join(
            changed_df, list(ROUTE_KEY), "left_semi"
        )
        lag_table.upsert(
            _compute_feed_lags(reports).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            )
        )

    rates_df = feed.select(*RATE_COLUMNS, "filed_at", "report_id")
    return start("route_lags", rates_df, update_lags, output, interval)


def route_lags(spark: SparkSession, output: str) -> DataFrame:
    return (
        read_stored_table(spark, f"{output}/route_lags")
        .dropna(subset="delay_rate")
        .drop("batch")
    )


def _compute_feed_lags(reports: DataFrame) -> DataFrame:
    """Compute lags for feed reports. Those without flights get a null rate as a tombstone."""
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("year", "month")
    lags = [
        F.expr(f"lag(delay_rate, {offset}) IGNORE NULLS").over(route_window).alias(name)
        for offset, name in enumerate(LAG_FEATURES, start=1)
    ]
    return (
        reports.filter(is_valid_year_month())
        .fillna(0.0, subset=["arr_del15"])
        .withColumn("delay_rate", F.when(has_flights(), delay_rate()))
        .select(*REPORT_KEY, "report_id", "delay_rate", *lags)
        .filter(F.isnotnull("report_id"))
    )
