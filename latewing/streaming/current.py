"""Maintain the latest reports and their monthly totals from a stream of reports and corrections.

Corrections can arrive years late, so there is no watermark. The only required state is the latest
report per key, which is kept in a stored table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewing.functions.measures import flight_aggregates
from latewing.operators.revisions import LATEST_REPORT, candidates
from latewing.plans.revisions import ReportStore
from latewing.schema import REPORT_KEY, ROUTE_KEY
from latewing.sources.clusters import cluster_id
from latewing.sources.stored import KeyedTable, read_stored_table
from latewing.streaming.runner import latest_batch_rule, start

RATE_COLUMNS = (*REPORT_KEY, "arr_flights", "arr_del15")

_LANES_PER_MONTH = 4_096


def start_latest_reports(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into the report store in ``output``, which may already contain history."""
    store = ReportStore(feed.sparkSession, output)
    return start(
        "latest_reports",
        feed,
        lambda batch_df, _: store.merge(batch_df),
        output,
        interval,
    )


def latest_reports(spark: SparkSession, output: str) -> DataFrame:
    return ReportStore(spark, output).current().drop("change")


def start_monthly_totals(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain each month's route count, flight totals and delay rate.

    Each month's routes are hashed into buckets (the ``lane`` column), and only the buckets affected
    by a batch are re-aggregated from their latest reports. Applying differences to running totals
    would double-count replayed batches and accumulate rounding errors.
    """
    spark = feed.sparkSession
    month_key = ("year", "month")
    bucket_key = (*month_key, "lane")
    report_table = KeyedTable(
        spark, f"{output}/counted_reports", LATEST_REPORT, cluster_id(*bucket_key)
    )
    bucket_table = KeyedTable(
        spark,
        f"{output}/lane_totals",
        latest_batch_rule(bucket_key),
        cluster_id(*month_key),
    )
    month_table = KeyedTable(
        spark,
        f"{output}/monthly_totals",
        latest_batch_rule(month_key),
        cluster_id("year"),
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_col = F.lit(batch_id).cast("bigint").alias("batch")
        affected_df = report_table.read_near(report_table.upsert(candidates(batch_df)))
        sums = [F.sum(name).alias(name) for name in ("arr_flights", "arr_del15")]
        changed_df = bucket_table.upsert(
            affected_df.groupBy(*bucket_key).agg(
                F.count("*").alias("n"), *sums, batch_col
            )
        )
        per_month = bucket_table.read_near(changed_df).groupBy(*month_key)
        month_table.upsert(
            per_month.agg(F.sum("n").alias("n_routes"), *flight_aggregates(), batch_col)
        )

    bucket_col = F.pmod(F.hash(*ROUTE_KEY), F.lit(_LANES_PER_MONTH)).alias("lane")
    rates_df = feed.select(*RATE_COLUMNS, "filed_at", "report_id", bucket_col)
    return start("monthly_totals", rates_df, update_totals, output, interval)


def monthly_totals(spark: SparkSession, output: str) -> DataFrame:
    return read_stored_table(spark, f"{output}/monthly_totals").drop("batch")
