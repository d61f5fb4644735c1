"""Data quality checks and audits of the cleaning steps. These report issues without fixing them."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.functions.dates import is_valid_year_month, month_starts_before
from latewing.functions.measures import (
    cause_count_discrepancy,
    has_more_delays_than_flights,
)
from latewing.operators.cleaning import has_flights, prepare_panel
from latewing.operators.history import build_feature_table
from latewing.operators.lookup import Lookup
from latewing.operators.ranking import rank_top_n
from latewing.operators.splitting import is_full_year, compute_year_coverage
from latewing.schema import CUTOFF, REPORT_KEY, REPORT_COLUMNS, ROUTE_KEY
from latewing.sources.storage import materialize

log = logging.getLogger(__name__)


def missing_report(reports: DataFrame) -> DataFrame:
    """Return the null count and percentage of each column with nulls, ranked highest first."""
    counts = reports.agg(F.count("*").alias("n_rows"), *_missing_counts())
    missing = (
        counts.unpivot("n_rows", list(REPORT_COLUMNS), "column_name", "n_missing")
        .filter(F.col("n_missing") > 0)
        .withColumn("pct_missing", 100 * F.col("n_missing") / F.col("n_rows"))
        .drop("n_rows")
    )
    return rank_top_n(missing, "n_missing", "column_name", len(REPORT_COLUMNS))


def duplicate_keys(reports: DataFrame) -> DataFrame:
    """Return the report keys that occur more than once, treating nulls as equal."""
    n_rows = F.count("*")
    key_counts = reports.groupBy(*REPORT_KEY).agg(
        n_rows.alias("n_rows"),
        (n_rows - 1).alias("n_extra"),
        F.min("row_id").alias("first_row_id"),
    )
    return key_counts.filter(F.col("n_rows") > 1)


def delays_exceed_flights(reports: DataFrame) -> DataFrame:
    """Return the invalid rows where delayed flights exceed total flights."""
    invalid_df = reports.filter(has_more_delays_than_flights())
    return invalid_df.select("row_id", *REPORT_KEY, "arr_flights", "arr_del15")


def data_quality_report(reports: DataFrame) -> DataFrame:
    """Summarize all data quality checks in a single row and log each column's null count."""
    metrics = reports.agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_more_delays_than_flights()).alias("n_impossible"),
        F.max(cause_count_discrepancy()).alias("max_gap"),
        *_missing_counts(),
    ).first()
    for name in REPORT_COLUMNS:
        pct_missing = 100 * metrics[name] / max(metrics["n_rows"], 1)
        log.info("%s is missing in %d rows (%.2f%%)", name, metrics[name], pct_missing)
    return duplicate_keys(reports).agg(
        F.lit(metrics["n_rows"]).cast("bigint").alias("n_rows"),
        F.lit(sum(metrics[name] for name in REPORT_COLUMNS))
        .cast("bigint")
        .alias("n_missing_values"),
        _sum_counts("n_extra").alias("n_duplicate_rows"),
        F.lit(metrics["n_impossible"]).cast("bigint").alias("n_delays_exceed_flights"),
        F.lit(metrics["max_gap"]).cast("double").alias("max_cause_count_gap"),
    )


def cutoff_audit(reports: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Compare row counts and date ranges before and after applying the cutoff filter.

    Returns one row per year, plus an ``all`` row with the overall totals.
    """
    flight_date = F.col("flight_date")
    n_rows = F.col("count")
    monthly_counts = (
        prepare_panel(reports, cutoff=None).groupBy("year", flight_date).count()
    )
    agg_exprs = [
        expr
        for suffix, condition in (
            ("before", F.lit(True)),
            ("after", flight_date < cutoff),
        )
        for expr in (
            _sum_counts(F.when(condition, n_rows)).alias(f"rows_{suffix}"),
            F.min(F.when(condition, flight_date)).alias(f"first_{suffix}"),
            F.max(F.when(condition, flight_date)).alias(f"last_{suffix}"),
        )
    ]
    yearly = monthly_counts.groupBy(F.col("year").cast("string").alias("period")).agg(
        *agg_exprs
    )
    return yearly.union(monthly_counts.agg(F.lit("all"), *agg_exprs))


def row_loss_funnel(reports: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Count the rows retained and dropped at each stage from the raw history to the model input."""
    cleaning_counts = {
        "raw": F.count("*"),
        "has_flights": F.count_if(has_flights()),
        "valid_date": F.count_if(has_flights() & is_valid_year_month()),
        "before_cutoff": F.count_if(has_flights() & month_starts_before(cutoff)),
    }
    modelling_counts = {
        "complete": _sum_counts("n_rows"),
        "full_years": _sum_counts(F.when(is_full_year(), F.col("n_rows"))),
    }
    coverage = compute_year_coverage(
        build_feature_table(prepare_panel(reports, cutoff))
    )
    stages = _aggregate_funnel_stages(reports, cleaning_counts, 1).union(
        _aggregate_funnel_stages(coverage, modelling_counts, len(cleaning_counts) + 1)
    )
    previous_count = F.lag("n_rows").over(Window.orderBy("stage_no"))
    return stages.withColumn(
        "n_dropped", F.coalesce(previous_count - F.col("n_rows"), F.lit(0))
    )


def route_month_gaps(panel: DataFrame) -> DataFrame:
    """Find gaps in each route's monthly time series, where lag features look further back.

    Months are deduplicated first, so each window partition holds at most one row per month.
    """
    months = panel.select(
        "carrier", "airport", F.col("flight_date").alias("last_before")
    ).dropna()
    next_month = F.lead("last_before").over(
        Window.partitionBy(*ROUTE_KEY).orderBy("last_before")
    )
    month_diff = F.months_between("first_after", "last_before").cast("int")
    return (
        months.distinct()
        .withColumn("first_after", next_month)
        .withColumn("n_missing_months", month_diff - 1)
        .filter(F.col("n_missing_months") > 0)
    )


def name_conflicts(reports: DataFrame) -> DataFrame:
    """Return the (code, name) pairs whose mapping is not one-to-one.

    Rankings group by name while models use codes, so rankings split or merge these carriers and
    airports.
    """
    code_name_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("code"),
            F.col(f"{kind}_name").alias("name"),
        )
        for kind in ("carrier", "airport")
    ]
    pairs = materialize(
        reports.select("year", F.inline(F.array(*code_name_structs)))
        .dropna(subset=["code", "name"])
        .groupBy("kind", "code", "name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    joined = pairs
    for key_col, value_col in (("code", "name"), ("name", "code")):
        distinct_counts = pairs.groupBy("kind", key_col).agg(
            F.count("*").alias(f"n_{value_col}s")
        )
        ambiguous_keys = Lookup.of(distinct_counts.filter(F.col(f"n_{value_col}s") > 1))
        joined = ambiguous_keys.join(
            joined, ["kind", key_col], "left", spread_by=[value_col]
        )
    count_cols = ["n_names", "n_codes"]
    return (
        joined.dropna("all", subset=count_cols)
        .fillna(1, count_cols)
        .select(*pairs.columns, *count_cols)
    )


def _missing_counts() -> list[Column]:
    return [F.count_if(F.isnull(name)).alias(name) for name in REPORT_COLUMNS]


def _sum_counts(count_col: str | Column) -> Column:
    return F.coalesce(F.sum(count_col), F.lit(0))


def _aggregate_funnel_stages(
    df: DataFrame, count_exprs: dict[str, Column], first_stage_no: int
) -> DataFrame:
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(stage_no).alias("stage_no"),
            count.alias("n_rows"),
        )
        for stage_no, (stage, count) in enumerate(
            count_exprs.items(), start=first_stage_no
        )
    ]
    return df.agg(F.array(*stage_structs).alias("stages")).select(F.inline("stages"))
