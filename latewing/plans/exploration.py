"""Exploratory analysis job: build every report on the raw history and write each as a table."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from latewing.operators.quantiles import CountedColumns, Values
from latewing.reports import causes, distributions, profile, quality, rankings, trends
from latewing.reports.subtotals import Grouping, compute_subtotals
from latewing.schema import NUMERIC_COLUMNS
from latewing.session import run_concurrently
from latewing.sources.stored import write_table
from latewing.sources.tables import read_reports

CONCURRENT_REPORTS = 8

# Value counts and subtotals shared across reports, so that each need not scan the history.
_COUNTS = "counts"
_MONTHS = ("year", "month")
_CARRIER_YEARS = ("year", "carrier_name")
_AIRPORT_ROUTES = ("airport_name", "airport", "carrier")


@dataclass(frozen=True)
class Report:
    """A report definition. ``key`` identifies a row; it is None if there are no metrics to list."""

    build: Callable[[Values], DataFrame]
    key: tuple[str, ...] | None
    reads: Grouping | str | None = None


REPORTS = {
    "correlation_matrix": Report(
        distributions.correlation_matrix, ("column_a", "column_b")
    ),
    "data_quality_report": Report(quality.data_quality_report, ()),
    "missing_report": Report(quality.missing_report, ("column_name",)),
    "preview_rows": Report(profile.preview_rows, None),
    "scatter_sample": Report(distributions.scatter_sample, None),
    "cause_breakdown": Report(causes.cause_breakdown, ("cause",)),
    "describe_numeric": Report(profile.describe_numeric, ("column_name",), _COUNTS),
    "feature_summary": Report(profile.feature_summary, ("column_name",), _COUNTS),
    "delay_rate_distribution": Report(
        distributions.delay_rate_distribution, ("bin",), _COUNTS
    ),
    "delayed_histogram": Report(distributions.delayed_histogram, ("bin",), _COUNTS),
    "delayed_log_histogram": Report(
        distributions.delayed_log_histogram, ("bin",), _COUNTS
    ),
    "measure_histograms": Report(
        distributions.measure_histograms, ("column_name", "bin"), _COUNTS
    ),
    "table_overview": Report(profile.table_overview, None),
    "period_coverage": Report(profile.period_coverage, None, _MONTHS),
    "rows_per_year": Report(profile.rows_per_year, ("year",), _MONTHS),
    "yearly_delay_rate": Report(trends.yearly_delay_rate, ("year",), _MONTHS),
    "monthly_delay_rate": Report(trends.monthly_delay_rate, ("month",), _MONTHS),
    "year_month_heatmap": Report(trends.year_month_heatmap, ("year",), _MONTHS),
    "cause_mix_by_year": Report(causes.cause_mix_by_year, ("year",), _MONTHS),
    "carrier_ranking": Report(
        rankings.carrier_ranking, ("carrier_name",), _CARRIER_YEARS
    ),
    "top_carriers_by_delays": Report(
        rankings.top_carriers_by_delays, ("carrier_name",), _CARRIER_YEARS
    ),
    "top_carrier_trend": Report(
        rankings.top_carrier_trend, _CARRIER_YEARS, _CARRIER_YEARS
    ),
    "airport_extremes": Report(
        rankings.airport_extremes, ("side", "airport_name"), _AIRPORT_ROUTES
    ),
    "key_cardinality": Report(profile.key_cardinality, (), _AIRPORT_ROUTES),
}


def write_exploration_reports(
    spark: SparkSession, table: str, output: str
) -> DataFrame:
    """Write each report on the Parquet table to ``<output>/<report>``, overwriting earlier runs.

    The table's files are listed once, so all reports read the same snapshot. Returns their metrics
    by ``report``, ``item`` and ``measure``, for comparing runs or feeding a dashboard.
    """
    history = read_reports(spark, table)
    stat_cols = (*NUMERIC_COLUMNS, *profile.PREVIEW_FEATURES, "log_delayed")
    source_builders = [
        lambda: {
            _COUNTS: CountedColumns.of(
                distributions.with_derived_values(history), stat_cols
            )
        },
        lambda: compute_subtotals(history, [_MONTHS, _CARRIER_YEARS, _AIRPORT_ROUTES]),
        lambda: {None: history},
    ]
    report_dfs = {}

    def write_report(sources: dict, name: str) -> None:
        report = REPORTS[name]
        report_dfs[name] = write_table(
            report.build(sources[report.reads]), f"{output}/{name}"
        )

    def write_dependent_reports(build_sources: Callable[[], dict]) -> None:
        sources = build_sources()
        report_names = [
            name for name, report in REPORTS.items() if report.reads in sources
        ]
        run_concurrently(
            spark, partial(write_report, sources), report_names, CONCURRENT_REPORTS
        )

    run_concurrently(
        spark, write_dependent_reports, source_builders, len(source_builders)
    )
    metric_dfs = [
        _figures(name, report_dfs[name], report.key)
        for name, report in REPORTS.items()
        if report.key is not None
    ]
    return reduce(DataFrame.union, metric_dfs)


def _figures(name: str, report_df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    measures = [
        F.col(field.name).cast("double").alias(field.name)
        for field in report_df.schema
        if field.name not in key
        and isinstance(field.dataType, NumericType | BooleanType)
    ]
    item = F.concat_ws("|", *(F.col(column).cast("string") for column in key))
    return report_df.unpivot(
        [F.lit(name).alias("report"), item.alias("item")], measures, "measure", "figure"
    )
