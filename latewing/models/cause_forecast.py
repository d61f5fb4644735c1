"""Forecast delayed flights per route, month and cause, using only data known in advance.

A cause's seasonal baseline (``usual``) is its network-wide rate in the same calendar month of
earlier years. Each route, airport and carrier has history features: the ratio of its actual delays
to those expected at network rates, over recent months and over all time. One linear model per
cause combines the forecasts implied by the individual features.

The history features are many times larger than the source reports. Causes are therefore stored as
arrays and only exploded in the last step, and the features are joined one year at a time, with each
year's shuffle files cleaned up before the next.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from latewing.models.dataset import ModelInput
from latewing.models.linear import Moments, compute_grouped_moments
from latewing.operators.lookup import Lookup
from latewing.schema import CAUSE_COUNTS, CAUSE_MINUTES, ROUTE_KEY
from latewing.session import shuffle_cleanup_scope
from latewing.sources.storage import materialize

_SERIES_KEYS = {"route": ROUTE_KEY, "airport": ("airport",), "carrier": ("carrier",)}
_LOOKBACK_MONTHS = {"month": 1, "quarter": 3, "year": 12, "ever": 12 * 9_999}
_HISTORY_FEATURES = [
    f"{series}_{horizon}" for series in _SERIES_KEYS for horizon in _LOOKBACK_MONTHS
]
_INPUT_FEATURES = [*_HISTORY_FEATURES, "trend", "usual"]
# Pseudo-count added to both actual and expected delays, which shrinks their ratio towards 1.
_PRIOR_FLIGHTS = 3.0


def forecast_causes(panel: DataFrame, data: ModelInput) -> DataFrame:
    """Fit on the training rows of ``data`` and return one forecast per test row and cause.

    Forecasts are non-negative, and a row's five forecasts sum to at most its flight count.
    """
    with shuffle_cleanup_scope(panel.sparkSession):
        period = (12 * F.col("year") + F.col("month")).alias("period")
        count_cols = "arr_flights", "arr_del15", *CAUSE_COUNTS
        rows = panel.select("row_id", *ROUTE_KEY, "year", period, *count_cols)
        history = _CauseHistory(rows)
        rows = materialize(rows.join(data.rows.select("row_id"), "row_id"))

        columns = [*_INPUT_FEATURES, "target"]
        yearly_moments = [
            compute_grouped_moments(
                history.inputs(rows, year), columns, ["cause"], np.zeros(len(columns))
            )
            for year in data.split.train_years
        ]
        pooled_moments = [
            Moments.pooled([by_cause[cause] for by_cause in yearly_moments if by_cause])
            for cause in sorted(set().union(*yearly_moments))
        ]
        predictions = F.array(
            [
                m.ridge_model(_INPUT_FEATURES, "target", 1e-3).value()
                for m in pooled_moments
            ]
        )
        forecasts = [
            materialize(_build_forecasts(history.inputs(rows, year), predictions))
            for year in data.split.test_years
        ]
    return reduce(DataFrame.union, forecasts)


def _build_forecasts(features: DataFrame, predictions: Column) -> DataFrame:
    uncapped = F.col("unlimited")
    row_window = Window.partitionBy("row_id")
    cap_divisor = F.greatest(
        F.sum(uncapped).over(row_window) / F.col("arr_flights"), F.lit(1.0)
    )
    rank = F.row_number().over(row_window.orderBy(F.desc("predicted"), "cause"))
    return (
        features.withColumn(
            "unlimited",
            F.greatest(_count_scale() * predictions[F.col("cause")], F.lit(0.0)),
        )
        .withColumn("predicted", uncapped / cap_divisor)
        .select(
            "row_id",
            F.lit(list(CAUSE_MINUTES))[F.col("cause")].alias("cause"),
            "actual",
            "predicted",
            F.col("arr_del15").alias("actual_delayed"),
            F.sum("predicted").over(row_window).alias("predicted_delayed"),
            (rank == 1).alias("is_primary"),
        )
    )


def _count_scale() -> Column:
    """Return the variance-stabilising scale; count noise grows roughly with sqrt(flights)."""
    return F.sqrt("arr_flights")


class _CauseHistory:
    """Monthly network rates and per-series history features, as arrays indexed by cause."""

    def __init__(self, rows: DataFrame):
        clipped_sums = [
            F.sum(F.least(F.greatest(name, F.lit(0.0)), "arr_flights")).alias(name)
            for name in CAUSE_COUNTS
        ]
        routes = materialize(
            rows.groupBy(*ROUTE_KEY, "period").agg(
                F.sum("arr_flights").alias("flights"), *clipped_sums
            )
        )
        self._network = Lookup.of(_compute_network_rates(routes))
        routes = self._network.join(routes, ["period"], "inner")
        self._records = {
            key: Lookup.of(_records(routes, series, key))
            for series, key in _SERIES_KEYS.items()
        }

    def inputs(self, rows: DataFrame, year: int) -> DataFrame:
        """Return one year's rows exploded by ``cause``, with ``target`` and lagged features."""
        rows = rows.filter(F.col("year") == year).dropna(subset=list(ROUTE_KEY))
        in_year = F.col("period").between(12 * year + 1, 12 * year + 12)
        for key, lookup in self._records.items():
            lookup = lookup.narrowed(lookup.table.filter(in_year))
            rows = lookup.join(rows, [*key, "period"], "left", spread_by=["row_id"])
        array_cols = "actual", "usual", "trend", *_HISTORY_FEATURES
        rows = (
            self._network.join(rows, ["period"], "inner")
            .withColumns({"actual": F.array(*CAUSE_COUNTS)})
            .select(
                "*", F.explode(F.lit(list(range(len(CAUSE_COUNTS))))).alias("cause")
            )
            .withColumns({name: F.col(name)[F.col("cause")] for name in array_cols})
        )
        baseline = _count_scale() * F.col("usual")
        features = {
            name: baseline * F.col(name) for name in (*_HISTORY_FEATURES, "trend")
        }
        return rows.withColumns(
            features | {"usual": baseline, "target": F.col("actual") / _count_scale()}
        )


def _records(routes: DataFrame, series: str, key_cols: Sequence[str]) -> DataFrame:
    expected = [
        F.sum(F.col("flights") * F.col("rate")[cause]).alias(f"expected_{name}")
        for cause, name in enumerate(CAUSE_COUNTS)
    ]
    delayed = [F.sum(name).alias(name) for name in CAUSE_COUNTS]

    def compute_cause_ratios(window: WindowSpec) -> Column:
        return F.array(
            [
                _smoothed_ratio(n, f"expected_{n}", window, _PRIOR_FLIGHTS)
                for n in CAUSE_COUNTS
            ]
        )

    features = [
        compute_cause_ratios(_trailing_window(key_cols, n)).alias(f"{series}_{horizon}")
        for horizon, n in _LOOKBACK_MONTHS.items()
    ]
    return (
        routes.groupBy(*key_cols, "period")
        .agg(*delayed, *expected)
        .select(*key_cols, "period", *features)
    )


def _compute_network_rates(routes: DataFrame) -> DataFrame:
    exploded_causes = F.posexplode(F.array(*CAUSE_COUNTS)).alias("cause", "delayed")
    routes = routes.select("period", "flights", exploded_causes)
    monthly_totals = routes.groupBy("cause", "period").agg(
        F.sum("delayed").alias("delayed"), F.sum("flights").alias("flights")
    )
    seasonal_rate, all_time_rate, trailing_year_rate = (
        _smoothed_ratio(
            "delayed",
            "flights",
            _trailing_window(["cause", *key], _LOOKBACK_MONTHS[horizon]),
        )
        for key, horizon in (
            ([F.col("period") % 12], "ever"),
            ([], "ever"),
            ([], "year"),
        )
    )
    rates = F.struct(
        "cause",
        (F.col("delayed") / F.col("flights")).alias("rate"),
        F.coalesce(seasonal_rate, all_time_rate, F.lit(0.0)).alias("usual"),
        F.coalesce(F.try_divide(trailing_year_rate, all_time_rate), F.lit(1.0)).alias(
            "trend"
        ),
    )
    return (
        monthly_totals.select("period", rates.alias("rates"))
        .groupBy("period")
        .agg(F.sort_array(F.collect_list("rates")).alias("rates"))
        .select("period", "rates.rate", "rates.usual", "rates.trend")
    )


def _trailing_window(
    partition_cols: Sequence[str | Column], n_months: int
) -> WindowSpec:
    """Return a window over the previous ``n_months``, excluding the current month.

    Each series has one row per month, so partition size is bounded by the number of months.
    """
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("period")
        .rangeBetween(-n_months, -1)
    )


def _smoothed_ratio(
    numerator: str, denominator: str, window: WindowSpec, prior: float = 0.0
) -> Column:
    return F.try_divide(
        *(
            F.zeroifnull(F.sum(name).over(window)) + prior
            for name in (numerator, denominator)
        )
    )
