"""Window features over preceding rows: lagged delay rates and rolling congestion means.

Both use row offsets, not month offsets. After a gap, the first lag is the last observed month. At
an airport with several carriers, the three preceding rows are mostly other carriers in the same
month.

The window partitioning depends on the available columns:

=====================  ==============  ===============
Columns                Lag partition   Mean partition
=====================  ==============  ===============
airport and carrier    route           airport
airport only           airport         airport
no airport             whole table     whole table
=====================  ==============  ===============
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.functions.dates import resolve_date
from latewing.functions.measures import traffic_interactions
from latewing.operators.sequences import Sequences
from latewing.schema import LAG_FEATURES, ROLLING_FEATURES, ROUTE_KEY
from latewing.sources.storage import materialize

N_LAGS = len(LAG_FEATURES)
ROLLING_INPUTS = ("arr_flights", "late_aircraft_share", "cancel_rate")
DEFAULT_TIE_BREAK = ("row_id",)

_DATE_COLUMN = "_date"


def add_lags(
    panel: DataFrame, tie_break: Sequence[str] = DEFAULT_TIE_BREAK
) -> DataFrame:
    """Add the three previous delay rates of each row's series.

    ``tie_break`` orders rows with the same date; it may be empty if the keys are unique.
    """
    series = Sequences.plan(
        _with_resolved_date(panel),
        _get_lag_partition_keys(panel),
        [_DATE_COLUMN, *tie_break],
    )
    return _with_lags(series).drop(_DATE_COLUMN)


def add_rolling_means(
    panel: DataFrame, tie_break: Sequence[str] = DEFAULT_TIE_BREAK
) -> DataFrame:
    """Add mean traffic, late-aircraft share and cancel rate over the three preceding rows.

    A mean is null unless all three values are present.
    """
    return _with_rolling_means(_plan_congestion_series(panel, tie_break)).drop(
        _DATE_COLUMN
    )


def add_history(
    panel: DataFrame,
    tie_break: Sequence[str] = DEFAULT_TIE_BREAK,
    history_filter: Column | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add the lags and the rolling means together, minimising shuffles.

    Only rows matching ``history_filter`` are used as history; by default all rows are. Pass
    ``n_rows`` to avoid counting the panel.
    """
    series = _plan_congestion_series(panel, tie_break, n_rows)
    if _get_lag_partition_keys(panel) == series.group:
        result_df = series.look_back(
            ["delay_rate", *ROLLING_INPUTS],
            N_LAGS,
            lambda earlier: lags_from(earlier, series.group)
            | means_from(earlier, series.group),
            counted=history_filter,
        )
    else:
        result_df = _add_route_and_airport_features(series, tie_break, history_filter)
    return result_df.select(*panel.columns, *LAG_FEATURES, *ROLLING_FEATURES)


def add_temporal_features(
    panel: DataFrame,
    tie_break: Sequence[str] = DEFAULT_TIE_BREAK,
    history_filter: Column | None = None,
) -> DataFrame:
    """Add lags, rolling means and traffic interactions to every row of a prepared panel."""
    return add_history(panel, tie_break, history_filter).withColumns(
        traffic_interactions()
    )


def build_feature_table(
    panel: DataFrame,
    tie_break: Sequence[str] = DEFAULT_TIE_BREAK,
    n_rows: int | None = None,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add the temporal features and drop rows with any nulls. Dropped rows still count as history.

    Columns in ``without`` are also checked for nulls, but are dropped before any shuffle and
    excluded from the result.
    """
    flagged_df = panel.withColumn("_is_complete", _all_not_null(panel.columns)).drop(
        *without
    )
    features_df = add_history(flagged_df, tie_break, n_rows=n_rows).withColumns(
        traffic_interactions()
    )
    has_history = _all_not_null([*LAG_FEATURES, *ROLLING_FEATURES])
    return features_df.filter(F.col("_is_complete") & has_history).drop("_is_complete")


def add_chronological_rank(
    panel: DataFrame, tie_break: Sequence[str] = DEFAULT_TIE_BREAK
) -> DataFrame:
    """Add ``place``, the global row number ordered by date, airport and carrier."""
    order_by = [_DATE_COLUMN, *_get_lag_partition_keys(panel), *tie_break]
    return (
        Sequences.plan(_with_resolved_date(panel), [], order_by)
        .numbered("place")
        .drop(_DATE_COLUMN)
    )


def _with_resolved_date(panel: DataFrame) -> DataFrame:
    return panel.withColumn(_DATE_COLUMN, resolve_date(panel))


def _get_lag_partition_keys(panel: DataFrame) -> tuple[str, ...]:
    if "airport" not in panel.columns:
        return ()
    return ROUTE_KEY if "carrier" in panel.columns else ("airport",)


def _plan_congestion_series(
    panel: DataFrame, tie_break: Sequence[str], n_rows: int | None = None
) -> Sequences:
    keys = _get_lag_partition_keys(panel)
    return Sequences.plan(
        _with_resolved_date(panel),
        keys[:1],
        [_DATE_COLUMN, *keys[1:], *tie_break],
        n_rows,
    )


def _add_route_and_airport_features(
    airports: Sequences, tie_break: Sequence[str], history_filter: Column | None
) -> DataFrame:
    """Add route lags and airport rolling means, handling skewed (hub) airports separately.

    Unskewed airports share one shuffle for both windows; skewed ones are shuffled for each. The
    skewed rows are read five times, so they are materialized to avoid rescanning the input.
    """
    route_order = (_DATE_COLUMN, *tie_break)
    unskewed_df = (
        airports.rows.filter(~airports.is_cut) if airports.cuts else airports.rows
    )
    means_df = _with_rolling_means(
        replace(airports, rows=unskewed_df, cuts=()), history_filter
    )
    result_df = _with_lags(
        Sequences(unskewed_df, ROUTE_KEY, route_order), means_df, history_filter
    )
    if airports.cuts:
        skewed_df = materialize(airports.rows.filter(airports.is_cut))
        means_df = _with_rolling_means(
            replace(airports, rows=skewed_df), history_filter
        )
        skewed_routes = Sequences.plan(skewed_df, ROUTE_KEY, route_order)
        result_df = result_df.unionByName(
            _with_lags(skewed_routes, means_df, history_filter)
        )
    return result_df


def _with_lags(
    series: Sequences,
    target_df: DataFrame | None = None,
    history_filter: Column | None = None,
) -> DataFrame:
    return series.look_back(
        ["delay_rate"],
        N_LAGS,
        lambda earlier: lags_from(earlier, series.group),
        target_df,
        history_filter,
    )


def _with_rolling_means(
    series: Sequences, history_filter: Column | None = None
) -> DataFrame:
    return series.look_back(
        ROLLING_INPUTS,
        N_LAGS,
        lambda earlier: means_from(earlier, series.group),
        counted=history_filter,
    )


def lags_from(earlier: list[Column], group: Sequence[str]) -> dict[str, Column]:
    """Build the lag columns. Rows with a null partition key are unrelated, so they get nulls."""
    return {
        name: F.when(_all_not_null(group), row["delay_rate"])
        for name, row in zip(LAG_FEATURES, earlier, strict=True)
    }


def means_from(earlier: list[Column], group: Sequence[str]) -> dict[str, Column]:
    return {
        name: F.when(
            _all_not_null(group), sum(row[column] for row in reversed(earlier)) / N_LAGS
        )
        for name, column in zip(ROLLING_FEATURES, ROLLING_INPUTS, strict=True)
    }


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(["true", *(f"`{name}` IS NOT NULL" for name in columns)])
    )
