"""Column names, types and default settings of the arrival reports."""

from collections.abc import Mapping
from datetime import date

# A report covers one carrier at one airport (a route) in one month.
REPORT_KEY = ("year", "month", "carrier", "airport")
ROUTE_KEY = ("airport", "carrier")

FLIGHT_COUNTS = ("arr_flights", "arr_del15", "arr_cancelled", "arr_diverted")
CAUSE_COUNTS = ("carrier_ct", "weather_ct", "nas_ct", "security_ct", "late_aircraft_ct")

# Maps each delay cause's display name to its delay minutes column.
CAUSE_MINUTES = {
    "Carrier": "carrier_delay",
    "Weather": "weather_delay",
    "NAS": "nas_delay",
    "Security": "security_delay",
    "Late Aircraft": "late_aircraft_delay",
}

MEASURES = (
    "arr_flights",
    "arr_del15",
    *CAUSE_COUNTS,
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    *CAUSE_MINUTES.values(),
)
MEASURE_TYPES = dict.fromkeys(MEASURES, "double")
NUMERIC_COLUMNS = ("year", "month", *MEASURES)

REPORT_TYPES = {
    "year": "int",
    "month": "int",
    "carrier": "string",
    "carrier_name": "string",
    "airport": "string",
    "airport_name": "string",
    **MEASURE_TYPES,
}
REPORT_COLUMNS = tuple(REPORT_TYPES)

# Traffic collapsed in March 2020, so models are trained only on the months before this date.
CUTOFF = date(2020, 3, 1)

# Summer and the December holidays.
PEAK_MONTHS = (6, 7, 8, 12)

SEED = 42

# Model label and ordered feature columns.
LABEL = "delay_rate"
CALENDAR_FEATURES = ("month_sin", "month_cos", "is_peak_season")
TRAFFIC_FEATURES = ("arr_flights", "cancel_rate", "divert_rate")
SHARE_FEATURES = ("carrier_share", "weather_share", "nas_share", "late_aircraft_share")
LAG_FEATURES = ("lag1_delay", "lag2_delay", "lag3_delay")
ROLLING_FEATURES = (
    "rolling_arrivals_3",
    "rolling_late_aircraft_3",
    "rolling_cancel_rate_3",
)
INTERACTION_FEATURES = ("traffic_weather_interaction", "traffic_peak_interaction")
CODE_FEATURES = ("carrier_enc", "airport_enc")
PANEL_FEATURES = (
    "year",
    *CALENDAR_FEATURES,
    *TRAFFIC_FEATURES,
    *SHARE_FEATURES,
    *LAG_FEATURES,
    *ROLLING_FEATURES,
    *INTERACTION_FEATURES,
)
FEATURES = (*PANEL_FEATURES, *CODE_FEATURES)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
