"""Data quality check suites for the raw, staged and daily tables."""

from datetime import datetime, timedelta

from meteoseries.operators import checks
from meteoseries.operators.checks import Check

# Inclusive bounds of valid values, in degrees, degrees Celsius, %, mm and km/h.
PLAUSIBLE_TEMPERATURE_RANGE = (-80, 60)
HOURLY_BOUNDS = {
    "latitude": (-90, 90),
    "longitude": (-180, 180),
    "temperature_2m": PLAUSIBLE_TEMPERATURE_RANGE,
    "relative_humidity_2m": (0, 100),
    "precipitation": (0, 1000),
    "wind_speed_10m": (0, 200),
}
DAILY_BOUNDS = {
    "avg_temp_2m": PLAUSIBLE_TEMPERATURE_RANGE,
    "min_temp_2m": PLAUSIBLE_TEMPERATURE_RANGE,
    "max_temp_2m": PLAUSIBLE_TEMPERATURE_RANGE,
    "avg_wind_10m": (0, 150),
    "total_precipitation": (0, 1000),
}

# The raw gate requires this fraction of the temperatures to be within this narrower range.
EXPECTED_TEMPERATURE_RANGE = (-50, 60)
MIN_IN_RANGE_FRACTION = 0.99

# Tolerance for floating-point error in freshly computed means and sums: the mean of [0.1, 0.1, 0.1] exceeds 0.1.
FLOAT_TOLERANCE = 1e-9
_MEAN_AND_SUM_COLUMNS = ("avg_temp_2m", "avg_wind_10m", "total_precipitation")

RECENCY_THRESHOLD = timedelta(days=1)

TIMESTAMP_NOT_NULL_CHECK = checks.not_null("ts_utc")
TEMPERATURE_NOT_NULL_CHECK = checks.not_null("temperature_2m").named(
    "temperature_not_null"
)
TEMPERATURE_RANGE_CHECK = checks.mostly_in_range(
    "temperature_2m", *EXPECTED_TEMPERATURE_RANGE, MIN_IN_RANGE_FRACTION
).named("temperature_range")

RAW_GATE_SUITES = {
    "basic": (
        TIMESTAMP_NOT_NULL_CHECK,
        TEMPERATURE_NOT_NULL_CHECK,
        TEMPERATURE_RANGE_CHECK,
    ),
    "temperature": (TEMPERATURE_NOT_NULL_CHECK,),
}

RAW_TESTS = tuple(map(checks.not_null, ("ts_utc", "temperature_2m", "precipitation")))

# The checks the hourly job runs on raw data: the declared tests plus the one gate check they don't cover.
RAW_TESTS_AND_GATE = (*RAW_TESTS, TEMPERATURE_RANGE_CHECK)

HOURLY_TESTS = (
    checks.min_rows(),
    checks.unique("ts_utc"),
    *map(checks.not_null, ("ts_utc", *HOURLY_BOUNDS)),
    *(checks.in_range(column, *bounds) for column, bounds in HOURLY_BOUNDS.items()),
)


def daily_tests(as_of: datetime, tolerance: float = 0.0) -> tuple[Check, ...]:
    """Return the daily table's tests. `tolerance` applies to comparisons involving a mean or a sum."""
    return (*time_independent_daily_tests(tolerance), *recency_tests(as_of))


def recency_tests(as_of: datetime) -> tuple[Check, ...]:
    return checks.recency("day_utc", as_of, RECENCY_THRESHOLD), checks.recent_data(
        "day_utc", as_of, RECENCY_THRESHOLD
    )


def time_independent_daily_tests(tolerance: float) -> tuple[Check, ...]:
    return (
        checks.min_rows(),
        checks.unique("day_utc"),
        *map(checks.not_null, ("day_utc", *DAILY_BOUNDS)),
        *(
            checks.in_range(
                column,
                *bounds,
                slack=tolerance if column in _MEAN_AND_SUM_COLUMNS else 0,
            )
            for column, bounds in DAILY_BOUNDS.items()
        ),
        checks.holds("min_le_avg", f"min_temp_2m <= avg_temp_2m + {tolerance!r}D"),
        checks.holds("max_ge_avg", f"max_temp_2m >= avg_temp_2m - {tolerance!r}D"),
    )
