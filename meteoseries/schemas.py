"""Schemas of the main tables. Timestamps are in UTC and stored without a time zone."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()

HOURLY_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)
DAILY_MEASURES = (
    "avg_temp_2m",
    "min_temp_2m",
    "max_temp_2m",
    "avg_wind_10m",
    "total_precipitation",
)

HOUR_KEY = ("location_id", "ts_utc")
DAY_KEY = ("location_id", "day_utc")
LOAD_KEY = ("location_id", "load_id")


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by those in `column_types`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_COORDINATES = columns(latitude=DOUBLE, longitude=DOUBLE)
_HOURLY_VALUES = columns(**dict.fromkeys(HOURLY_MEASURES, DOUBLE))
_DAILY_VALUES = columns(**dict.fromkeys(DAILY_MEASURES, DOUBLE))

HTTP_RESPONSE = columns(http_status=INT, body=STRING)

LOCATIONS = columns(columns(location_id=BIGINT), _COORDINATES, location_name=STRING)

PAYLOADS = columns(
    columns(payload_id=BIGINT, load_id=STRING, location_id=BIGINT),
    _COORDINATES,
    columns(fetched_at=TIME),
    HTTP_RESPONSE,
)

STAGED = columns(columns(location_id=BIGINT, ts_utc=TIME), _COORDINATES, _HOURLY_VALUES)

RAW = columns(columns(row_id=STRING, load_id=STRING), STAGED)

DAILY = columns(columns(location_id=BIGINT, day_utc=TIME), _DAILY_VALUES)

ENRICHED = columns(
    columns(location_id=BIGINT, day_utc=STRING),
    _DAILY_VALUES,
    label=STRING,
    summary=STRING,
)

REPLIES = columns(
    columns(
        reply_id=BIGINT,
        location_id=BIGINT,
        requested_at=TIME,
        n_rows=INT,
        model_name=STRING,
    ),
    HTTP_RESPONSE,
)

MODELS = columns(
    location_id=BIGINT,
    trained=BOOLEAN,
    strategy=STRING,
    available_days=BIGINT,
    required_days=BIGINT,
    baseline_temp=DOUBLE,
    mae=DOUBLE,
    trained_points=BIGINT,
    test_points=BIGINT,
    coef=DOUBLE,
    intercept=DOUBLE,
    horizon_days=BIGINT,
    alpha=DOUBLE,
    last_day=TIME,
)

FORECAST = columns(location_id=BIGINT, forecast_day_utc=TIME, pred_avg_temp_2m=DOUBLE)

RUN_LOG = columns(
    run_id=STRING,
    location_id=BIGINT,
    started_at=TIME,
    entry_name=STRING,
    param_value=STRING,
    metric_value=DOUBLE,
)
