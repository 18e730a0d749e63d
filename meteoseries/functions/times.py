"""Date and time arithmetic on timezone-naive UTC timestamps (`timestamp_ntz`).

Spark's `date_trunc`, `date_format` and `timestampdiff` convert these values through the session time
zone, which shifts them around daylight-saving transitions. These helpers avoid that conversion.
"""

from collections.abc import Set
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"
# ISO 8601 basic format up to the minutes, and its optional seconds.
_ISO_BASIC_DATETIME_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)"
_ISO_BASIC_SECONDS_PATTERN = r"(?<=^\d{8}T\d{4})(\d\d)"
# Calendar date and time in ISO 8601 extended format. Group 1 captures the local timestamp.
_ISO_DATETIME_PATTERN = r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?\z"
# Captures the sign, hours and minutes of a trailing UTC offset.
_UTC_OFFSET_PATTERN = r"([+-])(\d\d):?(\d\d)?\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal in UTC."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str) -> Column:
    return add_hours(truncate_to_day(timestamp), F.hour(timestamp))


def truncate_to_day(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date").cast("timestamp_ntz")


def truncate_to_month(timestamp: Column | str) -> Column:
    return F.trunc(_to_column(timestamp).cast("date"), "month").cast("timestamp_ntz")


def format_date(timestamp: Column | str) -> Column:
    """Format the date as YYYY-MM-DD."""
    return _to_column(timestamp).cast("date").cast("string")


def add_days(timestamp: Column | str, days: Column | int) -> Column:
    return _to_column(timestamp) + F.make_dt_interval(days=F.lit(days))


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    return _to_column(timestamp) + F.make_dt_interval(hours=F.lit(hours))


def to_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return F.unix_date(_to_column(timestamp).cast("date"))


def is_in_epoch_days(time_col: str, days: Set[int | None]) -> Column:
    """Return whether the column's `to_epoch_day` is in `days`. Include None to match null timestamps."""
    days_sql = ", ".join(map(str, sorted(days - {None}))) or "NULL"
    return F.expr(
        f"coalesce(unix_date(CAST({time_col} AS DATE)) IN ({days_sql}), {time_col} IS NULL AND {None in days})"
    )


def to_epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01."""
    return to_epoch_day(timestamp) * 24 + F.hour(timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(20,6)").cast("double")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time (basic or extended format) to UTC; null if invalid.

    Seconds are optional, and their decimal separator may be a point or a comma. Any UTC offset is applied.
    """
    extended = F.regexp_replace(
        F.regexp_replace(text, _ISO_BASIC_SECONDS_PATTERN, ":$1"),
        _ISO_BASIC_DATETIME_PATTERN,
        "$1-$2-$3T$4:$5",
    )
    local_time = F.regexp_extract(
        F.translate(extended, ",", "."), _ISO_DATETIME_PATTERN, 1
    )

    def offset_group(index: int) -> Column:
        return F.regexp_extract(text, _UTC_OFFSET_PATTERN, index)

    hours, minutes = (
        F.concat(offset_group(1), F.lit("0"), offset_group(index)).cast("int")
        for index in (2, 3)
    )
    utc_time = local_time.try_cast("timestamp_ntz") - F.make_dt_interval(
        hours=hours, mins=minutes
    )
    return F.when(
        text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz")
    ).otherwise(utc_time)


def parse_day(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp and truncate it to midnight UTC; null if invalid."""
    date_only = F.when(text.rlike(_DATE_PATTERN), text.try_cast("timestamp_ntz"))
    return truncate_to_day(F.coalesce(date_only, parse_iso_time(text)))
