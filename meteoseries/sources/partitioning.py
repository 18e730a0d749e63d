"""Partitioning schemes that define a table's directory layout."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType

from meteoseries.functions.times import SECONDS_PER_DAY

PartitionTransform = Callable[[Column], Column]
# Days since the Unix epoch (1970-01-01); None for rows with a null timestamp.
Day = int | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
BUCKET_PREFIX = "location_bucket_of_"


@dataclass(frozen=True)
class Partitioning:
    """A partition column `name`, derived by applying `formula` to the data column `source`.

    Within a partition, rows are clustered by `finer`. This lets several tasks write one
    partition, and lets readers skip files using Parquet statistics. For time-based
    partitioning, `period` is the partition granularity.
    """

    name: str
    data_type: DataType
    source: str
    formula: PartitionTransform
    finer: PartitionTransform | None = None
    period: str | None = None

    def folder(self) -> Column:
        return self.formula(F.col(self.source))

    def file_group(self) -> Column:
        return (self.finer or self.formula)(F.col(self.source))


def first_day(partition_dir: str) -> Day:
    """Parse a partition directory name into the epoch day on which its period starts."""
    value = partition_dir.partition("=")[2]
    return (
        None if value == NULL_PARTITION else int(np.datetime64(value, "D").astype(int))
    )


def period_start(period: str, day: Day) -> Day:
    """Truncate an epoch day to the start of its week, month or year. 1970-01-01 was a Thursday."""
    if day is None or period == "day":
        return day
    if period == "week":
        return day - (day + 3) % 7
    return int(
        np.datetime64(day, "D")
        .astype(f"M8[{period[0].upper()}]")
        .astype("M8[D]")
        .astype(int)
    )


def _to_date(value: Column) -> Column:
    return value.cast("date")


def by_day(time_col: str) -> Partitioning:
    return Partitioning("utc_date", DateType(), time_col, _to_date, period="day")


def by_period(period: str, time_col: str) -> Partitioning:
    return Partitioning(
        f"utc_{period}",
        DateType(),
        time_col,
        lambda value: F.trunc(_to_date(value), period),
        _to_date,
        period,
    )


def by_week(time_col: str) -> Partitioning:
    return by_period("week", time_col)


def by_month(time_col: str) -> Partitioning:
    return by_period("month", time_col)


def by_year(time_col: str) -> Partitioning:
    return by_period("year", time_col)


def by_location(num_buckets: int, groups_per_bucket: int = 64) -> Partitioning:
    """Hash-partition by location. The column name includes the bucket count, so no job can assume a different one."""

    def make_bucket_transform(modulus: int) -> PartitionTransform:
        return lambda location_id: F.pmod(
            F.xxhash64(location_id.cast("bigint")), F.lit(modulus)
        )

    if num_buckets < 1:
        raise ValueError("A table needs at least one bucket")
    file_group_transform = make_bucket_transform(num_buckets * groups_per_bucket)
    return Partitioning(
        f"{BUCKET_PREFIX}{num_buckets}",
        LongType(),
        "location_id",
        make_bucket_transform(num_buckets),
        file_group_transform,
    )


def by_load_week() -> Partitioning:
    def to_load_week(load_id: Column) -> Column:
        return F.floor(load_id.cast("double") / (7 * SECONDS_PER_DAY))

    return Partitioning("load_week", LongType(), "load_id", to_load_week)
