"""Profiling of the hourly data: gaps, value distributions and duplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.functions.times import (
    EPOCH,
    format_date,
    to_epoch_hour,
    timestamp_literal,
    truncate_to_day,
    add_hours,
)
from meteoseries.schemas import HOURLY_MEASURES

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
REFETCH_DAYS = 7


def temperature_gaps(staged: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours with no temperature between each location's first and last hour.

    Gaps are derived from the neighbouring rows, without generating a row for each missing hour.
    """
    hours = staged.groupBy("location_id", to_epoch_hour("ts_utc").alias("hour")).agg(
        F.bool_or(F.col("temperature_2m").isNotNull()).alias("covered")
    )
    hour, is_covered, first_hour, last_hour = map(
        F.col, ("hour", "covered", "first", "last")
    )
    window = Window.partitionBy("location_id").orderBy(hour)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    after_last_covered = F.max(F.when(is_covered, hour)).over(preceding_window) + 1
    is_last_row = F.lead(hour).over(window).isNull()
    gaps = hours.select(
        "location_id",
        F.coalesce(after_last_covered, F.min(hour).over(preceding_window), hour).alias(
            "first"
        ),
        F.when(is_covered, hour - 1).when(is_last_row, hour).alias("last"),
    )
    return gaps.filter(first_hour <= last_hour).select(
        "location_id",
        add_hours(timestamp_literal(EPOCH), first_hour).alias("gap_start"),
        add_hours(timestamp_literal(EPOCH), last_hour).alias("gap_end"),
        (last_hour - first_hour + 1).cast("bigint").alias("missing_hours"),
        (F.floor(last_hour / 24) - F.floor(first_hour / 24) + 1)
        .cast("int")
        .alias("days_touched"),
    )


def refetch_ranges(gaps: DataFrame, max_days: int = REFETCH_DAYS) -> DataFrame:
    """Return the date ranges needed to backfill `temperature_gaps`, from `start_date` to `end_date` inclusive.

    Gaps on the same or adjacent days are merged, then split into ranges of at most `max_days` days.
    """
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    first_day, last_day = (
        F.col(name).cast("date") for name in ("gap_start", "gap_end")
    )
    window = Window.partitionBy("location_id").orderBy("gap_start")
    starts_new_range = F.date_diff(first_day, F.lag(last_day).over(window)) > 1
    merged_ranges = (
        gaps.withColumn("apart", starts_new_range)
        .withColumn("stretch", F.count_if("apart").over(window))
        .groupBy("location_id", "stretch")
        .agg(F.min(first_day).alias("first"), F.max(last_day).alias("last"))
    )
    offsets = F.explode(
        F.sequence(F.lit(0), F.date_diff("last", "first"), F.lit(max_days))
    )
    start_date = F.date_add("first", "offset")
    return merged_ranges.withColumn("offset", offsets).select(
        "location_id",
        format_date(start_date).alias("start_date"),
        format_date(F.least(F.date_add(start_date, max_days - 1), "last")).alias(
            "end_date"
        ),
    )


def daily_quantiles(staged: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute exact counts and approximate quantiles per day and measure, across all locations.

    The quantiles have a relative rank error of at most 1/`accuracy`.
    """

    def profile_measure(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure_name"),
            F.count(measure).alias("n_values"),
            F.count_if(F.col(measure).isNull()).alias("n_nulls"),
            F.percentile_approx(measure, list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )

    daily_profiles = staged.groupBy(truncate_to_day("ts_utc").alias("day_utc")).agg(
        F.array(*map(profile_measure, HOURLY_MEASURES)).alias("profiles")
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return (
        daily_profiles.select("day_utc", F.inline("profiles"))
        .withColumns(quantile_columns)
        .drop("quantiles")
    )


def distinct_estimates(raw: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Count rows and estimate distinct hours and locations per day, per month and overall.

    `raw` is scanned once to build two HyperLogLog sketches per day, which are merged for the rollups.
    The default sketch size has a standard error of 0.8%.
    """
    daily_sketches = (
        raw.filter(F.col("ts_utc").isNotNull())
        .groupBy(F.col("ts_utc").cast("date").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("location_id", "ts_utc"), log2_buckets).alias(
                "hours"
            ),
            F.hll_sketch_agg("location_id", log2_buckets).alias("locations"),
        )
    )
    day = format_date("day")
    spans = daily_sketches.withColumn(
        "span", F.explode(F.array(day, F.left(day, F.length(day) - 3), F.lit("all")))
    )
    total_placeholder = raw.sparkSession.range(1).select(F.lit("all").alias("span"))
    return (
        spans.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("span")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("hours", True)).alias("approx_hours"),
            F.hll_sketch_estimate(F.hll_union_agg("locations", True)).alias(
                "approx_locations"
            ),
        )
    )
