"""Daily and monthly rollups of hourly data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.functions.labels import is_rainy
from meteoseries.functions.times import truncate_to_day, truncate_to_month


def _round_aggregate(agg_col: Column) -> Column:
    """Round a sum or mean to remove floating-point noise that depends on row order.

    Otherwise exactly 1 mm of rain would count as rainy in some runs, and an unchanged day would
    look changed and be sent to the chat model again.
    """
    return F.round(agg_col, 12)


def aggregate_daily(staged_df: DataFrame) -> DataFrame:
    """Aggregate hourly measures to one row per location and UTC day.

    Partial days are included, and a measure that is null all day stays null.
    """
    return staged_df.groupBy(
        "location_id", truncate_to_day("ts_utc").alias("day_utc")
    ).agg(
        _round_aggregate(F.avg("temperature_2m")).alias("avg_temp_2m"),
        F.min("temperature_2m").alias("min_temp_2m"),
        F.max("temperature_2m").alias("max_temp_2m"),
        _round_aggregate(F.avg("wind_speed_10m")).alias("avg_wind_10m"),
        _round_aggregate(F.sum("precipitation")).alias("total_precipitation"),
    )


def recency() -> Column:
    """Rank each location's daily rows by date, starting at 1 for the latest."""
    return F.row_number().over(
        Window.partitionBy("location_id").orderBy(F.desc("day_utc"))
    )


def get_latest_days(daily_df: DataFrame, num_days: int) -> DataFrame:
    """Return the latest `num_days` rows per location, regardless of gaps between dates."""
    return (
        daily_df.withColumn("_recency", recency())
        .filter(F.col("_recency") <= num_days)
        .drop("_recency")
    )


def monthly_summary(daily_df: DataFrame) -> DataFrame:
    """Aggregate to one row per location and month, with the year-over-year change in mean temperature."""
    monthly_df = daily_df.groupBy(
        "location_id", truncate_to_month("day_utc").alias("month_utc")
    ).agg(
        F.count("*").alias("n_days"),
        F.avg("avg_temp_2m").alias("mean_temp"),
        F.min("min_temp_2m").alias("min_temp"),
        F.max("max_temp_2m").alias("max_temp"),
        F.sum("total_precipitation").alias("precipitation"),
        F.count_if(is_rainy()).alias("rainy_days"),
    )
    same_month_window = Window.partitionBy("location_id", F.month("month_utc"))
    prior_year_window = same_month_window.orderBy(F.year("month_utc")).rangeBetween(
        -1, -1
    )
    return monthly_df.withColumn(
        "temp_change", F.col("mean_temp") - F.max("mean_temp").over(prior_year_window)
    )
