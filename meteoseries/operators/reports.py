"""Datasets for the dashboard. `seq` is the 1-based row number within a location's panel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.functions.labels import rule_label, rule_based_summary
from meteoseries.operators.daily import recency
from meteoseries.schemas import DAY_KEY

REPORTED_DAYS = 20


def _earliest_first(day_column: str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy("location_id").orderBy(day_column))
        .alias("seq")
    )


def with_rule_labels(daily: DataFrame) -> DataFrame:
    """Add the rule-based `label` and `summary` shown on the dashboard."""
    return daily.withColumns({"label": rule_label(), "summary": rule_based_summary()})


def history_panel(daily: DataFrame) -> DataFrame:
    """Return daily temperatures and precipitation, numbered oldest first."""
    measures = ("avg_temp_2m", "min_temp_2m", "max_temp_2m", "total_precipitation")
    return daily.select(*DAY_KEY, _earliest_first("day_utc"), *measures)


def forecast_panel(forecast: DataFrame) -> DataFrame:
    """Return all forecast days, numbered earliest first."""
    return forecast.select(
        "location_id",
        "forecast_day_utc",
        _earliest_first("forecast_day_utc"),
        "pred_avg_temp_2m",
    )


def label_panel(daily: DataFrame, num_days: int = REPORTED_DAYS) -> DataFrame:
    """Return each location's latest `num_days` days with rule-based labels, numbered newest first."""
    latest_days = daily.withColumn("seq", recency()).filter(F.col("seq") <= num_days)
    return with_rule_labels(latest_days).select(*DAY_KEY, "seq", "label", "summary")
