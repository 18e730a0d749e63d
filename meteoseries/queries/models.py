"""Robust, seasonal and pooled regression models, a label classifier and climate clustering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries.functions.times import timestamp_literal
from meteoseries.operators import classifier, clusters, pooled, robust, seasonal
from meteoseries.plans import training
from meteoseries.plans.runs import Run
from meteoseries.queries.trial import create_scratch_warehouse
from meteoseries.sources.datasets import read_dataset


def robust_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a trend for each location that is robust to outliers."""
    return robust.fit_robust_trends(read_dataset(spark, folder, "daily_history"))


def seasonal_ridge_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast seven days from each location's trend and annual seasonality."""
    return seasonal.seasonal_forecast(read_dataset(spark, folder, "daily_history"))


def pooled_next_day_model(
    spark: SparkSession, folder: str, *, test_from: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Train and save a single next-day model for all locations, and return its predictions on the test set."""
    warehouse = create_scratch_warehouse(spark, folder, daily="daily_history")
    model = training.train_pooled_model(warehouse, before=test_from)
    examples = pooled.examples(
        warehouse.daily.read_between("day_utc", test_from - pooled.HISTORY)
    )
    return pooled.predict(
        model, examples.filter(F.col("day_utc") >= timestamp_literal(test_from))
    )


def label_classifier(
    spark: SparkSession, folder: str, *, test_from: str = "2025-02-10"
) -> DataFrame:
    """Train and save a classifier that predicts chat model labels from daily measures, and score the test set."""
    warehouse = create_scratch_warehouse(spark, folder, enriched="enriched_days")
    model = training.train_label_classifier(warehouse, Run(), before=test_from)
    test_examples = classifier.examples(warehouse.enriched.read()).filter(
        F.col("day_utc") >= test_from
    )
    return classifier.predict(model, test_examples).select(
        "location_id", "day_utc", "label", "predicted_label"
    )


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster locations with similar weather so they can share models and data quality thresholds."""
    return clusters.climate_clusters(read_dataset(spark, folder, "daily_history"))
