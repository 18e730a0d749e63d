"""Per-location trend with annual seasonality, for histories too long for a linear trend alone."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoseries.functions.ridge import (
    fit_multiple_ridge,
    predict_multiple_ridge,
    multiple_regression_stats,
)
from meteoseries.functions.times import to_epoch_day, add_days
from meteoseries.operators.forecasting import (
    FORECAST_DAYS,
    TrainingSettings,
    build_series,
    training_size,
)

DAYS_PER_YEAR = 365.25


def _seasonal_features(day_column: str) -> dict[str, Column]:
    years = to_epoch_day(day_column) / DAYS_PER_YEAR
    return {
        "years": years,
        "sine": F.sin(math.tau * years),
        "cosine": F.cos(math.tau * years),
    }


def seasonal_forecast(
    daily: DataFrame,
    horizon_days: int = FORECAST_DAYS,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Forecast with a ridge model fitted to each location's full history. Date gaps are preserved.

    `mae` comes from a separate validation fit that holds out the latest 20% of the days.
    """
    features = [F.col(name) for name in _seasonal_features("day_utc")]
    y = F.col("y")
    is_train = F.col("position") < training_size(F.col("n"))
    history = build_series(daily, settings.required_days).withColumns(
        _seasonal_features("day_utc")
    )
    regression_stats = history.groupBy("location_id").agg(
        multiple_regression_stats(features, y, where=is_train).alias("trial"),
        multiple_regression_stats(features, y).alias("final"),
        F.max("day_utc").alias("last_day"),
    )
    models = regression_stats.withColumns(
        {
            name: fit_multiple_ridge(F.col(name), len(features), settings.alpha)
            for name in ("trial", "final")
        }
    )
    scored = (
        history.filter(~is_train)
        .join(models, "location_id")
        .groupBy("location_id", "last_day", "final")
        .agg(
            F.avg(F.abs(y - predict_multiple_ridge(F.col("trial"), features))).alias(
                "mae"
            )
        )
    )
    future_days = (
        scored.withColumn(
            "lead_day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days)))
        )
        .withColumn("forecast_day_utc", add_days("last_day", F.col("lead_day")))
        .withColumns(_seasonal_features("forecast_day_utc"))
    )
    prediction = predict_multiple_ridge(F.col("final"), features).alias(
        "pred_avg_temp_2m"
    )
    return future_days.select("location_id", "forecast_day_utc", prediction, "mae")
