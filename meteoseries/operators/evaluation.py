"""Evaluate the accuracy of trend models and published forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.functions.ridge import (
    fit_simple_ridge,
    predict_simple_ridge,
    simple_regression_stats,
)
from meteoseries.functions.times import to_epoch_day
from meteoseries.operators import forecasting
from meteoseries.operators.forecasting import (
    FALLBACK_DAYS,
    FORECAST_DAYS,
    TrainingSettings,
    day_ordered_window,
)
from meteoseries.operators.reports import forecast_panel
from meteoseries.operators.slicing import estimate_task_count

ALPHAS = (0, 1, 10, 100, 1_000, 10_000)

COVERAGE = 0.8


def holdout_predictions(
    daily_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Return the prediction and absolute error for each holdout pair of every trainable location."""
    pairs_df = forecasting.build_lagged_pairs(
        forecasting.build_series(daily_df, settings.required_days)
    )
    holdout_df = forecasting.with_ridge_fit(pairs_df, settings.alpha).filter(
        ~F.col("trains")
    )
    return holdout_df.select(
        "location_id",
        "x",
        F.col("day_utc").alias("target_day_utc"),
        F.col("y").alias("actual"),
        predict_simple_ridge(F.col("x")).alias("predicted"),
        forecasting.holdout_error().alias("abs_error"),
    )


def alpha_search(
    daily_df: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    settings: TrainingSettings = TrainingSettings(),
    tolerance: float = 1e-9,
) -> DataFrame:
    """Fit a model per location and alpha. `best` marks the smallest alpha within `tolerance` of the lowest MAE.

    The training statistics don't depend on alpha, so only holdout pairs are replicated per alpha.
    """
    pairs_df = forecasting.build_lagged_pairs(
        forecasting.build_series(daily_df, settings.required_days)
    )
    models_df = (
        forecasting.with_training_stats(pairs_df)
        .filter(~F.col("trains"))
        .withColumn("alpha", F.explode(F.lit(list(alphas))))
        .withColumns(fit_simple_ridge(F.col("sums"), F.col("alpha")))
        .groupBy("location_id", "alpha")
        .agg(*forecasting.model_aggregates())
    )
    location_window = Window.partitionBy("location_id")
    candidate_alpha = F.when(
        F.col("mae") <= F.min("mae").over(location_window) + tolerance, F.col("alpha")
    )
    is_best = F.col("alpha") == F.min("contender").over(location_window)
    return (
        models_df.withColumn("contender", candidate_alpha)
        .withColumn("best", is_best)
        .drop("contender")
    )


def backtest_errors(
    daily_df: DataFrame,
    max_horizon: int = FORECAST_DAYS,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Backtest from every past day and return ridge and fallback errors (predicted - actual) by `lead_day`.

    Training pairs are always a prefix of the series, so one running aggregate fits the model for every
    training size. Each forecast origin looks up its model in a per-location array, bounded at one entry
    per calendar day. This keeps the work linear and shuffles only the daily means, once.
    """
    position = F.col("position")
    partitioned_df = forecasting.filter_usable_days(daily_df).repartition(
        estimate_task_count(daily_df, growth=max_horizon), "location_id"
    )

    expanding_window = day_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    observation = F.struct(to_epoch_day("day_utc").alias("day"), "y").alias("point")
    histories_df = (
        forecasting.build_series(partitioned_df)
        .withColumn(
            "sums",
            simple_regression_stats(
                F.when(position > 0, position - 1), F.col("y"), over=expanding_window
            ),
        )
        .withColumns(fit_simple_ridge(F.col("sums"), settings.alpha))
        .groupBy("location_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(position, observation, "coef", "intercept"))
            ).alias("history")
        )
    )

    def build_forecast_origin(entry: Column, index: Column) -> Column:
        model = F.get(
            "history", forecasting.training_size(entry["position"]).cast("int")
        )
        lagged_values = [
            F.get("history", index - lag)["point"]["y"]
            for lag in range(1, FALLBACK_DAYS)
        ]
        return F.struct(
            entry["position"].alias("position"),
            entry["point"]["day"].alias("origin"),
            *(model[name].alias(name) for name in ("coef", "intercept")),
            (sum(lagged_values, entry["point"]["y"]) / FALLBACK_DAYS).alias("fallback"),
            F.array(
                *(
                    F.get("history", index + lead)["point"]
                    for lead in range(1, max_horizon + 1)
                )
            ).alias("coming"),
        )

    lead_day = F.col("day") - F.col("origin")
    return (
        histories_df.select(
            "location_id", F.inline(F.transform("history", build_forecast_origin))
        )
        .filter(position + 1 >= settings.required_days)
        .select("*", F.inline("coming"))
        .filter(lead_day <= max_horizon)
        .select(
            "location_id",
            lead_day.alias("lead_day"),
            (predict_simple_ridge(position + lead_day) - F.col("y")).alias(
                "ridge_error"
            ),
            (F.col("fallback") - F.col("y")).alias("fallback_error"),
        )
    )


def rolling_backtest(
    daily_df: DataFrame,
    max_horizon: int = FORECAST_DAYS,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Compute the ridge and fallback MAE per location and lead day from `backtest_errors`."""
    grouped_errors = backtest_errors(daily_df, max_horizon, settings).groupBy(
        "location_id", "lead_day"
    )
    return grouped_errors.agg(
        F.count("*").alias("scored"),
        F.avg(F.abs("ridge_error")).alias("ridge_mae"),
        F.avg(F.abs("fallback_error")).alias("fallback_mae"),
    )


def forecast_intervals(
    daily_df: DataFrame,
    coverage: float = COVERAGE,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Return forecasts with prediction intervals from the central `coverage` of each lead day's `backtest_errors`.

    A model that has always overpredicted gets an interval below its prediction. `scored` is the number
    of errors used; the interval is null only if there are none. That number is bounded by the number
    of calendar days, so exact percentiles are used.
    """
    if not 0 < coverage <= 1:
        raise ValueError("coverage must be above 0 and at most 1")
    key_cols = ["location_id", "lead_day"]
    tail_prob = (1 - coverage) / 2
    error_stats = backtest_errors(daily_df, settings=settings).groupBy(*key_cols)
    error_stats = error_stats.agg(
        F.count("*").alias("scored"),
        F.percentile("ridge_error", [tail_prob, 1 - tail_prob]).alias("errors"),
    )
    predicted = F.col("pred_avg_temp_2m")
    error_quantiles = F.col("errors")
    forecast_df = forecasting.forecast(forecasting.train(daily_df, settings=settings))
    return forecast_df.join(error_stats, key_cols, "left").select(
        "location_id",
        "forecast_day_utc",
        "lead_day",
        predicted,
        (predicted - error_quantiles[1]).alias("low_temp"),
        (predicted - error_quantiles[0]).alias("high_temp"),
        F.zeroifnull("scored").alias("scored"),
    )


def verify_forecasts(forecast_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Compute error metrics by lead day for published forecasts against the observed daily means."""
    actuals_df = daily_df.select(
        "location_id", F.col("day_utc").alias("forecast_day_utc"), "avg_temp_2m"
    )
    error = F.col("pred_avg_temp_2m") - F.col("avg_temp_2m")
    return (
        forecast_panel(forecast_df)
        .join(actuals_df, ["location_id", "forecast_day_utc"], "left")
        .groupBy(F.col("seq").alias("lead_day"))
        .agg(
            F.count("*").alias("forecasts"),
            F.count(error).alias("scored"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg((F.abs(error) <= 3.0).cast("double")).alias("share_within_3"),
        )
    )
