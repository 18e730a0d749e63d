"""Fit a linear temperature trend per location using window functions and aggregates.

A location's series is its non-null daily means in date order, indexed consecutively across gaps. Training
pairs a position `x` with the value `horizon` positions later and holds out the last 20% of the pairs.
Each transformation shuffles once, by location, and a location has at most one row per calendar day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meteoseries.functions.ridge import (
    fit_simple_ridge,
    predict_simple_ridge,
    simple_regression_stats,
)
from meteoseries.functions.times import add_days
from meteoseries.operators.gates import MAX_MAE

RIDGE = "ridge_linear"
FALLBACK = "naive_recent_average"

FORECAST_DAYS = 7
HOLDOUT_DIVISOR = 5
FALLBACK_DAYS = 3
DEFAULT_TEMPERATURE = 20.0


@dataclass(frozen=True)
class TrainingSettings:
    required_days: int = 5
    alpha: float = 1.0
    max_mae: float = MAX_MAE

    def __post_init__(self):
        if self.required_days < 3:
            raise ValueError(
                "required_days must be at least 3: one pair to train on and one to test"
            )
        if self.alpha <= 0:
            raise ValueError("alpha must be positive")


def day_ordered_window() -> WindowSpec:
    return Window.partitionBy("location_id").orderBy("day_utc")


def _full_series_window() -> WindowSpec:
    return day_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def filter_usable_days(daily_df: DataFrame) -> DataFrame:
    """Return the days with a non-null mean temperature."""
    return daily_df.filter(F.col("avg_temp_2m").isNotNull()).select(
        "location_id", "day_utc", "avg_temp_2m"
    )


def _with_position(daily_df: DataFrame) -> DataFrame:
    """Add the zero-based `position` and the series length `n`. Rows with a null value get a null position."""
    avg_temp = F.col("avg_temp_2m")
    return daily_df.select(
        "location_id",
        "day_utc",
        avg_temp.alias("y"),
        F.when(
            avg_temp.isNotNull(), F.count(avg_temp).over(day_ordered_window()) - 1
        ).alias("position"),
        F.count(avg_temp).over(_full_series_window()).alias("n"),
    )


def build_series(daily_df: DataFrame, min_days: int = 1) -> DataFrame:
    """Return non-null daily means as `y`, with `position` and `n`, for locations with at least `min_days` values."""
    return _with_position(filter_usable_days(daily_df)).filter(F.col("n") >= min_days)


def _build_series_for_all_locations(
    daily_df: DataFrame, locations_df: DataFrame | None
) -> DataFrame:
    """Like `build_series`, but include null-valued rows so that locations without usable days are retained."""
    if locations_df is not None:
        daily_df = daily_df.unionByName(
            locations_df.select("location_id"), allowMissingColumns=True
        )
    return _with_position(daily_df)


def training_size(num_pairs: Column) -> Column:
    """Return the number of training pairs after holding out the last 20% (at least one pair)."""
    return num_pairs - F.ceil(num_pairs / HOLDOUT_DIVISOR)


def build_lagged_pairs(series_df: DataFrame, horizon: Column | int = 1) -> DataFrame:
    """Add the lagged position `x` and the training flag `trains`, both null for the first `horizon` rows."""
    x = F.when(F.col("position") >= horizon, F.col("position") - horizon)
    return series_df.withColumns(
        {"x": x, "trains": x < training_size(F.col("n") - horizon)}
    )


def with_training_stats(pairs_df: DataFrame) -> DataFrame:
    """Add `sums`, the regression statistics of the location's training pairs, to every pair."""
    return pairs_df.withColumn(
        "sums",
        simple_regression_stats(
            F.when(F.col("trains"), F.col("x")), F.col("y"), over=_full_series_window()
        ),
    )


def with_ridge_fit(pairs_df: DataFrame, alpha: float) -> DataFrame:
    """Add the `coef` and `intercept` fitted on the location's training pairs to every pair."""
    return (
        with_training_stats(pairs_df)
        .withColumns(fit_simple_ridge(F.col("sums"), alpha))
        .drop("sums")
    )


def holdout_error() -> Column:
    """Return the absolute error for holdout pairs and null for other rows. Requires `coef` and `intercept`."""
    return F.when(
        ~F.col("trains"), F.abs(F.col("y") - predict_simple_ridge(F.col("x")))
    )


def model_aggregates() -> list[Column]:
    """Return the aggregates over one model's pairs: `coef`, `intercept` and the holdout `mae`."""
    param_aggs = [F.first(name).alias(name) for name in ("coef", "intercept")]
    return [*param_aggs, F.avg(holdout_error()).alias("mae")]


def _history_and_baseline_aggregates() -> list[Column]:
    usable_day = F.when(F.col("y").isNotNull(), F.col("day_utc"))
    window_size = F.when(F.col("n") >= FALLBACK_DAYS, FALLBACK_DAYS).otherwise(1)
    recent_mean = F.avg(
        F.when(F.col("position") >= F.col("n") - window_size, F.col("y"))
    )
    return [
        F.count("y").alias("available_days"),
        F.min(usable_day).alias("first_day"),
        F.max(usable_day).alias("last_day"),
        F.coalesce(recent_mean, F.lit(DEFAULT_TEMPERATURE)).alias("baseline_temp"),
    ]


def compute_baselines(
    daily_df: DataFrame,
    locations_df: DataFrame | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Summarize each location's usable history and compute its constant fallback temperature.

    The baseline is the mean of the last three values, the last value if there are fewer, or a default if none.
    """
    baselines_df = (
        _build_series_for_all_locations(daily_df, locations_df)
        .groupBy("location_id")
        .agg(*_history_and_baseline_aggregates())
    )
    return baselines_df.withColumn(
        "trainable", F.col("available_days") >= settings.required_days
    )


def supervised_pairs(daily_df: DataFrame, horizon: int = 1) -> DataFrame:
    """Return every lagged pair with its feature date, target date and `train` or `test` subset."""
    pairs_df = build_lagged_pairs(build_series(daily_df), horizon).select(
        "location_id",
        "x",
        "y",
        F.lag("day_utc", horizon).over(day_ordered_window()).alias("day_utc"),
        F.col("day_utc").alias("target_day_utc"),
        F.when(F.col("trains"), "train").otherwise("test").alias("subset"),
    )
    return pairs_df.filter(F.col("x").isNotNull())


def train(
    daily_df: DataFrame,
    locations_df: DataFrame | None = None,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train and return one model record per location in `daily_df` or `locations_df`.

    Locations with enough days get a ridge model, which isn't refitted on the holdout pairs. The
    rest get a constant model that predicts the baseline.
    """
    fitted_df = (
        with_ridge_fit(
            build_lagged_pairs(_build_series_for_all_locations(daily_df, locations_df)),
            settings.alpha,
        )
        .groupBy("location_id")
        .agg(
            *_history_and_baseline_aggregates(),
            *model_aggregates(),
            F.count_if("trains").alias("trained_points"),
            F.count_if(~F.col("trains")).alias("test_points"),
        )
    )
    is_trained = F.col("available_days") >= settings.required_days

    def default_if_untrained(name: str, default: Column | float | None) -> Column:
        return F.when(is_trained, F.col(name)).otherwise(default).alias(name)

    return fitted_df.select(
        "location_id",
        is_trained.alias("trained"),
        F.when(is_trained, RIDGE).otherwise(FALLBACK).alias("strategy"),
        "available_days",
        F.lit(settings.required_days).cast("bigint").alias("required_days"),
        F.when(~is_trained, F.col("baseline_temp")).alias("baseline_temp"),
        default_if_untrained("mae", None),
        default_if_untrained("trained_points", 0),
        default_if_untrained("test_points", 0),
        default_if_untrained("coef", 0.0),
        default_if_untrained("intercept", F.col("baseline_temp")),
        F.lit(1).cast("bigint").alias("horizon_days"),
        F.lit(float(settings.alpha)).alias("alpha"),
        "last_day",
    )


def forecast(models_df: DataFrame, max_horizon: int = FORECAST_DAYS) -> DataFrame:
    """Return one row per model and forecast day after the end of its series, skipping models with no history.

    `pred_avg_temp_2m` is the published value. It evaluates the model one step further ahead than in
    training, where position `x` predicts the following day; `aligned_pred` omits that offset.
    """
    lead_days = F.explode(F.sequence(F.lit(1), F.lit(max_horizon)))
    x = F.col("available_days") + F.col("lead_day") - 1
    return (
        models_df.filter(F.col("available_days") > 0)
        .withColumn("lead_day", lead_days)
        .withColumns(
            {
                "forecast_day_utc": add_days("last_day", F.col("lead_day")),
                "pred_avg_temp_2m": predict_simple_ridge(x),
                "aligned_pred": predict_simple_ridge(x - 1),
            }
        )
    )


def run_summary(gated_models_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Summarize each model's quality gate status and its row count in `published_df`."""
    row_counts_df = published_df.groupBy("location_id").count()
    return gated_models_df.join(row_counts_df, "location_id", "left").select(
        "location_id",
        "trained",
        F.col("strategy").alias("model_type"),
        F.col("mae").alias("train_mae"),
        F.col("status").alias("gate"),
        F.zeroifnull("count").alias("rows_written"),
    )


def forecast_by_horizon(
    daily_df: DataFrame,
    max_horizon: int = FORECAST_DAYS,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Forecast with a separate model per horizon, so that every forecast day has its own holdout error."""
    horizon = F.col("horizon_days")
    horizons_df = build_series(daily_df).withColumn(
        "horizon_days", F.explode(F.sequence(F.lit(1), F.lit(max_horizon)))
    )
    pairs_df = build_lagged_pairs(
        horizons_df.filter(F.col("n") - horizon >= settings.required_days - 1), horizon
    )
    # Aggregate the training pairs instead of using a window, to avoid sorting a copy of the series per horizon.
    model_key = ["location_id", "horizon_days"]
    stats_df = (
        pairs_df.filter("trains")
        .groupBy(*model_key)
        .agg(simple_regression_stats(F.col("x"), F.col("y")).alias("sums"))
    )
    models_df = (
        pairs_df.filter("NOT trains")
        .join(
            stats_df.withColumns(fit_simple_ridge(F.col("sums"), settings.alpha)),
            model_key,
        )
        .groupBy(*model_key)
        .agg(
            *model_aggregates(),
            F.max("position").alias("last_position"),
            F.max("day_utc").alias("last_day"),
        )
    )
    return models_df.select(
        "location_id",
        "horizon_days",
        add_days("last_day", horizon).alias("forecast_day_utc"),
        predict_simple_ridge(F.col("last_position")).alias("pred_avg_temp_2m"),
        "mae",
        (F.col("mae") <= settings.max_mae).alias("passed"),
    )
