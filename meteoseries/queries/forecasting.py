"""Queries that train per-location trend models, generate forecasts and evaluate their accuracy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries import schemas
from meteoseries.operators import evaluation, forecasting, gates, run_log
from meteoseries.plans import training
from meteoseries.plans.runs import Run
from meteoseries.queries import sql_parts as sql
from meteoseries.queries.trial import create_scratch_warehouse
from meteoseries.sources.datasets import read_dataset
from meteoseries.sources.warehouse import Warehouse


def _warehouse_with_models(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, folder, daily="daily_history")
    warehouse.models.replace(
        forecasting.train(
            warehouse.daily.read(), read_dataset(spark, folder, "locations")
        )
    )
    return warehouse


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training time series: each day that has a mean temperature, with its zero-based position."""
    series_df = forecasting.build_series(read_dataset(spark, folder, "daily_history"))
    return series_df.select(
        *schemas.DAY_KEY, "position", F.col("y").alias("avg_temp_2m")
    )


DAILY_SERIES_SQL = (
    f"SELECT location_id, day_utc, i AS position, y AS avg_temp_2m FROM {sql.series()}"
)


def fallback_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's available history and the constant baseline temperature used as its fallback."""
    daily_df, locations = (
        read_dataset(spark, folder, name) for name in ("daily_history", "locations")
    )
    return forecasting.compute_baselines(daily_df, locations)


FALLBACK_BASELINE_SQL = f"""
    SELECT location_id, coalesce(n, 0) AS available_days, first_day, last_day,
        coalesce(baseline, 20) AS baseline_temp, available_days >= 5 AS trainable
    FROM {sql.all_locations("daily_history")} LEFT JOIN {sql.models()} USING (location_id)"""


def supervised_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Build each location's next-day training pairs with a chronological 80/20 train/test split."""
    return forecasting.supervised_pairs(read_dataset(spark, folder, "daily_history"))


SUPERVISED_PAIRS_SQL = f"""
    SELECT p.location_id, x, p.y, s.day_utc, p.day_utc AS target_day_utc, if(trains, 'train', 'test') AS subset
    FROM {sql.training_pairs()} p JOIN {sql.series()} s ON s.location_id = p.location_id AND s.i = p.x"""


def train_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save one ridge trend model per location, falling back to the baseline if history is too short."""
    return _warehouse_with_models(spark, folder).models.read().drop("alpha", "last_day")


TRAIN_MODELS_SQL = f"""
    SELECT location_id, coalesce(m.trained, false) AS trained, coalesce(strategy, 'naive_recent_average') AS strategy,
        coalesce(n, 0) AS available_days, 5::BIGINT AS required_days,
        CASE WHEN available_days < 5 THEN coalesce(baseline, 20) END AS baseline_temp, mae,
        coalesce(trained_points, 0) AS trained_points, coalesce(test_points, 0) AS test_points,
        coalesce(coef, 0) AS coef, coalesce(intercept, 20) AS intercept, 1::BIGINT AS horizon_days
    FROM {sql.all_locations("daily_history")} LEFT JOIN {sql.models()} m USING (location_id)"""


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score each location's holdout set with its trend model, for error analysis."""
    return evaluation.holdout_predictions(read_dataset(spark, folder, "daily_history"))


HOLDOUT_PREDICTIONS_SQL = f"""
    SELECT location_id, x, day_utc AS target_day_utc, y AS actual, coef * x + intercept AS predicted,
        abs(predicted - y) AS abs_error
    FROM {sql.training_pairs()} JOIN {sql.models()} USING (location_id) WHERE trained AND NOT trains"""


def forecast_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast seven days for every location from its saved model record, without the accuracy gate."""
    warehouse = _warehouse_with_models(spark, folder)
    forecast_df = forecasting.forecast(warehouse.models.read())
    warehouse.forecast.replace(forecast_df.select(*schemas.FORECAST.names))
    return forecast_df.select(
        "location_id",
        "forecast_day_utc",
        "lead_day",
        "trained",
        "pred_avg_temp_2m",
        "aligned_pred",
    )


FORECAST_7D_SQL = f"""
    SELECT location_id, forecast_day_utc, k::INT AS lead_day, trained, pred_avg_temp_2m,
        pred_avg_temp_2m - coef AS aligned_pred
    FROM {sql.forecasts()}"""


def training_run_log(
    spark: SparkSession, folder: str, *, as_of: datetime = datetime(2025, 3, 1, 2, 15)
) -> DataFrame:
    """Append each location's training parameters and metrics to a copy of the run log, and return the new rows."""
    warehouse = _warehouse_with_models(spark, folder)
    run = Run(as_of)
    warehouse.run_log.replace(read_dataset(spark, folder, "run_log"))
    training.log_runs(warehouse, run, warehouse.models.read())
    return warehouse.run_log.read_between("started_at", as_of).filter(
        F.col("run_id").startswith(run.id)
    )


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a training run per location: strategy, holdout MAE, gate result and forecast row count."""
    gate_results_df = gates.mae_gate(
        _warehouse_with_models(spark, folder).models.read()
    )
    return forecasting.run_summary(
        gate_results_df, forecasting.forecast(gate_results_df.filter("passed"))
    )


FORECAST_SUMMARY_SQL = f"""
    SELECT location_id, trained, strategy AS model_type, mae AS train_mae,
        CASE WHEN NOT trained THEN 'skipped' WHEN mae <= 3 THEN 'passed' ELSE 'failed' END AS gate,
        if(gate = 'failed' OR available_days = 0, 0, 7)::BIGINT AS rows_written
    FROM ({TRAIN_MODELS_SQL})"""


def compare_training_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each location's latest logged MAE with its previous and best values to detect model degradation."""
    return run_log.compare_runs(read_dataset(spark, folder, "run_log"))


COMPARE_TRAINING_RUNS_SQL = """
    SELECT location_id, count(*) AS scored_runs, count(*) FILTER (mae > 3) AS blocked_runs,
        arg_min(run_id, age) AS latest_run_id, arg_min(mae, age) AS latest_mae,
        latest_mae - max(mae) FILTER (age = 2) AS mae_change,
        first(run_id ORDER BY mae, age) AS best_run_id, min(mae) AS best_mae
    FROM (
        SELECT *, metric_value AS mae,
            row_number() OVER (PARTITION BY location_id ORDER BY started_at DESC, run_id DESC) AS age
        FROM (SELECT DISTINCT * FROM run_log WHERE entry_name = 'mae' AND metric_value IS NOT NULL))
    GROUP BY location_id"""


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the published forecasts against the actual daily means, by lead day."""
    forecast_df, daily_df = (
        read_dataset(spark, folder, name)
        for name in ("stored_forecast", "daily_history")
    )
    return evaluation.verify_forecasts(forecast_df, daily_df)


FORECAST_VERIFICATION_SQL = """
    SELECT lead_day, count(*) AS forecasts, count(error) AS scored, avg(error) AS bias, avg(abs(error)) AS mae,
        sqrt(avg(error ** 2)) AS rmse, avg((abs(error) <= 3)::INT) AS share_within_3
    FROM (
        SELECT row_number() OVER (PARTITION BY f.location_id ORDER BY forecast_day_utc)::INT AS lead_day,
            pred_avg_temp_2m - avg_temp_2m AS error
        FROM stored_forecast f
        LEFT JOIN daily_history d ON d.location_id = f.location_id AND day_utc = forecast_day_utc)
    GROUP BY ALL"""


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a rolling-origin backtest with daily retraining, comparing the trend model and the fallback by lead day."""
    return evaluation.rolling_backtest(read_dataset(spark, folder, "daily_history"))


_BACKTEST_ERRORS = f"""(
    WITH days AS MATERIALIZED {sql.series()},
    lines AS (
        SELECT location_id, i AS size,
            covar_pop(x, y) OVER w * i / (var_pop(x) OVER w * i + 1) AS coef, avg(x) OVER w AS mean_x,
            avg(y) OVER w AS mean_y
        FROM {sql.training_pairs()} WINDOW w AS (PARTITION BY location_id ORDER BY i)),
    origins AS (
        SELECT location_id, day_utc AS origin, i + 1 AS seen, i - ceil(i / 5)::BIGINT AS size,
            avg(y) OVER (PARTITION BY location_id ORDER BY i ROWS 2 PRECEDING) AS fallback
        FROM days)
    SELECT o.location_id, k::INT AS lead_day,
        mean_y + coef * (seen + k - 1 - mean_x) - y AS ridge_error, fallback - y AS fallback_error
    FROM (SELECT *, unnest(range(1, 8)) AS k FROM origins JOIN lines USING (location_id, size) WHERE seen >= 5) o
    JOIN days d ON d.location_id = o.location_id AND d.day_utc = origin + to_days(k::INT))"""

ROLLING_BACKTEST_SQL = f"""
    SELECT location_id, lead_day, count(*) AS scored, avg(abs(ridge_error)) AS ridge_mae,
        avg(abs(fallback_error)) AS fallback_mae
    FROM {_BACKTEST_ERRORS} GROUP BY ALL"""


def forecast_intervals(
    spark: SparkSession, folder: str, *, coverage: float = evaluation.COVERAGE
) -> DataFrame:
    """Compute a prediction interval (80% by default) for each forecast day from the location's backtest errors."""
    return evaluation.forecast_intervals(
        read_dataset(spark, folder, "daily_history"), coverage
    )


FORECAST_INTERVALS_SQL = f"""
    SELECT location_id, forecast_day_utc, lead_day, pred_avg_temp_2m,
        pred_avg_temp_2m - quantile_cont(ridge_error, 0.9) AS low_temp,
        pred_avg_temp_2m - quantile_cont(ridge_error, 0.1) AS high_temp,
        count(ridge_error) AS scored
    FROM (SELECT *, k::INT AS lead_day FROM {sql.forecasts()}) LEFT JOIN {_BACKTEST_ERRORS} USING (location_id, lead_day)
    GROUP BY location_id, forecast_day_utc, lead_day, pred_avg_temp_2m"""


def ridge_alpha_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search the ridge penalty per location and flag the alpha with the lowest holdout MAE."""
    return evaluation.alpha_search(read_dataset(spark, folder, "daily_history"))


RIDGE_ALPHA_SEARCH_SQL = f"""
    WITH trials AS (SELECT *, unnest([0, 1, 10, 100, 1000, 10000]) AS alpha FROM {sql.training_pairs()} WHERE n >= 5),
    lines AS (SELECT location_id, alpha, {sql.ridge_coefficients("alpha")} FROM trials WHERE trains GROUP BY 1, 2),
    scored AS (
        SELECT location_id, alpha, coef, intercept, avg(abs(y - coef * x - intercept)) AS mae,
            min(mae) OVER (PARTITION BY location_id) AS lowest
        FROM trials JOIN lines USING (location_id, alpha) WHERE NOT trains GROUP BY 1, 2, 3, 4)
    SELECT * EXCLUDE (lowest),
        alpha = min(alpha) FILTER (mae <= lowest + 1e-9) OVER (PARTITION BY location_id) AS best
    FROM scored"""


def multi_horizon_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast with a separate trend model for each of the seven horizons, so every forecast day has its own MAE."""
    return forecasting.forecast_by_horizon(read_dataset(spark, folder, "daily_history"))


MULTI_HORIZON_FORECAST_SQL = f"""
    WITH shifted AS (
        SELECT *, i - h AS x, x < n - h - ceil((n - h) / 5) AS trains
        FROM (SELECT *, unnest(range(1, 8))::INT AS h FROM {sql.series()}) WHERE i >= h AND n - h >= 4),
    lines AS (SELECT location_id, h, {sql.ridge_coefficients()} FROM shifted WHERE trains GROUP BY 1, 2)
    SELECT location_id, h AS horizon_days, max(day_utc) + to_days(h) AS forecast_day_utc,
        max(coef * (n - 1) + intercept) AS pred_avg_temp_2m, avg(abs(y - coef * x - intercept)) AS mae,
        mae <= 3 AS passed
    FROM shifted JOIN lines USING (location_id, h) WHERE NOT trains GROUP BY location_id, h"""
