"""The dashboard's datasets and other reports on daily rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries.operators import daily, reports
from meteoseries.plans.dashboard import export_snapshot
from meteoseries.queries import sql_parts as sql
from meteoseries.queries.trial import create_scratch_warehouse
from meteoseries.schemas import DAY_KEY
from meteoseries.sources.datasets import read_dataset


def rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the dashboard's rule-based label and French summary for each stored day, without calling a model."""
    labelled = reports.with_rule_labels(read_dataset(spark, folder, "daily_history"))
    return labelled.select(*DAY_KEY, "label", "summary")


RULE_LABELS_SQL = f"""
    SELECT location_id, day_utc, {sql.RULE_LABEL} AS label, {sql.RULE_SUMMARY} AS summary FROM daily_history"""


def history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's temperature history, with rows numbered chronologically per location."""
    return reports.history_panel(read_dataset(spark, folder, "daily_history"))


HISTORY_REPORT_SQL = """
    SELECT location_id, day_utc, row_number() OVER (PARTITION BY location_id ORDER BY day_utc)::INT AS seq,
        avg_temp_2m, min_temp_2m, max_temp_2m, total_precipitation
    FROM daily_history"""


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's forecast, with rows numbered chronologically per location."""
    return reports.forecast_panel(read_dataset(spark, folder, "stored_forecast"))


FORECAST_REPORT_SQL = """
    SELECT location_id, forecast_day_utc,
        row_number() OVER (PARTITION BY location_id ORDER BY forecast_day_utc)::INT AS seq, pred_avg_temp_2m
    FROM stored_forecast"""


def label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's rule-based labels for each location's latest 20 days, numbered newest first."""
    return reports.label_panel(read_dataset(spark, folder, "daily_history"))


LABEL_REPORT_SQL = f"""
    SELECT location_id, day_utc, seq, {sql.RULE_LABEL} AS label, {sql.RULE_SUMMARY} AS summary
    FROM {sql.latest_daily_rows(20)}"""


def dashboard_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dashboard's three panels, then read them back and union them into one DataFrame."""
    warehouse = create_scratch_warehouse(
        spark, folder, daily="daily_history", forecast="stored_forecast"
    )
    column_mapping = {
        "forecast_day_utc": "day_utc",
        "avg_temp_2m": "mean_temp",
        "pred_avg_temp_2m": "mean_temp",
    }
    history, forecast, labels = (
        table.read()
        .withColumnsRenamed(column_mapping)
        .select(F.lit(name).alias("panel"), "*")
        for name, table in export_snapshot(
            warehouse, f"{warehouse.root}/dashboard"
        ).items()
    )
    return history.unionByName(forecast, allowMissingColumns=True).unionByName(
        labels, allowMissingColumns=True
    )


DASHBOARD_SNAPSHOT_JOB_SQL = f"""
    SELECT 'history' AS panel, * RENAME (avg_temp_2m AS mean_temp) FROM ({HISTORY_REPORT_SQL})
    UNION ALL BY NAME
    SELECT 'forecast' AS panel, * RENAME (forecast_day_utc AS day_utc, pred_avg_temp_2m AS mean_temp)
    FROM ({FORECAST_REPORT_SQL})
    UNION ALL BY NAME
    SELECT 'labels' AS panel, * FROM ({LABEL_REPORT_SQL})"""


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily history by location and month, including the year-over-year temperature change."""
    return daily.monthly_summary(read_dataset(spark, folder, "daily_history"))


MONTHLY_SUMMARY_SQL = """
    WITH months AS (
        SELECT location_id, date_trunc('month', day_utc)::TIMESTAMP AS month_utc, count(*) AS n_days,
            avg(avg_temp_2m) AS mean_temp, min(min_temp_2m) AS min_temp, max(max_temp_2m) AS max_temp,
            sum(total_precipitation) AS precipitation, count(*) FILTER (total_precipitation > 1) AS rainy_days
        FROM daily_history GROUP BY ALL)
    SELECT m.*, m.mean_temp - earlier.mean_temp AS temp_change
    FROM months m LEFT JOIN months earlier
        ON earlier.location_id = m.location_id AND earlier.month_utc = m.month_utc - INTERVAL 1 YEAR"""
