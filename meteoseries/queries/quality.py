"""Data quality test suites, quality gates and schema contracts."""

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries import schemas
from meteoseries.operators import gates, run_log, suites
from meteoseries.operators.checks import run_checks
from meteoseries.plans import quality, transform
from meteoseries.plans.runs import Run
from meteoseries.queries import sql_parts as sql
from meteoseries.queries.trial import create_scratch_warehouse
from meteoseries.sources.columns import SchemaMismatchError, compare_schemas
from meteoseries.sources.datasets import dataset_path, read_dataset


def raw_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the two blocking test suites on raw data, per location and for the whole table."""
    warehouse = create_scratch_warehouse(spark, folder, raw="raw_hourly")
    return quality.run_raw_gate(
        warehouse, read_dataset(spark, folder, "locations")
    ).drop("error")


RAW_QUALITY_GATE_SQL = f"""
    WITH counts AS (
        SELECT location_id, count(row_id) AS n, count(row_id) - count(ts_utc) AS times,
            count(row_id) - count(temperature_2m) AS temperatures,
            count(*) FILTER (temperature_2m NOT BETWEEN -50 AND 60) AS outside
        FROM {sql.all_locations("raw_hourly")} LEFT JOIN raw_hourly USING (location_id)
        GROUP BY ROLLUP (location_id)),
    results(location_id, suite, check_name, row_count, failures, passed) AS (
        SELECT location_id, 'basic', 'ts_utc_not_null', n, times, times = 0 FROM counts
        UNION ALL
        SELECT location_id, unnest(['basic', 'temperature']), 'temperature_not_null', n, temperatures,
            temperatures = 0 FROM counts
        UNION ALL
        SELECT location_id, 'basic', 'temperature_range', n, outside, 100 * outside <= n - temperatures FROM counts)
    SELECT *, bool_and(passed) OVER (PARTITION BY location_id, suite) AS suite_passed, 'ERROR' AS severity
    FROM results"""


def hourly_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the staged table's 15 tests on unprocessed raw data to show the issues staging has to handle."""
    raw, locations = (
        read_dataset(spark, folder, name) for name in ("raw_hourly", "locations")
    )
    return run_checks(raw, suites.HOURLY_TESTS, locations).drop("row_count")


HOURLY_TEST_SUITE_SQL = f"""
    SELECT *, failures = 0 AS passed
    FROM {sql.hourly_test_results("raw_hourly", sql.all_locations("raw_hourly"))}"""


def daily_test_suite(
    spark: SparkSession, folder: str, *, as_of: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Run the daily table's 17 tests, including both recency tests."""
    daily, locations = (
        read_dataset(spark, folder, name) for name in ("daily_history", "locations")
    )
    return run_checks(daily, suites.daily_tests(as_of), locations).drop("row_count")


DAILY_TEST_SUITE_SQL = f"""
    SELECT *, failures = 0 AS passed
    FROM {sql.daily_test_results("daily_history", sql.all_locations("daily_history"), "2025-03-01")}"""


def table_test_suites(
    spark: SparkSession, folder: str, *, as_of: datetime = datetime(2025, 3, 29)
) -> DataFrame:
    """Build the staged and daily tables without checks, then run all 35 tests to show failures a normal build hides."""
    warehouse = create_scratch_warehouse(spark, folder, raw="raw_hourly")
    run = Run(as_of)
    transform.run_only(warehouse)
    transform.check_only(warehouse, run)
    return run.recorded(warehouse.check_results).drop("row_count")


_RAW_LOCATIONS = "(SELECT DISTINCT location_id FROM raw_hourly)"

TABLE_TEST_SUITES_SQL = f"""
    WITH staged AS MATERIALIZED {sql.deduplicated_hours()}
    SELECT location_id, table_name, check_name, failures, failures = 0 AS passed
    FROM (
        SELECT *, 'raw' AS table_name FROM {sql.hourly_test_results("raw_hourly", _RAW_LOCATIONS)}
        WHERE check_name IN ('ts_utc_not_null', 'temperature_2m_not_null', 'precipitation_not_null')
        UNION ALL
        SELECT *, 'staged' FROM {sql.hourly_test_results("staged", _RAW_LOCATIONS)}
        UNION ALL
        SELECT *, 'daily' FROM {sql.daily_test_results(sql.rollup("staged"), _RAW_LOCATIONS, "2025-03-29", "1e-9")})"""


def quarantine_bad_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine raw rows that fail validation for staging, and return them with their failure reasons."""
    warehouse = create_scratch_warehouse(spark, folder, raw="raw_hourly")
    quality.quarantine_bad_rows(warehouse)
    return warehouse.quarantined_rows.read().select(
        "row_id", "load_id", "location_id", "ts_utc", "reasons"
    )


QUARANTINE_BAD_HOURS_SQL = f"""
    WITH distinct_rows AS (SELECT DISTINCT * FROM raw_hourly),
    each_alone AS (SELECT * REPLACE (row_id AS location_id) FROM distinct_rows),
    broken AS (
        SELECT location_id AS row_id, string_agg(check_name, ',' ORDER BY check_name) AS reasons
        FROM {sql.hourly_test_results("each_alone", "(SELECT location_id FROM each_alone)")}
        WHERE failures > 0 GROUP BY ALL)
    SELECT row_id, load_id, location_id, ts_utc, reasons FROM distinct_rows JOIN broken USING (row_id)"""


def check_freshness(
    spark: SparkSession, folder: str, *, as_of: datetime = datetime(2025, 3, 31, 11)
) -> DataFrame:
    """Check each location's latest timestamp against the raw and staged freshness thresholds."""
    raw, locations = (
        read_dataset(spark, folder, name) for name in ("raw_hourly", "locations")
    )
    return gates.freshness(raw, as_of, locations=locations)


CHECK_FRESHNESS_SQL = f"""
    SELECT location_id, layer, newest_ts, epoch(TIMESTAMP '2025-03-31 11:00:00' - newest_ts) / 3600 AS age_hours,
        CASE WHEN age_hours <= if(layer = 'raw', 6, 24) THEN 'pass'
            WHEN age_hours <= if(layer = 'raw', 12, 36) THEN 'warn' ELSE 'error' END AS status
    FROM (
        SELECT location_id, unnest(['raw', 'staged']) AS layer, max(ts_utc) AS newest_ts
        FROM {sql.all_locations("raw_hourly")} LEFT JOIN raw_hourly USING (location_id) GROUP BY location_id)"""


def label_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the blocking quality gate on model labels, per location and for the whole enriched table."""
    return gates.label_gate(
        read_dataset(spark, folder, "enriched_days"),
        read_dataset(spark, folder, "locations"),
    )


LABEL_GATE_SQL = f"""
    SELECT l.location_id, count(e.location_id) AS total_rows, count(label) AS labelled_rows,
        total_rows - labelled_rows AS null_labels,
        count(*) FILTER (label NOT IN {sql.ALLOWED_LABELS}) AS invalid_labels,
        if(total_rows = 0, 1, null_labels / total_rows) AS null_rate,
        total_rows > 0 AND invalid_labels = 0 AND null_rate <= 0.01 AS passed, 'ERROR' AS severity
    FROM {sql.all_locations("enriched_days")} l LEFT JOIN enriched_days e USING (location_id)
    GROUP BY ROLLUP (l.location_id)"""


def summary_length_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that stored summaries are non-blank and within the prompt's 20-word limit."""
    return gates.check_summary_lengths(read_dataset(spark, folder, "enriched_days"))


SUMMARY_LENGTH_CHECK_SQL = r"""
    SELECT location_id, count(*) AS total_rows, count(*) FILTER (words = 0) AS blank_rows,
        count(*) FILTER (words > 20) AS long_rows, max(words)::INT AS max_words, blank_rows + long_rows = 0 AS passed
    FROM (SELECT *, coalesce(len(regexp_extract_all(summary, '[^ \t\r\n]+')), 0) AS words FROM enriched_days)
    GROUP BY location_id"""


def mae_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the blocking accuracy gate to every logged training run."""
    return gates.mae_gate(run_log.logged_runs(read_dataset(spark, folder, "run_log")))


MAE_GATE_SQL = """
    SELECT run_id, location_id, started_at,
        count(*) FILTER (entry_name = 'trained' AND param_value = 'True') > 0 AS trained,
        max(metric_value) FILTER (entry_name = 'mae') AS mae,
        CASE WHEN NOT trained OR mae IS NULL THEN 'skipped' WHEN mae <= 3 THEN 'passed' ELSE 'failed' END AS status,
        status <> 'failed' AS passed, if(status = 'skipped', 'WARN', 'ERROR') AS severity
    FROM run_log GROUP BY run_id, location_id, started_at"""


def location_health_report(
    spark: SparkSession, folder: str, *, as_of: datetime = datetime(2025, 3, 31, 11)
) -> DataFrame:
    """Report data quality, freshness, label quality and model quality for each location."""
    dataset_names = ("locations", "raw_hourly", "enriched_days", "run_log")
    return gates.location_health(
        *(read_dataset(spark, folder, name) for name in dataset_names), as_of
    )


LOCATION_HEALTH_REPORT_SQL = f"""
    WITH raw AS (
        SELECT location_id, {sql.raw_gate_passes()} AS gate, max(ts_utc) AS newest_ts FROM raw_hourly GROUP BY 1),
    errors AS (
        FROM run_log WHERE entry_name = 'mae'
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY started_at DESC, run_id DESC) = 1)
    SELECT location_id, location_name, coalesce(gate, true) AS raw_ok,
        coalesce(newest_ts >= '2025-03-30 23:00:00', false) AS fresh, passed AS labels_ok,
        metric_value AS latest_mae, coalesce(metric_value <= 3, true) AS model_ok,
        raw_ok AND fresh AND labels_ok AND model_ok AS healthy
    FROM locations JOIN ({LABEL_GATE_SQL}) USING (location_id)
    LEFT JOIN raw USING (location_id) LEFT JOIN errors USING (location_id)"""


def enforce_contract(
    spark: SparkSession,
    folder: str,
    *,
    candidates: tuple[str, ...] = ("daily_history", "enriched_days", "stored_forecast"),
) -> DataFrame:
    """Try writing each dataset as is to an empty daily table, and report the schema comparison and rows written."""

    def attempt_write(name: str) -> DataFrame:
        source = spark.read.parquet(dataset_path(folder, name))
        target = create_scratch_warehouse(spark, folder).daily
        with suppress(SchemaMismatchError):
            target.replace(source)
        comparisons = [
            (name, *result) for result in compare_schemas(schemas.DAILY, source.schema)
        ]
        column_names = (
            "candidate",
            "column_name",
            "expected_type",
            "actual_type",
            "status",
        )
        struct_array = F.array(
            *(
                F.struct(*(F.lit(value).cast("string") for value in row))
                for row in comparisons
            )
        )
        rows_written = target.read().agg(F.count("*").alias("rows_written"))
        return rows_written.select(
            F.inline(struct_array).alias(*column_names), "rows_written"
        )

    return reduce(DataFrame.union, map(attempt_write, candidates))


ENFORCE_CONTRACT_SQL = """
    WITH offered AS (
        SELECT table_name AS candidate, column_name, CASE data_type WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS actual_type
        FROM information_schema.columns WHERE table_name IN ('daily_history', 'enriched_days', 'stored_forecast')),
    declared AS (
        SELECT unnest(['daily_history', 'enriched_days', 'stored_forecast']) AS candidate, column_name,
            actual_type AS expected_type
        FROM offered WHERE offered.candidate = 'daily_history')
    SELECT candidate, column_name, expected_type, actual_type,
        CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'extra'
            WHEN actual_type = expected_type THEN 'ok' ELSE 'wrong_type' END AS status,
        if(bool_and(status = 'ok') OVER (PARTITION BY candidate), (SELECT count(*) FROM daily_history), 0)
            AS rows_written
    FROM declared FULL JOIN offered USING (candidate, column_name)"""
