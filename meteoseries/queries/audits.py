"""Audit queries on the raw table: version history, late-arriving data, gaps, value ranges and duplicates."""

from pyspark.sql import DataFrame, SparkSession

from meteoseries.operators import lateness, profiling, versions
from meteoseries.operators.staging import latest_per_hour
from meteoseries.queries import sql_parts as sql
from meteoseries.queries.trial import FIRST_NEW_LOAD
from meteoseries.sources.datasets import read_dataset


def late_rows_audit(
    spark: SparkSession, folder: str, *, first_new_load: float = FIRST_NEW_LOAD
) -> DataFrame:
    """Find the hours where late-arriving data makes incremental staging differ from a full rebuild."""
    return lateness.find_late_arriving_hours(
        read_dataset(spark, folder, "raw_hourly"), first_new_load
    )


LATE_ROWS_AUDIT_SQL = f"""
    WITH staged AS {sql.deduplicated_hours(sql.OLD_LOADS)}
    SELECT location_id, ts_utc, {sql.lookback_cutoff("newest_ts")} AS cutoff_ts,
        if(staged.row_id IS NULL, 'missing', 'stale') AS kind, w.load_id AS missed_load_id,
        w.temperature_2m AS missed_temperature, staged.temperature_2m AS staged_temperature
    FROM {sql.deduplicated_hours()} w LEFT JOIN staged USING (location_id, ts_utc)
    LEFT JOIN (SELECT location_id, max(ts_utc) AS newest_ts FROM staged GROUP BY ALL) USING (location_id)
    WHERE w.load_id::DOUBLE >= 1742774400 AND ts_utc < cutoff_ts"""


def lookback_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lookback window needed to capture a given fraction of the latest versions."""
    return lateness.lookback_coverage(read_dataset(spark, folder, "raw_hourly"))


LOOKBACK_SIZING_SQL = f"""
    SELECT greatest(ceil(epoch(frontier_ts - ts_utc) / 86400), 0)::INT AS lookback_days, count(*) AS n_hours,
        count(DISTINCT location_id) AS n_locations,
        sum(count(*)) OVER (ORDER BY lookback_days) / sum(count(*)) OVER () AS covered_share
    FROM {sql.deduplicated_hours(sql.RAW_WITH_WATERMARK)} GROUP BY lookback_days"""


_LATEST_PER_LOAD_AND_HOUR = f"""(
    SELECT *, row_number() OVER w AS delivery_no, count(*) OVER (PARTITION BY location_id, ts_utc) AS delivered,
        [{sql.HOURLY_VALUES}] IS DISTINCT FROM lag([{sql.HOURLY_VALUES}]) OVER w AS differs
    FROM (
        FROM raw_hourly WHERE ts_utc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY location_id, ts_utc, load_id ORDER BY row_id DESC) = 1)
    WINDOW w AS (PARTITION BY location_id, ts_utc ORDER BY load_id::DOUBLE))"""


def hour_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every distinct version of each hour with its valid-from and valid-to load IDs (SCD Type 2)."""
    return versions.build_version_history(read_dataset(spark, folder, "raw_hourly"))


HOUR_VERSION_HISTORY_SQL = f"""
    SELECT location_id, ts_utc, (row_number() OVER w)::INT AS version_no, load_id AS from_load_id,
        lead(load_id) OVER w AS to_load_id, lead(delivery_no, 1, delivered + 1) OVER w - delivery_no AS deliveries,
        {sql.HOURLY_VALUES}
    FROM {_LATEST_PER_LOAD_AND_HOUR} WHERE differs WINDOW w AS (PARTITION BY location_id, ts_utc ORDER BY delivery_no)"""


def load_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, changed and unchanged hours in each load."""
    return versions.summarize_load_changes(read_dataset(spark, folder, "raw_hourly"))


LOAD_CHANGE_SUMMARY_SQL = f"""
    SELECT location_id, load_id, row_count, count(*) FILTER (delivery_no = 1) AS new_hours,
        count(*) FILTER (delivery_no > 1 AND differs) AS changed_hours,
        count(*) FILTER (NOT differs) AS unchanged_hours, row_count - count(delivery_no) AS surplus_rows
    FROM (SELECT location_id, load_id, count(*) AS row_count FROM raw_hourly GROUP BY ALL)
    LEFT JOIN {_LATEST_PER_LOAD_AND_HOUR} USING (location_id, load_id)
    GROUP BY location_id, load_id, row_count"""


def revision_by_lead_day(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much the weather API's earlier temperatures differ from the latest version, by lead day."""
    return versions.revisions_by_lead_day(read_dataset(spark, folder, "raw_hourly"))


REVISION_BY_LEAD_DAY_SQL = f"""
    SELECT lead_day, count(*) AS n_pairs, count(DISTINCT location_id) AS n_locations, avg(difference) AS bias,
        avg(abs(difference)) AS mean_abs, max(abs(difference)) AS max_abs
    FROM (
        SELECT location_id, e.temperature_2m - w.temperature_2m AS difference,
            least(greatest(floor((epoch(ts_utc) - e.load_id::DOUBLE) / 86400), -1), 7)::INT AS lead_day
        FROM (SELECT DISTINCT * FROM raw_hourly) e JOIN {sql.deduplicated_hours()} w USING (location_id, ts_utc)
        WHERE e.load_id <> w.load_id
            AND e.temperature_2m BETWEEN -80 AND 60 AND w.temperature_2m BETWEEN -80 AND 60)
    GROUP BY ALL"""


def hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the hourly temperatures, which leave daily aggregates incomplete and need refetching."""
    return profiling.temperature_gaps(
        latest_per_hour(read_dataset(spark, folder, "raw_hourly"))
    )


HOURLY_GAPS_SQL = f"""
    WITH staged AS (SELECT location_id, date_trunc('hour', ts_utc) AS hour, temperature_2m FROM {sql.deduplicated_hours()}),
    span AS (
        SELECT location_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
        FROM staged GROUP BY location_id),
    missing AS (
        SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY location_id ORDER BY hour) AS stretch
        FROM span ANTI JOIN (FROM staged WHERE temperature_2m IS NOT NULL) USING (location_id, hour))
    SELECT location_id, min(hour) AS gap_start, max(hour) AS gap_end, count(*) AS missing_hours,
        count(DISTINCT hour::DATE)::INT AS days_touched
    FROM missing GROUP BY location_id, stretch"""


def refetch_requests(
    spark: SparkSession, folder: str, *, max_days: int = profiling.REFETCH_DAYS
) -> DataFrame:
    """Return the date ranges to refetch from the weather API to fill gaps, each at most a week long by default."""
    return profiling.refetch_ranges(hourly_gaps(spark, folder), max_days)


REFETCH_REQUESTS_SQL = f"""
    WITH days AS (
        SELECT DISTINCT location_id,
            unnest(generate_series(gap_start::DATE, gap_end::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM ({HOURLY_GAPS_SQL})),
    stretches AS (
        SELECT *, day - (row_number() OVER (PARTITION BY location_id ORDER BY day))::INT AS stretch FROM days),
    pieces AS (SELECT *, (day - min(day) OVER (PARTITION BY location_id, stretch)) // 7 AS piece FROM stretches)
    SELECT location_id, min(day)::VARCHAR AS start_date, max(day)::VARCHAR AS end_date
    FROM pieces GROUP BY location_id, stretch, piece"""


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of each measure across all locations, to set range limits and detect drift."""
    return profiling.daily_quantiles(
        latest_per_hour(read_dataset(spark, folder, "raw_hourly"))
    )


def approx_distinct_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the distinct hour and location counts in the raw table, as a cheap measure of duplication."""
    return profiling.distinct_estimates(read_dataset(spark, folder, "raw_hourly"))
