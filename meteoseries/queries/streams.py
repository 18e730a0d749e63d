"""Streaming queries that replay a dataset in batches, restarting the stream between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoseries import schemas
from meteoseries.functions.loads import load_number
from meteoseries.operators.slicing import split_into_ordered_slices
from meteoseries.queries import sql_parts as sql
from meteoseries.queries.trial import create_scratch_warehouse
from meteoseries.sources.datasets import DATASETS, read_dataset
from meteoseries.sources.landing import Landing
from meteoseries.sources.warehouse import Warehouse
from meteoseries.streaming import forecasts, ingestion, labels, loads, payloads
from meteoseries.streaming.progress import StreamSettings, replay

REPLAY_BATCH_COUNT = 3

StreamStarter = Callable[[DataFrame, Warehouse, StreamSettings], StreamingQuery]


def _replay_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    start_stream: StreamStarter,
    by_load: bool = False,
) -> Warehouse:
    """Replay a dataset into a new warehouse: as whole loads in order if `by_load`, otherwise in hash order."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    df = read_dataset(spark, data_dir, dataset)
    sort_key = load_number() if by_load else F.xxhash64(*df.drop("body").columns)
    landing = Landing(spark, f"{warehouse.root}/landing", DATASETS[dataset])
    settings = StreamSettings(f"{warehouse.root}/progress")
    replay(
        split_into_ordered_slices(df, sort_key, REPLAY_BATCH_COUNT),
        landing,
        lambda source_df: start_stream(source_df, warehouse, settings),
    )
    return warehouse


def stream_ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses through the raw table, its quality gate and staging, and return the final daily table."""
    return _replay_dataset(
        spark, data_dir, "payloads", ingestion.ingest, by_load=True
    ).daily.read()


STREAM_INGESTION_JOB_SQL = f"""
    WITH raw AS MATERIALIZED (SELECT *, load_id::DOUBLE AS load FROM {sql.payload_rows()}),
    passing AS (
        SELECT DISTINCT location_id, load, max(ts_utc) OVER so_far AS newest_ts FROM raw
        WINDOW so_far AS (PARTITION BY location_id ORDER BY load) QUALIFY {sql.raw_gate_passes("OVER so_far")}),
    runs AS (
        SELECT *, {sql.lookback_cutoff("lag(newest_ts) OVER (PARTITION BY location_id ORDER BY load)")} AS cutoff_ts
        FROM passing),
    taken AS (
        FROM raw SEMI JOIN runs ON runs.location_id = raw.location_id AND runs.load >= raw.load AND ts_utc >= cutoff_ts)
    FROM {sql.rollup(sql.deduplicated_hours("taken"))}"""


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming responses and append them to the raw table, exactly once across restarts."""
    return (
        _replay_dataset(spark, data_dir, "payloads", payloads.load)
        .raw.read()
        .select(*schemas.RAW.names)
    )


STREAM_INGEST_SQL = f"FROM {sql.payload_rows()}"


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming loads into the staged table, ignoring corrections older than the lookback window."""
    return _replay_dataset(
        spark, data_dir, "raw_hourly", loads.stage, by_load=True
    ).staged.read()


STREAM_UPSERT_SQL = f"""
    WITH in_time AS (FROM {sql.RAW_WITH_WATERMARK} WHERE ts_utc >= {sql.lookback_cutoff("frontier_ts")})
    SELECT {sql.STAGED_COLUMNS} FROM {sql.deduplicated_hours("in_time")}"""


def stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily aggregates as loads arrive, including corrections to their hourly records."""
    return _replay_dataset(
        spark, data_dir, "raw_hourly", partial(loads.stage, roll_up=True), by_load=True
    ).daily.read()


STREAM_DAILY_SQL = f"WITH staged AS ({STREAM_UPSERT_SQL}) FROM {sql.rollup('staged')}"


def stream_raw_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of the raw quality gate after each incoming load."""
    return _replay_dataset(
        spark, data_dir, "raw_hourly", loads.gate, by_load=True
    ).load_verdicts.read()


STREAM_RAW_GATE_SQL = f"""
    SELECT *, passed <> lag(passed, 1, true) OVER (PARTITION BY location_id ORDER BY load_id::DOUBLE) AS flipped
    FROM (
        SELECT DISTINCT location_id, load_id, count(*) OVER so_far AS row_count,
            count(*) FILTER (ts_utc IS NULL) OVER so_far AS null_times,
            count(*) FILTER (temperature_2m IS NULL) OVER so_far AS null_temperatures,
            count(*) FILTER (temperature_2m NOT BETWEEN -50 AND 60) OVER so_far AS out_of_range,
            {sql.raw_gate_passes("OVER so_far")} AS passed
        FROM raw_hourly WINDOW so_far AS (PARTITION BY location_id ORDER BY load_id::DOUBLE))"""


def stream_reply_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each location's labels as replies arrive. An invalid or older reply never overwrites a valid one."""
    return _replay_dataset(
        spark, data_dir, "model_replies", labels.keep_current
    ).current_labels.read()


STREAM_REPLY_LABELS_SQL = f"""
    SELECT location_id, pos, reply_id, requested_at, day_utc, label, summary
    FROM {sql.REPLY_ITEMS} SEMI JOIN {sql.latest_reply("verdict = 'ok'")} USING (reply_id)"""


def stream_training_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request training after a location's successful fetch, at most once per UTC day."""
    return _replay_dataset(
        spark, data_dir, "payloads", payloads.request_training
    ).training_requests.read()


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit and reforecast only the locations with new daily rows, and return the final forecasts."""
    warehouse = _replay_dataset(spark, data_dir, "daily_history", forecasts.refresh)
    return warehouse.forecast.read().join(
        warehouse.models.read().select("location_id", "mae"), "location_id"
    )


STREAM_FORECAST_REFRESH_SQL = f"SELECT location_id, forecast_day_utc, pred_avg_temp_2m, mae FROM {sql.forecasts()}"


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, HTTP errors and invalid bodies per hour as responses arrive, to detect outages early."""
    return _replay_dataset(
        spark, data_dir, "payloads", payloads.count_failures
    ).fetch_health.read()


STREAM_FETCH_HEALTH_SQL = f"""
    SELECT date_trunc('hour', fetched_at) AS hour_utc, count(*) AS requests,
        count(*) FILTER (error = 'no_response') AS timeouts, count(*) FILTER (error = 'http_error') AS http_errors,
        count(*) FILTER (error IN ('bad_json', 'no_hourly')) AS bad_bodies, count(error) / count(*) AS failure_rate
    FROM {sql.VALIDATED_PAYLOADS} GROUP BY ALL"""
