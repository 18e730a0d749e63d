"""Fetching responses from the weather service and loading them into the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries import schemas
from meteoseries.operators import payloads
from meteoseries.plans import loading
from meteoseries.plans.runs import Run
from meteoseries.queries import sql_parts as sql
from meteoseries.queries.trial import landed_payloads, create_scratch_warehouse
from meteoseries.session import new_scratch_path
from meteoseries.sources.datasets import read_dataset
from meteoseries.sources.landing import Landing
from meteoseries.sources.weather_service import ReplayTransport, Transport


def fetch_payloads(
    spark: SparkSession, folder: str, *, transport: Transport | None = None
) -> DataFrame:
    """Fetch and land each location's payload and return the fetch outcomes. Replays saved responses by default."""
    locations = read_dataset(spark, folder, "locations")
    transport = transport or ReplayTransport(read_dataset(spark, folder, "payloads"))
    landing = Landing(spark, new_scratch_path(spark), schemas.PAYLOADS)
    return payloads.fetch_outcomes(
        locations, loading.fetch(locations, transport, landing, Run())
    )


FETCH_PAYLOADS_SQL = """
    SELECT l.location_id, l.latitude, l.longitude,
        CASE WHEN l.latitude + l.longitude IS NULL THEN 'no_coordinates' WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
        http_status, CASE WHEN http_status IS NOT NULL THEN body END AS body
    FROM locations l LEFT JOIN (
        FROM payloads
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, payload_id DESC) = 1
    ) p ON p.location_id = l.location_id AND l.latitude + l.longitude IS NOT NULL"""


def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each saved payload and report the rejection reason, if any."""
    return payloads.verdicts(read_dataset(spark, folder, "payloads"))


PARSE_PAYLOADS_SQL = f"""
    SELECT payload_id, location_id, error, lengths[1]::INT AS n_hours, list_min(lengths) < list_max(lengths) AS ragged
    FROM (
        SELECT *, CASE WHEN error IS NULL THEN [
            coalesce(json_array_length(hourly, '$.' || name), 0)
            FOR name IN string_split('time, {sql.HOURLY_VALUES}', ', ')] END AS lengths
        FROM {sql.VALIDATED_PAYLOADS})"""


def explode_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid payload's parallel arrays into typed raw rows, one per hour."""
    return payloads.hourly_rows(
        payloads.decode(read_dataset(spark, folder, "payloads"))
    ).drop("payload_id")


EXPLODE_HOURLY_SQL = f"FROM {sql.payload_rows()}"


def raw_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load payloads into a copy of the raw table twice to exercise idempotency, and return per-load statistics."""
    warehouse = create_scratch_warehouse(spark, folder)
    loading.import_raw(warehouse, read_dataset(spark, folder, "raw_hourly"))
    for run in (Run(), Run()):
        loading.load_payloads(warehouse, landed_payloads(spark, folder).read(), run.id)
    loads = warehouse.raw.read().groupBy(*schemas.LOAD_KEY)
    return loads.agg(
        F.count("*").alias("row_count"),
        F.count("payload_id").alias("new_rows"),
        F.count_if(F.col("temperature_2m").isNull()).alias("null_temperatures"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
    )


RAW_LOAD_JOB_SQL = f"""
    SELECT location_id, load_id, count(*) AS row_count, count(is_new) AS new_rows,
        count(*) - count(temperature_2m) AS null_temperatures, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
    FROM (FROM raw_hourly UNION ALL BY NAME SELECT *, true AS is_new FROM {sql.payload_rows()})
    GROUP BY ALL"""


def payload_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift: added, renamed or dropped hourly fields that loading would ignore or turn into nulls."""
    return payloads.field_drift(read_dataset(spark, folder, "payloads"))


PAYLOAD_FIELD_DRIFT_SQL = f"""
    WITH accepted AS (FROM {sql.VALIDATED_PAYLOADS} WHERE error IS NULL)
    SELECT field_name, list_contains(string_split('time, {sql.HOURLY_VALUES}', ', '), field_name) AS expected,
        count(*) AS present_in, (SELECT count(*) FROM accepted) - count(*) AS absent_from,
        count(*) FILTER (json_type(hourly, '$."' || field_name || '"') <> 'ARRAY') AS not_array,
        count(DISTINCT location_id) AS n_locations, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM (SELECT *, unnest(json_keys(hourly)) AS field_name FROM accepted)
    GROUP BY field_name"""
