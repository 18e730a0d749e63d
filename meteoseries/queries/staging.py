"""Queries that build, update and repair the staged and daily tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries import schemas
from meteoseries.functions.loads import load_number
from meteoseries.operators import staging
from meteoseries.operators.daily import aggregate_daily
from meteoseries.operators.skew import Lookup
from meteoseries.plans import loading, maintenance, transform
from meteoseries.queries import sql_parts as sql
from meteoseries.queries.trial import FIRST_NEW_LOAD, create_scratch_warehouse
from meteoseries.schemas import DAY_KEY, HOUR_KEY
from meteoseries.session import materialize
from meteoseries.sources.datasets import read_dataset


def latest_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the staged table: the latest record per hour, typed and without lineage columns."""
    return staging.latest_per_hour(read_dataset(spark, data_dir, "raw_hourly"))


LATEST_PER_HOUR_SQL = f"SELECT {sql.STAGED_COLUMNS} FROM {sql.deduplicated_hours()}"


def lookback_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    first_new_load: float = FIRST_NEW_LOAD,
    lookback: timedelta = staging.LOOKBACK,
) -> DataFrame:
    """Return the raw rows an incremental run ranks after the older loads are staged, with their cutoff."""
    raw_df = read_dataset(spark, data_dir, "raw_hourly")
    cutoffs_df = staging.get_cutoffs_before_load(raw_df, first_new_load, lookback)
    return (
        Lookup(cutoffs_df, ["location_id"])
        .onto(raw_df)
        .filter(staging.in_time())
        .select(*raw_df.columns, "cutoff_ts")
    )


LOOKBACK_FILTER_SQL = f"""
    SELECT r.*, {sql.lookback_cutoff("newest_ts")} AS cutoff_ts
    FROM raw_hourly r
    LEFT JOIN (SELECT location_id, max(ts_utc) AS newest_ts FROM {sql.OLD_LOADS} GROUP BY ALL) USING (location_id)
    WHERE ts_utc >= cutoff_ts"""


def upsert_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    first_new_load: float = FIRST_NEW_LOAD,
    lookback: timedelta = staging.LOOKBACK,
) -> DataFrame:
    """Stage the older loads, then upsert from all loads. `written_by` is 2 for hours covered by the second run."""
    warehouse = create_scratch_warehouse(spark, data_dir, raw="raw_hourly")
    transform.rebuild_hours(warehouse, loads_before=first_new_load)
    cutoffs = transform.upsert_hours(warehouse, lookback=lookback)
    written_by = F.when(~staging.in_time(), 1).otherwise(2)
    return (
        cutoffs.onto(warehouse.staged.read(), "left")
        .withColumn("written_by", written_by)
        .drop("cutoff_ts")
    )


UPSERT_HOURLY_SQL = f"""
    SELECT {sql.STAGED_COLUMNS}, if(rewritten, 2, 1) AS written_by
    FROM {sql.upserted(sql.deduplicated_hours(sql.OLD_LOADS), "raw_hourly")}"""


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest hourly records into daily temperature, wind and precipitation per location."""
    daily_table = create_scratch_warehouse(spark, data_dir).daily
    daily_table.replace(aggregate_daily(latest_per_hour(spark, data_dir)))
    return daily_table.read()


DAILY_ROLLUP_SQL = f"FROM {sql.rollup(sql.deduplicated_hours())}"


def merge_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new daily aggregates into the history, tagging each row as `replaced`, `inserted` or `kept`."""
    history_df = read_dataset(spark, data_dir, "daily_history")
    updates_df = materialize(aggregate_daily(latest_per_hour(spark, data_dir)))
    daily_table = create_scratch_warehouse(spark, data_dir).daily
    daily_table.replace(history_df)
    daily_table.upsert(updates_df)

    def flag_keys(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select(*DAY_KEY, F.lit(True).alias(flag_col))

    outcome = (
        F.when(F.col("fresh").isNull(), "kept")
        .when(F.col("stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        daily_table.read()
        .join(flag_keys(updates_df, "fresh"), list(DAY_KEY), "left")
        .join(flag_keys(history_df, "stored"), list(DAY_KEY), "left")
        .select(*schemas.DAILY.names, outcome.alias("outcome"))
    )


MERGE_DAILY_HISTORY_SQL = f"""
    WITH fresh AS {sql.rollup(sql.deduplicated_hours())}
    SELECT fresh.*, if(h.day_utc IS NULL, 'inserted', 'replaced') AS outcome
    FROM fresh LEFT JOIN daily_history h USING (location_id, day_utc)
    UNION ALL
    SELECT *, 'kept' FROM daily_history ANTI JOIN fresh USING (location_id, day_utc)"""


def backfill_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2025, 3, 15),
    end: datetime = datetime(2025, 3, 23),
    first_new_load: float = FIRST_NEW_LOAD,
) -> DataFrame:
    """Stage the older loads, then backfill a range from all loads. `repaired` flags hours taken from a newer load."""
    warehouse = create_scratch_warehouse(spark, data_dir, raw="raw_hourly")
    transform.rebuild_hours(warehouse, loads_before=first_new_load)
    maintenance.backfill(warehouse, start, end)
    new_loads_df = warehouse.raw.read_between("ts_utc", start, end).filter(
        load_number() >= first_new_load
    )
    repaired_keys_df = new_loads_df.select(
        *HOUR_KEY, F.lit(True).alias("repaired")
    ).distinct()
    return (
        warehouse.staged.read()
        .join(repaired_keys_df, list(HOUR_KEY), "left")
        .fillna(False, "repaired")
    )


BACKFILL_HOURS_SQL = f"""
    WITH visible AS (
        FROM raw_hourly WHERE load_id::DOUBLE < 1742774400 OR ts_utc >= '2025-03-15' AND ts_utc < '2025-03-23')
    SELECT {sql.STAGED_COLUMNS}, load_id::DOUBLE >= 1742774400 AS repaired FROM {sql.deduplicated_hours("visible")}"""


def purge_bad_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge loads with null timestamps or temperatures, and return the staged hours restored or deleted."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loading.import_raw(warehouse, read_dataset(spark, data_dir, "raw_hourly"))
    transform.stage_hours(warehouse)
    return maintenance.purge_bad_loads(warehouse).drop("latitude", "longitude")


PURGE_BAD_LOADS_SQL = f"""
    WITH marked AS (
        SELECT *, bool_or(ts_utc IS NULL OR temperature_2m IS NULL) OVER (PARTITION BY location_id, load_id) AS bad
        FROM raw_hourly),
    removed AS (SELECT location_id, ts_utc, load_id AS removed_load_id FROM {sql.deduplicated_hours("marked")} WHERE bad)
    SELECT location_id, ts_utc, if(load_id IS NULL, 'deleted', 'restored') AS outcome, removed_load_id,
        load_id AS restored_load_id, {sql.HOURLY_VALUES}
    FROM removed LEFT JOIN {sql.deduplicated_hours("(FROM marked WHERE NOT bad)")} USING (location_id, ts_utc)"""


def compact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the raw table, dropping duplicates as well as superseded records older than the lookback."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    loading.import_raw(warehouse, read_dataset(spark, data_dir, "raw_hourly"))
    maintenance.compact_raw(warehouse)
    return warehouse.raw.read().select(*schemas.RAW.names)


COMPACT_RAW_SQL = f"""
    FROM {sql.deduplicated_hours()}
    UNION
    FROM raw_hourly
    QUALIFY ts_utc IS NULL OR ts_utc >= max(ts_utc) OVER (PARTITION BY location_id) - INTERVAL 3 DAY"""
