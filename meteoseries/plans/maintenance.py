"""Warehouse setup and maintenance: backfill, purge, compaction and full refresh."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.functions.times import as_utc, truncate_to_day
from meteoseries.operators import cleanup, staging
from meteoseries.operators.changes import ADDED, CHANGED, REMOVED, diff_by_key
from meteoseries.operators.skew import Lookup
from meteoseries.plans.transform import refresh_days, run_full_refresh
from meteoseries.schemas import DAY_KEY, HOUR_KEY, LOAD_KEY
from meteoseries.session import materialize
from meteoseries.sources import files
from meteoseries.sources.tables import Table
from meteoseries.sources.warehouse import Warehouse

NAMESPACES = ("raw_weather", "analytics")


def bootstrap(warehouse: Warehouse) -> list[Table]:
    """Create the namespaces and reporting tables if they don't exist, and return the reporting tables.

    Also creates the other tables bucketed by location, which pins their bucket count.
    """
    for namespace in NAMESPACES:
        files.make_folder(warehouse.spark, f"{warehouse.root}/{namespace}")
    reporting_tables = [warehouse.daily, warehouse.forecast, warehouse.enriched]
    for table in *reporting_tables, warehouse.models, warehouse.current_labels:
        table.create()
    return reporting_tables


def describe_tables(tables: Sequence[Table]) -> DataFrame:
    """Return one row per table and stored column, including the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        column_structs = [
            F.struct(
                F.lit(table.name),
                F.lit(field.name),
                F.lit(position),
                F.lit(field.dataType.simpleString()),
            )
            for position, field in enumerate(table.stored_schema(), start=1)
        ]
        column_metadata = F.inline(F.array(*column_structs)).alias(
            "table_name", "column_name", "pos", "data_type"
        )
        return (
            table.read()
            .agg(F.count("*").alias("row_count"))
            .select(column_metadata, "row_count")
        )

    return reduce(DataFrame.union, map(describe_table, tables))


def backfill(warehouse: Warehouse, start: datetime, end: datetime) -> None:
    """Restage the hours in [`start`, `end`) from all loads, ignoring the lookback, and recompute their daily rows."""
    if as_utc(start) >= as_utc(end):
        raise ValueError(f"The range from {start} to {end} is empty")
    hourly_df = materialize(
        staging.latest_per_hour(
            warehouse.whole_raw().read_between("ts_utc", start, end)
        )
    )
    warehouse.staged.upsert(hourly_df)
    if warehouse.daily.exists():
        refresh_days(warehouse, hourly_df)


def _rewrite_raw(
    warehouse: Warehouse, df: DataFrame, near: DataFrame | None = None
) -> None:
    """Overwrite raw partitions with `df`. Raw can't be rebuilt, so a recovery copy is kept until the write succeeds."""
    warehouse.raw_rewrite.replace(df)
    recovery_df = warehouse.raw_rewrite.read()
    warehouse.raw.replace_near(recovery_df, recovery_df if near is None else near)
    warehouse.raw_rewrite.truncate()


def purge_bad_loads(warehouse: Warehouse) -> DataFrame:
    """Move loads that fail the raw quality gate to `purged_rows` and roll them back in staging.

    Returns the applied repairs from `cleanup.plan_repairs`. Raw is rewritten last, so a failed purge is safe to retry.
    """
    warehouse.recover_raw()
    raw_df = warehouse.raw.read()
    # Persist the bad load keys first: an interrupted purge may have deleted the rows that made a load invalid.
    bad_loads = Lookup(
        cleanup.find_invalid_loads(raw_df)
        .unionByName(warehouse.purging.read())
        .distinct(),
        LOAD_KEY,
    )
    warehouse.purging.append(bad_loads.rows)
    bad_df = materialize(bad_loads.onto(raw_df, "left_semi"))
    good_df = bad_loads.onto(warehouse.raw.read_near(bad_df), "left_anti")
    affected_locations = Lookup(
        bad_loads.rows.select("location_id").distinct(), ["location_id"]
    )
    repairs_df = materialize(
        cleanup.plan_repairs(bad_df, affected_locations.onto(good_df, "left_semi"))
    )

    warehouse.purged_rows.append_missing(bad_df)
    if warehouse.staged.exists():
        restored_df = staging.to_staged_schema(
            repairs_df.filter(F.col("restored_load_id").isNotNull())
        )
        warehouse.staged.upsert(restored_df, removing=repairs_df.select(*HOUR_KEY))
        if warehouse.daily.exists():
            refresh_days(warehouse, repairs_df)
    _rewrite_raw(warehouse, good_df, near=bad_df)
    warehouse.purging.truncate()
    return repairs_df


def compact_raw(
    warehouse: Warehouse,
    lookback: timedelta = staging.LOOKBACK,
    since: datetime | None = None,
) -> None:
    """Deduplicate the raw table and drop superseded versions of hours before each location's lookback window.

    With `since`, earlier weekly partitions are neither read nor written, which is useful for routine runs.
    """
    warehouse.recover_raw()
    raw_table = warehouse.raw
    raw_df = (
        raw_table.read()
        if since is None
        else raw_table.read_near(raw_table.read_between("ts_utc", since))
    )
    _rewrite_raw(warehouse, cleanup.compact(raw_df, lookback))


def refresh_and_report(warehouse: Warehouse) -> DataFrame:
    """Call `run_full_refresh` and return staging change counts per location and day, joined to the new daily rows."""
    before_df = materialize(warehouse.staged.read())
    run_full_refresh(warehouse)
    change_col = F.col("change")
    diff_df = diff_by_key(warehouse.staged.read(), before_df, HOUR_KEY)
    change_counts_df = diff_df.groupBy(
        "location_id", truncate_to_day("ts_utc").alias("day_utc")
    ).agg(
        F.count_if(~change_col.eqNullSafe(REMOVED)).alias("staged_hours"),
        *(
            F.count_if(change_col == kind).alias(f"{kind}_hours")
            for kind in (ADDED, REMOVED, CHANGED)
        ),
    )
    return change_counts_df.join(warehouse.daily.read(), list(DAY_KEY), "left")
