"""Build the staged and daily tables from raw, running the declared data quality checks after each stage.

Checks and daily rows cover a location's full history, but runs are incremental: they read only the weeks
and months that have changed and rewrite only the partitions with changed rows. Check counts for the
remaining partitions are cached in summary tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoseries import __version__
from meteoseries.functions.loads import load_number
from meteoseries.functions.times import (
    EPOCH,
    to_epoch_day,
    timestamp_literal,
    truncate_to_day,
    is_in_epoch_days,
)
from meteoseries.operators import staging, suites
from meteoseries.operators.changes import REMOVED, get_changed_rows, differences
from meteoseries.operators.checks import (
    Check,
    merge_check_counts,
    get_passing_locations,
    aggregate_check_counts,
    verdicts,
)
from meteoseries.operators.daily import aggregate_daily
from meteoseries.operators.skew import Lookup
from meteoseries.operators.slicing import estimate_task_count
from meteoseries.plans.runs import Run
from meteoseries.schemas import DAY_KEY, HOUR_KEY
from meteoseries.session import (
    collect_aggregates,
    materialize,
    materialize_with_aggregates,
)
from meteoseries.sources import files
from meteoseries.sources.partitioning import Day, period_start
from meteoseries.sources.summaries import SummaryTable
from meteoseries.sources.tables import Table, names_to_dataframe
from meteoseries.sources.warehouse import Warehouse

STAGES = ("raw", "staged", "daily")

# Maps each stage to the checks whose counts are cached and the period they are aggregated by.
_STAGE_SUMMARY_SPECS = {
    "raw": (suites.RAW_TESTS_AND_GATE, "week"),
    "staged": (suites.HOURLY_TESTS, "week"),
    "daily": (suites.time_independent_daily_tests(suites.FLOAT_TOLERANCE), "month"),
}


@dataclass(frozen=True)
class TransformSettings:
    """Transform options. `keep_history` retains existing daily rows for days that staging doesn't cover."""

    lookback: timedelta = staging.LOOKBACK
    keep_history: bool = False


def _table(warehouse: Warehouse, stage: str) -> Table:
    return warehouse.whole_raw() if stage == "raw" else getattr(warehouse, stage)


def _get_check_summary(warehouse: Warehouse, stage: str) -> SummaryTable:
    """Return the stage's summary table of check counts and `newest_ts` per location and period."""
    table, (checks, period) = _table(warehouse, stage), _STAGE_SUMMARY_SPECS[stage]

    def summarize(df: DataFrame) -> DataFrame:
        return aggregate_check_counts(
            df,
            checks,
            ["location_id", period],
            [F.max(table.partitioning.source).alias("newest_ts")],
        )

    return warehouse.summary(
        table, f"tallies_{crc32(repr(checks).encode()):08x}", summarize, period
    )


def stage_hours(
    warehouse: Warehouse,
    locations: DataFrame | None = None,
    lookback: timedelta = staging.LOOKBACK,
) -> None:
    """Update staging for `locations` (default: all): a full load on the first run, then incremental upserts."""
    if warehouse.staged.exists():
        upsert_hours(warehouse, locations, lookback)
    else:
        rebuild_hours(warehouse, locations)


def rebuild_hours(
    warehouse: Warehouse,
    locations: DataFrame | None = None,
    loads_before: float | None = None,
) -> None:
    """Overwrite the staged table with the latest version of each hour. Includes all locations and loads by default.

    Range partitioning by day and location lets a single shuffle serve both deduplication and the output file layout.
    """
    raw_df = warehouse.whole_raw().read()
    num_partitions = estimate_task_count(raw_df)
    if loads_before is not None:
        raw_df = raw_df.filter(load_number() < loads_before)
    if locations is not None:
        raw_df = Lookup(locations, ["location_id"]).onto(raw_df, "left_semi")
    if warehouse.staging_marks.exists():
        warehouse.staging_marks.truncate()
    with_day_df = raw_df.filter("ts_utc IS NOT NULL").withColumn(
        "day", to_epoch_day("ts_utc")
    )
    hourly_df = staging.latest_per_hour(
        with_day_df.repartitionByRange(num_partitions, "day", *HOUR_KEY), "day"
    )
    warehouse.staged.replace(hourly_df, rebalance=False)


def upsert_hours(
    warehouse: Warehouse,
    locations: DataFrame | None = None,
    lookback: timedelta = staging.LOOKBACK,
) -> Lookup:
    """Upsert the hours in each location's lookback window into staging, and return the cutoffs used.

    All versions of those hours are ranked, so a replayed old load can't overwrite newer data. Hours
    before the cutoff are not updated, even by late-arriving corrections. The staged weeks are
    checkpointed last, so an inactive location's final weeks aren't reread on every run.
    """
    raw_table = warehouse.raw
    staged_table = warehouse.staged
    state_table = warehouse.staging_marks
    staged_summary_df = _get_check_summary(warehouse, "staged").read(save=False)
    if raw_table.partitioning is None:
        return _upsert_from_external_raw(
            warehouse, staged_summary_df, locations, lookback
        )

    weeks_df = staging.get_weeks_in_lookback(
        _get_check_summary(warehouse, "raw").read(),
        staged_summary_df,
        state_table.read(),
        lookback,
        locations,
    )
    first_day = F.greatest(to_epoch_day("week"), to_epoch_day("cutoff_ts"))
    weeks_df, first_days = materialize_with_aggregates(
        weeks_df, F.collect_set(F.when(F.col("due"), first_day))
    )
    pending_days = {
        day
        for start in first_days
        for day in range(start, period_start("week", start) + 7)
    }
    cutoffs = Lookup(
        weeks_df.filter("is_last").select("location_id", "cutoff_ts"), ["location_id"]
    )

    def read_lookback(table: Table) -> DataFrame:
        return (
            cutoffs.onto(table.read_days(pending_days))
            .filter(staging.in_time())
            .drop("cutoff_ts")
        )

    if pending_days:
        staged_table.upsert(
            get_changed_rows(
                staging.latest_per_hour(read_lookback(raw_table)),
                read_lookback(staged_table),
                HOUR_KEY,
            )
        )
        state_table.replace(weeks_df.select(*state_table.schema.names))
    return cutoffs


def _upsert_from_external_raw(
    warehouse: Warehouse,
    staged_summary_df: DataFrame,
    locations: DataFrame | None,
    lookback: timedelta,
) -> Lookup:
    """Upsert from an external raw table, deriving the cutoffs from staging alone.

    An external table has no weekly partitions to prune, so it is scanned once in full.
    """
    cutoffs_df = staged_summary_df.groupBy("location_id").agg(
        staging.lookback_cutoff(F.max("newest_ts"), lookback).alias("cutoff_ts")
    )
    cutoffs = Lookup(
        cutoffs_df, ["location_id"], also=[F.collect_set(to_epoch_day("cutoff_ts"))]
    )
    raw_df = warehouse.raw.read()
    if locations is not None:
        raw_df = Lookup(locations, ["location_id"]).onto(raw_df, "left_semi")
    recent_df = cutoffs.onto(raw_df, "left").filter(
        F.col("ts_utc") >= F.coalesce("cutoff_ts", timestamp_literal(EPOCH))
    )
    existing_df = warehouse.staged.read_days(
        {
            day + offset
            for day in cutoffs.values[0]
            for offset in range(lookback.days + 2)
        }
    )
    warehouse.staged.upsert(
        get_changed_rows(staging.latest_per_hour(recent_df), existing_df, HOUR_KEY)
    )
    return cutoffs


def _compute_day_fingerprints(
    staged_fingerprints: dict[Day, str],
    month_fingerprints: dict[Day, str],
    keep_history: bool,
) -> dict[Day, str]:
    """Fingerprint each day either table may contain, from its partitions, `keep_history` and the package version."""
    daily_table_days = {
        None if month is None else month + offset
        for month in month_fingerprints
        for offset in range(31)
    }
    return {
        day: files.digest(
            [
                day,
                staged_fingerprints.get(day),
                month_fingerprints.get(period_start("month", day)),
                keep_history,
                __version__,
            ]
        )
        for day in (
            staged_fingerprints.keys()
            if keep_history
            else staged_fingerprints.keys() | daily_table_days
        )
    }


def rebuild_days(
    warehouse: Warehouse, locations: DataFrame | None = None, keep_history: bool = False
) -> None:
    """Sync the daily rows of `locations` (default: all) with the daily aggregates of the staged table.

    A day is compared only if one of its partitions was written since the last run, or if it still has
    deferred changes for one of `locations`. The checkpoint state that tracks both is saved last.
    """
    daily_table = warehouse.daily
    state_table = warehouse.daily_marks
    staged_fingerprints = warehouse.staged.stamps()

    def flag_selected_locations(df: DataFrame) -> DataFrame:
        if locations is None:
            return df.withColumn("wanted", F.lit(True))
        return df.join(
            locations.select("location_id", F.lit(True).alias("wanted")),
            "location_id",
            "left",
        )

    state_df, saved_fingerprints, deferred_days = (
        flag_selected_locations(state_table.read()),
        (),
        (),
    )
    if state_table.exists():
        deferred_day = F.when(F.col("wanted"), to_epoch_day("day_utc"))
        state_df, saved_fingerprints, deferred_days = materialize_with_aggregates(
            state_df, F.collect_set("stamp"), F.collect_set(deferred_day)
        )
    day_by_fingerprint = {
        fp: day
        for day, fp in _compute_day_fingerprints(
            staged_fingerprints, daily_table.stamps(), keep_history
        ).items()
    }
    pending_days = {
        day_by_fingerprint[fp] for fp in day_by_fingerprint.keys() - saved_fingerprints
    } | set(deferred_days)
    if not pending_days:
        daily_table.create()
        return

    changes_df = differences(
        aggregate_daily(warehouse.staged.read_days(pending_days)),
        daily_table.read_days(pending_days),
        DAY_KEY,
    )
    changes_df = flag_selected_locations(
        changes_df.filter(F.col("change") != REMOVED) if keep_history else changes_df
    )
    if locations is not None:
        changes_df = materialize(changes_df)
    daily_table.apply(changes_df.filter("wanted").drop("wanted"))

    fingerprints_df = names_to_dataframe(
        warehouse.spark,
        "stamp",
        _compute_day_fingerprints(
            staged_fingerprints, daily_table.stamps(), keep_history
        ).values(),
    )
    deferred_df = changes_df.filter("wanted IS NULL").select(*DAY_KEY)
    deferred_df = deferred_df.union(
        state_df.filter("stamp IS NULL")
        .filter(~is_in_epoch_days("day_utc", pending_days))
        .select(*DAY_KEY)
    )
    state_table.replace(
        fingerprints_df.unionByName(deferred_df, allowMissingColumns=True)
    )


def refresh_days(warehouse: Warehouse, hourly_df: DataFrame) -> None:
    """Recompute the daily rows for the locations and days in `hourly_df`, deleting days with no staged rows left."""
    affected_days = hourly_df.select(
        "location_id", truncate_to_day("ts_utc").alias("day_utc")
    ).distinct()
    affected_days = Lookup(
        affected_days, DAY_KEY, also=[F.collect_set(to_epoch_day("day_utc"))]
    )
    staged_df, daily_df = (
        table.read_days(set(affected_days.values[0]))
        for table in (warehouse.staged, warehouse.daily)
    )
    recomputed_df, existing_df = (
        affected_days.onto(df, "left_semi")
        for df in (aggregate_daily(staged_df), daily_df)
    )
    warehouse.daily.apply(differences(recomputed_df, existing_df, DAY_KEY))


def run_full_refresh(warehouse: Warehouse) -> None:
    """Rebuild the staged and daily tables from all raw data, discarding existing rows. No lookback or checks apply."""
    rebuild_hours(warehouse)
    warehouse.daily.replace(aggregate_daily(warehouse.staged.read()))


def read_latest_months(
    warehouse: Warehouse, locations: DataFrame, num_days: int
) -> DataFrame:
    """Read the daily table, pruned to the months that contain the latest `num_days` days of each of `locations`."""
    if warehouse.daily.partitioning is None:
        return warehouse.daily.read()
    summary_df = (
        _get_check_summary(warehouse, "daily")
        .read(save=False)
        .join(locations, "location_id", "left_semi")
    )
    running_count = F.sum("row_count").over(
        Window.partitionBy("location_id").orderBy(F.desc("month"))
    )
    months_df = summary_df.select(
        F.when(
            running_count - F.col("row_count") < num_days, to_epoch_day("month")
        ).alias("month")
    )
    return warehouse.daily.read_periods(
        set(collect_aggregates(months_df, F.collect_set("month"))[0])
    )


def _get_check_counts(
    warehouse: Warehouse, run: Run, stage: str, checks: Sequence[Check]
) -> DataFrame:
    """Return partial counts over the whole table for `merge_check_counts`, using the summary table when possible."""
    table = _table(warehouse, stage)
    recency_checks = suites.recency_tests(run.as_of) if stage == "daily" else ()
    if table.partitioning is None or not set(checks) <= {
        *_STAGE_SUMMARY_SPECS[stage][0],
        *recency_checks,
    }:
        return aggregate_check_counts(table.read(), checks)
    summary_df = _get_check_summary(warehouse, stage).read()
    if not recency_checks:
        return summary_df
    # Recency checks only need the latest day of each month and the days within the recency threshold.
    recent_df = table.read_between(
        "day_utc", run.as_of - suites.RECENCY_THRESHOLD
    ).select(*DAY_KEY)
    recency_input_df = recent_df.union(summary_df.select("location_id", "newest_ts"))
    return summary_df.unionByName(
        aggregate_check_counts(recency_input_df, recency_checks).drop("row_count"),
        allowMissingColumns=True,
    )


def check_stage(
    warehouse: Warehouse,
    run: Run,
    stage: str,
    checks: Sequence[Check],
    locations: DataFrame | None = None,
) -> DataFrame:
    """Check a stage's table for `locations` (default: all), save the results and return the passing locations."""
    counts_df = materialize(
        merge_check_counts(
            _get_check_counts(warehouse, run, stage, checks), checks, locations
        )
    )
    run.record(
        warehouse.check_results,
        verdicts(counts_df, checks).withColumn("table_name", F.lit(stage)),
    )
    return get_passing_locations(counts_df, checks)


def run_only(
    warehouse: Warehouse, settings: TransformSettings = TransformSettings()
) -> None:
    """Update the staged and daily tables without running any checks."""
    stage_hours(warehouse, lookback=settings.lookback)
    rebuild_days(warehouse, keep_history=settings.keep_history)


def check_only(warehouse: Warehouse, run: Run) -> DataFrame:
    """Check all three tables for every location in raw without updating them, and return `get_run_outcomes`."""
    check_stage(warehouse, run, "raw", suites.RAW_TESTS)
    all_locations = (
        run.recorded(warehouse.check_results).select("location_id").distinct()
    )
    check_stage(warehouse, run, "staged", suites.HOURLY_TESTS, all_locations)
    check_stage(
        warehouse,
        run,
        "daily",
        suites.daily_tests(run.as_of, suites.FLOAT_TOLERANCE),
        all_locations,
    )
    return get_run_outcomes(warehouse, run)


def build(
    warehouse: Warehouse,
    run: Run,
    settings: TransformSettings = TransformSettings(),
    raw_checks: Sequence[Check] = suites.RAW_TESTS,
) -> DataFrame:
    """Check raw, then update and check each downstream table in order, and return `get_run_outcomes`.

    A location that fails a check is excluded from later stages. Rows already written for it are not rolled back.
    """
    passing_locations = check_stage(warehouse, run, "raw", raw_checks)
    stage_hours(warehouse, passing_locations, settings.lookback)
    passing_locations = check_stage(
        warehouse, run, "staged", suites.HOURLY_TESTS, passing_locations
    )
    rebuild_days(warehouse, passing_locations, settings.keep_history)
    check_stage(
        warehouse,
        run,
        "daily",
        suites.daily_tests(run.as_of, suites.FLOAT_TOLERANCE),
        passing_locations,
    )
    return get_run_outcomes(warehouse, run)


def get_run_outcomes(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return each location's row and failure counts per stage reached, and its first failed stage as `stopped_at`."""
    count_exprs, failed_stage_exprs = [], []
    for stage in STAGES:
        is_stage = F.col("table_name") == stage
        count_exprs.append(
            F.max(F.when(is_stage, F.col("row_count"))).alias(f"{stage}_rows")
        )
        count_exprs.append(
            F.sum(F.when(is_stage, F.col("failures"))).alias(f"{stage}_failures")
        )
        failed_stage_exprs.append(F.when(F.bool_or(is_stage & ~F.col("passed")), stage))
    results_df = run.recorded(warehouse.check_results)
    return results_df.groupBy("location_id").agg(
        *count_exprs, F.coalesce(*failed_stage_exprs).alias("stopped_at")
    )
