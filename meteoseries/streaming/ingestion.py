"""The hourly job as one stream: load landed responses, apply the raw quality gate, stage and aggregate by day.

Unlike the batch job, it never validates a full table. The gate uses running counts kept across
batches, and the raw table is read only for days with rows in the current batch or rows pending staging.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from meteoseries.functions.loads import load_number
from meteoseries.functions.times import EPOCH, to_epoch_day, timestamp_literal
from meteoseries.operators import gates, staging
from meteoseries.operators.payloads import hourly_rows
from meteoseries.operators.skew import Lookup, add_prior_load_aggregates
from meteoseries.plans.loading import load_payloads
from meteoseries.plans.transform import refresh_days
from meteoseries.schemas import INT, LOAD_KEY, TIME, columns
from meteoseries.session import collect_aggregates, materialize
from meteoseries.sources.warehouse import Warehouse
from meteoseries.streaming.loads import RUNNING_COUNTS_SCHEMA
from meteoseries.streaming.progress import StateTable, StreamSettings

# State per location: gate counts, latest raw and staged timestamps, and days with rows no passing run has processed.
_STATE_SCHEMA = columns(
    RUNNING_COUNTS_SCHEMA, newest_ts=TIME, staged_ts=TIME, open_days=ArrayType(INT)
)


def _profile_raw(raw: DataFrame, *group_keys: str) -> DataFrame:
    """Return each group's counts, latest timestamp and days. Pre-aggregate by day to avoid sorting all rows."""
    by_day = raw.groupBy(*group_keys, to_epoch_day("ts_utc").alias("day"))
    daily_stats = by_day.agg(*gates.raw_counts(), F.max("ts_utc").alias("newest_ts"))
    return daily_stats.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in gates.RAW_COUNTS),
        F.max("newest_ts").alias("newest_ts"),
        F.sort_array(F.collect_list("day")).alias("open_days"),
    )


def _profile_loads(decoded_df: DataFrame) -> DataFrame:
    """Apply `_profile_raw` to each load in the decoded payloads. Loads without rows get zero counts."""
    profiles = _profile_raw(hourly_rows(decoded_df), *LOAD_KEY)
    return (
        decoded_df.select(*LOAD_KEY)
        .distinct()
        .join(profiles, list(LOAD_KEY), "left")
        .fillna(0, list(gates.RAW_COUNTS))
    )


def _merge_open_days() -> Column:
    """Union a group's `open_days`. Loads mostly cover the same days, so even a hot key has few distinct arrays."""
    return F.array_distinct(F.flatten(F.collect_set("open_days")))


def _filter_days_from_cutoff(days: Column | str, cutoff: Column | str) -> Column:
    return F.filter(days, lambda day: day >= to_epoch_day(cutoff))


def _build_initial_state(warehouse: Warehouse, lookback: timedelta) -> DataFrame:
    latest_staged = (
        warehouse.staged.read()
        .groupBy("location_id")
        .agg(F.max("ts_utc").alias("staged_ts"))
    )
    state_df = _profile_raw(warehouse.raw.read(), "location_id").join(
        latest_staged, "location_id", "full"
    )
    return state_df.withColumn(
        "open_days",
        _filter_days_from_cutoff(
            "open_days", staging.lookback_cutoff(F.col("staged_ts"), lookback)
        ),
    )


def _runs(loads: DataFrame, state_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Evaluate a batch's loads as sequential runs, returning each one's gate result, cutoff and resulting state.

    A passing run stages up to the latest raw timestamp so far, and a failing run stages nothing. Each
    cutoff can therefore be derived from the earlier passing runs, without looping over the loads.
    """
    state_df = state_df.withColumnRenamed("newest_ts", "frontier_ts")
    runs = gates.raw_gate_after_each_load(
        loads, state_df, frontier_ts=F.col("newest_ts")
    )
    runs = runs.withColumn("newest_ts", F.greatest("frontier_ts", "newest_ts"))
    run_watermark = F.when(
        F.col("passed") & (F.col("newest_ts") >= timestamp_literal(EPOCH)),
        F.col("newest_ts"),
    )
    initial_df = state_df.select("location_id", "staged_ts")
    prior_watermark = F.col("staged_ts")
    return add_prior_load_aggregates(
        runs, ["location_id"], maxima={"staged_ts": run_watermark}, start=initial_df
    ).withColumns(
        {
            "cutoff_ts": staging.lookback_cutoff(prior_watermark, lookback),
            "staged_ts": F.greatest(prior_watermark, run_watermark),
        }
    )


def _stage_passing_runs(
    warehouse: Warehouse, runs: DataFrame, state_df: DataFrame
) -> None:
    """Stage the rows that the passing `runs` would have staged if executed sequentially."""
    combined = runs.unionByName(
        state_df.select("location_id", "open_days"), allowMissingColumns=True
    )
    passing_locations = combined.groupBy("location_id").agg(
        F.min("cutoff_ts").alias("cutoff_ts"),
        F.max(F.when(F.col("passed"), load_number())).alias("last_passed"),
        _merge_open_days().alias("open_days"),
    )
    passing_locations = materialize(passing_locations.filter("last_passed IS NOT NULL"))
    pending_days = passing_locations.select(
        F.explode(_filter_days_from_cutoff("open_days", "cutoff_ts")).alias("day")
    )
    (days,) = collect_aggregates(pending_days, F.collect_set("day"))
    if not days:
        return
    location_lookup = Lookup(passing_locations.drop("open_days"), ["location_id"])
    recent_raw = location_lookup.onto(warehouse.raw.read_days(set(days))).filter(
        staging.in_time()
    )

    # A row in this batch is first processed by the passing run at or after its load, which shares that load's cutoff.
    load_cutoffs = Lookup(
        runs.select(*LOAD_KEY, F.col("cutoff_ts").alias("own_cutoff")), LOAD_KEY
    )
    is_eligible = (load_number() <= F.col("last_passed")) & (
        F.col("ts_utc") >= F.col("own_cutoff")
    )
    candidates = load_cutoffs.onto(recent_raw, "left").filter(
        F.col("own_cutoff").isNull() | is_eligible
    )
    hourly_df = materialize(staging.latest_per_hour(candidates))
    warehouse.staged.upsert_changed(hourly_df)
    refresh_days(warehouse, hourly_df)


def _update_state(state_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge `runs` into the state, clearing `open_days` if the last run passed.

    Counts and timestamps never decrease, so their maxima are the last run's values.
    """
    max_exprs = (
        F.max(name).alias(name)
        for name in (*gates.RAW_COUNTS, "newest_ts", "staged_ts")
    )
    combined = state_df.unionByName(
        runs.select(*_STATE_SCHEMA.names, "load_id", "passed"), allowMissingColumns=True
    )
    open_days = F.when(F.max_by("passed", load_number()), F.array()).otherwise(
        _merge_open_days()
    )
    return combined.groupBy("location_id").agg(*max_exprs, open_days.alias("open_days"))


def ingest(
    payloads: DataFrame,
    warehouse: Warehouse,
    progress: StreamSettings,
    lookback: timedelta = staging.LOOKBACK,
) -> StreamingQuery:
    """Process each load in `payloads` as one run for its location. A load must not span micro-batches.

    Its hourly rows are appended to raw, and the gate validates all of the location's raw rows so far. If it
    passes, rows within the lookback window are staged, including those blocked by an earlier gate failure.
    Rejected and empty loads also get a gate result.
    """
    state = StateTable(warehouse.spark, progress, _STATE_SCHEMA)
    if state.is_new():
        warehouse.recover_raw()
        state.save(-1, _build_initial_state(warehouse, lookback))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = state.before(batch_id)
        decoded_df = load_payloads(warehouse, batch_df, progress.job_id(batch_id))
        if decoded_df is None:
            state.save(batch_id, state_df)
            return
        runs = materialize(_runs(_profile_loads(decoded_df), state_df, lookback))
        warehouse.load_verdicts.append_missing(
            runs.select(*warehouse.load_verdicts.schema.names)
        )
        _stage_passing_runs(warehouse, runs, state_df)
        state.save(batch_id, _update_state(state_df, runs))

    return progress.for_each_batch(payloads, process_batch)
