"""Streaming queries over raw rows, which must arrive as complete loads in ascending order.

Each load is a separate run, even when several share a micro-batch. Spark's watermark can't express
the lookback: it is global rather than per location, and it would keep a row's first version, not its latest.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoseries.functions.loads import load_number
from meteoseries.operators import gates, staging
from meteoseries.operators.skew import Lookup, add_prior_load_aggregates
from meteoseries.plans.transform import refresh_days
from meteoseries.schemas import BIGINT, DOUBLE, LOAD_KEY, TIME, columns
from meteoseries.session import materialize
from meteoseries.sources.warehouse import Warehouse
from meteoseries.streaming.progress import StateTable, StreamSettings

_WATERMARK_SCHEMA = columns(location_id=BIGINT, last_load=DOUBLE, seen_ts=TIME)
RUNNING_COUNTS_SCHEMA = columns(
    location_id=BIGINT, **dict.fromkeys(gates.RAW_COUNTS, BIGINT)
)


def stage(
    raw: DataFrame,
    warehouse: Warehouse,
    progress: StreamSettings,
    lookback: timedelta = staging.LOOKBACK,
    roll_up: bool = False,
) -> StreamingQuery:
    """Incrementally update the staged table and, if `roll_up` is set, the daily table.

    A row is staged unless it is more than `lookback` older than the latest timestamp in its location's
    earlier loads. A load that isn't newer than those of earlier batches is recorded in `skipped_loads`, as
    `repeated` if it is the latest load again, otherwise as `out_of_order`. Once it is in raw, a backfill stages it.
    """
    state = StateTable(warehouse.spark, progress, _WATERMARK_SCHEMA)
    if state.is_new():
        latest_staged = (
            warehouse.staged.read()
            .groupBy("location_id")
            .agg(F.max("ts_utc").alias("seen_ts"))
        )
        state.save(
            -1, latest_staged.withColumn("last_load", F.lit(None).cast("double"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermarks = state.before(batch_id)
        stats_exprs = (
            F.count("*").alias("row_count"),
            F.min("ts_utc").alias("oldest_ts"),
            F.max("ts_utc").alias("newest_ts"),
        )
        loads = batch_df.groupBy(*LOAD_KEY).agg(*stats_exprs)
        watermark_exprs = {"last_load": load_number(), "seen_ts": F.col("newest_ts")}
        loads = add_prior_load_aggregates(
            loads, ["location_id"], maxima=watermark_exprs, start=watermarks
        )
        last_load = F.col("last_load")
        skip_reason = F.when(load_number() == last_load, "repeated").when(
            load_number() < last_load, "out_of_order"
        )
        loads = loads.withColumns(
            {
                "cutoff_ts": staging.lookback_cutoff(F.col("seen_ts"), lookback),
                "reason": skip_reason,
            }
        )
        load_lookup = Lookup(
            loads.drop(*watermark_exprs), LOAD_KEY, also=[F.count("reason")]
        )
        if load_lookup.values[0]:
            warehouse.skipped_loads.upsert_changed(
                load_lookup.rows.filter("reason IS NOT NULL").drop("cutoff_ts")
            )

        eligible_df = (
            load_lookup.onto(batch_df)
            .filter("reason IS NULL")
            .filter(staging.in_time())
        )
        hourly_df = materialize(staging.latest_per_hour(eligible_df))
        warehouse.staged.upsert_changed(hourly_df)
        if roll_up:
            # Derive the days from the batch rather than from changed rows, so a retried batch still repairs them.
            refresh_days(warehouse, hourly_df)

        all_watermarks = watermarks.union(
            load_lookup.rows.filter("reason IS NULL").select(
                "location_id", load_number(), "newest_ts"
            )
        )
        max_exprs = (F.max(name).alias(name) for name in watermark_exprs)
        state.save(batch_id, all_watermarks.groupBy("location_id").agg(*max_exprs))

    return progress.for_each_batch(raw, process_batch)


def gate(
    raw: DataFrame, warehouse: Warehouse, progress: StreamSettings
) -> StreamingQuery:
    """Evaluate the raw quality gate for a location after each load and append the result to `load_verdicts`."""
    state = StateTable(warehouse.spark, progress, RUNNING_COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prior_counts = state.before(batch_id)
        loads = materialize(batch_df.groupBy(*LOAD_KEY).agg(*gates.raw_counts()))
        warehouse.load_verdicts.append_missing(
            gates.raw_gate_after_each_load(loads, prior_counts)
        )
        sum_exprs = (F.sum(name).alias(name) for name in gates.RAW_COUNTS)
        state.save(
            batch_id,
            prior_counts.unionByName(loads.drop("load_id"))
            .groupBy("location_id")
            .agg(*sum_exprs),
        )

    return progress.for_each_batch(
        raw.select(*LOAD_KEY, "ts_utc", "temperature_2m"), process_batch
    )
