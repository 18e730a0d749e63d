"""Deduplication and lookback logic that selects which version of each hour is staged."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.functions.loads import load_number
from meteoseries.functions.times import EPOCH, timestamp_literal
from meteoseries.operators.skew import add_prior_load_aggregates
from meteoseries.schemas import HOUR_KEY, LOAD_KEY, STAGED

LOOKBACK = timedelta(days=3)


def get_latest_records(raw: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the latest raw row of each group, by highest load and then highest `row_id`.

    Spark also applies the rank limit before the shuffle, so each task shuffles only one row per group.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        load_number().desc(), F.desc("row_id")
    )
    return (
        raw.withColumn("_rank", F.row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_hours(raw: DataFrame, *partition_columns: str) -> DataFrame:
    """Return the latest raw row for each hour, with all its columns. A newer null replaces an older value."""
    return get_latest_records(
        raw.filter(F.col("ts_utc").isNotNull()), *HOUR_KEY, *partition_columns
    )


def to_staged_schema(raw: DataFrame) -> DataFrame:
    """Select the staged columns and cast them to their declared types, dropping lineage columns."""
    return raw.select(*(F.col(field.name).cast(field.dataType) for field in STAGED))


def latest_per_hour(raw: DataFrame, *partition_columns: str) -> DataFrame:
    """Return the staged table as a full rebuild would produce it.

    If `raw` is partitioned by columns derived from the hour key, pass them as `partition_columns` to avoid a shuffle.
    """
    return to_staged_schema(deduplicate_hours(raw, *partition_columns))


def lookback_cutoff(latest_hour: Column, lookback: timedelta = LOOKBACK) -> Column:
    """Return the first hour an incremental run processes, given a location's latest staged hour or null."""
    return F.coalesce(latest_hour - F.lit(lookback), timestamp_literal(EPOCH))


def get_weeks_in_lookback(
    weeks: DataFrame,
    staged: DataFrame,
    checkpoints: DataFrame,
    lookback: timedelta = LOOKBACK,
    locations: DataFrame | None = None,
) -> DataFrame:
    """Return the raw `weeks` of `locations` that overlap the lookback window, with `cutoff_ts` and a `due` flag.

    `weeks` and `staged` hold the `newest_ts` for parts of the raw and staged tables. The cutoff is based
    on the staged data, not on wall-clock time. A week is due unless `checkpoints` records its `stamp` as
    staged with the same or an earlier cutoff, and the staged data still extends to the week's latest hour.
    `is_last` flags each location's latest week. The calendar bounds the number of rows per location,
    so a union and a window replace three joins.
    """
    inputs = [
        weeks.select(
            "location_id",
            "week",
            "stamp",
            "newest_ts",
            F.lit(locations is None).alias("wanted"),
        ),
        staged.select("location_id", F.col("newest_ts").alias("staged_ts")),
        checkpoints.withColumnRenamed("cutoff_ts", "marked_ts"),
        *(
            []
            if locations is None
            else [locations.select("location_id", F.lit(True).alias("wanted"))]
        ),
    ]
    location_window = Window.partitionBy("location_id")
    location_columns = {
        name: F.max(name).over(location_window) for name in ("wanted", "staged_ts")
    }
    is_up_to_date = (F.col("marked_ts") <= F.col("cutoff_ts")) & (
        F.col("newest_ts") <= F.col("staged_ts")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inputs)
        .withColumns(
            {
                **location_columns,
                "is_last": F.col("week") == F.max("week").over(location_window),
            }
        )
        .withColumn(
            "marked_ts",
            F.max("marked_ts").over(
                Window.partitionBy("location_id", "wanted", "stamp")
            ),
        )
        .withColumn("cutoff_ts", lookback_cutoff(F.col("staged_ts"), lookback))
        .filter("wanted AND newest_ts >= cutoff_ts")
        .select(
            "location_id",
            "week",
            "stamp",
            "cutoff_ts",
            "is_last",
            (~is_up_to_date.eqNullSafe(True)).alias("due"),
        )
    )


def get_cutoffs_before_load(
    raw: DataFrame, first_new_load: float, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the `cutoff_ts` of each location in `raw` once the loads before `first_new_load` are staged."""
    latest_hour = F.max(F.when(load_number() < first_new_load, F.col("ts_utc")))
    return raw.groupBy("location_id").agg(
        lookback_cutoff(latest_hour, lookback).alias("cutoff_ts")
    )


def in_time() -> Column:
    """Return whether a row falls within the lookback window. Requires a `cutoff_ts` column."""
    return F.col("ts_utc") >= F.col("cutoff_ts")


def compute_load_watermarks(raw: DataFrame) -> DataFrame:
    """Compute, per location and load, its `newest_ts` and the high watermark of prior loads, `frontier_ts`."""
    loads = raw.groupBy(*LOAD_KEY).agg(F.max("ts_utc").alias("newest_ts"))
    return add_prior_load_aggregates(
        loads, ["location_id"], maxima={"frontier_ts": F.col("newest_ts")}
    )
