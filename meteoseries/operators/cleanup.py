"""Identify rows to remove from the raw table and plan the resulting staging repairs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.functions.loads import version_sort_key
from meteoseries.operators import staging
from meteoseries.operators.skew import Lookup
from meteoseries.schemas import HOUR_KEY, HOURLY_MEASURES, LOAD_KEY


def compact(raw_df: DataFrame, lookback: timedelta = staging.LOOKBACK) -> DataFrame:
    """Deduplicate raw rows and drop superseded versions of hours before the lookback window."""
    cutoffs_df = raw_df.groupBy("location_id").agg(
        staging.lookback_cutoff(F.max("ts_utc"), lookback).alias("cutoff_ts")
    )
    is_before_cutoff = F.col("ts_utc") < F.col("cutoff_ts")
    # Keep only the latest version of each hour before the cutoff; otherwise drop only duplicates of the same row.
    dedup_key = F.when(is_before_cutoff, None).otherwise(F.struct("load_id", "row_id"))
    with_cutoff_df = Lookup(cutoffs_df, ["location_id"]).onto(raw_df)
    return staging.get_latest_records(with_cutoff_df, *HOUR_KEY, dedup_key).select(
        *raw_df.columns
    )


def find_invalid_loads(raw_df: DataFrame) -> DataFrame:
    """Return the location and ID of each load that fails the raw quality gate on a null timestamp or temperature."""
    return (
        raw_df.filter(F.col("ts_utc").isNull() | F.col("temperature_2m").isNull())
        .select(*LOAD_KEY)
        .distinct()
    )


def plan_repairs(removed_df: DataFrame, remaining_df: DataFrame) -> DataFrame:
    """Return the repair for each hour whose latest raw version is in `removed_df`.

    The hour is `restored` from its latest version in `remaining_df`, or `deleted` if none remains.
    """
    latest_removed_df = staging.deduplicate_hours(removed_df).select(
        *HOUR_KEY,
        F.col("load_id").alias("removed_load_id"),
        version_sort_key().alias("removed_order"),
    )
    replacements_df = staging.deduplicate_hours(remaining_df)
    no_replacement = F.col("load_id").isNull()
    affected_df = latest_removed_df.join(
        replacements_df, list(HOUR_KEY), "left"
    ).filter(no_replacement | (version_sort_key() < F.col("removed_order")))
    return affected_df.select(
        *HOUR_KEY,
        F.when(no_replacement, "deleted").otherwise("restored").alias("outcome"),
        "removed_load_id",
        F.col("load_id").alias("restored_load_id"),
        "latitude",
        "longitude",
        *HOURLY_MEASURES,
    )
