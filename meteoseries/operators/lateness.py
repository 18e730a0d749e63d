"""Analysis of late-arriving data outside the lookback window, and of the lookback needed to capture it."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.functions.loads import load_number
from meteoseries.functions.times import SECONDS_PER_DAY, seconds_between
from meteoseries.operators import staging
from meteoseries.operators.skew import Lookup
from meteoseries.schemas import HOUR_KEY


def find_late_arriving_hours(
    raw: DataFrame, first_new_load: float, lookback: timedelta = staging.LOOKBACK
) -> DataFrame:
    """Return the hours that a single incremental run over the loads from `first_new_load` onward would miss.

    Each hour is marked `stale`, or `missing` if no earlier load contains it. Late rows are rare,
    so they are identified first, and only their hours are deduplicated in the earlier loads.
    """
    is_new = load_number() >= first_new_load
    cutoffs = Lookup(
        staging.get_cutoffs_before_load(raw, first_new_load, lookback), ["location_id"]
    )
    late_rows = staging.deduplicate_hours(
        cutoffs.onto(raw.filter(is_new)).filter(~staging.in_time())
    )
    select_exprs = (
        "cutoff_ts",
        "load_id AS missed_load_id",
        "temperature_2m AS missed_temperature",
    )
    late_lookup = Lookup(late_rows.selectExpr(*HOUR_KEY, *select_exprs), HOUR_KEY)
    staged = staging.deduplicate_hours(
        late_lookup.onto(raw.filter(~is_new), "left_semi")
    )
    return late_lookup.rows.join(staged, list(HOUR_KEY), "left").select(
        *HOUR_KEY,
        "cutoff_ts",
        F.when(F.col("row_id").isNull(), "missing").otherwise("stale").alias("kind"),
        "missed_load_id",
        "missed_temperature",
        F.col("temperature_2m").alias("staged_temperature"),
    )


def lookback_coverage(raw: DataFrame) -> DataFrame:
    """Count hours by the lookback days needed to capture their latest version, with cumulative coverage."""
    watermarks = staging.compute_load_watermarks(raw).select(
        "location_id", load_number().alias("load"), "frontier_ts"
    )
    latest_loads = (
        raw.filter(F.col("ts_utc").isNotNull())
        .groupBy(*HOUR_KEY)
        .agg(F.max(load_number()).alias("load"))
    )
    days_late = F.ceil(seconds_between("ts_utc", "frontier_ts") / SECONDS_PER_DAY)
    lookback_counts = (
        latest_loads.join(watermarks, ["location_id", "load"])
        .groupBy(F.greatest(days_late, F.lit(0)).cast("int").alias("lookback_days"))
        .agg(
            F.count("*").alias("n_hours"),
            F.count_distinct("location_id").alias("n_locations"),
        )
    )
    # Only one row per lookback length remains, so these unpartitioned windows are cheap.
    covered_hours = F.sum("n_hours").over(Window.orderBy("lookback_days"))
    return lookback_counts.withColumn(
        "covered_share", covered_hours / F.sum("n_hours").over(Window.partitionBy())
    )
