"""Version history and revision analysis for hours that are loaded more than once.

A typical hour has at most a few hundred rows, which need only one shuffle and one sort. Each
operator also has a slower fallback for skewed hours that are too large for a single task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meteoseries.functions.loads import load_number
from meteoseries.functions.times import (
    EPOCH,
    SECONDS_PER_DAY,
    timestamp_literal,
    seconds_between,
)
from meteoseries.operators import staging
from meteoseries.operators.skew import (
    HOT_KEY_ROW_THRESHOLD,
    Lookup,
    add_prior_load_aggregates,
    split_skewed_hours,
)
from meteoseries.operators.suites import PLAUSIBLE_TEMPERATURE_RANGE
from meteoseries.schemas import HOUR_KEY, HOURLY_MEASURES, LOAD_KEY
from meteoseries.session import materialize

Transform = Callable[[DataFrame], DataFrame]


def _apply_with_skew_split(
    raw: DataFrame, hot_key_threshold: int, regular_fn: Transform, skewed_fn: Transform
) -> DataFrame:
    timestamped = raw.filter(F.col("ts_utc").isNotNull()).withColumn(
        "load", load_number()
    )
    regular, skewed = split_skewed_hours(timestamped, hot_key_threshold)
    return (
        regular_fn(regular)
        if skewed is None
        else regular_fn(regular).unionByName(skewed_fn(skewed))
    )


def _load_order_window() -> WindowSpec:
    return Window.partitionBy(*HOUR_KEY).orderBy("load", "row_id")


def _add_change_kind(df: DataFrame, previous: Column) -> DataFrame:
    measures = F.struct(*HOURLY_MEASURES)
    kind = (
        F.when(previous.isNull(), "new")
        .when(previous == measures, "unchanged")
        .otherwise("changed")
    )
    return df.withColumn("kind", kind)


def _classify_changes(raw: DataFrame) -> DataFrame:
    """Deduplicate to one row per load and hour, and set its `kind` to new, changed or unchanged."""
    with_next_load = raw.withColumn(
        "next_load", F.lead("load").over(_load_order_window())
    )
    deduplicated = with_next_load.filter("next_load IS DISTINCT FROM load").drop(
        "next_load"
    )
    with_previous = deduplicated.withColumn(
        "previous", F.lag(F.struct(*HOURLY_MEASURES)).over(_load_order_window())
    )
    return _add_change_kind(with_previous, F.col("previous")).drop("previous")


def _classify_changes_skewed(raw: DataFrame) -> DataFrame:
    deduplicated = staging.get_latest_records(raw, *HOUR_KEY, "load")
    load_measures = F.struct("load", F.struct(*HOURLY_MEASURES).alias("measures"))
    with_previous = add_prior_load_aggregates(
        deduplicated, HOUR_KEY, maxima={"previous": load_measures}
    )
    return _add_change_kind(with_previous, F.col("previous.measures")).drop("previous")


def _build_versions(raw: DataFrame) -> DataFrame:
    window = _load_order_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_columns = {
        "place": F.row_number().over(window),
        "end": F.count("*").over(full_window) + 1,
    }
    version_starts = (
        _classify_changes(raw)
        .withColumns(position_columns)
        .filter("kind != 'unchanged'")
    )
    return version_starts.select(
        *HOUR_KEY,
        F.row_number().over(window).alias("version_no"),
        F.col("load_id").alias("from_load_id"),
        F.lead("load_id").over(window).alias("to_load_id"),
        (F.coalesce(F.lead("place").over(window), "end") - F.col("place")).alias(
            "deliveries"
        ),
        *HOURLY_MEASURES,
    )


def _build_versions_skewed(raw: DataFrame) -> DataFrame:
    change_flag = (F.col("kind") != "unchanged").cast("int")
    version_key = [*HOUR_KEY, "version_no"]
    change_counts = add_prior_load_aggregates(
        _classify_changes_skewed(raw), HOUR_KEY, sums={"started": change_flag}
    )
    versioned = materialize(
        change_counts.withColumn(
            "version_no", (F.col("started") + change_flag).cast("int")
        )
    )
    version_starts = versioned.filter(change_flag == 1)
    next_versions = version_starts.select(
        *HOUR_KEY, (F.col("version_no") - 1).alias("version_no"), "load_id"
    )
    return (
        version_starts.select(
            *version_key, F.col("load_id").alias("from_load_id"), *HOURLY_MEASURES
        )
        .join(
            next_versions.withColumnRenamed("load_id", "to_load_id"),
            version_key,
            "left",
        )
        .join(
            versioned.groupBy(*version_key).agg(F.count("*").alias("deliveries")),
            version_key,
        )
    )


def build_version_history(
    raw: DataFrame, hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of loads in which an hour's measures are unchanged.

    A version is valid from `from_load_id` until `to_load_id`, which is null for the current version.
    """
    return _apply_with_skew_split(
        raw, hot_key_threshold, _build_versions, _build_versions_skewed
    )


def summarize_load_changes(
    raw: DataFrame, hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Count new, changed and unchanged hours, and surplus rows, per location and load."""
    aliases = {kind: f"{kind}_hours" for kind in ("new", "changed", "unchanged")}
    by_load = _apply_with_skew_split(
        raw, hot_key_threshold, _classify_changes, _classify_changes_skewed
    ).groupBy(*LOAD_KEY)
    hour_counts = by_load.agg(
        *(
            F.count_if(F.col("kind") == kind).alias(name)
            for kind, name in aliases.items()
        )
    )
    row_counts = raw.groupBy(*LOAD_KEY).agg(F.count("*").alias("row_count"))
    surplus = F.col("row_count") - sum(map(F.col, aliases.values()))
    return (
        row_counts.join(hour_counts, list(LOAD_KEY), "left")
        .fillna(0)
        .withColumn("surplus_rows", surplus)
    )


def _get_superseded_rows(raw: DataFrame) -> DataFrame:
    """Return the distinct rows from before each hour's latest load, with that hour's `final` temperature."""
    latest_first = Window.partitionBy(*HOUR_KEY).orderBy(
        F.desc("load"), F.desc("row_id")
    )
    with_final = raw.withColumns(
        {
            "final_load": F.nth_value("load", 1).over(latest_first),
            "final": F.nth_value("temperature_2m", 1).over(latest_first),
            "is_copy": F.lag("row_id").over(latest_first).eqNullSafe(F.col("row_id")),
        }
    )
    return with_final.filter("load < final_load AND NOT is_copy").select(
        *HOUR_KEY, "load", "temperature_2m", "final"
    )


def _get_superseded_rows_skewed(raw: DataFrame) -> DataFrame:
    distinct_rows = raw.select(*HOUR_KEY, "load", "row_id", "temperature_2m").distinct()
    latest = staging.deduplicate_hours(raw).selectExpr(
        *HOUR_KEY, "load AS final_load", "temperature_2m AS final"
    )
    return (
        Lookup(latest, HOUR_KEY)
        .onto(distinct_rows)
        .filter("load < final_load")
        .drop("row_id", "final_load")
    )


def revisions_by_lead_day(
    raw: DataFrame,
    lead_days: range = range(-1, 8),
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Summarize how much superseded temperatures differ from each hour's latest value, by lead time in days.

    Only plausible temperatures are included, and lead times are clamped to the `lead_days` range.
    """
    earlier = F.col("temperature_2m")
    final = F.col("final")
    days_ahead = F.floor(
        (seconds_between(timestamp_literal(EPOCH), "ts_utc") - F.col("load"))
        / SECONDS_PER_DAY
    )
    lead_day = F.least(
        F.greatest(days_ahead, F.lit(lead_days[0])), F.lit(lead_days[-1])
    ).cast("int")
    return (
        _apply_with_skew_split(
            raw, hot_key_threshold, _get_superseded_rows, _get_superseded_rows_skewed
        )
        .filter(
            earlier.between(*PLAUSIBLE_TEMPERATURE_RANGE)
            & final.between(*PLAUSIBLE_TEMPERATURE_RANGE)
        )
        .groupBy(lead_day.alias("lead_day"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("location_id").alias("n_locations"),
            F.avg(earlier - final).alias("bias"),
            F.avg(F.abs(earlier - final)).alias("mean_abs"),
            F.max(F.abs(earlier - final)).alias("max_abs"),
        )
    )
