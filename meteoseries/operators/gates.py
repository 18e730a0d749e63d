"""Quality gates that decide whether a location's data, labels and model may be used."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoseries.functions.labels import MAX_SUMMARY_WORDS, is_model_label, word_count
from meteoseries.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
)
from meteoseries.operators import suites
from meteoseries.operators.checks import run_checks
from meteoseries.operators.skew import add_prior_load_aggregates

ERROR = "ERROR"
WARN = "WARN"

MAX_MAE = 3.0
MAX_NULL_LABEL_RATE = 0.01

# (warn, error) thresholds, in hours, for the age of each layer's latest timestamp.
FRESHNESS_LIMITS = {"raw": (6, 12), "staged": (24, 36)}

# The counts the raw gate is evaluated on. They are additive across loads.
RAW_COUNTS = {
    "row_count": "count(*)",
    "null_times": suites.TIMESTAMP_NOT_NULL_CHECK.failures,
    "null_temperatures": suites.TEMPERATURE_NOT_NULL_CHECK.failures,
    "out_of_range": suites.TEMPERATURE_RANGE_CHECK.failures,
}


def raw_gate(raw: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Run both raw suites per location and overall. The overall results have a null `location_id`."""
    suite_checks = [
        (suite, check)
        for suite, checks in suites.RAW_GATE_SUITES.items()
        for check in checks
    ]
    results = run_checks(
        raw,
        list(dict.fromkeys(check for _, check in suite_checks)),
        locations,
        with_total=True,
    )
    matching_suites = F.array(
        *(
            F.when(F.col("check_name") == check.name, suite)
            for suite, check in suite_checks
        )
    )
    return results.withColumn(
        "suite", F.explode(F.array_compact(matching_suites))
    ).select(
        "location_id",
        "suite",
        "check_name",
        "row_count",
        "failures",
        "passed",
        F.bool_and("passed")
        .over(Window.partitionBy("location_id", "suite"))
        .alias("suite_passed"),
        F.lit(ERROR).alias("severity"),
    )


def raw_counts() -> list[Column]:
    """Return the aggregate expressions defined in `RAW_COUNTS`."""
    return [F.expr(count_sql).alias(name) for name, count_sql in RAW_COUNTS.items()]


def passes_raw_gate(prefix: str = "") -> Column:
    """Return whether the raw gate passes, based on the `RAW_COUNTS` columns prefixed with `prefix`."""
    row_count, null_times, null_temperatures, out_of_range = (
        F.col(prefix + name) for name in RAW_COUNTS
    )
    max_out_of_range = (row_count - null_temperatures) * F.lit(
        1 - Decimal(str(suites.MIN_IN_RANGE_FRACTION))
    )
    return (
        (null_times == 0)
        & (null_temperatures == 0)
        & (out_of_range <= max_out_of_range)
    )


def raw_gate_after_each_load(
    loads: DataFrame, history: DataFrame, **prior_maxima: Column
) -> DataFrame:
    """Convert the per-load `RAW_COUNTS` to running totals, and add `passed` and `flipped`.

    `history` holds each location's counts from before these loads. A location with no rows passes,
    so its first load is `flipped` only if it fails. Other columns of `loads` are preserved.
    `prior_maxima` are computed in the same scan, each seeded from the `history` column of the same name.
    """
    prior_sums = {f"before_{name}": F.col(name) for name in RAW_COUNTS}
    initial = history.select(
        "location_id",
        *(count.alias(name) for name, count in prior_sums.items()),
        *prior_maxima,
    )
    return (
        add_prior_load_aggregates(
            loads, ["location_id"], sums=prior_sums, maxima=prior_maxima, start=initial
        )
        .withColumns(
            {name: F.col(f"before_{name}") + F.col(name) for name in RAW_COUNTS}
        )
        .withColumns(
            {
                "passed": passes_raw_gate(),
                "flipped": passes_raw_gate() != passes_raw_gate("before_"),
            }
        )
        .drop(*prior_sums)
    )


def _age_hours(as_of: datetime) -> Column:
    return seconds_between("newest_ts", timestamp_literal(as_of)) / SECONDS_PER_HOUR


def freshness(
    hourly: DataFrame,
    as_of: datetime,
    layers: Sequence[str] = tuple(FRESHNESS_LIMITS),
    locations: DataFrame | None = None,
) -> DataFrame:
    """Classify each location's freshness as `pass`, `warn` or `error` using each layer's thresholds.

    The source also reports future hours, so the age can be negative. A location with no data is an error.
    """
    latest = hourly.groupBy("location_id").agg(F.max("ts_utc").alias("newest_ts"))
    if locations is not None:
        latest = latest.join(locations.select("location_id"), "location_id", "full")
    age = F.col("age_hours")

    def evaluate_layer(layer: str) -> Column:
        warn_threshold, error_threshold = FRESHNESS_LIMITS[layer]
        status = (
            F.when(age <= warn_threshold, "pass")
            .when(age <= error_threshold, "warn")
            .otherwise("error")
        )
        return F.struct(
            F.lit(layer).alias("layer"), "newest_ts", age, status.alias("status")
        )

    with_age = latest.withColumn("age_hours", _age_hours(as_of))
    return with_age.select(
        "location_id", F.inline(F.array(*map(evaluate_layer, layers)))
    )


def label_counts(enriched: DataFrame) -> DataFrame:
    """Count total rows, labelled rows, null labels and invalid labels per location."""
    label = F.col("label")
    return enriched.groupBy("location_id").agg(
        F.count("*").alias("total_rows"),
        F.count(label).alias("labelled_rows"),
        F.count_if(label.isNull()).alias("null_labels"),
        F.count_if(label.isNotNull() & ~is_model_label(label)).alias("invalid_labels"),
    )


def label_gate(
    enriched: DataFrame, locations: DataFrame | None = None, with_total: bool = True
) -> DataFrame:
    """Check that each location has rows, no invalid labels and a null rate of at most `MAX_NULL_LABEL_RATE`.

    The row with a null `location_id` is the overall result for `enriched`.
    """
    counts = label_counts(enriched)
    count_columns = counts.drop("location_id").columns
    if locations is not None:
        counts = counts.join(locations.select("location_id"), "location_id", "full")
    if with_total:
        total = counts.agg(*(F.sum(name).alias(name) for name in count_columns))
        counts = counts.unionByName(total, allowMissingColumns=True)
    null_rate = F.coalesce(F.try_divide("null_labels", "total_rows"), F.lit(1.0))
    passed = (F.col("invalid_labels") == 0) & (null_rate <= MAX_NULL_LABEL_RATE)
    result_columns = {
        "null_rate": null_rate,
        "passed": passed,
        "severity": F.lit(ERROR),
    }
    return counts.fillna(0, subset=count_columns).withColumns(result_columns)


def check_summary_lengths(
    enriched: DataFrame, max_words: int = MAX_SUMMARY_WORDS
) -> DataFrame:
    """Check, per location, that every summary has between one and `max_words` words."""
    words = F.col("words")
    return (
        enriched.select("location_id", word_count(F.col("summary")).alias("words"))
        .groupBy("location_id")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(words == 0).alias("blank_rows"),
            F.count_if(words > max_words).alias("long_rows"),
            F.max(words).alias("max_words"),
            F.bool_and(words.between(1, max_words)).alias("passed"),
        )
    )


def mae_gate(models: DataFrame, max_mae: float = MAX_MAE) -> DataFrame:
    """Add `status`, `passed` and `severity` based on each model's `trained` and `mae` columns.

    A fallback model has no MAE to evaluate, so it passes with a warning.
    """
    is_evaluated = F.col("trained") & F.col("mae").isNotNull()
    status = (
        F.when(~is_evaluated, "skipped")
        .when(F.col("mae") <= max_mae, "passed")
        .otherwise("failed")
    )
    severity = F.when(is_evaluated, ERROR).otherwise(WARN)
    return models.withColumns(
        {"status": status, "passed": status != "failed", "severity": severity}
    )


def location_health(
    locations: DataFrame,
    raw: DataFrame,
    enriched: DataFrame,
    run_log: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Combine the raw data, freshness, label and latest model checks into one row per location."""
    raw_stats = raw.groupBy("location_id").agg(
        *raw_counts(), F.max("ts_utc").alias("newest_ts")
    )
    label_results = label_gate(enriched, with_total=False).select(
        "location_id", "passed"
    )
    latest_mae = F.max_by("metric_value", F.struct("started_at", "run_id")).alias(
        "latest_mae"
    )
    model_metrics = (
        run_log.filter(F.col("entry_name") == "mae")
        .groupBy("location_id")
        .agg(latest_mae)
    )

    _, error_threshold = FRESHNESS_LIMITS["raw"]
    flags = (
        locations.join(raw_stats, "location_id", "left")
        .join(label_results, "location_id", "left")
        .join(model_metrics, "location_id", "left")
        .select(
            "location_id",
            "location_name",
            F.coalesce(passes_raw_gate(), F.lit(True)).alias("raw_ok"),
            F.coalesce(_age_hours(as_of) <= error_threshold, F.lit(False)).alias(
                "fresh"
            ),
            F.coalesce("passed", F.lit(False)).alias("labels_ok"),
            "latest_mae",
            F.coalesce(F.col("latest_mae") <= MAX_MAE, F.lit(True)).alias("model_ok"),
        )
    )
    return flags.withColumn(
        "healthy", F.expr("raw_ok AND fresh AND labels_ok AND model_ok")
    )
