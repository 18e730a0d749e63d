"""Define data quality checks and run a whole suite in one aggregation per location."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoseries.functions.times import as_utc


@dataclass(frozen=True)
class Check:
    """A data quality check that passes for a location if `failures` <= `tolerated`. Both are SQL aggregates.

    `name` must be a SQL identifier that is unique within the suite.
    `broken_by` is the SQL predicate that matches failing rows, for row-level checks.
    If `copies_of` is set, the aggregates run on one row per distinct value of that column, with its count in `copies`.
    """

    name: str
    failures: str
    tolerated: str = "0"
    failures_without_rows: int = 0
    broken_by: str | None = None
    copies_of: str | None = None

    def named(self, name: str) -> "Check":
        return replace(self, name=name)


def _timestamp_sql(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{as_utc(timestamp).isoformat()}'"


def holds(name: str, condition: str) -> Check:
    """Check that no row violates the SQL `condition`. A null result passes."""
    return Check(name, f"count_if(NOT ({condition}))", broken_by=f"NOT ({condition})")


def not_null(column: str) -> Check:
    return holds(f"{column}_not_null", f"{column} IS NOT NULL")


def in_range(column: str, low: float, high: float, slack: float = 0) -> Check:
    """Check that values are within the inclusive bounds, widened by `slack`. Nulls pass."""
    return holds(
        f"{column}_range",
        f"{column} >= {low - slack!r}D AND {column} <= {high + slack!r}D",
    )


def mostly_in_range(column: str, low: float, high: float, min_fraction: float) -> Check:
    """Check that at least `min_fraction` of the non-null values are in range. The threshold is inclusive."""
    return replace(
        in_range(column, low, high),
        tolerated=f"count({column}) * {1 - Decimal(str(min_fraction)):f}",
    )


def unique(column: str) -> Check:
    """Check uniqueness, counting one failure per distinct non-null value that has duplicates."""
    return Check(f"{column}_unique", "count_if(copies > 1)", copies_of=column)


def min_rows(count: int = 1) -> Check:
    return Check(
        "row_count",
        f"IF(count(*) < {count}, 1, 0)",
        failures_without_rows=int(count > 0),
    )


def recency(column: str, as_of: datetime, max_age: timedelta) -> Check:
    """Check that the latest timestamp is at most `max_age` old. Future timestamps and empty input pass."""
    return Check(
        "recency", f"IF(max({column}) < {_timestamp_sql(as_of - max_age)}, 1, 0)"
    )


def recent_data(column: str, as_of: datetime, max_age: timedelta) -> Check:
    """Check for a timestamp within the last `max_age`. Future timestamps are ignored, and empty input fails."""
    is_recent = f"{column} >= {_timestamp_sql(as_of - max_age)} AND {column} <= {_timestamp_sql(as_of)}"
    return Check(
        "recent_data", f"IF(bool_or({is_recent}), 0, 1)", failures_without_rows=1
    )


def aggregate_check_counts(
    df: DataFrame,
    checks: Sequence[Check],
    group_cols: Sequence[str] = ("location_id",),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute `row_count`, each check's actual and tolerated failure counts, and `extra_aggs` per group."""

    def build_check_aggs(copies_of: str | None) -> list[Column]:
        matching_checks = [check for check in checks if check.copies_of == copies_of]
        failure_aggs = [
            F.expr(f"{check.failures} AS {check.name}_failures")
            for check in matching_checks
        ]
        return failure_aggs + [
            F.expr(f"{check.tolerated} AS {check.name}_tolerated")
            for check in matching_checks
        ]

    counts_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), *build_check_aggs(None), *extra_aggs
    )
    for column in sorted({check.copies_of for check in checks} - {None}):
        grouped_by_value = df.filter(F.col(column).isNotNull()).groupBy(
            *group_cols, column
        )
        value_counts_df = grouped_by_value.agg(F.count("*").alias("copies"))
        counts_df = counts_df.join(
            value_counts_df.groupBy(*group_cols).agg(*build_check_aggs(column)),
            list(group_cols),
            "left",
        )
    return counts_df


def _default_counts(checks: Sequence[Check]) -> dict[str, int]:
    """Map each count column of `aggregate_check_counts` to its default for a location with no rows."""
    counts = {"row_count": 0}
    for check in checks:
        counts |= {
            f"{check.name}_failures": check.failures_without_rows,
            f"{check.name}_tolerated": 0,
        }
    return counts


def _with_defaults(counts_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    coalesce_exprs = (
        f"coalesce({name}, {value}) AS {name}"
        for name, value in _default_counts(checks).items()
    )
    return counts_df.selectExpr("location_id", *coalesce_exprs)


def merge_check_counts(
    partial_counts_df: DataFrame,
    checks: Sequence[Check],
    locations_df: DataFrame | None = None,
) -> DataFrame:
    """Sum partial check counts per location, returning exactly the locations in `locations_df` if given.

    The result is exact for checks that count rows, for `min_rows(1)`, and for uniqueness of a column
    that determines the partition. Recency checks are exact only if a single partition reports them.
    """
    flagged_df = partial_counts_df.withColumn("wanted", F.lit(locations_df is None))
    if locations_df is not None:
        flagged_df = flagged_df.unionByName(
            locations_df.select("location_id", F.lit(True).alias("wanted")), True
        )
    sum_exprs = (F.expr(f"sum({name}) AS {name}") for name in _default_counts(checks))
    return (
        flagged_df.groupBy("location_id")
        .agg(F.max("wanted").alias("wanted"), *sum_exprs)
        .filter("wanted")
        .drop("wanted")
    )


def get_passing_locations(counts_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the locations whose aggregated counts pass all `checks`."""
    pass_conditions = [
        f"{check.name}_failures <= {check.name}_tolerated" for check in checks
    ]
    return (
        _with_defaults(counts_df, checks)
        .filter(" AND ".join(pass_conditions))
        .select("location_id")
    )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    locations_df: DataFrame | None = None,
    with_total: bool = False,
) -> DataFrame:
    """Run `checks` on `df`. See `verdicts` for the output format."""
    return verdicts(
        aggregate_check_counts(df, checks), checks, locations_df, with_total
    )


def verdicts(
    counts_df: DataFrame,
    checks: Sequence[Check],
    locations_df: DataFrame | None = None,
    with_total: bool = False,
) -> DataFrame:
    """Unpivot counts to one result per location and check: `check_name`, `row_count`, `failures` and `passed`.

    Locations in `locations_df` are evaluated even if they have no rows. `with_total` adds results with
    a null `location_id`, which compare total failures with total tolerated failures across locations.
    """
    if locations_df is not None:
        counts_df = counts_df.join(
            locations_df.select("location_id"), "location_id", "full"
        )

    counts_df = _with_defaults(counts_df, checks)
    if with_total:
        sum_exprs = (
            f"coalesce(sum({name}), {value}) AS {name}"
            for name, value in _default_counts(checks).items()
        )
        counts_df = counts_df.unionByName(
            counts_df.selectExpr(*sum_exprs), allowMissingColumns=True
        )

    result_structs = ", ".join(
        f"struct('{name}' AS check_name, row_count, bigint({name}_failures) AS failures,"
        f" {name}_failures <= {name}_tolerated AS passed)"
        for name in (check.name for check in checks)
    )
    return counts_df.selectExpr("location_id", f"inline(array({result_structs}))")


def failed_check_names(checks: Sequence[Check]) -> Column:
    """Return the sorted, comma-separated names of the row-level checks that a row fails."""
    rules = sorted((check.name, check.broken_by) for check in checks if check.broken_by)
    return F.concat_ws(
        ",",
        *(F.when(F.expr(failure_condition), name) for name, failure_condition in rules),
    )
