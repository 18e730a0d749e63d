"""Tests that incremental runs over the changed weeks produce the same results as a full refresh."""

from pyspark.sql import functions as F

from meteoseries import schemas
from meteoseries.operators import suites
from meteoseries.operators.checks import run_checks
from meteoseries.operators.daily import aggregate_daily
from meteoseries.plans import transform
from tests.building import (
    daily_rows,
    day,
    make_dataframe,
    hour,
    payload,
    raw_row,
    weather_body,
)
from tests.comparing import assert_rows_equal
from tests.watching import rewritten


def assert_checks_match_full_scan(warehouse, run):
    daily_tests = suites.daily_tests(run.as_of, suites.FLOAT_TOLERANCE)
    for stage, checks in (
        ("raw", suites.RAW_TESTS_AND_GATE),
        ("staged", suites.HOURLY_TESTS),
        ("daily", daily_tests),
    ):
        recorded_df = (
            run.recorded(warehouse.check_results)
            .filter(F.col("table_name") == stage)
            .drop("table_name")
        )
        checked_locations_df = recorded_df.select("location_id").distinct()
        full_scan_df = run_checks(
            getattr(warehouse, stage).read(), checks, checked_locations_df
        )
        assert_rows_equal(
            recorded_df,
            full_scan_df.join(checked_locations_df, "location_id", "left_semi"),
        )


def test_summary_reflects_appends_upserts_and_emptied_partitions(spark, warehouse):
    staged = warehouse.staged
    total = F.sum("temperature_2m").alias("total")
    summary = warehouse.summary(
        staged, "sums", lambda df: df.groupBy("week").agg(total)
    )

    def make_staged_df(*rows):
        return make_dataframe(spark, rows, schemas.STAGED)

    def assert_sums(*expected):
        for save in (False, True):
            assert sorted(row.total for row in summary.read(save).collect()) == list(
                expected
            )

    assert_sums()
    staged.append(
        make_staged_df(raw_row(day(0), 1.0), raw_row(day(10), 2.0), raw_row(None, 4.0))
    )
    assert_sums(1.0, 2.0, 4.0)
    staged.upsert(make_staged_df(raw_row(day(10), 8.0)))
    assert_sums(1.0, 4.0, 8.0)
    staged.replace(make_staged_df(raw_row(day(0), 16.0)))
    assert_sums(16.0)


def test_rebuild_days_backfills_skipped_location_and_detects_imported_days(
    spark, warehouse
):
    location_1_df, location_2_df = (
        spark.range(loc, loc + 1).toDF("location_id") for loc in (1, 2)
    )
    warehouse.staged.replace(
        make_dataframe(
            spark, [raw_row(day(0)), raw_row(day(-50), location=2)], schemas.STAGED
        )
    )
    transform.rebuild_days(warehouse, location_1_df)
    warehouse.daily.append(make_dataframe(spark, daily_rows([1.0, 2.0]), schemas.DAILY))
    transform.rebuild_days(warehouse, location_1_df)
    assert_rows_equal(
        warehouse.daily.read(),
        aggregate_daily(warehouse.staged.read().filter("location_id = 1")),
    )
    with rewritten(warehouse.daily) as changed_partitions:
        transform.rebuild_days(warehouse, location_2_df)
    assert changed_partitions == [{"2025-01-01"}]
    assert_rows_equal(warehouse.daily.read(), aggregate_daily(warehouse.staged.read()))


def deliver(landing, index):
    landing.deliver(
        make_dataframe(
            landing.spark,
            [payload(index, weather_body([hour(index)], [10.0]))],
            schemas.PAYLOADS,
        )
    )


def get_loaded_payload_ids(warehouse):
    return sorted(row.payload_id for row in warehouse.raw.read().collect())
