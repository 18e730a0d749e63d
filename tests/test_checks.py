"""Passing and failing cases for every data quality check and gate. Each case uses a separate location."""

from datetime import timedelta
from pathlib import Path

import pytest

from meteoseries import schemas
from meteoseries.operators import checks, gates, suites
from meteoseries.schemas import BIGINT, BOOLEAN, DOUBLE, TIME, columns
from tests.building import daily_rows, day, make_dataframe, hour, raw_row
from tests.comparing import assert_rows_equal

DAY = timedelta(days=1)


def locations(spark, count):
    return spark.range(count).toDF("location_id")


@pytest.mark.parametrize(
    ("check", "kind", "cases"),
    [
        (
            checks.not_null("v"),
            DOUBLE,
            [([15.2, 16.1], 0, True), ([1, None, None], 2, False), ([], 0, True)],
        ),
        (
            checks.unique("v"),
            DOUBLE,
            [([1, 2, None, None], 0, True), ([1, 1, 1, 2, 2], 2, False), ([], 0, True)],
        ),
        (
            checks.in_range("v", 0, 100),
            DOUBLE,
            [([0, 100, None], 0, True), ([-0.1, 103], 2, False)],
        ),
        (
            checks.in_range("v", 0, 1, slack=1e-9),
            DOUBLE,
            [([1 + 1e-10], 0, True), ([-1e-8], 1, False)],
        ),
        (
            checks.holds("small", "v < 5"),
            DOUBLE,
            [([4, None], 0, True), ([5], 1, False)],
        ),
        (
            checks.min_rows(2),
            DOUBLE,
            [([None, None], 0, True), ([1], 1, False), ([], 1, False)],
        ),
        (
            checks.mostly_in_range("v", -50, 60, 0.99),
            DOUBLE,
            [
                ([0] * 99 + [61], 1, True),
                ([0] * 98 + [61, None], 1, False),
                ([None], 0, True),
                ([], 0, True),
            ],
        ),
        (
            checks.recency("v", day(5), DAY),
            TIME,
            [
                ([day(4)], 0, True),
                ([hour(95)], 1, False),
                ([day(9)], 0, True),
                ([], 0, True),
            ],
        ),
        (
            checks.recent_data("v", day(5), DAY),
            TIME,
            [
                ([day(4)], 0, True),
                ([day(5)], 0, True),
                ([day(3), day(6)], 1, False),
                ([], 1, False),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_check(spark, check, kind, cases):
    rows = [
        {"location_id": location, "v": value}
        for location, case in enumerate(cases)
        for value in case[0]
    ]
    df = make_dataframe(spark, rows, columns(location_id=BIGINT, v=kind))
    result_df = checks.run_checks(df, [check], locations(spark, len(cases)))
    expected = [
        (location, check.name, len(values), *outcome)
        for location, (values, *outcome) in enumerate(cases)
    ]
    assert_rows_equal(result_df, expected)


def test_suites_declare_35_checks():
    check_suites = suites.RAW_TESTS, suites.HOURLY_TESTS, suites.daily_tests(day(0))
    assert [len({check.name for check in suite}) for suite in check_suites] == [
        3,
        15,
        17,
    ]


def test_tolerance_allows_floating_point_error_in_mean(spark):
    daily_df = make_dataframe(
        spark,
        daily_rows([0.1 * 3 / 3], min_temp_2m=0.1, max_temp_2m=0.1),
        schemas.DAILY,
    )
    for tolerance, should_pass in ((0.0, False), (suites.FLOAT_TOLERANCE, True)):
        result_df = checks.run_checks(daily_df, suites.daily_tests(day(0), tolerance))
        assert (
            result_df.filter("check_name = 'max_ge_avg'").first().passed is should_pass
        )


def test_raw_gate_can_pass_overall_while_one_location_fails(spark):
    rows = [raw_row(hour(0))] * 99 + [raw_row(hour(0), 99.9, location=2)]
    result_df = gates.raw_gate(make_dataframe(spark, rows, schemas.RAW)).select(
        "location_id", "suite", "suite_passed"
    )
    expected = [
        (location, suite, (location, suite) != (2, "basic"))
        for location in (1, 2, None)
        for suite in suites.RAW_GATE_SUITES
    ]
    assert_rows_equal(result_df.distinct(), expected)


def test_freshness_thresholds_are_not_breached_at_boundary(spark):
    status_by_age = {-5: "pass", 6: "pass", 6.5: "warn", 12: "warn", 13: "error"}
    rows = [
        raw_row(hour(-age), location=location)
        for location, age in enumerate(status_by_age)
    ]
    result_df = gates.freshness(
        make_dataframe(spark, rows, schemas.RAW), hour(0), ["raw"], locations(spark, 6)
    )
    assert dict(result_df.select("age_hours", "status").collect()) == status_by_age | {
        None: "error"
    }


def test_label_gate(spark):
    cases = [
        ["rainy"] * 99 + [None],
        ["rainy"] * 29 + [None],
        [],
        ["clear", "mild"],
        ["Clear"],
        [""],
    ]
    rows = [
        {"location_id": location, "label": label}
        for location, labels in enumerate(cases)
        for label in labels
    ]
    result_df = gates.label_gate(
        make_dataframe(spark, rows, schemas.ENRICHED), locations(spark, len(cases))
    )
    assert_rows_equal(
        result_df.select("location_id", "passed"),
        [(location, location == 0) for location in (*range(len(cases)), None)],
    )


def test_mae_gate(spark):
    cases = [
        (True, 3.0, "passed", True, "ERROR"),
        (True, 3.01, "failed", False, "ERROR"),
        (True, None, "skipped", True, "WARN"),
        (False, 9.0, "skipped", True, "WARN"),
    ]
    rows = [{"trained": trained, "mae": mae} for trained, mae, *_ in cases]
    assert_rows_equal(
        gates.mae_gate(
            make_dataframe(spark, rows, columns(trained=BOOLEAN, mae=DOUBLE))
        ),
        cases,
    )
