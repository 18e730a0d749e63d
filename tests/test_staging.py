import pytest
from pyspark.sql import functions as F

from meteoseries import schemas
from meteoseries.operators import profiling, staging
from meteoseries.operators.daily import aggregate_daily
from meteoseries.plans import transform
from meteoseries.queries.staging import latest_per_hour
from meteoseries.sources.datasets import dataset_path
from tests.building import day, make_dataframe, hour, raw_row
from tests.comparing import assert_rows_equal


def temperatures(table):
    return table.read().select("location_id", "ts_utc", "temperature_2m")


def read_daily_means(warehouse):
    return warehouse.daily.read().select("day_utc", "avg_temp_2m")


def test_deduplication_orders_load_ids_numerically_and_row_ids_bytewise(spark):
    rows = [
        raw_row(hour(0), 1.0, load="9"),
        raw_row(hour(0), 2.0, load="10"),
        raw_row(hour(1), 3.0, row_id="9"),
        raw_row(hour(1), 4.0, row_id="10"),
        raw_row(hour(2), 5.0, row_id="a"),
        raw_row(hour(2), 6.0, row_id="Z"),
        raw_row(hour(3), 7.0, load="1"),
        raw_row(hour(3), None, load="2"),
        raw_row(None, 8.0),
    ]
    staged_df = staging.latest_per_hour(
        make_dataframe(spark, rows * 2, schemas.RAW)
    ).select("ts_utc", "temperature_2m")
    assert_rows_equal(
        staged_df, [(hour(0), 2.0), (hour(1), 3.0), (hour(2), 5.0), (hour(3), None)]
    )


def test_stored_column_type_mismatch_raises(spark, tmp_path):
    mismatched_df = make_dataframe(spark, [raw_row(hour(0))], schemas.RAW).withColumn(
        "temperature_2m", F.lit("warm")
    )
    mismatched_df.write.parquet(dataset_path(tmp_path, "raw_hourly"))
    with pytest.raises(Exception, match="temperature_2m"):
        latest_per_hour(spark, str(tmp_path)).collect()


def test_all_null_measure_aggregates_to_null(spark):
    rows = [
        raw_row(hour(offset), value, precipitation=None)
        for offset, value in ((0, 1.0), (5, None), (23, 4.0))
    ]
    assert_rows_equal(
        aggregate_daily(make_dataframe(spark, rows, schemas.STAGED)),
        [(1, day(0), 2.5, 1.0, 4.0, 5.0, None)],
    )


def test_daily_aggregates_are_independent_of_row_order(spark):
    permutations = [0.1, 0.2, 0.3, 0.4], [0.4, 0.3, 0.2, 0.1], [0.2, 0.4, 0.3, 0.1]
    rows = [
        raw_row(hour(offset), value, location=location, precipitation=value)
        for location, values in enumerate(permutations)
        for offset, value in enumerate(values)
    ]
    daily_df = aggregate_daily(
        make_dataframe(spark, rows, schemas.STAGED).coalesce(1)
    ).select("avg_temp_2m", "total_precipitation")
    assert_rows_equal(daily_df, [(0.25, 1.0)] * 3, tolerance=0)


def test_detects_leading_interior_and_trailing_gaps(spark):
    readings = [(0, None), (2, 1.0), (2.5, None), (3, 1.0), (49, 1.0), (51.5, None)]
    rows = [raw_row(hour(offset), value) for offset, value in readings] + [
        raw_row(hour(0), None, location=2)
    ]
    expected = [(1, 0, 1, 2, 1), (1, 4, 48, 45, 3), (1, 50, 51, 2, 1), (2, 0, 0, 1, 1)]
    gaps_df = profiling.temperature_gaps(make_dataframe(spark, rows, schemas.STAGED))
    assert_rows_equal(
        gaps_df,
        [
            (loc, hour(start), hour(end), *counts)
            for loc, start, end, *counts in expected
        ],
    )


def test_refetch_ranges_merge_adjacent_days_and_split_at_max_days(spark):
    gaps = [(1, 3, 4), (1, 9, 9), (1, 47, 47), (1, 72, 240), (2, 23, 24)]
    rows = [
        {"location_id": loc, "gap_start": hour(start), "gap_end": hour(end)}
        for loc, start, end in gaps
    ]
    schema = schemas.columns(
        location_id=schemas.BIGINT, gap_start=schemas.TIME, gap_end=schemas.TIME
    )
    expected = [(1, 0, 1), (1, 3, 5), (1, 6, 8), (1, 9, 10), (2, 0, 1)]
    ranges_df = profiling.refetch_ranges(
        make_dataframe(spark, rows, schema), max_days=3
    )
    assert_rows_equal(
        ranges_df,
        [
            (loc, str(day(start).date()), str(day(end).date()))
            for loc, start, end in expected
        ],
    )
