"""Tests for broadcasts, shuffles and per-task data volume. All API and model responses are synthetic."""

from dataclasses import replace

from meteoseries import schemas
from meteoseries.operators import evaluation, slicing
from meteoseries.plans import transform
from meteoseries.queries import labelling
from meteoseries.sources import tables
from meteoseries.streaming import ingestion
from tests.building import (
    chat_body,
    daily_rows,
    day,
    make_dataframe,
    raw_row,
    reply,
    write_datasets,
)
from tests.comparing import assert_rows_equal
from tests.watching import get_executed_plan, watched_plans


def test_full_history_labels_are_not_broadcast(spark, tmp_path):
    labelled_df = labelling.call_model(
        spark, write_datasets(tmp_path, daily_history=daily_rows([None] + [10.0] * 30))
    )
    assert "Broadcast" not in get_executed_plan(labelled_df)
    assert_rows_equal(
        labelled_df.select("batch_no", "label", "failed"),
        [(0, "clear", False)] * 30 + [(1, None, True)],
    )


def count_shuffles_per_write(table, plans):
    return [plan.count(" Exchange ") for path, plan in plans if path == table.path]


def test_copy_periods_syncs_only_requested_partitions_including_deletions(
    spark, warehouse
):
    source = warehouse.staged
    target = replace(warehouse.staged, path=f"{warehouse.root}/copy")
    source.replace(
        make_dataframe(
            spark, [raw_row(day(offset), 1.0) for offset in range(3)], schemas.STAGED
        )
    )
    days = sorted(source.stamps())
    target.copy_periods(source, set(days))
    source.replace(
        make_dataframe(
            spark, [raw_row(day(offset), 2.0) for offset in range(2)], schemas.STAGED
        )
    )
    target.copy_periods(source, set(days[1:]))
    assert_rows_equal(
        target.read().select("ts_utc", "temperature_2m"), [(day(0), 1.0), (day(1), 2.0)]
    )


def test_resumed_job_does_not_broadcast_requests_or_responses(spark, tmp_path):
    history_rows = daily_rows([10.0]) + daily_rows([10.0], location=2)
    saved_replies = [reply(7, chat_body('[{"label": "clear"}]'))]
    data_dir = write_datasets(
        tmp_path, daily_history=history_rows, model_replies=saved_replies
    )
    with watched_plans() as plans:
        resumed_df = labelling.resume_enrichment_job(spark, data_dir)
    assert not [
        plan
        for path, plan in plans
        if path is None and "Broadcast" in plan and "batch_no" in plan
    ]
    assert_rows_equal(
        resumed_df.select("location_id", "reply_id", "new_calls"),
        [(1, 7, 0), (2, None, 1)],
    )


def test_backtest_errors_uses_one_shuffle_and_no_join(spark):
    errors_df = evaluation.backtest_errors(
        make_dataframe(
            spark, daily_rows([0.0, 1.0, 2.0, 3.0, 4.0, None, 9.0]), schemas.DAILY
        )
    )
    plan = get_executed_plan(errors_df.groupBy("location_id", "lead_day").count())
    assert plan.count("Exchange") == 1 and "Join" not in plan
    # The three training pairs fit y = 2/3 x + 4/3, evaluated at x = 6. The last three daily means average 3.
    assert_rows_equal(errors_df, [(1, 2, 16 / 3 - 9, 3.0 - 9)])


def test_large_upsert_shuffles_once_and_handles_null_and_duplicate_keys_like_small_upsert(
    spark, warehouse, monkeypatch
):
    def make_staged_df(*rows):
        return make_dataframe(
            spark,
            [raw_row(ts, value, location=location) for location, ts, value in rows],
            schemas.STAGED,
        )

    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(slicing, "ROWS_PER_TASK", 3)
    unchanged_rows = [
        (2, day(0), 1.0),
        (2, day(0), 1.0),
        (2, None, 2.0),
        (1, day(1), 3.0),
    ]
    upsert_rows = [
        (1, day(0), None),
        (1, None, 4.0),
        (3, day(5), 5.0),
        (3, day(5), 6.0),
    ]
    warehouse.staged.append(
        make_staged_df(
            *unchanged_rows, (1, day(0), 7.0), (1, day(0), 8.0), (1, None, 9.0)
        )
    )
    with watched_plans() as plans:
        warehouse.staged.upsert(make_staged_df(*upsert_rows))
    assert [
        plan.count("Exchange") for path, plan in plans if path == warehouse.staged.path
    ] == [1]
    assert_rows_equal(
        warehouse.staged.read().select(*schemas.HOUR_KEY, "temperature_2m"),
        unchanged_rows + upsert_rows,
    )


def test_streaming_profile_preaggregates_by_day_before_collecting_days(spark):
    rows = [
        raw_row(day(0)),
        raw_row(day(0), None),
        raw_row(day(2), 99.0),
        raw_row(None),
    ]
    profile_df = ingestion._profile_raw(
        make_dataframe(spark, rows, schemas.RAW), "location_id"
    )
    first_aggregation = [
        line
        for line in get_executed_plan(profile_df).splitlines()
        if "Aggregate" in line
    ][-1]
    assert "collect_" not in first_aggregation
    assert_rows_equal(profile_df, [(1, 4, 1, 1, 1, day(2), [20_148, 20_150])])
