"""Tests for queries with no SQL equivalent, checked against brute-force references or invariants."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from meteoseries.functions.labels import MODEL_LABELS
from meteoseries.queries import audits, forecasting, labelling, models, staging, streams
from meteoseries.schemas import DAILY_MEASURES, HOURLY_MEASURES
from tests import by_hand
from tests.comparing import assert_rows_equal, connect_duckdb, read_dataset_rows


def test_requests_include_each_day_once_in_descending_order(spark, folder):
    requests = labelling.build_requests(spark, folder).collect()
    expected = {}
    for location, rows in by_hand.group_rows(
        read_dataset_rows(folder, "daily_history"), "location_id"
    ).items():
        rows.sort(key=lambda row: row["day_utc"], reverse=True)
        days = [
            {"day_utc": str(row["day_utc"].date())}
            | {m: row[m] for m in DAILY_MEASURES}
            for row in rows
        ]
        expected |= {
            (location, start // 30): days[start : start + 30]
            for start in range(0, len(days), 30)
        }

    assert sorted(
        (request.location_id, request.batch_no) for request in requests
    ) == sorted(expected)
    for request in requests:
        body, days = (
            by_hand.parse_strict_json(request.body),
            expected[request.location_id, request.batch_no],
        )
        assert (body["temperature"], body["max_tokens"]) == (0.2, 700)
        assert [message["role"] for message in body["messages"]] == ["system", "user"]
        prompt = body["messages"][1]["content"]
        assert json.loads(prompt[prompt.index("[") :]) == days
        assert all(
            term in prompt
            for term in (*MODEL_LABELS, "French", "20 words", "JSON array")
        )
        assert (request.n_rows, request.day_list) == (
            len(days),
            ",".join(day["day_utc"] for day in days),
        )

    request_ids = {request.request_id for request in requests}
    assert len(request_ids) == len(requests)
    assert request_ids == {
        request.request_id
        for request in labelling.build_requests(spark, folder).collect()
    }


def test_run_log_has_one_run_per_model_record(spark, folder):
    log_rows = forecasting.training_run_log(spark, folder).collect()
    expected = []
    for model in (
        connect_duckdb(folder).sql(forecasting.TRAIN_MODELS_SQL).df().itertuples()
    ):
        parameters = {
            "strategy": model.strategy,
            "trained": str(model.trained),
            "required_days": "5",
        }
        metrics = {"available_days": float(model.available_days)}
        parameters |= (
            {"model": "Ridge", "alpha": "1.0", "horizon_days": "1"}
            if model.trained
            else {}
        )
        metrics |= (
            {"mae": model.mae}
            if model.trained
            else {"fallback_temp": model.baseline_temp}
        )
        run_key = (model.location_id, datetime(2025, 3, 1, 2, 15))
        expected += [
            (*run_key, name, value, None) for name, value in parameters.items()
        ]
        expected += [(*run_key, name, None, value) for name, value in metrics.items()]
    assert_rows_equal([row[1:] for row in log_rows], expected)

    runs = {(row.run_id, row.location_id) for row in log_rows}
    assert (
        len(runs)
        == len({run_id for run_id, _ in runs})
        == len({location for _, location in runs})
    )
    assert not {run_id for run_id, _ in runs} & {
        row["run_id"] for row in read_dataset_rows(folder, "run_log")
    }


def test_training_is_requested_once_per_successful_day(spark, folder):
    valid_payloads = [
        row
        for row in read_dataset_rows(folder, "payloads")
        if not by_hand.payload_error(row)
    ]
    triggers = {
        (row["location_id"], str(row["fetched_at"].date()), row["payload_id"])
        for row in valid_payloads
    }
    requests = streams.stream_training_requests(spark, folder).collect()
    assert sorted(request[:2] for request in requests) == sorted(
        {trigger[:2] for trigger in triggers}
    )
    for location, date, key, payload_id in requests:
        assert key == f"training-{date}" and (location, date, payload_id) in triggers


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    staged_pdf = connect_duckdb(folder).sql(staging.LATEST_PER_HOUR_SQL).df()
    rows_by_day = {
        day.to_pydatetime(): rows
        for day, rows in staged_pdf.groupby(staged_pdf.ts_utc.dt.floor("D"))
    }
    profiles = audits.approx_measure_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in profiles) == sorted(
        (d, m) for d in rows_by_day for m in HOURLY_MEASURES
    )
    for profile in profiles:
        column = rows_by_day[profile.day_utc][profile.measure_name]
        values = sorted(column.dropna())
        assert (profile.n_values, profile.n_nulls) == (
            len(values),
            len(column) - len(values),
        )
        for quantile, value in (
            (0.01, profile.p01),
            (0.5, profile.p50),
            (0.99, profile.p99),
        ):
            if not values:
                assert value is None
                continue
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def test_distinct_estimates_are_within_five_percent(spark, folder):
    keys_by_span = {"all": []}
    for row in read_dataset_rows(folder, "raw_hourly"):
        for span in (
            ("all", f"{row['ts_utc']:%Y-%m}", f"{row['ts_utc']:%Y-%m-%d}")
            if row["ts_utc"]
            else ()
        ):
            keys_by_span.setdefault(span, []).append(
                (row["location_id"], row["ts_utc"])
            )
    estimates = audits.approx_distinct_hours(spark, folder).collect()
    assert sorted(estimate.span for estimate in estimates) == sorted(keys_by_span)
    for span, row_count, distinct_hours, distinct_locations in estimates:
        assert row_count == len(keys_by_span[span])
        assert distinct_hours == pytest.approx(
            len(set(keys_by_span[span])), rel=0.05, abs=2
        )
        assert distinct_locations == pytest.approx(
            len(dict(keys_by_span[span])), rel=0.05, abs=2
        )


def test_robust_trend_fit_minimizes_huber_loss(spark, folder):
    series = by_hand.series(read_dataset_rows(folder, "daily_history"))
    targets = {
        location: means[1:]
        for location, (_, means) in series.items()
        if len(means) >= 5
    }
    fits = models.robust_trend_fit(spark, folder).collect()
    assert sorted(fit.location_id for fit in fits) == sorted(targets)
    for fit in fits:
        y = targets[fit.location_id]
        train_size = by_hand.get_training_size(len(y))
        assert fit.trained_points == train_size
        assert fit.loss == pytest.approx(
            by_hand.huber_loss(y[:train_size], fit.coef, fit.intercept), abs=1e-9
        )
        assert fit.loss <= by_hand.min_huber_loss(y[:train_size]) * (1 + 1e-6) + 1e-9
        assert fit.mae == pytest.approx(
            np.abs(y - fit.coef * np.arange(len(y)) - fit.intercept)[train_size:].mean()
        )


def test_seasonal_forecast_matches_reference_ridge_fit(spark, folder):
    def build_features(days):
        years = [(day - datetime(1970, 1, 1)).days / 365.25 for day in days]
        return [
            (t, math.sin(2 * math.pi * t), math.cos(2 * math.pi * t)) for t in years
        ]

    expected = []
    for location, (days, means) in by_hand.series(
        read_dataset_rows(folder, "daily_history")
    ).items():
        if len(days) >= 5:
            train_size = by_hand.get_training_size(len(days))
            eval_model = by_hand.fit_ridge(
                build_features(days[:train_size]), means[:train_size]
            )
            mae = np.abs(
                eval_model(build_features(days[train_size:])) - means[train_size:]
            ).mean()
            forecast_days = [
                days[-1] + timedelta(days=lead_day) for lead_day in range(1, 8)
            ]
            predictions = by_hand.fit_ridge(build_features(days), means)(
                build_features(forecast_days)
            )
            expected += [
                (location, day, prediction, mae)
                for day, prediction in zip(forecast_days, predictions)
            ]
    assert_rows_equal(
        models.seasonal_ridge_forecast(spark, folder), expected, tolerance=1e-7
    )


def test_pooled_model_matches_reference_ridge_fit(spark, folder):
    means = {
        (row["location_id"], row["day_utc"]): row["avg_temp_2m"]
        for row in read_dataset_rows(folder, "daily_history")
        if row["avg_temp_2m"] is not None and -80 <= row["avg_temp_2m"] <= 60
    }
    lags = {
        (loc, day): [means.get((loc, day - timedelta(days=lag))) for lag in (1, 2, 3)]
        for loc, day in means
    }
    complete_keys = [key for key in means if None not in lags[key]]
    train_keys = [key for key in complete_keys if key[1] < datetime(2025, 2, 1)]
    model = train_keys and by_hand.fit_ridge(
        [lags[key] for key in train_keys], [means[key] for key in train_keys]
    )
    expected = [
        (*key, means[key], model(lags[key]), sum(lags[key]) / 3)
        for key in set(complete_keys) - set(train_keys)
    ]
    assert_rows_equal(
        models.pooled_next_day_model(spark, folder), expected, tolerance=1e-7
    )


def test_classifier_labels_all_holdout_examples_and_beats_majority_baseline(
    spark, folder
):
    rows = read_dataset_rows(folder, "enriched_days")
    examples = {
        tuple(row.values())
        for row in rows
        if row["day_utc"] is not None and row["label"] in MODEL_LABELS
    }
    holdout = [
        (example[0], example[1], example[-2])
        for example in examples
        if example[1] >= "2025-02-10"
    ]
    predictions = models.label_classifier(spark, folder).collect()
    assert_rows_equal([row[:3] for row in predictions], holdout)
    assert {row.predicted_label for row in predictions} <= set(MODEL_LABELS)
    if min(len(holdout), len(examples) - len(holdout)) >= 200:
        majority_count = max(Counter(row.label for row in predictions).values())
        assert sum(
            row.label == row.predicted_label for row in predictions
        ) - majority_count >= 0.25 * len(holdout)


def test_clusters_are_compact_and_converged(spark, folder):
    profiles = connect_duckdb(folder).sql(
        """FROM (SELECT location_id, avg(avg_temp_2m), avg(avg_wind_10m), avg(total_precipitation)
            FROM daily_history GROUP BY ALL) WHERE COLUMNS(*) IS NOT NULL"""
    )
    clustered = models.climate_clusters(spark, folder).collect()
    assert_rows_equal([row[:4] for row in clustered], profiles.fetchall())
    by_hand.assert_good_clusters(clustered)
