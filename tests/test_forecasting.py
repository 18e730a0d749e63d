from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteoseries import schemas
from meteoseries.operators import clusters, evaluation, forecasting
from meteoseries.operators.forecasting import TrainingSettings
from meteoseries.operators.robust import fit_huber_line
from tests import by_hand, odd_data
from tests.building import daily_rows, day, make_dataframe
from tests.comparing import assert_rows_equal

TEN_DAYS = [10.0, 12.0, 11.0, 15.0, 14.0, 18.0, 17.0, 21.0, 20.0, 24.0]


def daily(spark, *histories):
    rows = [
        row
        for location, means in enumerate(histories)
        for row in daily_rows(means, location)
    ]
    return make_dataframe(spark, rows, schemas.DAILY)


def test_train_and_forecast_on_ten_day_history(spark):
    models_df = forecasting.train(daily(spark, TEN_DAYS))
    fit_df = models_df.select(
        "trained_points", "test_points", "coef", "intercept", "mae"
    )
    assert_rows_equal(fit_df, [(7, 2, 42 / 29, 11.083744, 1.275862)], tolerance=1e-6)

    predictions = [
        24.118227,
        25.566502,
        27.014778,
        28.463054,
        29.911330,
        31.359606,
        32.807882,
        34.256158,
    ]
    expected = [
        (day(9 + lead_day), predictions[lead_day], predictions[lead_day - 1])
        for lead_day in range(1, 8)
    ]
    forecast_df = forecasting.forecast(models_df).select(
        "forecast_day_utc", "pred_avg_temp_2m", "aligned_pred"
    )
    assert_rows_equal(forecast_df, expected, tolerance=1e-6)


def test_training_skips_null_days(spark):
    with_nulls = [None, *TEN_DAYS[:4], None, None, *TEN_DAYS[4:], None]
    complete_model, gapped_model = sorted(
        forecasting.train(daily(spark, TEN_DAYS, with_nulls)).collect()
    )
    assert_rows_equal([gapped_model[1:-1]], [complete_model[1:-1]])
    assert gapped_model.last_day == day(12)


def test_short_histories_fall_back_to_naive_baseline(spark):
    histories = [None], [10.0, 14.0], [10.0, 14.0, 18.0, 22.0], [1.0] * 5
    models_df = forecasting.train(
        daily(spark, *histories), spark.range(5).toDF("location_id")
    )
    expected = [
        (0, "naive_recent_average", 20.0, 20.0, None, 0, 0),
        (1, "naive_recent_average", 14.0, 14.0, None, 0, 0),
        (2, "naive_recent_average", 18.0, 18.0, None, 0, 0),
        (3, "ridge_linear", None, 1.0, 0.0, 3, 1),
        (4, "naive_recent_average", 20.0, 20.0, None, 0, 0),
    ]
    columns = (
        "location_id",
        "strategy",
        "baseline_temp",
        "intercept",
        "mae",
        "trained_points",
        "test_points",
    )
    assert_rows_equal(models_df.select(*columns), expected)
    assert_rows_equal(
        forecasting.forecast(models_df).groupBy("location_id").count(),
        [(1, 7), (2, 7), (3, 7)],
    )


def test_required_days_must_be_at_least_three(spark):
    models_df = forecasting.train(
        daily(spark, [1.0, 2.0, 4.0]), settings=TrainingSettings(required_days=3)
    )
    assert_rows_equal(
        models_df.select("trained", "coef", "intercept", "mae"), [(True, 0.0, 2.0, 2.0)]
    )
    with pytest.raises(ValueError):
        TrainingSettings(required_days=2)


def test_rolling_backtest_matches_daily_retraining(spark):
    rows = odd_data.generate_datasets()["daily_history"]
    errors = defaultdict(list)
    for location, (days, means) in by_hand.series(rows).items():
        actual_by_day = dict(zip(days, means))
        for n in range(5, len(days) + 1):
            train_size = by_hand.get_training_size(n - 1)
            model = by_hand.fit_ridge(
                [[x] for x in range(train_size)], means[1 : train_size + 1]
            )
            for lead in range(1, 8):
                if (
                    actual := actual_by_day.get(days[n - 1] + timedelta(days=lead))
                ) is not None:
                    errors[location, lead].append(
                        (
                            model([n + lead - 1]) - actual,
                            means[n - 3 : n].mean() - actual,
                        )
                    )
    expected = [
        (*key, len(pairs), *np.abs(pairs).mean(axis=0)) for key, pairs in errors.items()
    ]
    assert_rows_equal(
        evaluation.rolling_backtest(make_dataframe(spark, rows, schemas.DAILY)),
        expected,
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-40, 40) | st.sampled_from([-999.0, 99.9, 1e6]),
        min_size=3,
        max_size=40,
    )
)
def test_huber_fit_minimizes_loss(values):
    y = np.array(values)
    coef, intercept, loss = fit_huber_line(y, delta=3.0, alpha=1.0)
    assert loss == pytest.approx(
        by_hand.huber_loss(y, coef, intercept), rel=1e-12, abs=1e-9
    )
    assert loss <= by_hand.min_huber_loss(y) * (1 + 1e-6) + 1e-9


@pytest.mark.parametrize(
    "temperatures", [[5.0], [0.1] * 12, [1.0, 2.0], [1.0, 1.0, 9.0, 9.0, 30.0] * 4]
)
def test_clustering_handles_few_distinct_profiles(spark, temperatures):
    rows = [
        row
        for location, mean in enumerate(temperatures)
        for row in daily_rows(
            [mean] * (location + 1), location, avg_wind_10m=0.1, total_precipitation=0.0
        )
    ]
    clustered = clusters.climate_clusters(
        make_dataframe(spark, rows, schemas.DAILY)
    ).collect()
    by_hand.assert_good_clusters(clustered)
    assert len(
        {(temperatures[row.location_id], row.cluster_id) for row in clustered}
    ) == len(set(temperatures))


def test_prediction_intervals_reach_nominal_coverage_on_holdout(spark):
    means = np.random.default_rng(1).normal(15, 2, size=(100, 127))
    intervals = evaluation.forecast_intervals(
        daily(spark, *means[:, :120].tolist())
    ).collect()
    covered = [
        row.low_temp <= means[row.location_id, 119 + row.lead_day] <= row.high_temp
        for row in intervals
    ]
    assert len(covered) == 700 and np.mean(covered) == pytest.approx(
        evaluation.COVERAGE, abs=0.05
    )


def test_forecast_days_with_backtest_errors_have_intervals(spark):
    intervals_df = evaluation.forecast_intervals(daily(spark, TEN_DAYS, [4.0]))
    actual_df = intervals_df.selectExpr("scored", "low_temp <= high_temp")
    assert_rows_equal(
        actual_df, [(count, True) for count in (5, 4, 3, 2, 1)] + [(0, None)] * 9
    )


def test_clustering_raises_when_not_converged(spark):
    means = np.random.default_rng(1).normal(15, 5, size=200).tolist()
    rows = [
        daily_rows([mean], loc, avg_wind_10m=1.0, total_precipitation=0.0)[0]
        for loc, mean in enumerate(means)
    ]
    with pytest.raises(RuntimeError, match="settled"):
        clusters.climate_clusters(
            make_dataframe(spark, rows, schemas.DAILY), max_steps=1
        )
