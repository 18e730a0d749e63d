"""Outlier-robust trend per location, fitted by ridge regression with Huber loss."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoseries.operators.forecasting import (
    TrainingSettings,
    build_lagged_pairs,
    build_series,
)
from meteoseries.session import ship_code_with_tasks

# The loss is quadratic for residuals up to this many degrees, and linear beyond that.
HUBER_DELTA = 3.0

_RELATIVE_GAP = 1e-7
_ABSOLUTE_GAP = 1e-11
_MAX_STEPS = 100_000


def fit_huber_line(
    y: np.ndarray, delta: float, alpha: float
) -> tuple[float, float, float]:
    """Fit a line to `y` at x = 0, 1, 2, ... and return its `coef`, `intercept` and loss.

    Each iteration picks the best of several steps, ranging from a reweighted least-squares (IRLS) step,
    which always descends, to a Newton step, which gives outliers no curvature and is exact once they are
    identified. It stops when the duality gap is within tolerance, or when no step reduces the loss.
    """
    x_mean, y_median = (len(y) - 1) / 2, np.median(y)
    x, y = np.arange(len(y)) - x_mean, y - y_median

    def compute_loss(params: np.ndarray) -> float:
        abs_residuals = np.abs(y - params[0] * x - params[1])
        clipped = np.minimum(abs_residuals, delta)
        return clipped @ (2 * abs_residuals - clipped) + alpha * params[0] ** 2

    def compute_dual_bound(clipped_residuals: np.ndarray) -> float:
        dual_point = clipped_residuals - clipped_residuals.mean()
        dual_point *= delta / max(delta, np.abs(dual_point).max())
        return dual_point @ (2 * y - dual_point) - (dual_point @ x) ** 2 / alpha

    params = np.zeros(2)
    current_loss = compute_loss(params)
    for _ in range(_MAX_STEPS):
        residuals = y - params[0] * x - params[1]
        clipped_residuals = np.clip(residuals, -delta, delta)
        if current_loss - compute_dual_bound(clipped_residuals) <= max(
            _RELATIVE_GAP * current_loss, _ABSOLUTE_GAP
        ):
            break
        descent_direction = np.array(
            [clipped_residuals @ x - alpha * params[0], clipped_residuals.sum()]
        )
        weights = delta / np.maximum(np.abs(residuals), delta)
        candidates = []
        for outlier_scale in (1.0, 1e-1, 1e-3, 1e-9):
            w = np.where(weights < 1, weights * outlier_scale, 1.0)
            hessian = [[w @ x**2 + alpha, w @ x], [w @ x, w.sum()]]
            new_params = params + np.linalg.solve(hessian, descent_direction)
            candidates.append((compute_loss(new_params), new_params))
        best_loss, new_params = min(candidates, key=lambda candidate: candidate[0])
        if not best_loss < current_loss:
            break
        current_loss, params = best_loss, new_params
    else:
        raise ArithmeticError(f"The loss did not settle in {_MAX_STEPS} steps")
    return params[0], params[1] + y_median - params[0] * x_mean, current_loss


def fit_robust_trends(
    daily: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    delta: float = HUBER_DELTA,
) -> DataFrame:
    """Fit a robust line per trainable location, and report its training `loss` and held-out `mae`.

    A series has at most one double per calendar day, so it is collected into an array and fitted
    within a single task. Iterating in Spark would require a pass over all locations per step.
    """
    ship_code_with_tasks()
    alpha = settings.alpha

    @F.pandas_udf("coef double, intercept double, loss double, mae double")
    def fit(targets: pd.Series, training_sizes: pd.Series) -> pd.DataFrame:
        results = []
        for y, train_size in zip(targets, training_sizes):
            coef, intercept, loss = fit_huber_line(y[:train_size], delta, alpha)
            errors = y[train_size:] - coef * np.arange(train_size, len(y)) - intercept
            results.append((coef, intercept, loss, np.abs(errors).mean()))
        return pd.DataFrame(results, columns=["coef", "intercept", "loss", "mae"])

    pairs = build_lagged_pairs(build_series(daily, settings.required_days)).where(
        F.col("x").isNotNull()
    )
    series_by_location = pairs.groupBy("location_id").agg(
        F.count_if("trains").alias("trained_points"),
        F.sort_array(F.collect_list(F.struct("x", "y"))).getField("y").alias("targets"),
    )
    fitted = series_by_location.withColumn("fit", fit("targets", "trained_points"))
    return fitted.select("location_id", "trained_points", "fit.*")
