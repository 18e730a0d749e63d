"""Ridge regression as aggregate expressions, so that one `groupBy` fits any number of models.

The L2 penalty is `alpha` times the sum of the squared slopes. The intercept is not penalised, and
features are not scaled.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def simple_regression_stats(
    x: Column, y: Column, over: WindowSpec | None = None
) -> Column:
    """Compute sufficient statistics for simple linear regression over rows where `x` and `y` are both non-null."""
    aggregates = {
        "sxy": F.regr_sxy,
        "sxx": F.regr_sxx,
        "mean_x": F.regr_avgx,
        "mean_y": F.regr_avgy,
    }
    return F.struct(
        *(
            (agg_func(y, x).over(over) if over else agg_func(y, x)).alias(name)
            for name, agg_func in aggregates.items()
        )
    )


def fit_simple_ridge(stats: Column, alpha: Column | float) -> dict[str, Column]:
    """Fit a model from `simple_regression_stats` and return its `coef` and `intercept` columns."""
    coef = F.try_divide(stats["sxy"], stats["sxx"] + alpha)
    return {"coef": coef, "intercept": stats["mean_y"] - coef * stats["mean_x"]}


def predict_simple_ridge(x: Column) -> Column:
    """Predict the target for `x` using the row's `coef` and `intercept`."""
    return F.col("coef") * x + F.col("intercept")


def multiple_regression_stats(
    features: Sequence[Column], target: Column, where: Column | None = None
) -> Column:
    """Compute means and centred cross-products of the features and target (last) over rows matching `where`."""
    values = [
        value if where is None else F.when(where, value)
        for value in (*features, target)
    ]
    count = F.count(values[-1])
    cross_products = {
        (i, j): F.covar_pop(values[i], values[j]) * count
        for i, j in combinations_with_replacement(range(len(values)), 2)
    }
    matrix = [
        [cross_products[min(i, j), max(i, j)] for j in range(len(values))]
        for i in range(len(features))
    ]
    return F.struct(
        F.array(*map(F.avg, values)).alias("means"),
        F.array(*(F.array(*row) for row in matrix)).alias("products"),
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    if len(matrix) == 1:
        return matrix[0][0]
    terms = [
        (-1) ** j * entry * _determinant([row[:j] + row[j + 1 :] for row in matrix[1:]])
        for j, entry in enumerate(matrix[0])
    ]
    return sum(terms[1:], terms[0])


def fit_multiple_ridge(stats: Column, n_features: int, alpha: float) -> Column:
    """Fit a model from `multiple_regression_stats` and return a struct of `slopes` and `intercept`.

    Both are null if no rows were aggregated. The normal equations are solved by Cramer's rule,
    which is suitable for a small number of features.
    """
    indices = range(n_features)
    lhs = [
        [stats["products"][i][j] + (alpha if i == j else 0.0) for j in indices]
        for i in indices
    ]
    rhs = [stats["products"][i][n_features] for i in indices]
    determinant = _determinant(lhs)
    slopes = [
        F.try_divide(
            _determinant([[*row[:j], b, *row[j + 1 :]] for row, b in zip(lhs, rhs)]),
            determinant,
        )
        for j in indices
    ]
    intercept = stats["means"][n_features] - sum(
        slopes[j] * stats["means"][j] for j in indices
    )
    return F.struct(F.array(*slopes).alias("slopes"), intercept.alias("intercept"))


def predict_multiple_ridge(model: Column, features: Sequence[Column]) -> Column:
    """Predict the target for `features` using a model from `fit_multiple_ridge`."""
    return sum(
        (model["slopes"][j] * feature for j, feature in enumerate(features)),
        model["intercept"],
    )
