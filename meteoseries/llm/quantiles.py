"""Mergeable quantile sketches stored as DataFrame rows (based on DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose boundaries grow geometrically. Sketches merge by summing counts,
so they are independent of row order and partitioning, and sketches from different days or sources
can be saved and merged later. A sketch of values up to 10^9 has under 2,000 rows.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Smaller values are treated as zero and counted in the null bucket.
_MIN_INDEXABLE_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sketch `value_col` as rows of `keys`, `bucket` and `count`. Values must be non-negative; nulls are ignored."""
    bucket = F.when(
        F.col(value_col) >= _MIN_INDEXABLE_VALUE,
        F.ceil(F.log(value_col) / log(_BUCKET_GROWTH_FACTOR)),
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `sketches` into one sketch per `keys` group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the `total` count and each named quantile per `keys` group, accurate to `RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    cumulative_counts = merge(sketches, keys).withColumns(
        {
            "total": F.sum("count").over(window),
            "so_far": F.sum("count").over(window.orderBy("bucket")),
        }
    )
    bucket_value = F.coalesce(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    candidates = {
        name: F.when(F.col("so_far") >= p * F.col("total"), bucket_value)
        for name, p in probabilities.items()
    }
    return cumulative_counts.groupBy(*keys, "total").agg(
        *(F.min(column).alias(name) for name, column in candidates.items())
    )
