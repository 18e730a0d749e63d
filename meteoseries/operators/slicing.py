"""Helpers for splitting a table into parts for sequential or parallel processing."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoseries.session import temporary_folder
from meteoseries.sources import files

ROWS_PER_TASK = 1_000_000
# Fewer rows than this aren't worth another task, even if cores are idle.
_MIN_ROWS_PER_TASK = 20_000


def estimate_task_count(rows: DataFrame, growth: int = 1) -> int:
    """Count `rows` and return a task count that keeps tasks within `ROWS_PER_TASK` after a fan-out of `growth`.

    Spark sizes tasks by compressed bytes, which is a poor predictor of the memory a sort or aggregation needs.
    """
    expanded_count = rows.count() * growth
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(expanded_count / ROWS_PER_TASK),
        min(ceil(expanded_count / _MIN_ROWS_PER_TASK), cores),
        1,
    )


def split_into_ordered_slices(
    rows: DataFrame, order: Column, count: int
) -> list[DataFrame]:
    """Split `rows` into about `count` equal slices by ascending `order`, a non-null numeric column.

    Every row is in exactly one slice, and rows with the same `order` value are in the same slice.
    """
    if count <= 1:
        return [rows]
    sort_key = order.cast("double")
    probabilities = [index / count for index in range(1, count)]
    boundaries = rows.select(sort_key.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    ranges = pairwise([-inf, *sorted(set(boundaries)), inf])
    return [rows.filter((sort_key > low) & (sort_key <= high)) for low, high in ranges]


@contextmanager
def in_waves(
    rows: DataFrame, key: str, count: int, size: int
) -> Iterator[Iterable[DataFrame]]:
    """Hash-partition `rows` by `key` into batches of about `size` rows. `count` is the total row count.

    Each batch is first written to its own folder, so that reading one doesn't scan the others.
    """
    if count <= size:
        yield [rows]
        return
    spark = rows.sparkSession
    with temporary_folder(spark) as folder:
        batched = rows.withColumn(
            "wave", F.pmod(F.xxhash64(key), F.lit(ceil(count / size)))
        )
        batched.repartition("wave").write.partitionBy("wave").parquet(folder)
        reader = spark.read.schema(rows.schema)
        yield (
            reader.parquet(f"{folder}/{batch_dir}")
            for batch_dir in files.list_visible_entries(spark, folder)
        )
