"""Helpers for applying vectorized functions to size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meteoseries.session import ship_code_with_tasks

# One list or array of values per output column, in schema order.
Columns = Sequence[Sequence]

BATCH_BYTES = 1 << 19


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `sizes` into consecutive slices, each summing to at most `limit` plus its last element."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def split_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    return (
        texts[chunk]
        for chunk in slices_by_size(pc.binary_length(texts).to_numpy(), limit)
    )


def rows_to_columns(rows: Iterable[tuple], n_columns: int) -> Columns:
    return list(zip(*rows)) or [()] * n_columns


def batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that builds a record batch with the given Spark schema from columns."""
    ship_code_with_tasks()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def map_text_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, in batches containing about `batch_bytes` of the text `column`.

    Task memory therefore depends on the longest text rather than on the number of long texts. The column
    must not contain nulls. It may also be an array column, in which case each element counts as one byte.
    """
    build_batch = batch_builder(schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_of = (
                pc.list_value_length
                if pa.types.is_nested(batch[column].type)
                else pc.binary_length
            )
            yield from (
                batch[chunk]
                for chunk in slices_by_size(
                    size_of(batch[column]).to_numpy(), batch_bytes
                )
            )

    return df.mapInArrow(
        lambda batches: map(build_batch, func(split_batches(batches))), schema
    )


def make_text_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable:
    """Create a scalar Arrow UDF that batches like `map_text_batches` but leaves other columns in the JVM."""
    ship_code_with_tasks()

    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(chunk for texts in batches for chunk in split_by_bytes(texts))

    return F.arrow_udf(apply_in_batches, return_type)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group of rows. The caller must ensure that group sizes are bounded."""
    build_batch = batch_builder(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(build_batch(func(group))), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `key`."""
    build_batch = batch_builder(schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(build_batch(func(left, right))), schema
    )
