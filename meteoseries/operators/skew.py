"""Skew-aware joins and running aggregates that stay parallel when one location holds much of the data.

Daily tables have at most one row per location and day, so they need no skew handling. The number
of raw rows and loads per location is unbounded.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meteoseries.functions.loads import load_number
from meteoseries.functions.times import SECONDS_PER_HOUR
from meteoseries.schemas import HOUR_KEY
from meteoseries.session import materialize, materialize_with_aggregates

HOT_KEY_ROW_THRESHOLD = 500_000
MAX_BROADCAST_ROWS = 1_000_000
_MAX_LISTED_KEYS = 100
# Each hot key is stored as just two numbers. Reaching this many hot keys takes 10^13 rows.
_MAX_BROADCAST_HOT_KEYS = 20_000_000


def _find_hot_keys(
    df: DataFrame, key: Column, hot_key_threshold: int
) -> DataFrame | None:
    """Return each `_key` with more than `hot_key_threshold` rows and its number of `_salts`, or None if none exist.

    If there are too many hot keys to broadcast, Spark's adaptive skew join splits the skewed partitions.
    """
    salt_counts = df.groupBy(key.alias("_key")).agg(
        F.ceil(F.count("*") / hot_key_threshold).alias("_salts")
    )
    hot_keys, hot_key_count = materialize_with_aggregates(
        salt_counts.filter("_salts > 1"), F.count("*")
    )
    if not hot_key_count:
        return None
    return (
        F.broadcast(hot_keys) if hot_key_count <= _MAX_BROADCAST_HOT_KEYS else hot_keys
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that both sides are shuffled regardless of Spark's size estimates.

    The estimates are based on compressed file sizes, and shrink further after parsing JSON or exploding an array.
    """
    return df.hint("merge")


class Lookup:
    """A narrow lookup table, keyed by location or load, for joining to a much larger, skewed table.

    The table is materialized and counted once. Up to `max_broadcast_rows` rows it is broadcast, which
    avoids shuffling the large table. Above that, each hot key is salted in proportion to its row count.
    The extra aggregates in `also` are computed with the count, and their results are stored in `values`.
    """

    def __init__(
        self,
        df: DataFrame,
        on: Sequence[str],
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
        hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
        also: Sequence[Column] = (),
    ):
        self.rows, self.size, *self.values = materialize_with_aggregates(
            df, F.count("*"), *also
        )
        self.on = list(on)
        self.max_broadcast_rows = max_broadcast_rows
        self.busy_rows = hot_key_threshold

    def onto(self, large_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `large_df` to the lookup table. `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        if self.size <= self.max_broadcast_rows:
            return large_df.join(F.broadcast(self.rows), self.on, how)
        salted_df, replicated_lookup = self.salted_sides(large_df)
        return salted_df.join(replicated_lookup, [*self.on, "_salt"], how).drop("_salt")

    def narrow(self, large_df: DataFrame) -> DataFrame:
        """Filter `large_df` to the lookup's keys. Small key sets use an IN filter so Parquet can skip pages."""
        if len(self.on) == 1 and self.size <= _MAX_LISTED_KEYS:
            return large_df.filter(
                F.col(*self.on).isin(
                    [key for (key,) in self.rows.select(*self.on).collect()]
                )
            )
        return self.onto(large_df, "left_semi")

    def salted_sides(self, large_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return `large_df` with a `_salt` column, and the lookup rows replicated once per salt of their key.

        Only hot keys have more than one salt. The salt is derived from the partition id: hashing the values
        would give duplicate rows the same salt, and a random salt would change when a task is retried.
        """
        key_hash = F.xxhash64(*self.on)
        hot_keys = _find_hot_keys(large_df, key_hash, self.busy_rows)
        if hot_keys is None:
            return large_df.withColumn("_salt", F.lit(0)), self.rows.withColumn(
                "_salt", F.lit(0)
            )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(hot_keys, key_hash == F.col("_key"), "left")
                .withColumn("_salt", salt)
                .drop(*hot_keys.columns)
            )

        num_salts = F.coalesce("_salts", F.lit(1))
        salted_df = add_salt(
            large_df.withColumn("_salt", F.spark_partition_id()),
            F.col("_salt") % num_salts,
        )
        return salted_df, add_salt(
            self.rows, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop exact duplicates from a wide DataFrame. Only rows with a repeated id are shuffled."""
    duplicate_counts = (
        df.groupBy(id_column).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    return drop_counted_duplicates(
        Lookup(duplicate_counts, [id_column]).onto(df, "left")
    )


def drop_counted_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_by_id`, using an existing `copies` count in which null means one."""
    is_duplicate = F.coalesce("copies", F.lit(1)) > 1
    return (
        df.filter(~is_duplicate)
        .union(df.filter(is_duplicate).distinct())
        .drop("copies")
    )


def split_skewed_hours(
    raw: DataFrame, hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD
) -> tuple[DataFrame, DataFrame | None]:
    """Split `raw` into hours small enough for a window function and skewed hours (None if there are none)."""
    key_hash = F.xxhash64(*HOUR_KEY)
    hot_keys = _find_hot_keys(raw, key_hash, hot_key_threshold)
    if hot_keys is None:
        return raw, None
    return raw.join(hot_keys, key_hash == F.col("_key"), "left_anti"), raw.join(
        hot_keys, key_hash == F.col("_key"), "left_semi"
    )


def add_prior_load_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add the named running sums and maxima over the prior loads in each row's group.

    `df` has one row per `keys` and `load_id`. With no prior loads, a sum is 0 and a maximum is null.
    `start` has one row per `keys`, with initial values from before these loads for any of the aggregates.

    A plain window would sort a whole group in one task. Load ids are in seconds, so loads are bucketed
    into one-hour blocks that are scanned independently, and only one total per block is carried forward.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_specs = [(name, F.sum, value) for name, value in sums.items()]
    agg_specs += [(name, F.max, value) for name, value in maxima.items()]

    def build_prior_window(
        partition_by: Sequence[str], order_by: Column | str
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    blocks = materialize(df).withColumn(
        "_block", F.floor(load_number() / SECONDS_PER_HOUR)
    )
    block_key = [*keys, "_block"]
    prior_rows = build_prior_window(block_key, load_number())
    prior_blocks = build_prior_window(keys, "_block")
    block_totals = blocks.groupBy(*block_key).agg(
        *(agg_fn(value).alias(name) for name, agg_fn, value in agg_specs)
    )
    if start is not None:
        # The initial values have a null `_block`, so they sort first.
        block_totals = block_totals.unionByName(start, allowMissingColumns=True)
    prior_totals = F.struct(
        *(agg_fn(name).over(prior_blocks).alias(name) for name, agg_fn, _ in agg_specs)
    )
    combined = {
        name: F.zeroifnull(name) + F.zeroifnull(f"_carried.{name}") for name in sums
    }
    combined |= {name: F.greatest(name, f"_carried.{name}") for name in maxima}
    return (
        blocks.withColumns(
            {name: agg_fn(value).over(prior_rows) for name, agg_fn, value in agg_specs}
        )
        .join(
            block_totals.select(*block_key, prior_totals.alias("_carried")), block_key
        )
        .withColumns(combined)
        .drop("_block", "_carried")
    )
