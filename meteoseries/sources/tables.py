"""Parquet tables with a declared schema that support append, upsert and replace.

Partitioned tables are updated with Spark's dynamic partition overwrite, which commits partitions
only after every task has succeeded, so a failed job leaves existing rows intact. The commit itself
is not atomic, so each table must have only one writer at a time.
"""

import secrets
from collections.abc import Callable, Iterable, Set
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteoseries.functions.times import (
    EPOCH,
    timestamp_literal,
    is_in_epoch_days,
    add_days,
)
from meteoseries.operators.changes import get_changed_rows, get_upsert_rows
from meteoseries.operators.skew import MAX_BROADCAST_ROWS, Lookup
from meteoseries.operators.slicing import estimate_task_count
from meteoseries.schemas import columns
from meteoseries.session import collect_aggregates, materialize_with_aggregates
from meteoseries.sources import files
from meteoseries.sources.columns import validate_schema
from meteoseries.sources.partitioning import (
    NULL_PARTITION,
    Day,
    Partitioning,
    first_day,
    period_start,
)

# Spark splits input by bytes, so cap the rows per file to keep highly compressed data from overloading one task.
_MAX_ROWS_PER_FILE = 2_000_000
# A task that writes to more partitions than this falls back to sorting its remaining rows by partition.
_MAX_OPEN_FILES = 64


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def names_to_dataframe(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Return one row per name in a single partition, without a Python task. Names must not contain commas."""
    return spark.sql(
        f"SELECT explode(split(:names, ',')) AS {column}", {"names": ",".join(names)}
    )


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join `df` with `keys_df` on all columns of `keys_df`, treating nulls as equal."""
    join_conditions = [
        F.col(f"kept.{name}").eqNullSafe(F.col(f"gone.{name}"))
        for name in keys_df.columns
    ]
    return df.alias("kept").join(keys_df.alias("gone"), join_conditions, "left_anti")


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. Every write must have exactly the columns of `schema`.

    `key` identifies a row for `append_missing` and `upsert`, which also require a `partitioning`.
    A table that doesn't exist yet reads as empty, except for a `read_only` table, which must exist.
    The partition column is a storage detail and is omitted from reads unless requested.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    read_only: bool = False

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return self.read_only or bool(files.list_visible_entries(self.spark, self.path))

    def stored_schema(self) -> StructType:
        """Return the schema of the stored files, which may differ from the declared schema."""
        sample_file = files.find_first_file(self.spark, self.path)
        return (
            files.read_parquet_schema(self.spark, sample_file)
            if sample_file
            else self.schema
        )

    def stamps(self) -> dict[Day, str]:
        """Map each time partition's first day to a fingerprint that changes on every write to that partition."""
        return {
            first_day(partition): self._stamp(partition)
            for partition in self._own_entries()
        }

    def read(self) -> DataFrame:
        return (
            self._scan().select(*self.schema.names)
            if self.exists()
            else self._no_rows()
        )

    def read_between(
        self, time: str, start: datetime, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows whose `time` column is between `start` (inclusive) and `end` (exclusive)."""
        if not self.exists():
            return self._no_rows()
        conditions = [F.col(time) >= timestamp_literal(start)] + (
            [F.col(time) < timestamp_literal(end)] if end else []
        )
        layout = self.partitioning
        if layout and layout.source == time:
            conditions.append(
                F.col(layout.name) >= layout.formula(timestamp_literal(start))
            )
            conditions += (
                [F.col(layout.name) <= layout.formula(timestamp_literal(end))]
                if end
                else []
            )
        return self._scan().filter(reduce(and_, conditions)).select(*self.schema.names)

    def read_days(self, days: Set[Day]) -> DataFrame:
        """Read only the given days from a time-partitioned table, pruning all other partitions."""
        layout = self.partitioning
        period_starts = {period_start(layout.period, day) for day in days}
        df = self.read_periods(period_starts)
        if layout.period == "day" or not days:
            return df
        if None not in days:
            # Unlike the list of days, a range predicate lets Parquet skip files using their statistics.
            df = df.filter(
                F.col(layout.source) >= add_days(timestamp_literal(EPOCH), min(days))
            )
        return df.filter(is_in_epoch_days(layout.source, days))

    def read_periods(
        self, period_starts: Set[Day], with_folder_as: str | None = None
    ) -> DataFrame:
        """Read the partitions that start on the given days; see `read_folders`."""
        partitions = {
            partition
            for partition in self._own_entries()
            if first_day(partition) in period_starts
        }
        return self.read_folders(partitions, with_folder_as)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` belong to, without listing files in other partitions."""
        if self.partitioning is None or not self.exists():
            return self.read()
        return self.read_folders(self._folders_of(df))

    def read_folders(
        self, partitions: set[str], with_folder_as: str | None = None
    ) -> DataFrame:
        """Read the given partitions, identified by `folder_name`, or all rows if the table is unpartitioned.

        `with_folder_as` includes the partition column under that name, which is cheaper than recomputing it.
        """
        layout = self.partitioning
        if layout is None:
            return self.read()
        paths = [
            f"{self.path}/{partition}"
            for partition in sorted(partitions & self._own_entries())
        ]
        df = (
            self._scan(*paths)
            if paths
            else self._no_rows().withColumn(layout.name, layout.folder())
        )
        return (
            df.withColumnRenamed(layout.name, with_folder_as)
            if with_folder_as
            else df.drop(layout.name)
        )

    def folder_name(self) -> Column:
        """Return an expression for each row's partition directory name."""
        partition_value = F.coalesce(
            self.partitioning.folder().cast("string"), F.lit(NULL_PARTITION)
        )
        return F.concat(F.lit(f"{self.partitioning.name}="), partition_value)

    def create(self) -> None:
        """Create an empty table with the declared schema if it doesn't exist."""
        if not self.exists():
            partition = (
                f"{self.partitioning.name}={NULL_PARTITION}"
                if self.partitioning
                else ""
            )
            self._no_rows().write.mode("append").parquet(f"{self.path}/{partition}")

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append `df`. If `rebalance` is false, rows are written without a shuffle."""
        self._check_increment(df)
        self._write(df, "append", rebalance)

    def append_missing(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append only the rows whose key isn't already stored, making the write idempotent."""
        if self.exists():
            df, partitions, _ = self._increment(df)
            df = null_safe_anti_join(
                df, self.read_folders(partitions).select(*self.key)
            )
        self.append(df, rebalance)

    def replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table with `df`. Only a partitioned table can be rebuilt from its own rows."""
        validate_schema(self.path, self.schema, df.schema)
        existing_entries = self._own_entries()
        self._overwrite(df, existing_entries if self.partitioning else (), rebalance)

    def replace_near(self, df: DataFrame, near: DataFrame) -> None:
        """Overwrite the partitions covered by either `df` or `near` with the rows of `df`."""
        self._check_increment(df)
        self._overwrite(
            df,
            replacing=(
                () if near is df else self._folders_of(near) & self._own_entries()
            ),
        )

    def copy_periods(self, source: "Table", period_starts: Set[Day]) -> None:
        """Overwrite the partitions starting on the given days from `source`, which must be partitioned the same way."""
        existing_partitions = {
            partition
            for partition in self._own_entries()
            if first_day(partition) in period_starts
        }
        source_df = source.read_periods(period_starts)
        self._check_increment(source_df)
        self._overwrite(source_df, existing_partitions, rebalance=False)

    def replace_locations(self, df: DataFrame, locations: DataFrame) -> None:
        """Delete all stored rows for `locations` and insert `df`.

        If the table is bucketed by location, only their buckets are rewritten. With no locations, nothing is rewritten.
        """
        if not self.exists():
            self.append(df)
            return
        df, partitions, _ = self._increment(df)
        to_delete = Lookup(locations.select("location_id"), ["location_id"])
        if to_delete.size:
            is_bucketed = self.partitioning.source == "location_id"
            partitions |= self._folders_of(
                to_delete.rows
                if is_bucketed
                else to_delete.onto(self.read(), "left_semi")
            )
        self._merge(
            df, partitions, lambda stored_df: to_delete.onto(stored_df, "left_anti")
        )

    def upsert(self, df: DataFrame, removing: DataFrame | None = None) -> None:
        """Delete the stored rows whose key is in `removing` (default: `df`), then insert `df`.

        Only the partitions covered by either DataFrame are read and rewritten.
        """
        if not self.exists():
            self.append(df)
            return
        df, partitions, row_count = self._increment(df)
        if removing is not None:
            self._merge(
                df,
                partitions | self._folders_of(removing),
                lambda stored_df: null_safe_anti_join(stored_df, removing),
            )
        elif row_count > MAX_BROADCAST_ROWS and self.partitioning.source in self.key:
            self._merge_many(df, partitions)
        else:
            self._merge(
                df,
                partitions,
                lambda stored_df: null_safe_anti_join(
                    stored_df, self._keys(df, row_count)
                ),
            )

    def upsert_changed(self, df: DataFrame) -> None:
        """Upsert only the new or changed rows of `df`, which must have unique keys."""
        if self.exists():
            self._check_increment(df)
            df, partitions, _ = self._increment(df)
            df = get_changed_rows(df, self.read_folders(partitions), self.key)
        self.upsert(df)

    def apply(self, changes: DataFrame) -> None:
        """Apply a change set from `operators.changes`, rewriting only the affected partitions."""
        if self.exists():
            changes, partitions, row_count = self._increment(changes)
            keys_df = self._keys(changes, row_count)
            self._merge(
                get_upsert_rows(changes),
                partitions,
                lambda stored_df: null_safe_anti_join(stored_df, keys_df),
            )
        else:
            self.append(get_upsert_rows(changes))

    def truncate(self) -> None:
        self.replace(self._no_rows())

    def _merge(
        self,
        df: DataFrame,
        partitions: set[str],
        filter_stored: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite `partitions` with the union of `df` and the stored rows retained by `filter_stored`."""
        self._check_increment(df)
        if partitions:
            self._overwrite(
                filter_stored(self.read_folders(partitions)).unionByName(df),
                partitions & self._own_entries(),
            )

    def _merge_many(self, df: DataFrame, partitions: set[str]) -> None:
        """Upsert a DataFrame too large to broadcast. One shuffle both co-locates keys and clusters the output files."""
        self._check_increment(df)
        stored_df = self.read_folders(partitions).withColumn("_new", F.lit(False))
        combined = stored_df.unionByName(df.withColumn("_new", F.lit(True))).withColumn(
            "_in", self.partitioning.folder()
        )
        is_replaced = F.max("_new").over(Window.partitionBy(*self.key, "_in"))
        merged = combined.repartitionByRange(
            estimate_task_count(combined), "_in", *self.key
        ).withColumn("_replaced", is_replaced)
        self._overwrite(
            merged.filter("_new OR NOT _replaced"),
            partitions & self._own_entries(),
            rebalance=False,
        )

    def _check_increment(self, df: DataFrame) -> None:
        if self.exists():
            validate_schema(
                f"the stored table {self.path}", self.stored_schema(), df.schema
            )
        validate_schema(self.path, self.schema, df.schema)

    def _own_entries(self) -> set[str]:
        """List partition directories, or data files if unpartitioned. Raise on other entries to avoid overwriting them."""
        prefix = f"{self.partitioning.name}=" if self.partitioning else "part-"
        entries = set(files.list_visible_entries(self.spark, self.path))
        if unexpected_entries := [
            name for name in entries if not name.startswith(prefix)
        ]:
            raise ValueError(
                f"{self.path} holds more than a table of this layout: {min(unexpected_entries)}"
            )
        return entries

    def _no_rows(self) -> DataFrame:
        return empty_dataframe(self.spark, self.schema)

    def _scan(self, *paths: str) -> DataFrame:
        layout = self.partitioning
        schema = (
            columns(self.schema, **{layout.name: layout.data_type})
            if layout
            else self.schema
        )
        reader = self.spark.read.schema(schema).option("ignoreCorruptFiles", False)
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet(self.path)
        )

    def _folders_of(self, df: DataFrame) -> set[str]:
        """Collect the partition names for `df`. The result size is bounded by the partitioning, not the row count."""
        return set(
            collect_aggregates(
                df.select(self.partitioning.source), F.collect_set(self.folder_name())
            )[0]
        )

    def _increment(self, df: DataFrame) -> tuple[DataFrame, set[str], int]:
        """Materialize `df` and return it with its partition names and row count."""
        df, partitions, row_count = materialize_with_aggregates(
            df, F.collect_set(self.folder_name()), F.count("*")
        )
        return df, set(partitions), row_count

    def _keys(self, df: DataFrame, row_count: int) -> DataFrame:
        """Select the key columns, broadcasting them to avoid a shuffle join if `row_count` is small enough."""
        keys_df = df.select(*self.key)
        return F.broadcast(keys_df) if row_count <= MAX_BROADCAST_ROWS else keys_df

    def _stamp(self, partition: str) -> str:
        return files.listing_digest(self.spark, f"{self.path}/{partition}")

    def _overwrite(
        self, df: DataFrame, replacing: Iterable[str], rebalance: bool = True
    ) -> None:
        """Overwrite the partitions of `df`, then empty any in `replacing` that the dynamic overwrite left untouched."""
        previous_fingerprints = {
            partition: self._stamp(partition) for partition in replacing
        }
        self._write(df, "overwrite", rebalance)
        for partition, fingerprint in previous_fingerprints.items():
            if self._stamp(partition) == fingerprint:
                self._no_rows().write.mode("overwrite").parquet(
                    f"{self.path}/{partition}"
                )

    def _write(self, df: DataFrame, mode: str, rebalance: bool = True) -> None:
        if self.read_only:
            raise PermissionError(f"{self.path} is read-only")
        df = df.select(*self.schema.names)
        layout = self.partitioning
        if layout:
            df = df.withColumn(layout.name, layout.folder())
        if layout and rebalance:
            # Rebalancing coalesces small groups into one file and splits a large group across tasks.
            df = (
                df.withColumn("_group", layout.file_group())
                .hint("rebalance", "_group")
                .drop("_group")
            )
            # Spark sorts by partition anyway. Also sorting by location lets reads of a few locations skip most pages.
            sort_columns = [
                layout.name,
                *(name for name in self.key if name == "location_id"),
            ]
            df = df.sortWithinPartitions(sort_columns)
        writer = df.write.partitionBy(layout.name) if layout else df.write
        # A unique attempt ID prevents this write from committing task files left behind by a killed write.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        rows_per_file = (
            int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
            or _MAX_ROWS_PER_FILE
        )
        writer.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=rows_per_file
        )
        if layout and not rebalance:
            # Keeping one file open per partition lets an unshuffled write skip the sort as well.
            # Don't reset this setting: a write in another thread that was planned without a sort would fail.
            df.sparkSession.conf.set(
                "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
            )
        writer.mode(mode).parquet(self.path)
        self.create()
