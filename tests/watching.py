"""Test helpers for tracking which partitions a job reads or writes and capturing its physical plans."""

import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def rewritten(*tables):
    """Yield a list that is populated on exit with each table's set of partition values whose files changed."""

    def list_data_files():
        return [set(Path(table.path).glob("*/*.parquet")) for table in tables]

    before, changed = list_data_files(), []
    yield changed
    changed += (
        {file.parent.name.partition("=")[2] for file in old ^ new}
        for old, new in zip(before, list_data_files())
    )


def corrupt_files(table, partition_value):
    """Zero out a partition's files, preserving size and mtime so the file listing is unchanged."""
    files = list(Path(table.path).glob(f"*={partition_value}/*.parquet"))
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watched_plans():
    """Yield a list that records (path, physical plan) for every write. The path is None for checkpoints."""
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        plans.append((None, get_executed_plan(df)))
        return original_checkpoint(df)

    def parquet_spy(writer, path):
        plans.append((path, get_executed_plan(writer._df)))
        original_parquet(writer, path)

    with patch.object(DataFrame, "checkpoint", checkpoint_spy), patch.object(
        DataFrameWriter, "parquet", parquet_spy
    ):
        yield plans
