"""Intermediate tables written to shared storage so that they survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from meteoseries.session import temporary_folder

# Shuffle files are no longer needed once a step's result has been persisted.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config within a `with` block, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class ScratchDirectory(ExitStack):
    """A temporary directory for one computation's intermediate tables, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.spark = spark
        self._folder = self.enter_context(temporary_folder(spark))
        self._numbers = count()

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating its lineage and giving it a known size."""
        path = f"{self._folder}/{next(self._numbers)}"
        with settings(self.spark, SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
