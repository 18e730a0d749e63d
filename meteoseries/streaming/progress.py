"""Streaming query settings and state persisted between micro-batches."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meteoseries.sources.landing import Landing
from meteoseries.sources.tables import Table


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a streaming query.

    With an `interval` such as '1 minute' the query keeps running. Without one it processes all
    available data and stops.
    """

    folder: str
    interval: str | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its ID.

        A batch may be reprocessed after a restart.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/query").start()

    def job_id(self, batch_id: int) -> str:
        """Return a job ID for the batch that is stable across retries and unique across streams."""
        return f"{uuid5(NAMESPACE_URL, self.folder).hex}-{batch_id}"


class StateTable:
    """A table of running aggregates per location, persisted between micro-batches.

    Spark's built-in keyed state would send all of a location's rows through one task. This table is
    joined to pre-aggregated batches instead. Writes alternate between two directories, so a retried
    batch can still read the state it started from.
    """

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, schema: StructType
    ):
        self._turns = [
            Table(spark, f"{settings.folder}/carried/{parity}", schema)
            for parity in ("even", "odd")
        ]

    def is_new(self) -> bool:
        return not any(table.exists() for table in self._turns)

    def before(self, batch_id: int) -> DataFrame:
        return self._turns[(batch_id - 1) % 2].read()

    def save(self, batch_id: int, state_df: DataFrame) -> None:
        """Save the state after a batch. Use batch ID -1 to set the initial state."""
        self._turns[batch_id % 2].replace(state_df)


def replay(
    batches: Iterable[DataFrame],
    landing: Landing,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Write each batch to the landing zone, then restart the query and wait for it to catch up and stop."""
    for batch_df in batches:
        landing.deliver(batch_df)
        start_query(landing.stream()).awaitTermination()
