"""Order-independent streaming queries over landed responses: loading, training requests and fetch health.

Late payloads are always processed, so none of these queries uses a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoseries.functions.times import format_date
from meteoseries.operators.payloads import fetch_health, fetch_results, judge
from meteoseries.operators.run_log import run_key
from meteoseries.plans.loading import load_payloads
from meteoseries.session import materialize
from meteoseries.sources.warehouse import PAYLOAD_KEY, Warehouse
from meteoseries.streaming.progress import StreamSettings


def load(
    payloads: DataFrame, warehouse: Warehouse, progress: StreamSettings
) -> StreamingQuery:
    """Append each payload's hourly rows to the raw table exactly once, and quarantine rejected payloads."""
    return progress.for_each_batch(
        payloads,
        lambda batch_df, batch_id: load_payloads(
            warehouse, batch_df, progress.job_id(batch_id)
        ),
    )


def request_training(
    payloads: DataFrame, warehouse: Warehouse, progress: StreamSettings
) -> StreamingQuery:
    """Append one training request for each location and UTC day that has an accepted payload.

    Requests are deduplicated against the target table, which avoids unbounded streaming state.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        by_day = batch_df.groupBy(
            "location_id", format_date("fetched_at").alias("run_date")
        )
        requests_df = by_day.agg(F.min("payload_id").alias("payload_id")).withColumn(
            "run_key", run_key("run_date")
        )
        warehouse.training_requests.append_missing(requests_df)

    accepted_df = judge(payloads).filter(F.col("error").isNull()).select(*PAYLOAD_KEY)
    return progress.for_each_batch(accepted_df, process_batch)


def count_failures(
    payloads: DataFrame, warehouse: Warehouse, progress: StreamSettings
) -> StreamingQuery:
    """Update the `fetch_health` table with request and failure counts per clock hour.

    A payload may be redelivered at any time. Deduplicating in Spark's state store would retain every ID forever
    and shuffle all duplicates to one task, so deduplicate against the week-partitioned `fetch_results` table instead.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deduplicated_df = materialize(batch_df.distinct())
        results_table = warehouse.fetch_results
        results_table.append_missing(deduplicated_df)
        warehouse.fetch_health.upsert(
            fetch_health(results_table.read_near(deduplicated_df))
        )

    return progress.for_each_batch(fetch_results(payloads), process_batch)
