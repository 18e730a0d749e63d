"""Streaming label updates from chat replies, which may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meteoseries.operators.replies import explode_items, latest_good
from meteoseries.session import materialize
from meteoseries.sources.warehouse import Warehouse
from meteoseries.streaming.progress import StreamSettings


def keep_current(
    replies: DataFrame, warehouse: Warehouse, progress: StreamSettings
) -> StreamingQuery:
    """Replace each location's rows in `current_labels` with the items of its latest valid reply.

    Spark's state store holds that reply for each location, so an invalid or older reply never overwrites it.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updated_replies = materialize(batch_df)
        items = explode_items(
            updated_replies, "location_id", "reply_id", "requested_at"
        )
        warehouse.current_labels.replace_locations(items, updated_replies)

    return progress.for_each_batch(latest_good(replies), process_batch, mode="update")
