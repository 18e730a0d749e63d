"""Streaming forecast updates from daily rows, which may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meteoseries import schemas
from meteoseries.operators import forecasting
from meteoseries.operators.forecasting import TrainingSettings
from meteoseries.operators.skew import Lookup
from meteoseries.session import materialize
from meteoseries.sources.warehouse import Warehouse
from meteoseries.streaming.progress import StreamSettings


def refresh(
    days: DataFrame,
    warehouse: Warehouse,
    progress: StreamSettings,
    settings: TrainingSettings = TrainingSettings(),
) -> StreamingQuery:
    """Upsert incoming daily rows, then retrain and forecast only the affected locations. No quality gate applies.

    Inserting a day mid-series shifts all later positions, so each location is retrained on its full history.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.daily.upsert_changed(batch_df.dropDuplicates(list(schemas.DAY_KEY)))
        affected_locations = Lookup(
            batch_df.select("location_id").distinct(), ["location_id"]
        )
        history = affected_locations.narrow(warehouse.daily.read())
        models = materialize(forecasting.train(history, settings=settings))
        warehouse.models.upsert(models)
        warehouse.forecast.replace_locations(
            forecasting.forecast(models).select(*schemas.FORECAST.names), models
        )

    return progress.for_each_batch(days, process_batch)
