"""Export the dashboard datasets."""

from meteoseries.operators import reports
from meteoseries.sources.tables import Table
from meteoseries.sources.warehouse import Warehouse


def export_snapshot(warehouse: Warehouse, folder: str) -> dict[str, Table]:
    """Write the `history`, `forecast` and `labels` panels under `folder`, overwriting the previous snapshot."""
    daily_df = warehouse.daily.read()
    panels = {
        "history": reports.history_panel(daily_df),
        "forecast": reports.forecast_panel(warehouse.forecast.read()),
        "labels": reports.label_panel(daily_df),
    }
    tables = {
        name: Table(warehouse.spark, f"{folder}/{name}", df.schema)
        for name, df in panels.items()
    }
    for name, df in panels.items():
        tables[name].replace(df)
    return tables
