"""Tests for the warehouse batch jobs. All API responses and model replies are synthetic."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from meteoseries import schemas
from meteoseries.plans import dashboard, maintenance, transform
from tests.building import daily_rows, day, make_dataframe, hour

WEEK = [day(offset) for offset in range(7)]


def count_rows_per_location(table):
    return dict(table.read().groupBy("location_id").count().collect())


def write_daily_histories(warehouse, *histories):
    rows = [
        row
        for location, means in enumerate(histories, start=1)
        for row in daily_rows(means, location)
    ]
    warehouse.daily.replace(make_dataframe(warehouse.spark, rows, schemas.DAILY))


def test_dashboard_export_handles_empty_warehouse_and_overwrites_previous_snapshot(
    warehouse, tmp_path
):
    def export_and_count_rows():
        panels = dashboard.export_snapshot(warehouse, str(tmp_path / "dashboard"))
        assert all(
            panel.stored_schema().names == panel.schema.names
            for panel in panels.values()
        )
        return [panel.read().count() for panel in panels.values()]

    maintenance.bootstrap(warehouse)
    assert Path(warehouse.root, "raw_weather").is_dir()
    assert export_and_count_rows() == [0, 0, 0]
    write_daily_histories(warehouse, [1.0] * 25)
    assert export_and_count_rows() == [25, 0, 20]
    write_daily_histories(warehouse, [1.0])
    assert export_and_count_rows() == [1, 0, 1]
