"""Tests for parsing weather API responses. All response bodies are synthetic."""

import json

from meteoseries import schemas
from meteoseries.queries import ingestion
from tests import by_hand
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, read_dataset_rows

TIMES = ["2026-03-04T00:00", "2026-03-04T01:00"]


def make_payloads_df(spark, *rows):
    return make_dataframe(spark, rows, schemas.PAYLOADS)


def test_explode_hourly_matches_reference_implementation(spark, folder):
    reference_rows = by_hand.payload_rows(read_dataset_rows(folder, "payloads"))
    expected = [
        tuple(row[name] for name in schemas.RAW.names) for row in reference_rows
    ]
    assert_rows_equal(ingestion.explode_hourly(spark, folder), expected, tolerance=0)
