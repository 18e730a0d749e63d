"""Builders for small test inputs. All API responses and chat replies here are synthetic."""

import json
from datetime import datetime, timedelta
from itertools import count
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from meteoseries.sources.datasets import DATASETS, dataset_path

START = datetime(2025, 3, 1)

_row_ids = count()


def hour(offset):
    return START + timedelta(hours=offset)


def day(offset):
    return START + timedelta(days=offset)


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark, rows, schema):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_datasets(data_dir, **datasets):
    """Write every dataset to `data_dir` and return its path. Datasets not provided are written empty."""
    for name, schema in DATASETS.items():
        pq.write_table(
            _to_arrow_table(datasets.get(name, ()), schema),
            dataset_path(data_dir, name),
        )
    return str(data_dir)


def raw_row(ts_utc, temperature=10.0, load="1", location=1, **overrides):
    return {
        "row_id": f"r{next(_row_ids):06}",
        "load_id": load,
        "location_id": location,
        "ts_utc": ts_utc,
        "latitude": 36.8,
        "longitude": 10.1,
        "temperature_2m": temperature,
        "relative_humidity_2m": 50.0,
        "precipitation": 0.0,
        "wind_speed_10m": 5.0,
    } | overrides


def daily_rows(means, location=1, first_day=0, **overrides):
    return [
        {
            "location_id": location,
            "day_utc": day(first_day + index),
            "avg_temp_2m": mean,
        }
        | overrides
        for index, mean in enumerate(means)
    ]


def weather_body(times, temperatures):
    hourly = {
        "time": [time and time.isoformat(timespec="minutes") for time in times],
        "temperature_2m": list(temperatures),
        "relative_humidity_2m": [50] * len(times),
        "precipitation": [0.0] * len(times),
        "wind_speed_10m": [5.0] * len(times),
    }
    return json.dumps({"hourly": hourly})


def payload(record_id, body, status=200, location=1, **overrides):
    return {
        "payload_id": record_id,
        "load_id": str(record_id),
        "location_id": location,
        "latitude": 36.8,
        "longitude": 10.1,
        "fetched_at": START,
        "http_status": status,
        "body": body,
    } | overrides


def corrupted_variants(text, fragments, num_variants=3_000):
    """Yield variants of `text` with up to two edits that delete a few characters and/or insert a fragment."""
    rng = Random(1)
    for _ in range(num_variants):
        variant = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice(
                [0, len(variant), *(rng.randrange(len(variant)) for _ in range(10))]
            )
            variant = (
                variant[:pos]
                + rng.choice(["", *fragments])
                + variant[pos + rng.choice([0, 0, 1, 3]) :]
            )
        yield variant


def chat_body(content, **overrides):
    return json.dumps(
        {"choices": [{"finish_reason": "stop", "message": {"content": content}}]}
        | overrides
    )


def reply(record_id, body, n_rows=1, status=200, location=1, **overrides):
    return {
        "reply_id": record_id,
        "location_id": location,
        "requested_at": START,
        "n_rows": n_rows,
        "model_name": "test-model",
        "http_status": status,
        "body": body,
    } | overrides
