"""Exported tables, stored in a data directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from meteoseries import schemas

DATASETS = {
    "locations": schemas.LOCATIONS,
    "payloads": schemas.PAYLOADS,
    "raw_hourly": schemas.RAW,
    "daily_history": schemas.DAILY,
    "model_replies": schemas.REPLIES,
    "enriched_days": schemas.ENRICHED,
    "stored_forecast": schemas.FORECAST,
    "run_log": schemas.RUN_LOG,
    "raw_archive": schemas.RAW,
    "run_payloads": schemas.columns(schemas.PAYLOADS, run_at=schemas.TIME),
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema. A column stored with a different type causes an error."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))
