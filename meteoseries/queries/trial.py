"""Scratch warehouses and landing directories that queries use to run jobs against a data directory."""

from pyspark.sql import SparkSession

from meteoseries import schemas
from meteoseries.session import new_scratch_path
from meteoseries.sources.datasets import dataset_path
from meteoseries.sources.landing import Landing
from meteoseries.sources.warehouse import Warehouse

# The load number at which queries split old loads from new ones (2025-03-24 00:00 UTC in epoch seconds).
FIRST_NEW_LOAD = 1_742_774_400


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, **datasets: str
) -> Warehouse:
    """Create an empty warehouse that reads the given datasets in place as external tables."""
    external_paths = {
        table: dataset_path(data_dir, dataset) for table, dataset in datasets.items()
    }
    return Warehouse(spark, new_scratch_path(spark), external_paths)


def landed_payloads(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(spark, dataset_path(data_dir, "payloads"), schemas.PAYLOADS)
