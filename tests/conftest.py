import os

import pytest

from meteoseries.session import build_session
from meteoseries.sources.warehouse import Warehouse
from tests import odd_data
from tests.building import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("meteoseries-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return three data directories: a realistic sample, edge-case rows, and empty datasets."""
    return {
        "sample": f"{data_root}/sf0.01",
        "odd": write_datasets(
            tmp_path_factory.mktemp("odd"), **odd_data.generate_datasets()
        ),
        "empty": write_datasets(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]
