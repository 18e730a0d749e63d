from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from meteoseries.session import (
    materialize,
    materialize_with_aggregates,
    new_scratch_path,
    get_checkpoint_dir,
)


def make_session_without_setting(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(checkpoint_dir) and new_scratch_path(
        spark
    ) != new_scratch_path(spark)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_dir_config_change_takes_effect(spark, tmp_path):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    other_session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    assert materialize(other_session.range(1)).count() == 1
    assert list(tmp_path.glob("*/rdd-*"))
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session_without_setting("yarn"))


def test_local_mode_falls_back_to_local_checkpoint_dir():
    session = make_session_without_setting("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialized_dataframe_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "source"))
    df = materialize(spark.read.parquet(str(tmp_path / "source")))
    spark.range(0).write.mode("overwrite").parquet(str(tmp_path / "source"))
    assert df.count() == 3 and materialize(df) is df


@pytest.mark.parametrize(("size", "largest"), [(5, 4), (0, None)])
def test_materialize_with_aggregates_returns_dataframe_and_values(spark, size, largest):
    df, *aggregates = materialize_with_aggregates(
        spark.range(size).distinct(), F.count("*"), F.max("id")
    )
    assert aggregates == [size, largest] and df.count() == size
    assert materialize_with_aggregates(df, F.max("id")) == (df, largest)
