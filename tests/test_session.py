"""Tests for Spark session configuration and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from abasto.queries import cleaning
from abasto.session import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
    get_checkpoint_dir,
    tune_session,
)
from tests.support import settings


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and checkpoint_dir in first_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    unconfigured_spark = Mock(**{"conf.get.return_value": None})
    unconfigured_spark.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_spark)


def test_tune_session_sets_defaults_without_overriding_user_config(spark, caplog):
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    assert float(spark.conf.get(skew_factor_key)) == 2
    with settings(spark, {skew_factor_key: "9", "spark.sql.adaptive.enabled": "false"}):
        assert float(tune_session(spark).conf.get(skew_factor_key)) == 9
    assert "spark.sql.adaptive.enabled is off" in caplog.text


def test_query_tunes_caller_session_but_preserves_broadcast_threshold(spark, sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    cleaning.stock_by_material(session, sample)
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )


def test_materialize_with_cleanup_deletes_only_its_own_intermediates(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    def build():
        intermediate_df = materialize(existing_df.selectExpr("id + 1 AS id"), "step")
        intermediate_files.append(get_first_input_file(intermediate_df))
        return intermediate_df.groupBy().sum("id")

    existing_df = materialize(spark.range(3), "earlier")
    intermediate_files = []
    assert materialize_with_cleanup(spark, "job", build).first()[0] == 6
    assert (
        get_first_input_file(existing_df).exists()
        and not intermediate_files[0].exists()
    )
