"""Tests for intermediate table storage and restoration of the caller's session config."""

import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from martwright.session import for_each_table, run_once, session_options
from martwright.workspace import (
    IterationStore,
    materialize,
    get_shared_folder,
    temporary_table,
)


def make_mock_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_mock_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, None))


def test_temporary_table_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(2))
    with temporary_table(spark, spark.range(3)) as temp_df:
        folder = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        assert temp_df.count() == 3
    assert folder.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not folder.exists()
    assert materialized_df.count() == 2


def test_iteration_store_retains_only_input_and_latest_iteration(spark):
    input_df = materialize(spark.range(3))
    df = input_df
    iteration_store = IterationStore()
    folders = []
    for _ in range(3):
        df, metrics = iteration_store.store(
            df.selectExpr("id * 2 AS id"), total=F.sum("id")
        )
        folders.append(Path(urlparse(df.inputFiles()[0]).path).parent)
    assert [folder.exists() for folder in folders] == [False, False, True]
    assert (metrics, df.count(), input_df.count()) == ({"total": 24}, 3, 3)


def test_shared_step_runs_once_across_concurrent_jobs(spark):
    step = Mock(side_effect=lambda: time.sleep(0.2) or "totals")
    shared_step = run_once(step)
    assert for_each_table(spark, "abc", lambda _: shared_step()) == dict.fromkeys(
        "abc", "totals"
    )
    step.assert_called_once()


def test_session_options_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    options = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.maxMetadataStringLength": "9",
    }
    with pytest.raises(ZeroDivisionError), session_options(spark, options):
        for_each_table(spark, ["a", ""], lambda name: 1 / len(name))
    assert spark.conf.getAll == original_conf
