"""Tests for session settings, caching and the shared folder."""

from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from tests.support.faults import INJECTED_FAULT_MESSAGE, inject_failure
from tests.support.results import with_row_counter
from tillhouse.session import run_concurrently, scoped_settings
from tillhouse.workspace import (
    cached,
    generate_unique_folder_path,
    materialize,
    get_shared_folder,
)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        path.startswith(f"file://{checkpoint_dir}/")
        for path in materialized_df.inputFiles()
    )
    assert generate_unique_folder_path(spark, "numbers") != generate_unique_folder_path(
        spark, "numbers"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), scoped_settings(
        spark, {"spark.sql.shuffle.partitions": 9, "shop.name": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("shop.name", None) is None


def test_concurrent_actions_return_results_in_submission_order(spark):
    assert run_concurrently(
        spark, spark.range(10**6).count, spark.range(2).count
    ) == [10**6, 2]


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(11)) as (df,):
        assert df.storageLevel.useDisk
    assert df.storageLevel == StorageLevel.NONE


def test_cached_materializes_in_single_job(spark):
    sc, (df, row_counter) = spark.sparkContext, with_row_counter(spark.range(14))
    sc.setLocalProperty("spark.jobGroup.id", "filling")
    try:
        with cached(df):
            assert row_counter.value == 14
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("filling")) == 1


def test_cached_unpersists_all_when_materialization_fails(spark):
    valid_df = spark.range(12)
    failing_df = inject_failure(spark.range(13))
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE), cached(
        valid_df, failing_df
    ):
        pass
    assert valid_df.storageLevel == failing_df.storageLevel == StorageLevel.NONE
