"""Test that runtime helpers preserve session state and enforce their limits."""

import time

import pytest

from tillstream.runtime import cached, collect_bounded, run_concurrently, tuned_session


def test_cached_preserves_config_and_unpersists_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), cached(spark.range(100).distinct()) as df:
        assert df.storageLevel.useMemory
        assert spark.conf.getAll == original_conf
        raise KeyError
    assert not df.storageLevel.useMemory


def test_tuned_session_inherits_parent_config_without_modifying_it(spark, settings_of):
    settings_of({"spark.sql.inMemoryColumnarStorage.compressed": "true"})
    original_conf = spark.conf.getAll
    tuned_spark = tuned_session(spark)
    with cached(tuned_spark.range(100).distinct().repartition("id")) as df:
        assert df.selectExpr("spark_partition_id()").distinct().count() == 1
    assert "RocksDB" in tuned_spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert original_conf.items() <= tuned_spark.conf.getAll.items()
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert finished
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_bounded(spark.range(6), 5, "rows")
