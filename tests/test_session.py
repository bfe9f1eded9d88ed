"""Tests that the session helpers restore the caller's SparkSession state."""

import pytest

from tidehouse.session import caching, default_settings, parallel_map


def test_default_settings_keep_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_cached_dataframes_are_unpersisted_on_failure(spark):
    with pytest.raises(KeyError), caching() as cache:
        cached_df = cache(spark.range(3))
        assert cached_df.storageLevel.useDisk
        raise KeyError
    assert not cached_df.storageLevel.useDisk


def test_parallel_map_completes_remaining_items_after_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        parallel_map(lambda divisor: results.append(6 // divisor), [0, 2, 3], at_once=1)
    assert results == [3, 2]
