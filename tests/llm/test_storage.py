"""Stored intermediate tables."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tillhub.llm.storage import SHUFFLE_CLEANUP, stored


def _shuffles(spark) -> int:
    return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses().size()


def test_shuffle_files_go_once_the_rows_are_stored(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    before, setting = _shuffles(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    kept = [stored(counts, "counts") for _ in range(5)]
    deadline = time.monotonic() + 20
    while _shuffles(spark) > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert _shuffles(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert all(rows.agg(F.sum("count")).first()[0] == 1000 for rows in kept)
