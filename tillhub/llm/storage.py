"""Intermediate tables that several later steps read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhub.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of a query as soon as the query has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write the rows once to the cluster's shared folder and read them from there.

    Later steps neither recompute the rows nor depend on the executors that
    made them. So the shuffle files behind the rows go at once: a job of many
    steps holds those of one step, not of all.
    """
    folder = new_work_dir(frame.sparkSession, purpose)
    with _shuffles_dropped(frame.sparkSession):
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
