"""Publishing hub datasets as Parquet.

A hub dataset folder holds published versions (``version=<n>``, each complete
once its ``_SUCCESS`` marker is written). Publishing adds a version; readers
open the latest complete one, so a publish replaces what readers see in one
step, a reader in the middle of a scan never loses its files, and nothing
outside the dataset folder is touched (sibling datasets survive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhub.sources.versions import read_latest, write_version


def publish_parquet(df: DataFrame, path: str) -> int:
    """Replace the dataset at ``path`` with ``df``; return the published version."""
    return write_version(df, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The rows most recently published to the dataset at ``path``."""
    return read_latest(spark, path)
