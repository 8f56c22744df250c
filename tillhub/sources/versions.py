"""Updatable tables as numbered Parquet versions.

A table path holds ``version=<n>`` folders. A version is complete once
Spark's job commit has written its ``_SUCCESS`` marker, i.e. after every data
file is in place; readers only ever open complete versions, so a failed or
running write is invisible. Each write takes the next free number, so earlier
versions stay readable (time travel) and a reader never sees a folder being
overwritten. One writer per table is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_DIR = re.compile(r"^version=(\d+)$")
SUCCESS_MARKER = "_SUCCESS"


class VersionNotFound(LookupError):
    """The requested version does not exist or is incomplete."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path; none if it does not exist."""
    fs, root = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []


def list_versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Version number -> complete?, from the folder listing (metadata only)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m and status.isDirectory():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            found[int(m.group(1))] = bool(fs.exists(marker))
    return found


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={int(version)}"


def write_version(df: DataFrame, path: str) -> int:
    """Store rows as the next version of the table at ``path``; return its number.

    Numbers already taken by incomplete versions are skipped, never reused.
    """
    spark = df.sparkSession
    taken = list_versions(spark, path)
    version = max(taken) + 1 if taken else 0
    df.write.mode("errorifexists").parquet(version_path(path, version))
    return version


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(v for v, ok in list_versions(spark, path).items() if ok)


def latest_versions(spark: SparkSession, path: str, tables: Sequence[str]) -> dict[str, int]:
    """The latest complete version of those tables directly under a path that have
    one, from a single request however many tables are asked for."""
    if not tables:
        return {}
    parent = re.sub(r"([\[\]{}*?\\])", r"\\\1", path.rstrip("/"))
    fs, markers = _fs(spark, f"{parent}/{{{','.join(tables)}}}/version=*/{SUCCESS_MARKER}")
    found: dict[str, int] = {}
    for status in fs.globStatus(markers) or ():
        table, version, _ = status.getPath().toString().rsplit("/", 3)[1:]
        if m := _VERSION_DIR.match(version):
            found[table] = max(int(m[1]), found.get(table, 0))
    return found


def latest_version(spark: SparkSession, path: str) -> int:
    versions = complete_versions(spark, path)
    if not versions:
        raise VersionNotFound(f"no complete version under {path}")
    return versions[-1]


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The rows of one complete version; a missing or incomplete one is an error."""
    if not list_versions(spark, path).get(int(version), False):
        raise VersionNotFound(f"version {version} of {path} does not exist or is incomplete")
    return spark.read.parquet(version_path(path, version))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the latest complete version."""
    return read_version(spark, path, latest_version(spark, path))


def version_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per complete version: version, row_count.

    All versions are read in one scan; the version number comes from the
    folder name through partition discovery, and partition pruning keeps
    incomplete versions out.
    """
    versions = complete_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], "version bigint, row_count bigint")
    rows = spark.read.option("basePath", path).parquet(*[version_path(path, v) for v in versions])
    return rows.groupBy(F.col("version").cast("bigint").alias("version")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def file_manifest(df: DataFrame) -> DataFrame:
    """Data files behind a file-based frame, with their row counts."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("row_count"))


def snapshot(spark: SparkSession, path: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Record the table's latest complete version at ``target``.

    Writes a copy of its rows to ``<target>/data`` and a manifest of the
    version's data files with row counts to ``<target>/manifest``; later
    writes to the table do not change either. Returns both, read back.
    """
    version = latest_version(spark, path)
    rows = read_version(spark, path, version)
    rows.write.mode("errorifexists").parquet(f"{target}/data")
    file_manifest(rows).withColumn("version", F.lit(version).cast("bigint")).write.mode("errorifexists").parquet(
        f"{target}/manifest"
    )
    return spark.read.parquet(f"{target}/data"), spark.read.parquet(f"{target}/manifest")
