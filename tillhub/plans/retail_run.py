"""The monthly retail batch: landed CSV files to a checked, published hub dataset.

Steps: read the landed files (header, all text, no inference) and stage them
once as Parquet, so the CSV is parsed a single time and every later step reads
columnar data with column pruning; report the key checks on transaction_id;
build the customer rows; store them as a new version of the customer table;
snapshot that version (data copy plus file manifest); publish it to
``<hub>/customers`` as its new current version, leaving other hub datasets
untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhub.operators.quality import quality_suite, require_passed
from tillhub.operators.transform import customer_transactions
from tillhub.sources.csv import read_csv_text
from tillhub.sources.hub import publish_parquet, read_published
from tillhub.sources.versions import read_version, snapshot, write_version


@dataclass
class RetailRun:
    """What one run produced: the check report, the stored version and outputs."""

    report: DataFrame
    version: int
    snapshot_rows: DataFrame
    manifest: DataFrame
    published: DataFrame


def run_retail(
    spark: SparkSession,
    landing: str | Sequence[str],
    staging: str,
    table_path: str,
    snapshot_root: str,
    hub: str,
    key_columns: Sequence[str] = ("transaction_id",),
    on_failure: str = "continue",
    multiline: bool = True,
) -> RetailRun:
    """Run the monthly batch over the landed CSV files at ``landing``.

    ``staging`` must be a fresh folder for this run: it gets the landed rows
    (``landed``) and the check report (``quality``). With
    ``on_failure="raise"`` a failed check stops the run before anything is
    stored or published; by default failures are reported and the run continues.
    Pass ``multiline=False`` if no value holds a line break: large files are then
    read by many tasks.
    """
    staging = staging.rstrip("/")
    read_csv_text(spark, landing, multiline=multiline).write.mode("errorifexists").parquet(f"{staging}/landed")
    landed = spark.read.parquet(f"{staging}/landed")
    quality_suite(landed, list(key_columns)).write.parquet(f"{staging}/quality")
    report = spark.read.parquet(f"{staging}/quality")
    if on_failure == "raise":
        require_passed(report)
    version = write_version(customer_transactions(landed), table_path)
    snap_rows, manifest = snapshot(spark, table_path, f"{snapshot_root.rstrip('/')}/version={version}")
    publish_parquet(read_version(spark, table_path, version), f"{hub.rstrip('/')}/customers")
    published = read_published(spark, f"{hub.rstrip('/')}/customers")
    return RetailRun(report, version, snap_rows, manifest, published)
