"""The whole platform flow: source table to hub dataset.

1. Load a seed CSV once into a varchar text table of the source database and
   build its column metadata (:func:`tillhub.plans.bootstrap.bootstrap_source`).
2. Extract every table the metadata lists to the landing zone as CSV
   (:func:`tillhub.plans.landing.extract_listed_tables`).
3. Run the monthly batch over one landed table: key checks, customer rows,
   versioned table, snapshot and hub publish (:func:`tillhub.plans.retail_run.run_retail`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhub.plans.bootstrap import bootstrap_source
from tillhub.plans.landing import extract_listed_tables
from tillhub.plans.retail_run import RetailRun, run_retail


def source_to_hub(
    spark: SparkSession,
    seed_csv: str,
    database: str,
    seed_table: str,
    work_root: str,
    run_ts: datetime,
    key_columns: Sequence[str] = ("transaction_id",),
    on_failure: str = "continue",
    schedule_refresh: bool = False,
) -> tuple[DataFrame, RetailRun]:
    """Run the platform end to end; return the extract report and the batch run.

    Folders under ``work_root``: ``landing`` (extracted CSV, one folder per
    table), ``staging``, ``tables/customers`` (versioned), ``snapshots`` and
    ``hub`` (published datasets).
    """
    root = work_root.rstrip("/")
    metadata, query = bootstrap_source(
        spark, seed_csv, database, seed_table, f"{root}/source", run_ts, schedule=schedule_refresh
    )
    report = extract_listed_tables(spark, metadata, database, f"{root}/landing")
    run = run_retail(
        spark,
        f"{root}/landing/{seed_table}",
        f"{root}/staging",
        f"{root}/tables/customers",
        f"{root}/snapshots",
        f"{root}/hub",
        key_columns,
        on_failure,
    )
    if query is not None:
        query.stop()
    return report, run
