"""Jobs keep every row and character, and say so when they cannot."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tillhub.operators import metadata as meta
from tillhub.operators.profile import approx_profile, distinct_counts
from tillhub.plans.retail_run import run_retail
from tillhub.plans.sales import run_quarantine_bad_keys
from tillhub.session import read_table, unique_name
from tillhub.sources.tables import create_database, load_text_table, table_exists
from tillhub.streaming.metadata import read_metadata_table, start_metadata_refresh


def test_a_value_with_a_space_too_many_fails_the_load(spark, work_dir):
    database = unique_name("wide")
    create_database(spark, database, f"{work_dir}/{database}")
    load_text_table(spark.createDataFrame([("x" * 255,)], "v string"), database, "fits")
    with pytest.raises(Exception, match="longer than 255"):
        load_text_table(spark.createDataFrame([("x" * 255 + " ",)], "v string"), database, "long")
    assert table_exists(spark, database, "fits") and not table_exists(spark, database, "long")


def test_empty_tables_have_reports(spark, tables_small, work_dir):
    empty = read_table(spark, tables_small, "sales_rows").limit(0)
    assert {tuple(r) for r in distinct_counts(empty).collect()} == {(c, 0) for c in empty.columns}
    assert {tuple(r) for r in approx_profile(empty).collect()} == {(c, 0, 0, 0.0) for c in empty.columns}
    empty.write.parquet(f"{work_dir}/sales_rows.parquet")
    assert run_quarantine_bad_keys(spark, work_dir).collect() == []


def test_metadata_stream_equals_the_replay_of_its_polls(spark, tables_small, work_dir):
    listings = read_table(spark, tables_small, "column_listings")
    stored = read_table(spark, tables_small, "column_meta_store")
    stored = stored.withColumn(  # half of the stored rows newer than every poll
        "updated_at", F.when(F.crc32("column_name") % 2 == 0, F.lit("2090-01-01").cast("timestamp")).otherwise(F.col("updated_at"))
    )
    times = [r[0] for r in listings.select("listed_at").distinct().orderBy(F.desc("listed_at")).collect()]
    for i, part in enumerate((times[:8], times[8:])):
        listings.where(F.col("listed_at").isin(part)).coalesce(1).write.parquet(f"{work_dir}/polls/{i}")
        start_metadata_refresh(
            spark, f"{work_dir}/polls/*", f"{work_dir}/meta", f"{work_dir}/checkpoint", stored
        ).awaitTermination()
    found, expected = read_metadata_table(spark, f"{work_dir}/meta"), meta.history_replay(listings, stored)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
