"""A metadata table can start from stored rows and keeps their times."""

from __future__ import annotations

from datetime import datetime, timezone

from tillhub.plans.bootstrap import init_metadata, read_metadata
from tillhub.session import unique_name
from tillhub.sources.tables import create_database


def test_stored_rows_keep_their_times(spark, tables_small, work_dir):
    stored = spark.read.parquet(f"{tables_small}/column_meta_store.parquet")
    database = unique_name("shop")
    create_database(spark, database, f"{work_dir}/{database}")
    for live in (stored, stored.limit(1)):  # the second call finds a table and changes nothing
        init_metadata(spark, database, f"{work_dir}/meta", datetime(2030, 1, 1, tzinfo=timezone.utc), live=live)
        found = read_metadata(spark, database)
        assert found.exceptAll(stored.select(*found.columns)).isEmpty() and found.count() == stored.count()
