"""Streaming jobs over landed files: restarts, re-landed files, replay-safe merges."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

COLUMNS = ["transaction_id", "customer_id"]


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


FIRST = [("1", "c1", "f1.csv"), ("2", "c1", "f1.csv"), ("2", None, "f1.csv"), ("3", "c2", "f2.csv")]
SECOND = [("4", "c1", "f3.csv"), (None, "c3", "f3.csv"), (None, "c3", "f3.csv")]


def test_metadata_stream_matches_replay_whatever_the_arrival(spark, work_dir, tables_small):
    from tillhub.operators.metadata import history_replay
    from tillhub.streaming.metadata import read_metadata_table, start_metadata_refresh

    listings = spark.read.parquet(f"{tables_small}/column_listings.parquet")
    stored = spark.read.parquet(f"{tables_small}/column_meta_store.parquet")
    times = sorted(r[0] for r in listings.select("listed_at").distinct().collect())
    late, early = times[12:], times[:12]
    polls, table, ckpt = f"{work_dir}/polls", f"{work_dir}/meta", f"{work_dir}/ckpt"

    def land(chunk, name):
        listings.where(F.col("listed_at").isin(chunk)).coalesce(1).write.parquet(f"{polls}/{name}")

    # Newer polls arrive first, older ones after a restart, and one poll lands twice.
    land(late, "a")
    _finish(start_metadata_refresh(spark, f"{polls}/*", table, ckpt, stored))
    land(early, "b")
    land(times[5:6], "c")
    _finish(start_metadata_refresh(spark, f"{polls}/*", table, ckpt, stored))
    from tillhub.sources.versions import complete_versions

    before = complete_versions(spark, table)
    _finish(start_metadata_refresh(spark, f"{polls}/*", table, ckpt, stored))
    assert complete_versions(spark, table) == before
    got = read_metadata_table(spark, table)
    expected = history_replay(listings, stored)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
