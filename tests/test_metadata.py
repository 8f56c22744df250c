"""Metadata maintenance on a small hand-written catalog listing."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tillhub.operators import metadata as meta

# A made-up catalog listing: keys, lengths and defaults that Parquet cannot carry.
LISTING = [
    ("shop", "sales", "id", 1, "int", None, "NO", None, "PRI"),
    ("shop", "sales", "code", 2, "varchar(40)", 40, "NO", None, "UNI"),
    ("shop", "sales", "amount", 3, "decimal(10,2)", None, "YES", "0.00", ""),
    ("shop", "stores", "note", 1, "text", 65535, "YES", None, ""),
    ("shop", "stores", "active", 2, "tinyint(1)", None, "YES", "1", "MUL"),
    ("shop", "meta", "x", 1, "varchar(255)", 255, "YES", None, ""),
    ("other", "sales", "y", 1, "int", None, "YES", None, ""),
]
LISTING_SCHEMA = (
    "table_schema string, table_name string, column_name string, ordinal_position int, column_type string, "
    "character_maximum_length bigint, is_nullable string, column_default string, column_key string"
)
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
T1 = datetime(2024, 1, 2, tzinfo=timezone.utc)
STORED = [
    ("sales", "id", "int", None, False, None, True, False, T0, T0),
    ("sales", "code", "varchar", 20, True, "none", False, False, T0, T0),
    ("dropped", "z", "int", None, True, None, False, False, T0, T0),
]


def _live(spark):
    listing = spark.createDataFrame(LISTING, LISTING_SCHEMA)
    return meta.describe(meta.filter_catalog(listing, "shop", "meta"))


def _stored(spark):
    return spark.createDataFrame(STORED, meta.META_SCHEMA)


def test_describe_maps_types_keys_and_lengths(spark):
    got = {(r["table_name"], r["column_name"]): r for r in _live(spark).collect()}
    assert set(got) == {("sales", "id"), ("sales", "code"), ("sales", "amount"), ("stores", "note"), ("stores", "active")}
    assert (got[("sales", "code")]["data_type"], got[("sales", "code")]["data_length"]) == ("varchar", 40)
    assert (got[("sales", "amount")]["data_type"], got[("sales", "amount")]["data_length"]) == ("decimal", None)
    assert got[("stores", "active")]["data_length"] == 1
    assert got[("sales", "id")]["is_primary_key"] and got[("sales", "code")]["is_unique"]
    assert not got[("stores", "active")]["is_unique"]


def test_split_column_type_never_fails(spark):
    types = ["varchar(255)", "int", "decimal(10,2)", "enum('a','b')", "", "x(99999999999)", "BIGINT"]
    listing = spark.createDataFrame([(t,) for t in types], "column_type string")
    got = {r["column_type"]: (r["data_type"], r["data_length"]) for r in meta.split_column_type(listing).collect()}
    assert got["varchar(255)"] == ("varchar", 255)
    assert got["int"] == ("int", None)
    assert got["decimal(10,2)"] == ("decimal", None)
    assert got["enum('a','b')"] == ("enum", None)
    assert got["x(99999999999)"] == ("x", None)
    assert got[""] == ("", None)


def test_refresh_upserts_and_never_deletes(spark):
    out = meta.refresh(_live(spark), _stored(spark), T1).collect()
    assert len(out) == 6
    by_pair = {(r["table_name"], r["column_name"]): r for r in out}
    assert by_pair[("sales", "id")]["created_at"].replace(tzinfo=None) == T0.replace(tzinfo=None)
    assert by_pair[("sales", "code")]["data_length"] == 40
    assert by_pair[("sales", "code")]["default_value"] is None
    assert by_pair[("dropped", "z")]["updated_at"].replace(tzinfo=None) == T0.replace(tzinfo=None)
    assert by_pair[("stores", "note")]["created_at"].replace(tzinfo=None) == T1.replace(tzinfo=None)


def test_refresh_twice_changes_only_updated_at(spark):
    t2 = datetime(2024, 1, 3, tzinfo=timezone.utc)
    once = meta.refresh(_live(spark), _stored(spark), T1)
    twice = meta.refresh(_live(spark), once, t2)
    cols = [c for c in meta.META_COLUMNS if c != "updated_at"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert twice.where(F.col("table_name") != "dropped").select(F.max("updated_at")).first()[0].replace(
        tzinfo=None
    ) == t2.replace(tzinfo=None)


def test_known_new_and_stale_partition_the_names(spark):
    listing = spark.createDataFrame(LISTING, LISTING_SCHEMA)
    live = meta.filter_catalog(listing, "shop", "meta")
    known = {r[0] for r in meta.known_tables(live, _stored(spark)).collect()}
    new = {r[0] for r in meta.new_tables(live, _stored(spark)).collect()}
    stale = {r[0] for r in meta.stale_tables(live, _stored(spark)).collect()}
    assert known == {"sales"} and new == {"stores"} and stale == {"dropped"}


def test_drift_report(spark):
    got = {(r[0], r[1]): r[2] for r in meta.drift_report(_live(spark), _stored(spark)).collect()}
    assert got[("sales", "id")] == "unchanged"
    assert got[("sales", "code")] == "changed"
    assert got[("stores", "note")] == "added"
    assert got[("dropped", "z")] == "removed"


def test_polls_apply_in_any_order_and_match_replay(spark, tables_small):
    listings = spark.read.parquet(f"{tables_small}/column_listings.parquet")
    stored = spark.read.parquet(f"{tables_small}/column_meta_store.parquet")
    replay = meta.history_replay(listings, stored)
    times = [r[0] for r in listings.select("listed_at").distinct().collect()]
    random.Random(7).shuffle(times)
    summary = None
    for chunk in (times[:5], times[5:6], times[6:15], times[15:], times[3:9]):
        polled = meta.summarize_polls(meta.poll_rows(listings.where(F.col("listed_at").isin(chunk))))
        merged = polled if summary is None else meta.merge_summaries(polled.unionByName(summary))
        # The test table is tiny: rebuild it from its rows to keep each plan short.
        summary = spark.createDataFrame(merged.collect(), merged.schema)
    state = meta.replayed(summary, stored)
    assert state.exceptAll(replay).count() == 0 and replay.exceptAll(state).count() == 0
