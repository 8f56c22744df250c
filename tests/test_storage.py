"""Text tables, catalog listings, versioned tables and hub publishing."""

from __future__ import annotations

import os
import uuid

import pytest

from tillhub.sources.catalog import catalog_scan
from tillhub.sources.hub import publish_parquet, read_published
from tillhub.sources.tables import create_database, load_text_table, table_exists
from tillhub.sources.versions import (
    VersionNotFound,
    list_versions,
    read_latest,
    read_version,
    snapshot,
    version_counts,
    version_path,
    write_version,
)


def _db(work_dir, spark, prefix="t"):
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    create_database(spark, name, f"{work_dir}/{name}")
    return name


def test_overlong_value_fails_and_leaves_no_table(spark, work_dir):
    db = _db(work_dir, spark)
    df = spark.createDataFrame([("ok",), ("x" * 256,)], "v string")
    with pytest.raises(Exception):
        load_text_table(df, db, "seed", 255)
    assert not table_exists(spark, db, "seed")


def test_width_counts_characters_not_bytes(spark, work_dir):
    db = _db(work_dir, spark)
    df = spark.createDataFrame([("é" * 255,)], "v string")
    load_text_table(df, db, "seed", 255)
    assert spark.table(f"{db}.seed").first()[0] == "é" * 255


def test_catalog_scan_lists_varchar_and_skips_views(spark, work_dir):
    db = _db(work_dir, spark)
    spark.sql(f"CREATE TABLE {db}.t (`a b` VARCHAR(12), n BIGINT) USING parquet")
    spark.range(1).createOrReplaceTempView("scan_view")
    rows = catalog_scan(spark, db).collect()
    assert [(r["column_name"], r["ordinal_position"], r["column_type"], r["character_maximum_length"]) for r in rows] == [
        ("a b", 1, "varchar(12)", 12),
        ("n", 2, "bigint", None),
    ]


def test_versions_write_read_snapshot(spark, work_dir):
    path = f"{work_dir}/table"
    v0 = spark.createDataFrame([(1,), (2,)], "x int")
    v1 = spark.createDataFrame([(3,)], "x int")
    assert write_version(v0, path) == 0
    snap, manifest = snapshot(spark, path, f"{work_dir}/snap")
    assert write_version(v1, path) == 1
    assert sorted(r[0] for r in read_latest(spark, path).collect()) == [3]
    assert sorted(r[0] for r in snap.collect()) == [1, 2]
    assert sum(r["row_count"] for r in manifest.collect()) == 2
    assert sorted(r[0] for r in read_version(spark, path, 0).collect()) == [1, 2]
    with pytest.raises(VersionNotFound):
        read_version(spark, path, 7)
    counts = {r["version"]: r["row_count"] for r in version_counts(spark, path).collect()}
    assert counts == {0: 2, 1: 1}


def test_incomplete_version_is_never_read(spark, work_dir):
    path = f"{work_dir}/table"
    write_version(spark.createDataFrame([(1,)], "x int"), path)
    spark.createDataFrame([(9,)], "x int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(version_path(path, 1))
    assert list_versions(spark, path) == {0: True, 1: False}
    assert [r[0] for r in read_latest(spark, path).collect()] == [1]
    assert write_version(spark.createDataFrame([(2,)], "x int"), path) == 2


def test_publish_replaces_and_keeps_siblings(spark, work_dir):
    hub = f"{work_dir}/hub"
    publish_parquet(spark.createDataFrame([("o",)], "v string"), f"{hub}/other")
    publish_parquet(spark.createDataFrame([("first",)], "v string"), f"{hub}/customers")
    publish_parquet(spark.createDataFrame([("second",), ("second",)], "v string"), f"{hub}/customers")
    assert [r[0] for r in read_published(spark, f"{hub}/customers").collect()] == ["second", "second"]
    assert [r[0] for r in read_published(spark, f"{hub}/other").collect()] == ["o"]
    assert os.path.isdir(f"{hub}/other")
