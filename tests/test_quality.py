"""Not-null and uniqueness checks, including empty input and missing columns."""

from __future__ import annotations

import pytest

from tillhub.operators.quality import (
    QualityCheckFailed,
    check_not_null,
    check_unique,
    key_metrics,
    quality_suite,
)


def _col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def _one(df):
    r = df.first()
    return r["violations"], r["passed"]


def test_not_null(spark):
    assert _one(check_not_null(_col(spark, ["a", None]), ["k"])) == (1, False)
    assert _one(check_not_null(_col(spark, ["a", "b"]), ["k"])) == (0, True)


def test_not_null_fails_on_empty_table(spark):
    assert _one(check_not_null(_col(spark, []), ["k"])) == (0, False)


def test_unique_counts_null_as_one_value(spark):
    assert _one(check_unique(_col(spark, ["a", "b", None]), ["k"])) == (0, True)
    assert _one(check_unique(_col(spark, ["a", None, None]), ["k"])) == (1, False)
    assert _one(check_unique(_col(spark, []), ["k"])) == (0, True)


def test_key_metrics(spark):
    r = key_metrics(_col(spark, ["a", "a", None, None, "b"]), "k").first()
    assert (r["row_count"], r["null_count"], r["distinct_count"]) == (5, 2, 3)


def test_suite_reports_error_for_missing_column(spark):
    rows = quality_suite(_col(spark, ["a", "b"]), ["k", "missing"]).collect()
    status = {(r["check_name"], r["column_name"]): r["status"] for r in rows}
    assert status == {
        ("not_null", "k"): "passed",
        ("unique", "k"): "passed",
        ("not_null", "missing"): "error",
        ("unique", "missing"): "error",
    }
    assert {r["verdict"] for r in rows} == {"error"}
    assert all(r["row_count"] is None for r in rows if r["column_name"] == "missing")


def test_suite_verdicts(spark):
    assert {r["verdict"] for r in quality_suite(_col(spark, ["a", "a"]), ["k"]).collect()} == {"failed"}
    assert {r["verdict"] for r in quality_suite(_col(spark, ["a", "b"]), ["k"]).collect()} == {"passed"}


def test_suite_raises_only_when_asked(spark):
    df = _col(spark, ["a", "a"])
    quality_suite(df, ["k"]).collect()
    with pytest.raises(QualityCheckFailed):
        quality_suite(df, ["k"], on_failure="raise")


def test_suite_needs_columns(spark):
    with pytest.raises(ValueError):
        quality_suite(_col(spark, ["a"]), [])
