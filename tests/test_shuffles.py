"""What large tables send between tasks and keep in one file."""

from __future__ import annotations
from tillhub.operators.quality import check_not_null
from tillhub.operators.repeats import _seen_rows

SCHEMA = "transaction_id string, note string, source_file string"


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_seen_rows_are_stored_without_a_shuffle(spark):
    rows = spark.createDataFrame([("1", None, "a")], SCHEMA)
    assert "Exchange" not in _plan(_seen_rows(rows, "transaction_id", "source_file"))


def test_not_null_check_keeps_no_values(spark):
    rows = spark.createDataFrame([("1", None, "a"), ("2", None, "a")], SCHEMA)
    report = check_not_null(rows, ["transaction_id", "note"])
    assert "Expand" not in _plan(report)  # Spark expands rows to count distinct values
    assert [tuple(r) for r in report.collect()] == [("not_null", "transaction_id", 2, 0, True), ("not_null", "note", 2, 2, False)]
