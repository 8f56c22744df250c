"""Key check of new files and distinct values by period, over small made-up rows."""

from __future__ import annotations
from tillhub.operators.repeats import check_new_files

SCHEMA = "transaction_id string, amount string, note string, source_file string"


def test_repeats_are_told_from_conflicts(spark, work_dir):
    check = lambda rows: {tuple(r) for r in check_new_files(spark, spark.createDataFrame(rows, SCHEMA), f"{work_dir}/known").collect()}
    first = [("1", "5", None, "a"), ("1", "5", None, "b"), ("2", None, "x", "a"), (None, "1", None, "a"), ("3", "7", None, "b")]
    assert check(first) == set()
    second = [("1", "5", None, "c"), ("1", "5", None, "c"), ("2", "x", None, "c"), ("3", "7", None, "d"), ("3", "8", None, "d"), (None, "1", None, "c"),
              ("9", "1", None, "c"), ("9", "1", None, "d")]
    expected = {("c", "1", 2, 2, True), ("c", "2", 1, 1, False), ("d", "3", 2, 1, False)}
    assert check(second) == expected
    assert check(second) == expected  # a repeated run is not compared with itself
    assert check([("9", "1", None, "e"), ("4", "1", None, "e")]) == {("e", "9", 1, 2, True)}
