"""Candidate keys against a test of every set of columns."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tillhub.operators import candidates
from tillhub.operators.candidates import candidate_keys


def every_set_tested(rows: list[tuple], names: list[str]) -> set[tuple]:
    rows, found = set(rows), []
    for width in range(1, len(names) + 1):
        for chosen in combinations(range(len(names)), width):
            if not any(set(f) <= set(chosen) for f in found) and len({tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                found.append(chosen)
    return {tuple(names[i] for i in f) for f in found} if rows else set()


@pytest.mark.parametrize("seed, witnesses", [(1, 200), (2, 1), (3, 1), (4, 200)])
def test_equals_testing_every_set(spark, monkeypatch, seed, witnesses):
    monkeypatch.setattr(candidates, "WITNESSES", witnesses)
    rng, names = random.Random(seed), ["a", "b.c", "d", "e", "f"]
    rows = [tuple(rng.choice([None, "", "null", "x", *range(n)]) for n in (2, 3, 6, 9, 20)) for _ in range(60)]
    rows = [tuple(v if v is None else str(v) for v in row) for row in rows] * 2
    frame = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))
    assert {tuple(k) for k in candidate_keys(frame)} == every_set_tested(rows, names)


def test_few_rows_and_close_times(spark):
    start = datetime(2024, 1, 1)
    times = [(start + timedelta(microseconds=i), "x") for i in range(3)]
    assert candidate_keys(spark.createDataFrame(times, "t timestamp, x string")) == [["t"]]
    assert candidate_keys(spark.createDataFrame([(1, "a"), (1, "b"), (2, "a")], "x int, y string")) == [["x", "y"]]
    assert candidate_keys(spark.createDataFrame([(1, None), (1, None)], "x int, y string")) == [["x"], ["y"]]
    assert candidate_keys(spark.createDataFrame([], "x int, y string")) == []


def test_rows_are_compared_by_digests(spark):
    rows = spark.createDataFrame([("1", "a", None), ("1", None, "a"), ("1", None, "a"), ("2", "a", None)], "x string, y string, z string")
    pairs = candidates._agreeing_pairs(rows, rows.columns, [1, 3], 1)
    sent = [line for line in pairs._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert pairs.count() == 1 and sent and not any(f"{c}#" in line for line in sent for c in rows.columns)
    assert candidate_keys(rows) == [["x", "y"], ["x", "z"]]
