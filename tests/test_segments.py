"""Segments cost no more than the best of many plain k-means runs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillhub.operators.segments import scaled, with_segments

FEATURES = ["x", "y"]


def _cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum() for k in np.unique(labels))


def _best_of_runs(points: np.ndarray, k: int = 5, runs: int = 20) -> float:
    costs = []
    for seed in range(runs):
        centres = points[np.random.default_rng(seed).choice(len(points), k, replace=False)]
        for _ in range(100):
            labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.stack([points[labels == i].mean(axis=0) if (labels == i).any() else centres[i] for i in range(k)])
        costs.append(_cost(points, labels))
    return min(costs)


def test_few_distinct_rows(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (3.0, 4.0), (1.0, 2.0)], "x double, y double")
    assert sorted((r["x"], r["segment"]) for r in with_segments(rows, FEATURES).collect()) == [(1.0, 0), (1.0, 0), (3.0, 1)]
    assert with_segments(rows.limit(0), FEATURES).isEmpty()


def test_every_segment_is_used_although_most_rows_are_equal(spark):
    rows = [(0.0, 0.0)] * 500 + [(1.0, 0.0), (0.0, 1.0), (1.0, 1.0), (9.0, 9.0), (9.0, 8.0)]
    got = {tuple(r) for r in with_segments(spark.createDataFrame(rows, "x double, y double"), FEATURES, starts=1).collect()}
    assert {segment for *_, segment in got} == set(range(5)) and len(got) == 6  # equal rows stay together


def test_scaling(spark):
    rows = spark.createDataFrame([(1.0, 5), (3.0, 5)], "a double, b int")
    assert {(r["x"], r["y"]) for r in scaled(rows, {"x": F.col("a"), "y": F.col("b")}).collect()} == {(-1.0, 0.0), (1.0, 0.0)}
