"""Segments of similar rows: k-means over scaled features, with good starting centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VECTOR, SEGMENT = "__tillhub_vector", "segment"


def scaled(rows: DataFrame, features: dict[str, Column]) -> DataFrame:
    """The rows with each feature scaled to mean 0 and population standard
    deviation 1; a feature that does not vary is 0."""
    figures = rows.agg(*[f(c).alias(f"{k}_{name}") for name, c in features.items() for k, f in
                         (("mean", F.avg), ("dev", F.stddev_pop), ("min", F.min), ("max", F.max))]).first()
    varies = lambda name: figures[f"min_{name}"] is not None and figures[f"min_{name}"] < figures[f"max_{name}"]
    return rows.select("*", *[
        ((c - figures[f"mean_{name}"]) / figures[f"dev_{name}"] if varies(name) else F.lit(0.0)).alias(name) for name, c in features.items()
    ])


def _distance(columns: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Squared distance from each row to the centre of its segment."""
    own = F.array(*[F.array(*map(F.lit, map(float, c))) for c in centres])[F.col(SEGMENT)]
    return sum(((F.col(c) - own[i]) ** 2 for i, c in enumerate(columns)), F.lit(0.0))


def with_segments(rows: DataFrame, columns: Sequence[str], segments: int = 5, starts: int = 5) -> DataFrame:
    """The rows with a column ``segment`` from 0 to ``segments`` - 1, each used.

    columns: features, scaled alike. K-means runs from ``starts`` sets of
    centres, spread by k-means||, and the run with the least sum of squared
    distances is taken. Rows with equal features share a segment. With fewer
    distinct features than segments, each is a segment of its own.
    """
    few = rows.select(*columns).distinct().orderBy(*columns).limit(segments).collect()
    if len(few) < segments:
        equal = lambda row: sum((F.col(c).eqNullSafe(F.lit(row[c])).cast("int") for c in columns), F.lit(0)) == len(columns)
        return rows.withColumn(SEGMENT, F.coalesce(*[F.when(equal(row), i) for i, row in enumerate(few)], F.lit(None).cast("int")))
    points = VectorAssembler(inputCols=list(columns), outputCol=VECTOR).transform(rows)
    runs = [KMeans(k=segments, seed=seed, maxIter=50, tol=1e-5, initSteps=4, featuresCol=VECTOR, predictionCol=SEGMENT).fit(points)
            for seed in range(starts)]
    best: KMeansModel = min(runs, key=lambda run: run.summary.trainingCost)
    placed = best.transform(points).drop(VECTOR)
    centres = [c.tolist() for c in best.clusterCenters()]
    while len(used := {r[SEGMENT] for r in placed.select(SEGMENT).distinct().collect()}) < segments:
        # many equal rows: a start found fewer centres, so the farthest features become a segment
        free = min(set(range(segments)) - used)
        far = placed.agg(F.max_by(F.struct(*columns), _distance(columns, centres)).alias("far")).first()["far"]
        same = sum((F.col(c) == F.lit(far[c])).cast("int") for c in columns) == len(columns)
        placed = placed.withColumn(SEGMENT, F.when(same, free).otherwise(F.col(SEGMENT)))
        centres += [[0.0] * len(columns)] * (free + 1 - len(centres))
        centres[free] = [far[c] for c in columns]
    return placed
