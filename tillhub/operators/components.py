"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhub.session import shared_root


def components(edges: DataFrame) -> DataFrame:
    """(id, root) of every id in the edges (a, b); linked ids share a root.

    Each round points every id to the smallest of itself and its neighbours
    and carries the edges over to those, so long chains shrink in few rounds.
    """
    shared_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    steps = []
    while not steps or not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = ends.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("root")).checkpoint()
        steps.append(step)
        left = step.select(F.col("id").alias("a"), F.col("root").alias("root_a"))
        right = step.select(F.col("id").alias("b"), F.col("root").alias("root_b"))
        edges = (
            edges.join(left, "a").join(right, "b").where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct().checkpoint()
        )
    roots = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("id").alias("root"), F.col("root").alias("later"))
        roots = roots.join(later, "root", "left").select("id", F.coalesce("later", "root").alias("root"))
    return roots
