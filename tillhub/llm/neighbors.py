"""Exact top-k search by inner product over a Voronoi partition.

Data vectors are grouped by their nearest pivot. Small summaries of the groups
give each query a score that its k best surely reach, and each group a score
that none of its members can exceed for that query. A query only goes to the
groups that may hold one of its k best; groups are solved in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhub.llm.storage import stored

PIVOTS = 128
WITNESSES = 32
DATA_BLOCK = 20_000
QUERY_BLOCK = 2_000


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, the shorter ones extended by zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query index, row index, score) of each query's k best rows of other ids,
    equal scores by smaller id."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(rows).max(initial=0)) * rows.shape[1]
    exact = largest < 2**53  # whole numbers that floating point keeps
    scores = (queries.astype(float) @ rows.T.astype(float)).astype(np.int64) if exact else queries @ rows.T
    by_id, take = np.argsort(ids, kind="stable"), min(k, len(ids))
    own = query_ids[:, None] == ids
    if largest < 2**62 // max(len(ids), 1):  # score and id fit into one number
        place = np.empty(len(ids), np.int64)
        place[by_id[::-1]] = np.arange(len(ids))  # the smallest id ranks highest
        ranked = np.where(own, np.iinfo(np.int64).min, scores * len(ids) + place)
        best = np.argpartition(~ranked, take - 1, axis=1)[:, :take]
    else:
        falling = ~np.where(own, np.iinfo(np.int64).min, scores)[:, by_id]
        best = by_id[np.argsort(falling, axis=1, kind="stable")[:, :take]]
    query = np.repeat(np.arange(len(queries)), take)
    row = best.ravel()
    other = query_ids[query] != ids[row]
    return query[other], row[other], scores[query[other], row[other]]


def top_k(data: DataFrame, queries: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best data vectors.

    data and queries: vec_id and vector, an array of whole numbers below 2^20
    in size. The score is the inner product; equal scores go to the smaller
    vec_id, and a query never finds its own id. Fewer candidates give fewer
    rows. Rows with a null id, vector or component take no part; of rows with
    one id only the smallest vector counts.
    """
    def one_each(frame: DataFrame) -> DataFrame:
        whole = frame.where("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
        return whole.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).groupBy("vec_id").agg(
            F.min("vector").alias("vector")
        )

    data, queries = one_each(data), one_each(queries)
    chosen = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()["vector"]
    width = data.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or 0
    centres = _matrix(chosen, width).astype(float)

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = _matrix(part["vector"], width).astype(float)
            squares = (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            gap = np.sqrt(((rows - centres[cell]) ** 2).sum(axis=1))
            yield part.assign(cell=cell, gap=gap)

    if not len(centres):
        return queries.select(
            F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")
        ).where("false")
    placed = stored(data.mapInPandas(assign, "vec_id long, vector array<long>, cell int, gap double"), "cells")

    # WITNESSES disjoint parts of each group show the distances of as many different members
    summary = placed.groupBy("cell", F.pmod(F.xxhash64("vec_id"), F.lit(WITNESSES)).alias("part")).agg(
        F.min("gap").alias("least"), F.max("gap").alias("most"), F.count("*").alias("n")
    ).toPandas()
    reach = summary.groupby("cell")["most"].max()
    sizes = summary.groupby("cell")["n"].sum()
    cells, radius = reach.index.to_numpy(), reach.to_numpy()
    blocks = -(-sizes.loc[cells].to_numpy() // DATA_BLOCK)
    query_blocks = -(-queries.count() // QUERY_BLOCK)
    near, member = summary["least"].to_numpy(), summary["cell"].to_numpy()

    def route(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start in range(0, len(part), 500):
                some = part.iloc[start : start + 500].reset_index(drop=True)
                rows = _matrix(some["vector"], width).astype(float)
                length, to_centre = np.sqrt((rows**2).sum(axis=1))[:, None], rows @ centres.T
                slack = 1 + 1e-9 * np.abs(to_centre).max(initial=0)
                sure = np.sort(to_centre[:, member] - length * near, axis=1)
                least = sure[:, -k - 1] if sure.shape[1] > k else np.full(len(rows), -np.inf)
                query, cell = np.nonzero(to_centre[:, cells] + length * radius + slack >= least[:, None] - slack)
                query, cell = np.repeat(query, blocks[cell]), np.repeat(cell, blocks[cell])
                block = np.arange(len(cell)) - np.searchsorted(query * len(cells) + cell, query * len(cells) + cell)
                yield some.iloc[query].assign(cell=cells[cell], block=block)

    def solve(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, query_ids = rows["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
        query, row, score = best_of_block(_matrix(wanted["vector"], width), query_ids, _matrix(rows["vector"], width), ids, k)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[row], "score": score})

    block_of = placed.sparkSession.createDataFrame(
        pd.DataFrame({"cell": cells, "blocks": blocks}), "cell int, blocks long"
    )
    left = placed.join(F.broadcast(block_of), "cell").select(
        "vec_id", "vector", "cell", F.expr("pmod(xxhash64(vec_id, 1), blocks)").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(max(query_blocks, 1) - 1))).alias("turn"),
    )
    right = queries.mapInPandas(route, "vec_id long, vector array<long>, cell int, block long").withColumn(
        "turn", F.expr(f"cast(pmod(xxhash64(vec_id, 2), {max(query_blocks, 1)}) as int)")
    )
    keys = ["cell", "block", "turn"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar embeddings of every hundredth one, by the inner
    product of components rounded down to 1/1024."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(
        "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    )
    data = rows.select("vec_id", F.expr("transform(embedding, x -> floor(1024 * double(x)))").alias("vector"))
    return top_k(data, data.where("vec_id % 100 = 0"))
