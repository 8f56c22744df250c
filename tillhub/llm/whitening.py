"""Whitening of embeddings with eigenvectors exact to double precision.

The covariance comes from whole-number sums that Spark adds up, so it does not
depend on how rows are dealt. Its eigenvectors are first found in single
precision and then corrected by matrix products in higher precision (Ogita and
Aishima's iteration). Eigenvalues too close for that are a cluster, whose
smaller problem is solved by itself in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.llm.storage import stored

SLICE_ROWS = 8192
CORRECTIONS = 8
OUTPUT = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def _slices(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors' distances from the centre, one
    per row; shorter vectors are extended by zeros."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(at, SLICE_ROWS)
            sizes = pc.list_value_length(rows.column("vector")).to_numpy()
            vectors = np.zeros((rows.num_rows, len(centre)), np.int64)
            vectors[np.arange(len(centre)) < sizes[:, None]] = rows.column("vector").flatten().to_numpy()
            yield rows, vectors - centre


def _cells(matrix: np.ndarray) -> pa.RecordBatch:
    i, j = np.triu_indices(len(matrix))
    return pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(matrix[i, j])], ["i", "j", "value"])


def _products(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of the products of every two components, exact in floats for as
    many rows as their size allows."""
    for _, away in _slices(batches, centre):
        step = max(1, 2**53 // max(1, int(np.abs(away).max(initial=0)) ** 2))
        total = np.zeros((len(centre), len(centre)), np.int64)
        for at in range(0, len(away), step):
            part = away[at : at + step].astype(float)
            total += (part.T @ part).astype(np.int64)
        yield _cells(total)


def _summed(cells: DataFrame, width: int, kind: str) -> np.ndarray:
    """The symmetric matrix of the cells' sums."""
    sums = cells.groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")).toPandas()
    out = np.zeros((width, width), object)
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = [int(v) if kind.startswith("decimal") else v for v in sums["value"]]
    return out


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """One Ogita-Aishima step: better eigenvectors, their eigenvalues, which
    pairs of eigenvalues are too close to be told apart, and the largest change."""
    lack = np.eye(len(a)) - x.T @ x
    turned = x.T @ a @ x
    values = np.diag(turned) / (1 - np.diag(lack))
    doubt = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + np.abs(values).max() * np.linalg.norm(lack.astype(float)))
    gap = values - values[:, None]
    close = np.abs(gap) <= doubt
    change = np.where(close, lack / 2, (turned + values * lack) / np.where(close, 1, gap))
    return x + x @ change, values, close, float(np.abs(change).max())


def eigenvectors(a: np.ndarray, noise: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors (columns) of a symmetric matrix in extended precision.

    noise: differences between eigenvalues below it are rounding errors, so
    any basis of their space will do.
    """
    size = np.abs(a).max(initial=0)
    noise = float(np.finfo(np.longdouble).eps * len(a) * size) if noise is None else noise
    if len(a) < 2 or size <= noise:
        return np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh((a / size).astype(np.float32))[1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        x, values, close, change = _corrected(a, x)
        if change < 1e-17:
            break
    order = np.argsort(values)
    x, close = x[:, order], close[np.ix_(order, order)]
    starts = np.flatnonzero(np.append(True, ~np.diag(close, 1)))
    for start, stop in zip(starts, np.append(starts[1:], len(a))):
        if stop - start > 1:
            own = x[:, start:stop]
            inner = own.T @ a @ own
            inner = (inner + inner.T) / 2 - np.eye(stop - start) * np.diag(inner).mean()
            x[:, start:stop] = own @ eigenvectors(inner, noise)
    return x


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors (columns), whose
    largest entry is positive. Eigenvalues that rounding errors explain are 0."""
    x = eigenvectors(covariance)
    x = x / np.sqrt((x * x).sum(axis=0))
    values = ((covariance @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order], values[order]
    largest = x[np.abs(x).argmax(axis=0), np.arange(len(values))] if len(values) else values
    none = values <= np.finfo(float).eps * len(values) * values.max(initial=0)
    return np.where(none, 0, values), x * np.sign(largest)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project vectors on their strongest principal axes, each scaled to variance 1.

    vectors: vec_id and vector, an array of whole numbers within 2^24 of their
    mean; scale other values first. Per vector it returns
    - n: how many vectors the covariance is over;
    - deviation: squared distance from the mean, times n^2, an exact whole
      number, or null if that exceeds a long;
    - whitened: a value for each of the `components` strongest axes, or for
      all, if fewer; null on an axis along which the vectors don't vary;
    - explained: the share of the whole variance on each axis;
    - identity_error: how far the covariance of the whitened values is from
      the identity at most, measured over all rows.

    Vectors that are null or hold nulls are left out. Shorter vectors are
    extended by zeros. Repeated rows count as often as they occur, and rows
    with a null id as well. Where eigenvalues tie, the axes are any basis of
    their space. An empty table gives an empty result; other columns are ignored.
    """
    whole = vectors.where("vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    rows = stored(whole.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")), "vectors")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return rows.sparkSession.createDataFrame([], OUTPUT)
    sums = dict(rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())
    total = np.array([sums[i] for i in range(width)], object)
    centre = np.array([round(s / n) for s in total], np.int64)
    rest = total - n * centre.astype(object)  # what rounding the mean left over

    cells = "i long, j long, value {}"
    products = _summed(rows.mapInArrow(partial(_products, centre=centre), cells.format("long")), width, "decimal(38,0)")
    scatter = n * products - np.outer(rest, rest)
    values, axes = principal_axes(scatter.astype(np.longdouble) / np.longdouble(n) / np.longdouble(n))
    explained = (values / (values.sum() or 1))[:components].astype(float)
    values, axes = values[:components], axes[:, :components]
    varied = int((values > 0).sum())
    scaled = (axes[:, :varied] / np.sqrt(values[:varied])).astype(float)
    offset, left = (rest / n).astype(float), rest.astype(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, away in _slices(batches, centre):
            out = (away - offset) @ scaled
            yield _cells(out.T @ out)

    measured = _summed(rows.mapInArrow(spread, cells.format("double")), varied, "double").astype(float) / n
    error = float(np.abs(measured - np.eye(varied)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, away in _slices(batches, centre):
            size = some.num_rows
            whitened = np.zeros((size, len(values)))
            whitened[:, :varied] = (away - offset) @ scaled
            missing = np.broadcast_to(np.arange(len(values)) >= varied, whitened.shape).ravel()
            ends = pa.array(np.arange(size + 1) * len(values), pa.int32())
            apart = n * away - left  # whole numbers: right modulo 2^64
            large = ((n * (away - offset)) ** 2).sum(axis=1) >= 2.0**63
            yield pa.RecordBatch.from_arrays([
                some.column("vec_id"), pa.array(np.full(size, n)), pa.array((apart * apart).sum(axis=1), mask=large),
                pa.ListArray.from_arrays(ends, pa.array(whitened.ravel(), mask=missing)),
                pa.ListArray.from_arrays(ends, pa.array(np.tile(explained, size))), pa.array(np.full(size, error)),
            ], ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, OUTPUT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, one per row, of
    values rounded down to 1/64. Embeddings with missing or infinite values are left out."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(
        "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    )
    steps = rows.select("vec_id", F.expr("transform(embedding, x -> floor(64 * double(x)) + 1000000)").alias("vector"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return whiten(steps).select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"
    )
