"""Document quality from text statistics with gradient-boosted trees.

The trees are grown on histograms of binned statistics and kept as flat
arrays, so a task scores all documents of a slice with a few array steps per
tree level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.llm.hashing import ByteHashes, shingles, sorted_sets, text_bytes, text_slices, word_bounds

BINS = 64
SAMPLE = 20_000

#: Groups of bytes whose shares are statistics; all other ASCII bytes form a
#: last group, and bytes of non-ASCII characters one more.
BYTE_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,", "!?", "#$%&*", "<>{}[]=/\\|_")


def _groups() -> np.ndarray:
    out = np.full(256, len(BYTE_GROUPS), np.int64)
    for i, members in enumerate(BYTE_GROUPS):
        out[list(members.encode())] = i
    out[128:] = len(BYTE_GROUPS) + 1
    return out


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: size, shares of byte groups, word
    lengths, variety of words, of word pairs and triples, and of letters, and
    line and sentence lengths. Null and empty texts give zeros."""
    data, offsets = text_bytes(column)
    texts, sizes = len(column), np.diff(offsets)
    owner = np.repeat(np.arange(texts), sizes)
    some = np.maximum(sizes, 1)
    histogram = np.bincount(owner * 256 + data, minlength=texts * 256).reshape(texts, 256)
    groups, kinds = _groups(), len(BYTE_GROUPS) + 2
    counts = np.stack([histogram[:, groups == i].sum(axis=1) for i in range(kinds)], axis=1)
    share = histogram / some[:, None]
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)

    starts, ends = word_bounds(data, offsets)
    words = np.diff(np.searchsorted(starts, offsets))
    per_word = np.maximum(words, 1)
    of_word = np.repeat(np.arange(texts), words)
    length = (ends - starts).astype(float)
    mean = np.bincount(of_word, length, texts) / per_word
    spread = np.sqrt(np.maximum(np.bincount(of_word, length**2, texts) / per_word - mean**2, 0))
    hashes = ByteHashes(data, fold_case=True).of(starts, ends)
    variety = [sorted_sets(*shingles(hashes, words, n))[1] / np.maximum(words - n + 1, 1) for n in (1, 2, 3)]
    first, last = data[starts], data[ends - 1]
    capital = np.bincount(of_word, (first >= 65) & (first <= 90), texts) / per_word
    closed = np.bincount(of_word, groups[last] > 2, texts) / per_word
    return np.column_stack([
        np.log1p(sizes), np.log1p(words), counts / some[:, None], entropy, share.max(axis=1), mean, spread,
        *variety, capital, closed, words / (counts[:, 4] + 1), words / (counts[:, 5] + 1),
    ])


@dataclass
class BoostedTrees:
    """Trees of one depth as flat arrays; node i has the children 2i+1 and 2i+2."""

    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray  # values above the limit go right
    leaves: np.ndarray  # trees x leaves
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(rows), self.base)
        index = np.arange(len(rows))
        for feature, limit, leaf in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(leaf).bit_length() - 1):
                node = 2 * node + 1 + (rows[index, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least_weight: float = 2.0
) -> BoostedTrees:
    """Boost trees on the logistic loss over binned features."""
    n, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0) if n else np.zeros((BINS - 1, width))
    binned = np.stack([np.searchsorted(edges[:, j], rows[:, j], "left") for j in range(width)], axis=1)
    flat = binned + np.arange(width) * BINS
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    total = np.full(n, base)
    inner = 2**depth - 1
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, 2**depth))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * BINS) + flat).ravel()
            up, weight = (
                np.bincount(cell, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                for x in (slope, bend)
            )
            all_up, all_weight = up[:, :, -1:], weight[:, :, -1:]
            gain = up**2 / (weight + 1) + (all_up - up) ** 2 / (all_weight - weight + 1) - all_up**2 / (all_weight + 1)
            gain[(weight < least_weight) | (all_weight - weight < least_weight)] = 0
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // (BINS - 1), best % (BINS - 1)
            useful = gain[np.arange(nodes), feature, cut] > 1e-6
            features[t, first : first + nodes] = feature
            limits[t, first : first + nodes] = np.where(useful, edges[cut, feature], np.inf)
            own = node - first
            node = 2 * node + 1 + ((binned[np.arange(n), feature[own]] > cut[own]) & useful[own])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, bend, 2**depth) + 1)
        total += leaves[t][leaf]
    return BoostedTrees(features, limits, leaves, base)


def train_quality(
    documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text"
) -> BoostedTrees:
    """Fit trees on labelled documents.

    labels: doc_id and quality (0 or 1). At most `sample` labelled ids are
    used, those with the smallest hashes, so the driver and each broadcast
    hold a bounded number of rows. Null ids and labels are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality"))
        .dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    )
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    known = docs.join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            values = np.column_stack([rows.column("quality").to_numpy(), text_statistics(rows.column("text"))])
            yield pa.RecordBatch.from_arrays([pa.array(list(values))], ["row"])

    found = known.mapInArrow(run, "row array<double>").toPandas()["row"]
    values = np.stack(found) if len(found) else np.zeros((0, 1 + text_statistics(pa.array([""])).shape[1]))
    values = values[np.lexsort(values.T)]  # the sums, and so the trees, don't depend on the order of arrival
    return fit_trees(values[:, 1:], values[:, 0])


def score_quality(documents: DataFrame, model: BoostedTrees, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with `quality_score` from 0 to 1 in
    place of any column of that name. Null and empty texts are scored too."""
    kept = [c for c in documents.columns if c != "quality_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, text_column):
            scores = model.scores(text_statistics(rows.column(text_column)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)], [*kept, "quality_score"])

    schema = documents.select(kept).schema.add("quality_score", "double")
    return documents.select(kept).mapInArrow(run, schema)


def quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all documents, learned from the labels of four fifths of the
    ids; `held_out` marks the other fifth."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = score_quality(documents, train_quality(documents, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )
