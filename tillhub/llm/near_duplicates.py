"""Exact Jaccard self-join of documents on word n-grams.

Documents are compared in tiles of similar size. Within a tile the range of
n-gram hashes is cut into more parts than two similar sets can have
differences, so similar sets agree on one whole part, which is the key they
meet under. A bitmap of each set bounds the overlap of a pair from above;
pairs that pass are decided by intersecting the sorted sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.llm.hashing import HASH_BITS, mix, shingle_sets, sums, text_slices
from tillhub.llm.links import all_links, linked_groups
from tillhub.llm.lookup import split_by_ids
from tillhub.llm.storage import stored

TILE_GROWTH = 1.5
BITMAP_BITS = 512


@lru_cache(maxsize=8)
def _parts_of_tiles(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each tile the number of parts, and how many of them may be empty."""
    parts, spare = [], []
    for tile in range(90):
        least, most = TILE_GROWTH**tile, math.ceil(TILE_GROWTH ** (tile + 1))
        differences = (100 - percent) * most // percent
        empty = (differences + 1) * math.exp(-least / (differences + 1))
        spare.append(math.ceil(empty + 3 * math.sqrt(empty)))
        parts.append(differences + 1 + spare[-1])
    return np.array(parts, np.int64), np.array(spare, np.int64)


def _tile(sizes: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(sizes, 1)) / math.log(TILE_GROWTH) + 1e-9).astype(np.int64)


def _set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return mix(sums(mix(hashes), sizes) + mix(sizes.astype(np.uint64))).view(np.int64)


def part_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which sets meet, and the index of the set of each key.

    hashes: sorted sets on end. A set belongs to the tile of its size, and
    also to the one below if a similar smaller set can lie there.
    """
    parts, spare = _parts_of_tiles(percent)
    firsts, home = np.cumsum(sizes) - sizes, _tile(sizes)
    below = np.flatnonzero((sizes > 0) & (_tile(-(-sizes * percent // 100)) < home))
    out = []
    for chosen, tile in ((np.flatnonzero(sizes > 0), home), (below, home - 1)):
        size, tile = sizes[chosen], tile[chosen]
        count = parts[tile]
        index = np.repeat(firsts[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
        own, begin = hashes[index], np.cumsum(count) - count
        part = ((own >> np.uint64(HASH_BITS - 32)) * np.repeat(count, size).astype(np.uint64)) >> np.uint64(32)
        flat = np.repeat(begin, size) + part.astype(np.int64)
        filled = np.diff(np.searchsorted(flat, np.arange(count.sum() + 1)))
        owner = np.repeat(np.arange(len(chosen)), count)
        place = (np.arange(len(owner)) - begin[owner]).astype(np.uint64)
        keys = mix(sums(mix(own), filled) + mix(place + (tile[owner].astype(np.uint64) << np.uint64(40))))
        empty = np.bincount(owner[filled == 0], minlength=len(chosen)) > spare[tile]
        keep = (filled > 0) | empty[owner]
        out.append((keys[keep].view(np.int64), chosen[owner[keep]]))
    return np.concatenate([k for k, _ in out]), np.concatenate([i for _, i in out])


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            hashes, sizes = shingle_sets(rows.column("text"), size)
            ids = pa.array(_set_ids(hashes, sizes), mask=sizes == 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"), pa.array(sizes), ids],
                ["doc_id", "text_hash", "n_shingles", "set_id"],
            )

    return run


def _keys(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task gives the keys of equal sets once
        for rows in text_slices(batches):
            hashes, sizes = shingle_sets(rows.column("text"), size)
            ids = _set_ids(hashes, sizes)
            fresh = np.zeros(len(ids), bool)
            for i, x in enumerate(ids.tolist()):
                if x not in seen:
                    seen.add(x)
                    fresh[i] = True
            keys, owner = part_keys(hashes[np.repeat(fresh, sizes)], np.where(fresh, sizes, 0), percent)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[owner])], ["key", "id"])

    return run


def bitmaps(hashes: np.ndarray, sizes: np.ndarray, bits: int = BITMAP_BITS) -> np.ndarray:
    """One row of 64-bit words per set; a bit is the parity of the hashes that fall on it."""
    bit = (mix(hashes) % np.uint64(bits)).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    odd = np.bincount(owner * bits + bit, minlength=len(sizes) * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(len(sizes), bits), axis=1).view(np.int64)


def overlaps(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Size of the intersection of each pair of sorted sets (hashes on end, sizes)."""
    pair = np.concatenate([np.repeat(np.arange(len(s), dtype=np.uint64), s) for _, s in (a, b)])
    both = np.sort((pair << np.uint64(HASH_BITS)) | np.concatenate([a[0], b[0]]))
    twice = both[1:][both[1:] == both[:-1]]
    return np.bincount((twice >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(a[1]))


def _linked(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text_a"):
            a, b = (shingle_sets(rows.column(c), size) for c in ("text_a", "text_b"))
            total = a[1] + b[1]
            apart = np.bitwise_count((bitmaps(*a) ^ bitmaps(*b)).view(np.uint64)).sum(axis=1, dtype=np.int64)
            able = (total - apart) * (100 + percent) >= 2 * percent * total
            cut = lambda x: (x[0][np.repeat(able, x[1])], x[1][able])
            common = np.zeros(len(total), np.int64)
            common[able] = overlaps(cut(a), cut(b))
            yield rows.select(["a", "b"]).filter(pa.array(100 * common >= percent * (total - common)))

    return run


def _marks(size: int):
    words = BITMAP_BITS // 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            hashes, sizes = shingle_sets(rows.column("text"), size)
            maps = bitmaps(hashes, sizes)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(sizes), *(pa.array(np.ascontiguousarray(maps[:, i])) for i in range(words))],
                ["id", "n", *(f"bits{i}" for i in range(words))],
            )

    return run, "id long, n long, " + ", ".join(f"bits{i} long" for i in range(words))


def _overlap_bound(percent: int):
    def may_link(x: str, y: str) -> Column:
        apart = " + ".join(f"bit_count({x}.bits{i} ^ {y}.bits{i})" for i in range(BITMAP_BITS // 64))
        return F.expr(f"({x}.n + {y}.n - ({apart})) * {100 + percent} >= {2 * percent} * ({x}.n + {y}.n)")

    return may_link


def _similarity_join(documents: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame, tuple]:
    """The set of runs of every row, the smallest document of each set, and
    what `links` needs to join the sets."""
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    sets = stored(docs.mapInArrow(_describe(words), "doc_id long, text_hash long, n_shingles long, set_id long"), "sets")
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    keys = known.select("text").mapInArrow(_keys(words, percent), "key long, id long")
    owners = sets.where("doc_id IS NOT NULL AND set_id IS NOT NULL").groupBy(F.col("set_id").alias("id")).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("owner")
    ).select("id", "owner.*")

    def texts(ids: DataFrame) -> DataFrame:
        wanted = ids.join(owners, "id")
        likely, _ = split_by_ids(known, "text_hash", wanted)
        return likely.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["id"]).select("id", "text")

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        own = stored(texts(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()), "texts")
        side = lambda name: own.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_linked(words, percent), "a long, b long")

    run, schema = _marks(words)
    return sets, owners, (keys, verify, _overlap_bound(percent), lambda ids: texts(ids).mapInArrow(run, schema))


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", text_hashes: bool = False
) -> DataFrame:
    """Group documents that link directly or through others.

    Two documents link when their sets of `words`-word runs have a Jaccard
    similarity of at least `percent` / 100 (67 to 100). Words are runs of
    bytes other than ASCII white space, A-Z folded; a text of fewer words is
    one run. Returns per row: doc_id, n_shingles (set size) and component_id,
    the smallest id of its group, its own if it links with nothing. With
    `text_hashes` a column text_hash (xxhash64) tells several texts of one id apart.

    Null, empty and blank texts have no runs and link with nothing. Rows with
    a null id take no part in links and have a null component_id. Repeated
    rows stay and share a group. Other columns are ignored.
    """
    sets, owners, join = _similarity_join(documents, words, percent, id_column, text_column)
    roots = linked_groups(*join)

    placed = owners.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = placed.join(smallest, "root").select(F.col("id").alias("set_id"), "component_id")
    return sets.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        *(["text_hash"] if text_hashes else []),
    )


def near_duplicate_links(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every link between documents whose sets of runs differ.

    Links are those of `near_duplicates`. Documents with equal sets link with
    the same others, so each set stands for its documents: doc_a and doc_b are
    the smallest ids of two sets that link, doc_a below doc_b or equal if one
    id has both texts, and rows_a and rows_b tell how many rows have each set.
    A group in which all sets link gives as many links as it has pairs.
    """
    sets, owners, join = _similarity_join(documents, words, percent, id_column, text_column)
    rows = sets.where("doc_id IS NOT NULL").groupBy(F.col("set_id").alias("id")).agg(F.count("*").alias("rows"))
    known = owners.select("id", "doc_id").join(rows, "id")
    side = lambda name: known.select(F.col("id").alias(name), F.struct("doc_id", "rows").alias(f"of_{name}"))
    both = all_links(*join).join(side("a"), "a").join(side("b"), "b")
    low, high = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    return both.select(
        low["doc_id"].alias("doc_a"), high["doc_id"].alias("doc_b"), low["rows"].alias("rows_a"), high["rows"].alias("rows_b")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=90)
