"""Trie of the turns that conversations begin with.

The trie is built by halving depths, in the manner of van Emde Boas: all
conversations are cut at half of the greatest depth, the beginnings up to the
cut are named, and the parts above and below are cut again in the same way, all
at once. Totals of subtrees go the other way: each small tree is summed by
itself, then the sums below a cut are grafted onto the tree above it. So the
number of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhub.llm.storage import stored
from tillhub.operators.grouping import number_rows

WORD = r"[^\x20\x09-\x0D]+"


def number_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 0), role and text of every turn with a conv_id.

    Turns are in order of `turn`, null first, and equal ones in order of role
    and text. A missing role or text becomes empty. A conversation's turns may
    lie in several partitions.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", *filled)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = number_rows(turns, order, "position")
    firsts = placed.groupBy("conv_id").agg(F.min("position").alias("first"))
    return placed.join(firsts, "conv_id").select("conv_id", (F.col("position") - F.col("first")).alias("place"), "role", "text")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _named_beginnings(turns: DataFrame, levels: int) -> DataFrame:
    """conv_id, depth, a name that only equal beginnings share, and the words of
    the last turn, for every depth of every conversation."""
    hashes = [F.xxhash64(F.lit(seed), "place", "role", "text").alias(name) for seed, name in enumerate("ab")]
    turns = stored(turns.select("conv_id", "place", *hashes, F.regexp_count("text", F.lit(WORD)).alias("words")), "turns")
    found: list[DataFrame] = []
    for level in reversed(range(levels)):
        half = 1 << level
        above = turns.where(F.col("place").bitwiseAND(F.lit(half)) == 0)
        start = (F.col("place") - F.col("place") % (2 * half)).alias("start")
        cuts = above.groupBy("conv_id", start).agg(
            F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max_by("words", "place").alias("words"), F.count("*").alias("n")
        ).where(F.col("n") == half)
        if found:
            before = _union(found).select("conv_id", F.col("depth").alias("start"), F.col("a").alias("up_a"), F.col("b").alias("up_b"))
            cuts = cuts.join(before, ["conv_id", "start"], "left")
        else:
            cuts = cuts.withColumns({"up_a": F.lit(None).cast("long"), "up_b": F.lit(None).cast("long")})
        found.append(stored(cuts.select(
            "conv_id", (F.col("start") + half).alias("depth"), F.xxhash64("up_a", "a").alias("a"), F.xxhash64("up_b", "b").alias("b"), "words"
        ), "beginnings"))
    return _union(found)


def _grafted(own: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """Sums of leaves and saved over the subtree of every node (top, depth).

    own: the node's own values; paths: the node at each depth of each conversation.
    """
    sums = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    parts = [own]
    for level in range(levels):
        half = 1 << level
        tree = ((F.col("depth") - 1) / half).cast("long")
        below = sums(_union(parts).where((tree % 2 == 1) & ((F.col("depth") - 1) % half == 0)), "top", "depth")
        below = below.select(F.col("top").alias("conv_id"), (tree - 1).alias("tree"), "leaves", "saved")
        above = paths.where(tree % 2 == 0).select("conv_id", "top", "depth", tree.alias("tree"))
        parts.append(stored(sums(above.join(below, ["conv_id", "tree"]), "top", "depth"), "grafts"))
    return sums(_union(parts), "top", "depth")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each node, joined by commas, a row for each batch it lies in."""
    for batch in batches:
        top, depth, ids = (batch.column(c).to_numpy() for c in ("top", "depth", "conv_id"))
        starts = np.flatnonzero(np.append(True, (top[1:] != top[:-1]) | (depth[1:] != depth[:-1])))[: len(ids)]
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(ids) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(top[starts]), pa.array(depth[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())], ["top", "depth", "first", "ids"]
        )


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids of each node; a node's rows follow one another."""
    node, digest = None, hashlib.sha256()
    row = lambda: pa.RecordBatch.from_pylist([{"top": node[0], "depth": node[1], "ends_sha256": digest.hexdigest()}])
    for batch in batches:
        for top, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("top", "depth", "ids"))):
            if node != (top, depth):
                if node:
                    yield row()
                node, digest = (top, depth), hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
    if node:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    turns: conv_id, turn, role and text, ordered as in `number_turns`.
    conversations: further conv_ids, for conversations without turns.

    A node is a sequence of `depth` turns that some conversation begins with;
    these are its members. Returns conv_id, the smallest member; depth;
    parent_conv_id, that of the node one turn shorter, null for the root;
    n_convs, its members; n_children; n_leaves, the nodes without children in
    its subtree (itself included); saved_tokens, the words that need not be
    computed again if each node of the subtree is computed once for all its
    members; and ends_sha256, a hash of the members with no further turn: their
    conv_ids in ascending order, joined by commas.

    Rows with a null conv_id are left out. Repeated turns count as turns.
    Without conversations there are no nodes. Other columns are ignored.
    """
    turns = number_turns(turns)
    levels = ((turns.agg(F.max("place")).first()[0] or 0) + 1).bit_length()
    names = _named_beginnings(turns, levels)
    tops = names.groupBy("depth", "a", "b").agg(F.min("conv_id").alias("top"), F.count("*").alias("n_convs"))
    paths = stored(names.join(tops, ["depth", "a", "b"]).select("conv_id", "depth", "top", "n_convs", "words"), "paths")

    ids = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))).distinct()
    root = ids.agg(F.min("conv_id").alias("top"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root_id = root.select("top").scalar()

    up = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("top").alias("parent"))
    nodes = paths.where("conv_id = top").join(up, ["conv_id", "depth"], "left")
    nodes = stored(nodes.select(
        "top", "depth", F.coalesce("parent", root_id).alias("parent"), "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    ), "nodes")
    children = nodes.groupBy(F.col("parent").alias("top"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    own = nodes.join(children, ["top", "depth"], "left").select("top", "depth", F.col("n_children").isNull().cast("long").alias("leaves"), "saved")
    totals = stored(_grafted(stored(own, "own"), paths, levels), "totals")

    below = lambda column: totals.where("depth = 1").agg(F.sum(column)).scalar()
    top_row = root.select(
        "top", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"), "n_convs",
        F.coalesce(below("leaves"), F.lit(1)).alias("leaves"), F.coalesce(below("saved"), F.lit(0)).alias("saved"),
    )
    whole = nodes.drop("saved").join(totals, ["top", "depth"]).unionByName(top_row)

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "top")).alias("last")).select("conv_id", "last.*")
    ends = ids.join(last, "conv_id", "left").select(
        F.coalesce("top", root_id).alias("top"), F.coalesce("depth", F.lit(0)).alias("depth"), "conv_id"
    )
    runs = ends.orderBy("top", "depth", "conv_id").mapInArrow(_joined_ids, "top long, depth long, first long, ids string")
    hashes = runs.repartition("top", "depth").sortWithinPartitions("top", "depth", "first").mapInArrow(
        _hashed_ids, "top long, depth long, ends_sha256 string"
    )
    return whole.join(children, ["top", "depth"], "left").join(hashes, ["top", "depth"], "left").select(
        F.col("top").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
