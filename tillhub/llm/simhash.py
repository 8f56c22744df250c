"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has eight bytes. Two that differ in at most three bits share at
least five bytes at the same positions. An inverted index of positional bytes
finds such pairs: its keys are sets of four positions with their bytes, chosen
so that at least one set avoids any three positions. Pairs that meet there are
kept if they share enough bytes, and only then are their bits compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.llm.hashing import text_slices
from tillhub.llm.links import linked_groups
from tillhub.llm.storage import stored

SEED = 42
PART_BYTES = 1 << 20
MOST_BITS = 3
SPACE = re.compile(rb"[\x20\x09-\x0D]")

#: Any three of the eight positions lie in exactly one of these sets of four, so the four others, again such a set, avoid them.
INDEXED = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]


def _word_runs(text: bytes, size: int) -> Iterator[bytes]:
    """All runs of `size` words, joined by spaces; a text of fewer words is one
    run. Words are split off a part of the text at a time."""
    at, kept, any_run = 0, [], False
    while at < len(text):
        space = SPACE.search(text, at + PART_BYTES)
        end = space.start() if space else len(text)
        words = kept + text[at:end].lower().split()
        any_run = any_run or len(words) >= size
        yield from map(b" ".join, zip(*(words[i:] for i in range(size))))
        kept, at = words[len(words) - size + 1 :] if len(words) >= size else words, end
    if kept and not any_run:
        yield b" ".join(kept)


def simhash(text: bytes, words: int = 3) -> int:
    """The fingerprint of a text: a bit is 1 if it is set in over half the
    hashes of the text's word runs, repeats included. Without words it is 0."""
    digest, runs = xxhash.xxh64_intdigest, _word_runs(text, words)
    ones, total = np.zeros(64, np.int64), 0
    while True:
        hashes = np.fromiter((digest(run, SEED) for run in islice(runs, PART_BYTES // 8)), "<u8")
        if not len(hashes):
            return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts = rows.column("text").cast(pa.large_binary()).to_pylist()
            prints = np.array([simhash(text or b"", words) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "id"])

    return run


def _shared_bytes(x: str, y: str) -> Column:
    return F.expr(" + ".join(f"int((({x}.id ^ {y}.id) & {0xFF << 8 * i if i < 7 else -(1 << 56)}L) = 0)" for i in range(8)))


def group_by_simhash(
    documents: DataFrame, words: int = 3, bits: int = MOST_BITS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints differ in at most `bits` bits (0 to 3),
    directly or through others.

    Words are runs of bytes other than ASCII white space, A-Z folded. Returns
    per row: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest id of its group, its own if it links with nothing.

    Null, empty and blank texts have fingerprint zero and link like all others.
    Rows with a null id keep their fingerprint, take no part in links and have
    a null component_id. Repeated rows stay and share a group; other columns
    are ignored.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be from 0 to {MOST_BITS}")
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    prints = stored(docs.mapInArrow(_fingerprints(words), "doc_id long, id long"), "fingerprints")
    owners = stored(prints.where("doc_id IS NOT NULL").groupBy("id").agg(F.min("doc_id").alias("doc_id")), "owners")

    byte = lambda i: F.shiftright("id", 8 * i).bitwiseAND(F.lit(255))
    keys = [F.lit(n).cast("long") * (1 << 32) + sum(byte(p) * (1 << 8 * k) for k, p in enumerate(c)) for n, c in enumerate(INDEXED)]
    postings = owners.select(F.explode(F.array(*keys)).alias("key"), "id")
    roots = linked_groups(
        postings,
        lambda pairs: pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits),
        lambda x, y: _shared_bytes(x, y) >= 8 - bits,
        recomputed=True,
    )
    placed = owners.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    smallest = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = placed.join(smallest, "root").select("id", "component_id")
    return prints.join(groups, "id", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("id"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word runs differ in three bits at most."""
    return group_by_simhash(spark.read.parquet(f"{tables_dir}/documents.parquet"))
