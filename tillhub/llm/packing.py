"""Packing tokenised documents into training windows of several lengths.

Each document goes to the shortest context size (tier) that holds it, after
full windows of the longest size are cut off. Every tier is packed, and gaps
that remain in its windows are filled with documents of shorter tiers, cut
where none fits. Windows of a tier are counted off into step groups of equal
token numbers, so every training step costs the same.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhub.llm.hashing import text_slices
from tillhub.llm.storage import stored

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 16
POOL_TOKENS = 1 << 20
TASK_BITS = 33

#: How byte-level vocabularies of this family split text before merging bytes:
#: contractions, letters, digits and other signs, each with a leading space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=1)
def byte_encoding(definition: str) -> tiktoken.Encoding:
    """The byte-level tokenizer that a `tokenizers` JSON text defines.

    Its ids must follow the order of its merges. Token names write each byte
    as a character: visible Latin-1 characters stand for themselves, the
    others for the characters from 256 on, in order.
    """
    parsed = json.loads(definition)
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in name): i for name, i in parsed["model"]["vocab"].items() if name not in added}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


class Packer:
    """Packs pieces (document, start, length) of at most the longest tier."""

    def __init__(self, tiers: Sequence[int]):
        self._tiers = sorted(tiers)
        self._pool: dict[int, list[tuple[int, int]]] = {}
        self._lengths = 0  # bit n is set if the pool has a piece of n tokens
        self.tokens = 0

    def add(self, document: int, start: int, length: int) -> None:
        if length:
            self._pool.setdefault(length, []).append((document, start))
            self._lengths |= 1 << length
            self.tokens += length

    def documents(self) -> set[int]:
        return {document for stack in self._pool.values() for document, _ in stack}

    def _take(self, length: int) -> tuple[int, int, int]:
        stack = self._pool[length]
        document, start = stack.pop()
        if not stack:
            del self._pool[length]
            self._lengths ^= 1 << length
        self.tokens -= length
        return document, start, length

    def window(self) -> tuple[int, list[tuple[int, int, int]]]:
        """The next window, opened by the longest piece: its tier and pieces.
        It is full unless the pool runs out."""
        pieces = [self._take(self._lengths.bit_length() - 1)]
        tier = next(t for t in self._tiers if t >= pieces[0][2])
        gap = tier - pieces[0][2]
        while gap and self.tokens:
            if fitting := self._lengths & ((2 << gap) - 1):
                pieces.append(self._take(fitting.bit_length() - 1))
            else:  # cut the shortest piece that is longer than the gap
                document, start, length = self._take((self._lengths & -self._lengths).bit_length() - 1)
                pieces.append((document, start, gap))
                self.add(document, start + gap, length - gap)
            gap -= pieces[-1][2]
        return tier, pieces


def _cut_to_powers(pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Windows whose lengths are powers of two, longest first, from an unfilled one."""
    left = sum(length for _, _, length in pieces)
    while left:
        size = need = 1 << (left.bit_length() - 1)
        window = []
        while need:
            document, start, length = pieces.pop(0)
            taken = min(need, length)
            window.append((document, start, taken))
            if length > taken:
                pieces.insert(0, (document, start + taken, length - taken))
            need -= taken
        left -= size
        yield size, window


def _pack(definition: str, end_id: int, tiers: Sequence[int]):
    longest = max(tiers)
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "number"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = byte_encoding(definition), Packer(tiers)
        context = TaskContext.get()
        first = (context.partitionId() if context else 0) << TASK_BITS
        made, in_tier = 0, {}
        ids: dict[int, tuple[int | None, int, bytes, int]] = {}  # id, first kept token, kept tokens, token number
        documents, rows = 0, []

        def emit(tier: int, pieces: list[tuple[int, int, int]]) -> None:
            nonlocal made
            offset, number = 0, in_tier.get(tier, 0)
            in_tier[tier] = number + 1
            for document, start, length in pieces:
                doc_id, kept, data, total = ids[document]
                part = data[4 * (start - kept) : 4 * (start - kept + length)]
                rows.append((doc_id, start, length, part, total, first + made, offset, tier, number))
                offset += length
            made += 1

        def batch() -> pa.RecordBatch:
            arrays = [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        for part in text_slices(batches):
            doc_ids = part.column("doc_id").to_pylist()
            for doc_id, text in zip(doc_ids, part.column("text").to_pylist()):
                data = encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(data) // 4
                full = total // longest * longest
                ids[documents] = (doc_id, 0, data, total)
                for start in range(0, full, longest):
                    emit(longest, [(documents, start, longest)])
                ids[documents] = (doc_id, full, data[4 * full :], total)
                packer.add(documents, full, total - full)
                documents += 1
            if packer.tokens >= POOL_TOKENS:
                while packer.tokens >= longest:
                    emit(*packer.window())
                waiting = packer.documents()
                ids = {d: x for d, x in ids.items() if d in waiting}
            if rows:
                yield batch()
        while packer.tokens:
            tier, pieces = packer.window()
            if sum(length for _, _, length in pieces) == tier:
                emit(tier, pieces)
            else:
                for size, window in _cut_to_powers(pieces):
                    emit(size, window)
        if rows:
            yield batch()

    return run


def _pieces(
    documents: DataFrame,
    definition: str,
    end_id: int = 1,
    tiers: Sequence[int] = TIERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The pieces of all windows, each with its window's `number` among those
    of its task and context."""
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = (
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, context long, number long"
    )
    return docs.mapInArrow(_pack(definition, end_id, tiers), schema)


def _with_step_groups(pieces: DataFrame) -> DataFrame:
    """Count the windows of each context on from task to task, and replace
    `number` by the step group that follows from it."""
    pieces = stored(pieces.withColumn("task", F.shiftright("sequence_id", TASK_BITS)), "pieces")
    before = Window.partitionBy("context").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("context", "task").agg((F.max("number") + 1).alias("n"))
    firsts = counts.select("context", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    group = F.expr(f"(first + number) * context div {STEP_TOKENS}")
    return pieces.join(F.broadcast(firsts), ["context", "task"]).withColumn("step_group", group).drop("task", "number", "first")


def pack_documents(
    documents: DataFrame,
    definition: str,
    end_id: int = 1,
    tiers: Sequence[int] = TIERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, end each with `end_id` and pack them into windows.

    definition: the tokenizer's JSON text. tiers: context sizes, powers of
    two. One row per piece: doc_id, start (tokens of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id,
    offset (place in the window), context (the window's size) and step_group
    (windows of one context and group hold STEP_TOKENS tokens together, fewer
    only in the last group of a context).

    Every window is full: the last ones of a task are cut to powers of two.
    Null and empty texts give the end token alone. Repeated rows are packed
    once each, null ids too. Each task packs its own rows as they stream by,
    holding about POOL_TOKENS tokens.
    """
    pieces = _with_step_groups(_pieces(documents, definition, end_id, tiers, id_column, text_column))
    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_group")


def packed_windows(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in windows of up to 2,048 tokens, with a checksum
    of each piece's ids in place of the ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definition = Path(folder, "byte_bpe_50k.json").read_text(encoding="utf-8")
    pieces = _pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), definition)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return _with_step_groups(checked).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group"
    )
