"""SentencePiece encoding by a streaming Viterbi search, and decoding.

A text is cut into the vocabulary's pieces so that their scores add up
highest. The search keeps only the boundaries from which a piece can still
reach ahead; whenever all paths to them run through one earlier boundary, the
ids before it are final and leave the window.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.llm.hashing import text_slices

CACHED_WORDS = 400_000
CHECK_EVERY = 64
UNKNOWN_PENALTY = 10.0


def log_chances(scores: dict[int, float]) -> dict[int, float]:
    """Piece scores whose sum is the logarithm of a text's chance.

    Models of single pieces have such scores. Models of merges only have ranks,
    0, -1, -2 and so on; a piece's chance then follows Zipf's law, so that it is
    in inverse proportion to its rank.
    """
    if any(s > 0 or s != int(s) for s in scores.values()):
        return scores
    total = sum(1 / (1 - s) for s in scores.values())
    return {i: -math.log((1 - s) * total) for i, s in scores.items()}


class _Words(dict):
    """The ids of words met before. The older half goes when it is full, but
    for words that were used again since."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode, self._older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece model.

    A space is put before each text, as the model expects. Characters without
    a piece become the pieces of their UTF-8 bytes, so every text comes back
    exactly; the model must have those. For a model of single pieces (unigram)
    that leaves texts as they are, the ids are those of SentencePiece itself.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        known = SentencePieceProcessor(model_proto=model)
        self._bytes = [known.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [
            i for i in range(len(known))
            if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i) or known.is_unused(i))
        ]
        names = {i: known.id_to_piece(i).replace("▁", " ") for i in plain}
        self._texts = [names.get(i, "").encode() for i in range(len(known))]
        for b, i in enumerate(self._bytes):
            self._texts[i] = bytes([b])
        scores = log_chances({i: known.get_score(i) for i in plain})
        self.pieces = {names[i]: (i, scores[i]) for i in plain}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._longest = max(map(len, self.pieces))
        self._tree = self._grow()
        inner = any(" " in n.lstrip(" ") for n in self.pieces)
        self._words = re.compile(r"(?s).+" if inner else r" *[^ ]+| +")  # no piece reaches across these
        self._cache = _Words(lambda word: np.fromiter(self.search(word), "<u4").tobytes())

    def _grow(self) -> dict:
        """By character: what may follow it, and score and id of the piece that
        ends there. A lone character without a piece has the id -1."""
        tree: dict = {}
        for name in sorted(self.pieces, key=len):
            level = tree
            for k in range(1, len(name) + 1):
                if name[k - 1] not in level:
                    i, score = self.pieces.get(name[:k], (-1, self.unknown if k == 1 else -math.inf))
                    level[name[k - 1]] = ({}, score, i)
                level = level[name[k - 1]][0]
        return tree

    def search(self, text: str) -> Iterator[int]:
        """The ids of the best pieces of one stretch of text."""
        tree, longest, size, lowest = self._tree, self._longest, len(text), -math.inf
        unseen = ({}, self.unknown, -1)
        done = 0  # the window's first boundary; the lists have an entry for each one from there
        best, before, piece = [0.0], [0], [-1]
        for start in range(size):
            at = end = start - done
            missing = at + longest + 1 - len(best)
            if missing > 0:
                missing += CHECK_EVERY
                best += [lowest] * missing
                before += [0] * missing
                piece += [-1] * missing
            score, level = best[at], tree
            for character in text[start : start + longest]:
                found = level.get(character)
                if found is None:
                    if end > at:
                        break
                    found = unseen
                level, chance, i = found
                end += 1
                if score + chance > best[end]:
                    best[end], before[end], piece[end] = score + chance, at, i
            if start % CHECK_EVERY == CHECK_EVERY - 1 or start == size - 1:
                ends = {e for e in range(at + 1, min(at + longest, size - done) + 1) if best[e] > lowest}
                while len(ends) > 1:
                    last = max(ends)
                    ends.remove(last)
                    ends.add(before[last])
                common = last = ends.pop()
                path = []
                while last:
                    path.append(last)
                    last = before[last]
                for last in reversed(path):
                    if piece[last] >= 0:
                        yield piece[last]
                    else:
                        yield from [self._bytes[b] for b in text[done + last - 1].encode()]
                if common:
                    done += common
                    best, piece = best[common:], piece[common:]
                    before = [b - common for b in before[common:]]
                    before[0] = 0

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._cache.__getitem__, self._words.findall(" " + text)))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self._texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(documents: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """The documents, all columns kept, with `ids` (little-endian unsigned
    32-bit) in place of any column of that name. A null text gives null, an
    empty one the piece of the space put before it."""
    kept = [c for c in documents.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for rows in text_slices(batches, text_column):
            ids = [None if t is None else codec.encode(t) for t in rows.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], [*kept, "ids"])

    return documents.select(kept).mapInArrow(run, documents.select(kept).schema.add("ids", "binary"))


def decode_pieces(rows: DataFrame, model: bytes, ids_column: str = "ids") -> DataFrame:
    """The rows with `decoded`, the text of their ids, null for null ids."""
    kept = [c for c in rows.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for part in text_slices(batches, ids_column):
            texts = [None if x is None else codec.decode(x) for x in part.column(ids_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, "decoded"])

    return rows.select(kept).mapInArrow(run, rows.select(kept).schema.add("decoded", "string"))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of every document's piece ids, and a checksum of the
    text that they decode to."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_pieces(documents, model).select("doc_id", "ids")
    return decode_pieces(encoded, model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
