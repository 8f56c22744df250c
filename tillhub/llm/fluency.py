"""Scores of documents under a language model of all other documents.

The model counts words, word pairs and runs of three words, with stupid
backoff: a word's chance is the share of the run among the uses of its first
two words or, if no other document has the run, that of the pair, and at last
of the word alone, times a constant for every step back. Counts come from the
whole corpus, less those of the scored document itself, which would always
know its own runs.

All steps are joins of tables. `ngrams` has what the texts of a block hold,
parted by ranges of hashes; `ngram_counts` sums it to the corpus's count table,
parted alike; both are joined range by range, and the counts found are summed
for each document. A row of these tables is not one n-gram but all those of a
block and range, as a sorted array: a fraction of the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.llm.hashing import ByteHashes, mix, text_bytes, text_slices, word_bounds

BACKOFF = 0.4
LONGEST = 3
BLOCK_BYTES = 12 << 20
RANGE_NGRAMS = 4_000_000
SPARE_BITS = 22

_STEP = np.uint64(0x9E3779B97F4A7C15)


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers with all their lowest bytes first, then all the next ones;
    so the zeros of small numbers stand together and compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_sorted(numbers: np.ndarray) -> bytes:
    return packed(np.diff(numbers, prepend=np.uint64(0)))


def unpacked_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, "<u8"), dtype=np.uint64)


def hash_bits(corpus_words: int) -> int:
    """Bits of an n-gram's hash. They grow with the corpus, so that at every
    size less than one n-gram in four million is taken for another one; from
    2^42 words on there are no more than 64."""
    return min(corpus_words.bit_length() + SPARE_BITS, 64)


def text_ngrams(texts: pa.Table, bits: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the runs of one, two and three words (A-Z folded) that end at
    each word of the texts, the word's place in its text, and the words of each
    text. Where a text has too few words before, the hash has no meaning."""
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for rows in text_slices(texts.to_batches()):
        data, offsets = text_bytes(rows.column("text"))
        starts, ends = word_bounds(data, offsets)
        words.append(ByteHashes(data, fold_case=True).of(starts, ends))
        counts.append(np.diff(np.searchsorted(starts, offsets)))
    runs, counts = [np.concatenate(words)], np.concatenate(counts)
    for _ in range(1, LONGEST):
        runs.append(mix(np.roll(runs[-1], 1) * _STEP + runs[0]))
    place = np.arange(len(runs[0])) - np.repeat(np.cumsum(counts) - counts, counts)
    return [r >> np.uint64(64 - bits) for r in runs], place, counts


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted table has other values than in the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        data, offsets = text_bytes(rows.column("text"))
        numbers = len(data), len(word_bounds(data, offsets)[0]), rows.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in numbers], ["bytes", "words", "rows"])


def ngrams(documents: DataFrame, ranges: int, bits: int) -> DataFrame:
    """The distinct n-grams of each block's texts with their uses: part, block,
    grams, uses. A part holds a range of the hashes of one length."""

    def run(rows: pa.Table) -> pa.Table:
        runs, place, _ = text_ngrams(rows, bits)
        out = []
        for n in range(LONGEST):
            grams, uses = np.unique(runs[n][place >= n], return_counts=True)
            cuts = np.searchsorted(grams, np.array([(i << bits) // ranges for i in range(1, ranges)], np.uint64))
            for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(grams)])):
                if b > a:
                    out.append((n * ranges + i, packed_sorted(grams[a:b]), packed(uses[a:b].astype("<u4"))))
        parts, grams, uses = zip(*out) if out else ([], [], [])
        return pa.table({
            "part": pa.array(parts, pa.int32()), "block": pa.array([rows["block"][0].as_py()] * len(parts), pa.int32()),
            "grams": pa.array(grams, pa.binary()), "uses": pa.array(uses, pa.binary()),
        })

    return documents.groupBy("block").applyInArrow(run, "part int, block int, grams binary, uses binary")


def ngram_counts(found: DataFrame) -> DataFrame:
    """The corpus's count table: part, grams, uses. N-grams that are used once
    are left out, as no other document can have them."""

    def run(rows: pa.Table) -> pa.Table:
        grams = np.concatenate([unpacked_sorted(x) for x in rows["grams"].to_pylist()])
        uses = np.concatenate([unpacked(x, "<u4") for x in rows["uses"].to_pylist()]).astype("<u8")
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        firsts = _firsts(grams)
        total = np.add.reduceat(uses[order], firsts)
        often = total > 1
        return pa.table({
            "part": rows["part"][:1], "grams": pa.array([packed_sorted(grams[firsts][often])], pa.binary()),
            "uses": pa.array([packed(total[often])], pa.binary()),
        })

    return found.groupBy("part").applyInArrow(run, "part int, grams binary, uses binary")


def _look_up(found: pa.Table, counts: pa.Table) -> pa.Table:
    """The corpus's uses of each block's n-grams, in the order of their hashes."""
    known = unpacked_sorted(counts["grams"][0].as_py())
    uses = np.append(unpacked(counts["uses"][0].as_py(), "<u8"), np.uint64(1))
    out = []
    for data in found["grams"].to_pylist():
        grams = unpacked_sorted(data)
        at = np.searchsorted(known, grams)
        there = at < len(known)
        there[there] = known[at[there]] == grams[there]
        out.append(packed(uses[np.where(there, at, len(known))]))
    return pa.table({"block": found["block"], "part": found["part"], "uses": pa.array(out, pa.binary())})


def _elsewhere(grams: np.ndarray, owner: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in other texts than its own.

    owner: the n-grams' texts, ascending among equal ones; uses: the corpus's
    uses of each distinct n-gram in ascending order.
    """
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    own = np.diff(np.append(_firsts(grams, owner), len(order)))
    out = np.empty(len(order), np.int64)
    out[order] = np.repeat(uses, np.diff(np.append(_firsts(grams), len(order)))) - np.repeat(own, own)
    return out


def _score(corpus_words: int, ranges: int, bits: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        runs, place, counts = text_ngrams(rows, bits)
        owner = np.repeat(np.arange(len(counts)), counts)
        parts = dict(zip(found["part"].to_pylist(), found["uses"].to_pylist()))
        known = np.zeros((LONGEST, len(place)), np.int64)
        for n in range(LONGEST):
            uses = [parts.get(n * ranges + i, b"") for i in range(ranges)]
            there = place >= n
            known[n, there] = _elsewhere(
                runs[n][there], owner[there], np.concatenate([unpacked(x, "<u8").astype(np.int64) for x in uses])
            )

        chance = np.maximum(known[0], 0.5) / (np.maximum(corpus_words - counts, 0)[owner] + 1)
        for n in range(1, LONGEST):
            share = known[n] / np.maximum(np.roll(known[n - 1], 1), 1)
            chance = np.where(known[n] > 0, share, np.where(place >= n, BACKOFF, 1) * chance)
        score = np.bincount(owner, np.log(chance), len(counts)) / np.maximum(counts, 1)
        columns = {"doc_id": rows["doc_id"], "n_words": pa.array(counts, pa.int64())}
        for name, n in (("known_pairs", 1), ("known_triples", 2)):
            columns[name] = pa.array(np.bincount(owner, known[n] > 0, len(counts)).astype(np.int64))
        return pa.table(columns | {"score": pa.array(score, pa.float64(), mask=counts == 0)})

    return run


def score_fluency(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_words, known_pairs, known_triples and score of every row.

    score: mean natural logarithm of the word chances, higher for text like
    the rest of the corpus. known_pairs and known_triples: words that other
    documents have after the same one or two words. A word that no other
    document has counts as half a use. Null, empty and blank texts have no
    words and a null score. Repeated rows are separate documents, which know
    each other's runs. N-grams are told apart by hashes, see hash_bits.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size, words, rows = docs.select("text").mapInArrow(_measure, "bytes long, words long, rows long").groupBy().sum().first()
    blocks = min((size or 0) // BLOCK_BYTES, rows or 0) + 1
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    ranges, bits = (words or 0) // RANGE_NGRAMS + 1, hash_bits(words or 0)
    found = ngrams(docs, ranges, bits)
    uses = found.groupBy("part").cogroup(ngram_counts(found).groupBy("part")).applyInArrow(
        _look_up, "block int, part int, uses binary"
    )
    return docs.groupBy("block").cogroup(uses.groupBy("block")).applyInArrow(
        _score(words or 0, ranges, bits), "doc_id long, n_words long, known_pairs long, known_triples long, score double"
    )


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under the runs of words of all other documents."""
    return score_fluency(spark.read.parquet(f"{tables_dir}/documents.parquet"))
