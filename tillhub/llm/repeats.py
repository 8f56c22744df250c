"""Removal of long byte strings that occur more than once in a corpus.

Sorting all suffixes of a corpus is out of reach, so only a few are sorted.
Every window of `length` bytes picks one anchor inside itself by the content
alone, so equal windows pick equal anchors at the same place. Anchors that
occur once end the search for their windows; anchors whose surroundings are
equal need no comparison. What is left is decided by Burrows-Wheeler steps:
the suffixes that begin at an anchor are sorted once, and the order of those
that begin a byte earlier follows from a stable sort by that byte, with their
common prefixes, as the transforms of separate texts are interleaved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhub.llm.hashing import ByteHashes, mix, text_bytes, text_slices
from tillhub.llm.storage import stored

BUCKET = 40_000
CROWD = 20_000
CUT_BYTES, PIECE_BYTES = 16, 64  # bytes that decide on a cut, and those between cuts on average
ROW, SPANS = "__tillhub_row", "__tillhub_spans"


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor: text, start of the first window,
    number of windows, place of the anchor, and hashes of the anchor and of
    all bytes that the windows cover."""
    gram = length // 2
    wide = length - gram + 1
    hashes = ByteHashes(data)
    at = np.arange(max(len(data) - gram + 1, 0))
    values = (hashes.of(at, at + gram) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    full = np.full(-(-(len(values) + wide) // wide) * wide, np.iinfo(np.uint64).max)
    full[: len(values)] = values
    rows = full.reshape(-1, wide)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()

    room = np.maximum(np.diff(offsets) - length + 1, 0)  # windows of each text
    text = np.repeat(np.arange(len(room)), room)
    start = offsets[text] + np.arange(len(text)) - np.repeat(np.cumsum(room) - room, room)
    place = (np.minimum(after[start], before[start + wide - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]])[: len(place)])
    count = np.diff(np.append(first, len(place)))
    begin, anchor, text = start[first], place[first], text[first]
    around = hashes.of(begin, begin + count - 1 + length)
    return {
        "text": text, "start": begin - offsets[text], "windows": count, "anchor": anchor - begin,
        "key": hashes.of(anchor, anchor + gram).view(np.int64),
        "around": mix(around + (anchor - begin).astype(np.uint64)).view(np.int64),
    }


def repeated_windows(keys: np.ndarray, contexts: list[bytes], anchor: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """For each context a row that tells which of its windows another context
    of the same key has too.

    contexts: the bytes that a run of windows covers, with its anchor's place.
    """
    size, reach = len(contexts), length - length // 2 + 1
    right = np.zeros((size, 8 + length), np.uint8)
    left = np.zeros((size, reach), np.uint8)
    right[:, :8] = keys.astype(">i8").view(np.uint8).reshape(-1, 8)
    for i, (context, at) in enumerate(zip(contexts, anchor)):
        own = np.frombuffer(context, np.uint8)
        tail = own[at : at + length]
        right[i, 8 : 8 + len(tail)] = tail
        left[i, :at] = own[:at][::-1]
    known = np.minimum(windows - 1 + length - anchor, length)

    order = np.argsort(right.view(f"S{right.shape[1]}").ravel(), kind="stable")
    differ = right[order[1:]] != right[order[:-1]]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1) - 8, length)
    common = np.minimum(common, np.minimum(known[order[1:]], known[order[:-1]]))
    prefix = np.concatenate([[-1], common, [-1]])  # bytes shared with the one before
    group = np.cumsum(prefix[:-1] < 0)

    found = np.zeros((size, reach), bool)
    for back in range(reach):
        equal = prefix >= length
        found[order, back] = equal[:-1] | equal[1:]
        stay = np.flatnonzero(anchor[order] > back)
        if not len(stay):
            break
        byte = group[stay] * 256 + left[order[stay], back]
        moved = np.argsort(byte, kind="stable")
        old, byte = stay[moved], byte[moved]
        same = np.flatnonzero(byte[1:] == byte[:-1])
        new = np.full(len(old) + 1, -1)
        if len(same):
            ranges = np.column_stack([old[same] + 1, old[same + 1] + 1]).ravel()
            new[same + 1] = np.minimum(np.minimum.reduceat(prefix, ranges)[::2] + 1, length)
        order, group, prefix = order[old], group[old], new
    starts = np.arange(reach)
    back = anchor[:, None] - starts
    return found[np.arange(size)[:, None], np.clip(back, 0, reach - 1)] & (starts < windows[:, None]) & (back >= 0)


def _anchor_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = anchors(*text_bytes(rows.column("text")), length)
            row = rows.column("row").take(pa.array(found.pop("text")))
            yield pa.RecordBatch.from_arrays([row, *map(pa.array, found.values())], ["row", *found])

    return run, "row long, start long, windows long, anchor long, key long, around long"


def _context_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            out = []
            for row, text, places in zip(*(rows.column(c).to_pylist() for c in ("row", "text", "places"))):
                data = text.encode()
                for p in places:
                    out.append((row, p["start"], p["windows"], p["anchor"], p["key"], data[p["start"] : p["start"] + p["windows"] - 1 + length]))
            names = ["row", "start", "windows", "anchor", "key", "bytes"]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    return run, "row long, start long, windows long, anchor long, key long, bytes binary"


def _decide(length: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(
            rows["key"].to_numpy(), rows["bytes"].tolist(), rows["anchor"].to_numpy(), rows["windows"].to_numpy(), length
        )
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, last) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        start = rows["start"].to_numpy()[row] + first
        return pd.DataFrame({"row": rows["row"].to_numpy()[row], "start": start, "bytes": last - first - 1 + length})

    return run


def _window_hashes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                data, sizes = b"".join(rows.column("bytes").to_pylist()), rows.column("windows").to_numpy()
                firsts = np.cumsum(sizes - 1 + length) - (sizes - 1 + length)
                own = np.repeat(np.arange(len(sizes)), sizes)
                step = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                hashes = ByteHashes(np.frombuffer(data, np.uint8)).of(firsts[own] + step, firsts[own] + step + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows.column("row").to_numpy()[own]), pa.array(rows.column("start").to_numpy()[own] + step),
                     pa.array(hashes.view(np.int64))],
                    ["row", "start", "hash"],
                )

    return run, "row long, start long, hash long"


def repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """(row, start, bytes) of stretches made of strings of `length` bytes that
    start at least twice in the corpus. documents: row, an id per text, and text.
    Stretches of one text may touch or overlap."""
    run, schema = _anchor_rows(length)
    placed = documents.where("text IS NOT NULL").select("row", "text").mapInArrow(run, schema)
    order = Window.partitionBy("key").orderBy("around")
    near = placed.withColumns({
        "before": F.lag("around").over(order), "after": F.lead("around").over(order),
    }).where("before IS NOT NULL OR after IS NOT NULL")
    near = stored(near.selectExpr(
        "row", "start", "windows", "anchor", "key",
        "coalesce(before = around, false) OR coalesce(after = around, false) AS whole",
        "coalesce(before <> around, false) OR coalesce(after <> around, false) AS open",
    ), "anchors")
    whole = near.where("whole").select("row", "start", (F.col("windows") - 1 + length).alias("bytes"))

    places = near.where("open").groupBy("row").agg(F.collect_list(F.struct("start", "windows", "anchor", "key")).alias("places"))
    run, schema = _context_rows(length)
    contexts = stored(documents.join(places, "row").select("row", "text", "places").mapInArrow(run, schema), "contexts")
    crowded = contexts.groupBy("key").count().where(F.col("count") > CROWD).select("key")
    buckets = contexts.count() // BUCKET + 1
    some = contexts.join(crowded, "key", "left_anti").withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    compared = some.groupBy("bucket").applyInPandas(_decide(length), "row long, start long, bytes long")

    run, schema = _window_hashes(length)  # keys with more contexts than one task should hold
    order = Window.partitionBy("hash").orderBy("row", "start")
    counted = (
        contexts.join(crowded, "key", "left_semi").select("row", "start", "windows", "bytes").mapInArrow(run, schema)
        .withColumns({"before": F.lag("row").over(order), "after": F.lead("row").over(order)})
        .where("before IS NOT NULL OR after IS NOT NULL").select("row", "start", F.lit(length).cast("long").alias("bytes"))
    )
    return whole.unionByName(compared).unionByName(counted)


def cut_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[list[bytes], int, int]:
    """What is left of the data without the spans (start, bytes), how many
    bytes were covered, and by how many separate stretches."""
    kept, done, removed, stretches = [], 0, 0, 0
    last = -1
    for start, size in sorted(spans):
        if start > last:
            kept.append(data[done:start])
            stretches += 1
            done = start
        if start + size > done:
            removed += start + size - done
            done = last = start + size
    return [*kept, data[done:]], removed, stretches


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The covered stretches of each text, cut where their content says so, so
    that copies of a passage fall into the same pieces."""
    for rows in text_slices(batches):
        out = []
        for doc, row, text, spans in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "row", "text", "spans"))):
            data = np.frombuffer(text.encode(), np.uint8)
            covered = np.zeros(len(data) + 2, np.int8)
            for span in spans:
                covered[span["start"] + 1 : span["start"] + span["bytes"] + 1] = 1
            letters = np.append((data & 0xC0) != 0x80, True)  # where characters begin
            for start, end in np.flatnonzero(np.diff(covered)).reshape(-1, 2).tolist():
                start, end = start + int(letters[start:].argmax()), end - int(letters[end::-1].argmax())
                at = np.arange(start + CUT_BYTES, end)
                hashes = ByteHashes(data[start:end]).of(at - start - CUT_BYTES, at - start)
                cuts = [start, *at[(hashes % np.uint64(PIECE_BYTES) == 0) & letters[at]].tolist(), end]
                out += [(doc, row, a, b - a, hashlib.blake2b(data[a:b], digest_size=16).digest()) for a, b in zip(cuts, cuts[1:]) if a < b]
        columns = list(zip(*out)) or [[]] * 5
        kinds = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "row", "start", "bytes", "piece"])


def later_copies(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """(row, start, bytes) of the parts of the spans that also lie in a span of an
    earlier text, by doc_id (null last), or earlier in the same text.

    documents: doc_id, row and text. What is cut by these spans is still found
    once. Where copies have unlike neighbours, up to a piece at their ends stays;
    pieces are long where a text repeats itself in short turns.
    """
    places = spans.distinct().groupBy("row").agg(F.collect_list(F.struct("start", "bytes")).alias("spans"))
    schema = "doc_id long, row long, start long, bytes long, piece binary"
    pieces = stored(documents.where("text IS NOT NULL").dropDuplicates(["row"]).join(places, "row").select("doc_id", "row", "text", "spans").mapInArrow(_pieces, schema), "pieces")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "start")
    firsts = pieces.groupBy("piece").agg(F.min(place).alias("first"))
    return pieces.join(firsts, "piece").where(~place.eqNullSafe(F.col("first"))).select("row", "start", "bytes")


def remove_repeats(
    documents: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text", keep_first: bool = False
) -> DataFrame:
    """Cut every byte that belongs to a string of `length` bytes which also
    starts anywhere else, in this text or another.

    With `keep_first`, the first copy stays (see `later_copies`), so that no
    text is lost to the corpus.

    Returns the documents, all columns kept, with the remaining text in
    `text_column` and these columns added: n_bytes (before), n_removed,
    n_spans (separate stretches cut) and kept (the remaining bytes, which may
    end inside a character; such fragments are dropped from the text). Null
    texts stay null and count as empty. Repeated rows count as copies, so
    texts of at least `length` bytes among them lose everything.
    """
    docs = documents.withColumn(ROW, F.xxhash64(F.col(id_column), F.col(text_column)))
    spans = repeated_spans(docs.select(F.col(ROW).alias("row"), F.col(text_column).alias("text")), length)
    if keep_first:
        spans = later_copies(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(ROW).alias("row"), F.col(text_column).alias("text")), spans)
    by_row = spans.distinct().groupBy(F.col("row").alias(ROW)).agg(F.collect_list(F.struct("start", "bytes")).alias(SPANS))
    names = [c for c in documents.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, text_column):
            out = []
            for text, cut in zip(rows.column(text_column).to_pylist(), rows.column(SPANS).to_pylist()):
                data = (text or "").encode()
                parts, removed, stretches = cut_spans(data, [(s["start"], s["bytes"]) for s in cut or ()])
                left = "".join(p.decode(errors="ignore") for p in parts) if removed else text
                out.append((left, len(data), removed, stretches, b"".join(parts)))
            new = dict(zip((text_column, "n_bytes", "n_removed", "n_spans", "kept"), zip(*out)))
            kinds = {text_column: pa.string(), "kept": pa.binary()}
            columns = [rows.column(c) for c in names if c != text_column] + [
                pa.array(v, kinds.get(c, pa.int64())) for c, v in new.items()
            ]
            yield pa.RecordBatch.from_arrays(columns, [*(c for c in names if c != text_column), *new])

    schema = documents.select([c for c in names if c != text_column]).schema
    for name, kind in ((text_column, "string"), ("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    joined = docs.join(by_row, ROW, "left").select(*names, SPANS)
    return joined.mapInArrow(run, schema).select(*names, "n_bytes", "n_removed", "n_spans", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeated strings of 200 bytes make up, with
    a checksum of the rest."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
