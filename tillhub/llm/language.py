"""Language identification that also finds the spans of mixed-language text.

Each word gets a score per language from its letter triples. Its script rules
out languages that were never seen in that script. A Viterbi pass with a
penalty for switching then labels all words of a text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhub.llm.hashing import text_bytes, text_slices

SAMPLE = 20_000
FEATURE_BITS = 16
SWITCH_PENALTY = 12.0
OUT_OF_SCRIPT = -100.0

#: First code point of each run of Unicode blocks that share a script; Latin,
#: the first, also stands for anything before the next entry.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "other Indic", 0x0E00: "Thai", 0x0E80: "other Asian", 0x10A0: "Georgian",
    0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana",
    0x3100: "Han", 0xAC00: "Hangul", 0xD7B0: "Han", 0xFB00: "other", 0x20000: "Han",
}
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """Words (runs of letters) of a slice of texts."""

    features: np.ndarray  # hashed triple around each letter
    firsts: np.ndarray  # first letter of each word
    script: np.ndarray  # of each word's first letter
    counts: np.ndarray  # words of each text
    starts: np.ndarray  # character at which each word starts in its text
    lengths: np.ndarray


def letter_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(pc.utf8_lower(column))
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    lead = data[begins]
    codes = lead.astype(np.uint32)
    for width, mask in ((2, 0x1F), (3, 0x0F), (4, 0x07)):
        at = np.flatnonzero((lead >= (0x100 - (0x100 >> width)) % 256) & (lead < 0x100 - (0x80 >> width)))
        value = (lead[at] & mask).astype(np.uint32)
        for k in range(1, width):
            value = (value << 6) | (padded[begins[at] + k] & 0x3F)
        codes[at] = value
    texts = np.searchsorted(begins, offsets)  # first character of each text
    inside = _letters()[np.minimum(codes, 0x10FFFF)]
    edge = np.zeros(len(codes) + 1, bool)
    edge[texts] = True
    joined = np.zeros(len(codes) + 1, bool)  # a letter that follows one of the same word
    joined[1:-1] = inside[1:] & inside[:-1] & ~edge[1:-1]
    at = np.flatnonzero(inside)
    before = np.where(joined[at], codes[at - 1], 0)
    after = np.where(joined[at + 1], codes[np.minimum(at + 1, max(len(codes) - 1, 0))], 0)
    mixed = (before * np.uint32(0x9E3779B1) + codes[at]) * np.uint32(0x85EBCA77) + after
    features = ((mixed ^ (mixed >> 15)) * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - FEATURE_BITS)
    firsts = np.flatnonzero(~joined[at])
    starts = at[firsts]
    counts = np.diff(np.searchsorted(starts, texts))
    limits = np.array(sorted(SCRIPTS))
    names = np.array([SCRIPT_NAMES.index(SCRIPTS[x]) for x in limits])
    script = names[np.searchsorted(limits, codes[starts], "right") - 1]
    lengths = np.diff(np.append(firsts, len(at)))
    return Words(features, firsts, script, counts, starts - np.repeat(texts[:-1], counts), lengths)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log likelihood of each feature in each language
    allowed: np.ndarray  # scripts x languages

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.firsts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.weights[words.features], words.firsts, axis=0)
        return scores + np.where(self.allowed[words.script], 0, OUT_OF_SCRIPT).astype(np.float32)

    def label(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Language index of each word: the best sequence of each text under the
        switching penalty. All texts advance together, a word at a time."""
        order = np.argsort(-counts, kind="stable")
        sizes, firsts = counts[order], (np.cumsum(counts) - counts)[order]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts with more than t words
        best = np.zeros((len(sizes), scores.shape[1]), np.float32)
        leader = np.zeros(len(scores), np.int32)  # best language before each word
        switched = np.zeros(scores.shape, bool)  # whether it is better to come from there
        for t in range(longest):
            k = active[t]
            at, now = firsts[:k] + t, best[:k]
            top = now.argmax(axis=1)
            other = now[np.arange(k), top][:, None] - SWITCH_PENALTY
            leader[at], switched[at] = top, other > now
            best[:k] = np.maximum(now, other) + scores[at]
        labels = np.zeros(len(scores), np.int32)
        state = best.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            k = active[t]
            at, own = firsts[:k] + t, state[:k]
            labels[at] = own
            state[:k] = np.where(switched[at, own], leader[at], own)
        return labels


def train_languages(
    documents: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Learn the languages of labelled documents.

    At most `sample` documents are used, those whose ids have the smallest
    hashes; rows without id, text or language are left out.
    """
    docs = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).dropna()
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    size = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            words = letter_words(rows.column("text"))
            names = rows.column("lang").dictionary_encode()
            language = np.repeat(names.indices.to_numpy(), words.counts)
            cells = np.repeat(language, words.lengths) * size + words.features
            scripts = np.bincount(language * 64 + words.script, minlength=64 * len(names.dictionary))
            features = np.bincount(cells.astype(np.int64), minlength=size * len(names.dictionary))
            for found, width, kind in ((features, size, "letters"), (scripts, 64, "script")):
                at = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(at // width)), pa.array([kind] * len(at)), pa.array(at % width), pa.array(found[at])],
                    ["lang", "kind", "cell", "n"],
                )

    counted = docs.join(F.broadcast(chosen), "doc_id").select("text", "lang").mapInArrow(
        count, "lang string, kind string, cell long, n long"
    )
    table = counted.groupBy("lang", "kind", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    letters, scripts = np.zeros((size, len(languages))), np.zeros((64, len(languages)))
    column = table["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    for kind, counts in (("letters", letters), ("script", scripts)):
        own = (table["kind"] == kind).to_numpy()
        counts[table["cell"].to_numpy()[own], column[own]] = table["n"].to_numpy()[own]
    weights = np.log((letters + 0.5) / (letters.sum(axis=0) + 0.5 * size))
    allowed = scripts >= 0.01 * scripts.sum(axis=0)
    allowed |= ~allowed.any(axis=1, keepdims=True)  # a script nobody used rules nobody out
    return LanguageModel(languages, weights.astype(np.float32), allowed)


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id, lang_pred, score and spans of every row.

    spans: runs of words in one language, as (start, length, lang), counted in
    characters. lang_pred is the language with most letters; score is its
    share of the letters times its probability for the text as a whole. Texts
    that are null or have no letter give `und`, 0 and no spans.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start: long, length: long, lang: string>>"
    if not model.languages:
        nothing = "doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score")
        return docs.select(*nothing, F.from_json(F.lit("[]"), schema.split("spans ")[1]).alias("spans"))
    names = pa.array([*model.languages, "und"])
    nobody = len(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            words = letter_words(rows.column("text"))
            texts, some = rows.num_rows, words.counts > 0
            scores = model.word_scores(words)
            labels = model.label(scores, words.counts)
            owner = np.repeat(np.arange(texts), words.counts)
            letters = np.bincount(owner * (nobody + 1) + labels, words.lengths, texts * (nobody + 1)).reshape(texts, -1)
            pick = np.where(some, letters.argmax(axis=1), nobody)
            running = np.concatenate([np.zeros((1, nobody)), np.cumsum(scores, axis=0, dtype=np.float64)])
            ends = np.cumsum(words.counts)
            total = running[ends] - running[ends - words.counts]
            chance = np.exp(total - total.max(axis=1, keepdims=True))
            chance = np.column_stack([chance / chance.sum(axis=1, keepdims=True), np.zeros(texts)])
            at = np.arange(texts)
            share = letters[at, pick] / np.maximum(letters.sum(axis=1), 1) * chance[at, pick]

            new = np.ones(len(labels), bool)
            new[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(labels))[: len(first)] - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(words.starts[first]), pa.array(words.starts[last] + words.lengths[last] - words.starts[first]),
                 names.take(pa.array(labels[first]))],
                ["start", "length", "lang"],
            )
            bounds = np.searchsorted(owner[first], np.arange(texts + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), names.take(pa.array(pick)), pa.array(np.clip(share, 0, 1)),
                 pa.ListArray.from_arrays(pa.array(bounds), spans)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of the ids;
    `held_out` marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_languages(documents, train_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))
