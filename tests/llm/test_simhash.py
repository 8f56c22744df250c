"""SimHash groups against a comparison of all pairs, long texts, odd rows."""

from __future__ import annotations

import random
import re

import xxhash

from tests.llm.rows import ODD_TEXTS, edited, prose
from tillhub.llm import simhash as module
from tillhub.llm.simhash import group_by_simhash, simhash

SCHEMA = "doc_id long, text string, id string, key int"


def plain_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits)
    return group


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    texts = [prose(rng, 300) for _ in range(12)]
    texts += [edited(rng, rng.choice(texts[:12]), rng.randrange(4)) for _ in range(60)] + ODD_TEXTS
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    prints = {i: plain_simhash(text) for i, text in enumerate(texts)}
    assert len(set(prints.values())) > 40
    for bits in (3, 1):
        got = {r["doc_id"]: r for r in group_by_simhash(spark.createDataFrame(rows, SCHEMA), bits=bits).collect()}
        assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{x:016x}" for i, x in prints.items()}
        assert {i: r["component_id"] for i, r in got.items()} == plain_groups(prints, bits)


def test_many_near_fingerprints_share_a_group(spark):
    """A chain of close fingerprints under the same frequent keys is one group."""
    rng = random.Random(9)
    text = prose(rng, 3000)
    rows = [(i, edited(rng, text, 4), "x", 1) for i in range(300)]
    prints = {i: plain_simhash(row[1]) for i, row in enumerate(rows)}
    got = {r["doc_id"]: r["component_id"] for r in group_by_simhash(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(set(prints.values())) > 30 and got == plain_groups(prints, 3)


def test_long_texts_are_read_in_parts(monkeypatch):
    rng = random.Random(1)
    texts = [prose(rng, n) for n in (1, 2, 3, 4, 500)] + ["\n \t", "ab " * 90, " lead and trail "]
    for part in (1, 8, 64):
        monkeypatch.setattr(module, "PART_BYTES", part)
        if part >= 8:
            assert [simhash(t.encode()) for t in texts] == [plain_simhash(t) for t in texts]
        assert [list(module._word_runs(t.encode(), 3)) for t in texts] == [_runs(t) for t in texts]


def _runs(text: str) -> list[bytes]:
    words = text.encode().lower().split()
    return [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "one two three", "x", 1), (5, "one two three", "x", 1), (5, "one two three", "x", 1), (3, None, "x", 1), (4, "", "x", 1)]
    got = sorted((r["doc_id"] or 0, r["component_id"], r["fingerprint"] == "0" * 16) for r in group_by_simhash(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, None, False), (3, 3, True), (4, 3, True), (5, 5, False), (5, 5, False)]
    assert group_by_simhash(spark.createDataFrame([], SCHEMA)).count() == 0
