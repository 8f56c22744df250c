import random
from collections import Counter

import pytest

from tests.llm.rows import ODD_TEXTS, prose
from tillhub.llm import repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        covered = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        kept = bytes(b for b, c in zip(d, covered) if not c)
        out.append((len(d), sum(covered), len(bytes(covered).replace(b"\0", b" ").split()), kept))
    return out


@pytest.mark.parametrize("length,crowd", [(200, 20_000), (40, 20_000), (40, 1)])
def test_equals_counting_all_strings(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(length)
    passages = [prose(rng, n) for n in (6, 12, 40, 41, 90)]
    texts = list(ODD_TEXTS) + ["ab" * 300, "x" * (length - 1), "x" * length]
    for _ in range(120):
        own = [prose(rng, rng.choice([1, 8, 50])) for _ in range(4)]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2)
            own.insert(rng.randrange(4), passage[cut:] if rng.random() < 0.5 else passage)
        texts.append("".join(own))
    texts += [texts[-1], texts[-2][:-7], "é" + texts[-3]]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = repeats.remove_repeats(frame.repartition(3), length).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == brute_force(texts, length)
    assert all(r.text == t for r, t in zip(found, texts) if r.n_removed == 0)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = prose(random.Random(1), 80)
    frame = spark.createDataFrame([(1, text), (1, text), (None, "short"), (None, None)], "doc_id long, text string")
    found = sorted((r.n_bytes, r.n_removed) for r in repeats.remove_repeats(frame).collect())
    size = len(text.encode())
    assert found == [(0, 0), (5, 0), (size, size), (size, size)]
    assert repeats.remove_repeats(frame.limit(0)).collect() == []


def test_the_first_copy_can_stay(spark):
    rng = random.Random(6)
    passage, other = prose(rng, 80), "".join(rng.choice("é川石雪冬朝火山ñü") for _ in range(400))
    texts = [f"{prose(rng, 20)} {p} {prose(rng, 20)}" for p in (passage, passage, other, passage + other, prose(rng, 80))]
    frame = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)] + [(None, passage), (20, None)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeats.remove_repeats(frame, keep_first=True).collect()}
    left = "".join(t or "" for t in found.values())
    assert found[6] == texts[3] and found[5] == texts[4] and found[20] is None  # ids 6 and 5 come first
    assert left.count(passage[100:-100]) == 1 and left.count(other[100:-100]) == 1
    assert len(found[9]) < len(texts[0]) - 300 and all(found[i].startswith(texts[9 - i][:60]) for i in (7, 8, 9))
