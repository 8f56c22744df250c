import math
import random
from collections import Counter

import pytest

from tests.llm.rows import ODD_TEXTS, prose
from tillhub.llm import fluency


def brute_force(texts):
    docs = [(t or "").encode().lower().split() for t in texts]
    runs = lambda d, n: Counter(tuple(d[i : i + n]) for i in range(len(d) - n + 1))
    every = sum((runs(d, n) for d in docs for n in (1, 2, 3)), Counter())
    total, out = sum(map(len, docs)), []
    for d in docs:
        own = runs(d, 1) + runs(d, 2) + runs(d, 3)
        uses = lambda run: every[run] - own[run]
        known, logs = Counter(), 0.0
        for i in range(len(d)):
            known.update(n for n in (2, 3) if n <= i + 1 and uses(tuple(d[i + 1 - n : i + 1])))
            context, factor = tuple(d[max(i - 2, 0) : i]), 1.0
            while context and not uses((*context, d[i])):
                context, factor = context[1:], factor * 0.4
            if context:
                logs += math.log(factor * uses((*context, d[i])) / uses(context))
            else:
                logs += math.log(factor * max(uses((d[i],)), 0.5) / (total - len(d) + 1))
        out.append((len(d), known[2], known[3], logs / len(d) if d else None))
    return out


@pytest.mark.parametrize(("block_bytes", "range_ngrams"), [(fluency.BLOCK_BYTES, fluency.RANGE_NGRAMS), (3000, 500)])
def test_equals_counting_other_documents(spark, monkeypatch, block_bytes, range_ngrams):
    monkeypatch.setattr(fluency, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(fluency, "RANGE_NGRAMS", range_ngrams)
    rng = random.Random(1)
    texts = list(ODD_TEXTS) + [prose(rng, rng.choice([1, 5, 60])) for _ in range(80)] + ["a b a b a"]
    texts.append(texts[-5])
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = fluency.score_fluency(frame).orderBy("doc_id").collect()
    for row, (n, pairs, triples, score) in zip(found, brute_force(texts), strict=True):
        assert (row.n_words, row.known_pairs, row.known_triples) == (n, pairs, triples)
        assert row.score == (None if score is None else pytest.approx(score))


def test_null_ids_and_no_rows(spark):
    frame = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_words) for r in fluency.score_fluency(frame).collect()) == [(None, 0), (None, 2)]
    assert fluency.score_fluency(frame.limit(0)).collect() == []
