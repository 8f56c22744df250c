import random
import re

import pytest

from tests.llm.rows import ODD_TEXTS, edited, prose
from tillhub.llm.near_duplicates import near_duplicate_links, near_duplicates

FOLD = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def run_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


def brute_force(rows, words, percent):
    sets = [run_set(text, words) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(rows, group):
        smallest[g] = min(doc_id, smallest.get(g, doc_id))
    return sorted((d, len(s), smallest[g]) for (d, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    rng = random.Random(words)
    texts = list(ODD_TEXTS)
    for size in (4, 9, 12, 20, 45, 80, 200, 600):
        base = prose(rng, size)
        texts += [base, base.upper(), base] + [edited(rng, base, rng.randrange(1, 2 + size // 25)) for _ in range(14)]
        chain = base
        for _ in range(8):
            chain = edited(rng, chain, max(1, size // 60))
            texts.append(chain)
    rng.shuffle(texts)
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, key int, id string")
    found = near_duplicates(frame.repartition(3), words, percent).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, words, percent)


def test_links_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for size in (60, 200):
        base = prose(rng, size)
        texts += [base, base.upper()] + [edited(rng, base, rng.randrange(1, 2 + size // 40)) for _ in range(20)]
    rows = list(enumerate(texts))
    documents = {}
    for doc_id, text in rows:
        documents.setdefault(run_set(text, 3), []).append(doc_id)
    documents.pop(frozenset())
    expected = [
        (x[0], y[0], len(x), len(y)) for a, x in documents.items() for b, y in documents.items()
        if x[0] < y[0] and 100 * len(a & b) >= 80 * len(a | b)
    ]
    found = near_duplicate_links(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 3, 80).collect()
    assert len(expected) > 50 and sorted(map(tuple, found)) == sorted(expected)


def test_null_ids_repeated_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    text, other = prose(random.Random(1), 50), prose(random.Random(2), 50)
    rows = [(None, text), (7, text), (7, text), (7, other), (3, other), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, schema)).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == [(3, 3), (7, 3), (7, 7), (7, 7), (None, None), (None, None)]
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
