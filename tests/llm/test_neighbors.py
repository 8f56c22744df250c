import random

import numpy as np

from tillhub.llm.neighbors import best_of_block, embedding_neighbors, top_k

SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force(data, queries, k):
    out = []
    for q, qv in queries:
        scored = sorted((-sum(a * b for a, b in zip(qv, v)), i) for i, v in data if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_equals_all_pairs(spark):
    rng = random.Random(0)
    centres = [[rng.randrange(-1000, 1000) for _ in range(6)] for _ in range(5)]
    data = [(i, [c + rng.randrange(-60, 60) for c in rng.choice(centres)]) for i in range(700)]
    data += [(i, centres[0]) for i in range(700, 800)]  # many ties
    data += [(800, [0] * 6), (801, [5, 5]), (802, [])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in data], SCHEMA)
    for k in (1, 10):
        found = top_k(frame, frame.where("vec_id % 7 = 0"), k=k, pivots=16).collect()
        assert sorted(map(tuple, found)) == brute_force(data, [x for x in data if x[0] % 7 == 0], k)


def test_few_null_and_repeated_rows(spark):
    rows = [(1, [1, 2], ""), (1, [1, 2], ""), (2, [3, 4], ""), (None, [9, 9], ""), (3, None, ""), (4, [1, None], "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, top_k(frame, frame).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert top_k(frame.limit(0), frame).collect() == []


def test_table_equals_all_pairs(spark, data_root):
    import math

    rows = spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()
    data = [(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in rows]
    found = embedding_neighbors(spark, f"{data_root}/sf0.001").collect()
    assert sorted(map(tuple, found)) == brute_force(data, [x for x in data if x[0] % 100 == 0], 10)


def test_large_components_do_not_overflow():
    rng = np.random.default_rng(3)
    rows = rng.integers(2**20 - 50, 2**20, (3000, 768))
    rows[1000:1020] = rows[7]  # ties
    ids = rng.permutation(3000) * 7
    query, row, score = best_of_block(rows[:5], ids[:5], np.tile(rows, (7, 1)), np.concatenate([ids + i for i in range(7)]), 10)
    every = np.concatenate([ids + i for i in range(7)])
    for q in range(5):
        exact = [(-int(s), int(i)) for s, i in zip(np.tile(rows @ rows[q], 7), every) if i != ids[q]]
        assert sorted(zip((-score[query == q]).tolist(), every[row[query == q]].tolist())) == sorted(exact)[:10]
