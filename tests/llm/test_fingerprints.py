import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, edited, prose
from tillhub.llm import fingerprints
from tillhub.llm.fingerprints import edited_fingerprints, fingerprint_documents, joined, likeness


def test_order_insertion_and_deletion(spark):
    rng = random.Random(0)
    a, b, c = (prose(rng, 40) for _ in range(3))
    texts = [f"{a}\n{b}\n{c}", f"{c}\n{a}\n{b}", f"{a}\n{c}", b, None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.fingerprint for r in fingerprint_documents(frame, ["doc_id"]).collect()}
    assert found[0] == found[1] != found[2] and 4 not in found and len(set(map(tuple, found.values()))) == 4
    pair = spark.createDataFrame([(found[0], found[2], found[3])], "whole array<long>, rest array<long>, part array<long>")
    added, taken = pair.select(joined(F.col("rest"), F.col("part")), joined(F.col("whole"), F.col("part"), -1)).first()
    assert added == found[0] and taken == found[2]


def test_likeness_follows_shared_text(spark):
    rng = random.Random(1)
    base = prose(rng, 400)
    texts = [base, edited(rng, base, 10), edited(rng, base, 150), " ".join(f"w{rng.random()}" for _ in range(400))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    own = fingerprint_documents(frame, ["doc_id"])
    first = own.where("doc_id = 0").select(F.col("fingerprint").alias("base"))
    near = [r[0] for r in own.crossJoin(first).orderBy("doc_id").select(likeness(F.col("base"), F.col("fingerprint"))).collect()]
    assert near[0] == 1 and near[1] > 0.85 and 0.3 < near[2] < 0.8 and near[3] < 0.3


def test_likeness_of_long_repetitive_texts(spark):
    texts = ["word " * 40000, "word " * 30000 + "other " * 10000]
    own = fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"])
    a, b = (r.fingerprint for r in own.orderBy("doc_id").collect())
    near = spark.createDataFrame([(a, b)], "a array<long>, b array<long>").select(likeness(F.col("a"), F.col("b"))).first()[0]
    assert abs(near - 3 / 10**0.5) < 0.01  # 30,000 and 10,000 uses of two pairs against 40,000 of the first


def test_edited_texts(spark, work_dir, monkeypatch):
    rng = random.Random(2)
    texts = list(ODD_TEXTS) + ["\n\n", "a\nb\nc\nd", "ab\n"] + ["\n".join(prose(rng, 9) for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = sorted(zip(ids, texts))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{work_dir}/documents.parquet")
    expected = {}
    for i, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        tail = len(text) // 4
        changed = text[: len(text) - tail] + following[:tail]
        expected[doc_id] = len(text), hashlib.sha256(changed.encode()).hexdigest(), changed
    for size in (fingerprints.GROUP_ROWS, 7):
        monkeypatch.setattr(fingerprints, "GROUP_ROWS", size)
        found = edited_fingerprints(spark, work_dir).collect()
        assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == {d: x[:2] for d, x in expected.items()}
        assert len(found) == len(rows)
    # an edited text has the fingerprint that it gets as a document
    changed = spark.createDataFrame([(d, x[2]) for d, x in expected.items()], "doc_id long, text string")
    own = fingerprint_documents(changed, ["doc_id"]).select("doc_id", fingerprints.as_text(F.col("fingerprint")))
    assert {r.doc_id: r.edited_fingerprint for r in found} == dict(map(tuple, own.collect()))
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_null_and_repeated_ids_and_no_rows(spark, work_dir):
    frame = spark.createDataFrame([(None, "abcd"), (1, "efgh"), (1, "efgh"), (2, None)], "doc_id long, text string")
    frame.write.parquet(f"{work_dir}/some/documents.parquet")
    found = edited_fingerprints(spark, f"{work_dir}/some").select("doc_id", "n_chars").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 4), (1, 4), (2, 0), (None, 4)]
    frame.limit(0).write.parquet(f"{work_dir}/none/documents.parquet")
    assert edited_fingerprints(spark, f"{work_dir}/none").collect() == []
