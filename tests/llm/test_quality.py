import random

import numpy as np
import pyarrow as pa

from tests.llm.rows import ODD_TEXTS, prose
from tillhub.llm.quality import fit_trees, quality_scores, score_quality, text_statistics, train_quality


def area_under_curve(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    good, bad = scores[labels == 1], scores[labels == 0]
    return ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2).item()


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(4000, 3))
    labels = ((rows[:, 0] > 0) != (rows[:, 1] > 0.5)).astype(float)
    model = fit_trees(rows[:3000], labels[:3000])
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_scores_odd_texts_and_keeps_columns(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60) if i % 2 else "Spam " * 60, i % 2) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "a") for i, t, _ in rows], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    odd = spark.createDataFrame([(None, t, "a") for t in ODD_TEXTS], docs.schema)
    found = score_quality(docs.union(odd), model).collect()
    assert len(found) == len(rows) + len(ODD_TEXTS)
    assert all(0 <= r.quality_score <= 1 for r in found)
    assert all((r.quality_score > 0.5) == (r.doc_id % 2 == 1) for r in found if r.doc_id is not None)
    assert score_quality(docs.limit(0), train_quality(docs.limit(0), labels)).collect() == []


def test_statistics_of_a_slice_equal_those_of_each_text():
    texts = ODD_TEXTS + [prose(random.Random(5), 80)]
    together = text_statistics(pa.array(texts))
    assert np.isfinite(together).all()
    assert np.allclose(together, np.concatenate([text_statistics(pa.array([t], pa.string())) for t in texts]))


def test_held_out_documents_are_ranked(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    found = quality_scores(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert area_under_curve(found["score"], found["quality"]) > 0.9
