import random

from tests.llm.rows import ODD_TEXTS
from tillhub.llm.language import document_languages, identify_languages, train_languages

#: Words of three made-up languages, one in another script.
SPEECH = {"aa": "kalo mika telo sanu riko", "bb": "strumpf grosch pflicht knecht", "cc": "мира слово город река"}


def speech(rng, lang, words=12):
    return " ".join(rng.choice(SPEECH[lang].split()) for _ in range(words))


def test_spans_of_mixed_text_and_odd_texts(spark):
    rng = random.Random(0)
    rows = [(i, speech(rng, lang, 30), lang, "x") for i, lang in enumerate(list(SPEECH) * 20)]
    schema = "doc_id long, text string, lang string, score string"
    model = train_languages(spark.createDataFrame(rows + [(None, "a", "zz", ""), (99, None, "zz", ""), (98, "a", None, "")], schema))
    assert model.languages == sorted(SPEECH)

    parts = [speech(rng, lang) for lang in ("bb", "aa", "cc", "bb")]
    text = "12, " + ". ".join(parts)
    odd = [(None, t, None, "") for t in ODD_TEXTS]
    found = identify_languages(spark.createDataFrame([(1, text, None, ""), *odd], schema).coalesce(1), model).collect()
    assert [s.lang for s in found[0].spans] == ["bb", "aa", "cc", "bb"]
    assert [text[s.start : s.start + s.length] for s in found[0].spans] == parts
    for row, (_, own, _, _) in zip(found[1:], odd):
        has_letter = any(c.isalpha() for c in own or "")
        assert (row.lang_pred == "und") == (not has_letter) and 0 <= row.score <= 1
        assert has_letter or (row.score == 0 and row.spans == [])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify_languages(docs, train_languages(docs)).collect()] == [(1, "und", 0.0, [])]


def test_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, tables).where("held_out").join(known, "doc_id")
    right, rows = found.selectExpr("count_if(lang = lang_pred)", "count(lang)").first()
    assert right / rows > 0.97
