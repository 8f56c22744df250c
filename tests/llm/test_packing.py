import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, prose
from tillhub.llm import packing
from tillhub.llm.packing import pack_documents


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_windows_hold_every_token_once(spark, definition):
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_str(definition), random.Random(4)
    spaced = ["a \n b", " lead", "trail ", "two  gaps  here", "tab\t x", "<|endoftext|> in a text", "it's 12 3.4 we'll"]
    texts = ODD_TEXTS + spaced + [prose(rng, rng.choice([3, 40, 300, 900, 5000])) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(2), definition)

    pieces, windows = defaultdict(list), defaultdict(list)
    for row in found.collect():
        pieces[row.doc_id].append(row)
        windows[row.sequence_id].append(row)
    for doc_id, text, _ in rows:
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in windows.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) == own[0].context <= 2048
        assert own[0].context & (own[0].context - 1) == 0


def test_step_groups_of_all_tasks_hold_equal_tokens(spark, definition, monkeypatch):
    monkeypatch.setattr(packing, "STEP_TOKENS", 1 << 12)
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.choice([40, 300, 900, 5000]))) for i in range(80)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), definition).collect()
    assert len({r.sequence_id >> packing.TASK_BITS for r in found}) == 4
    tokens = defaultdict(lambda: defaultdict(int))
    for row in found:
        tokens[row.context][row.step_group] += row.length
    for groups in tokens.values():
        last = max(groups)
        assert [groups[i] for i in range(last)] == [1 << 12] * last and 0 < groups[last] <= 1 << 12
    assert max(tokens[2048]) > 4


def test_no_rows_and_null_ids(spark, definition):
    schema = "doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], schema), definition).collect() == []
    found = pack_documents(spark.createDataFrame([(None, "a b"), (None, None)], schema).coalesce(1), definition).collect()
    assert sorted(r.doc_tokens for r in found if r.start == 0) == [1, 3]
