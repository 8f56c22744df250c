import os
import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.rows import ODD_TEXTS, prose
from tillhub.llm.pieces import PieceCodec, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def best_total(codec, text):
    """Highest sum of piece scores over all ways to cut the text."""
    best = [0.0] + [-np.inf] * len(text)
    for i in range(len(text)):
        if text[i] not in codec.pieces:
            best[i + 1] = max(best[i + 1], best[i] + codec.unknown)
        for j in range(i + 1, min(i + 17, len(text) + 1)):
            if piece := codec.pieces.get(text[i:j]):
                best[j] = max(best[j], best[i] + piece[1])
    return best[-1]


def unigram_model(scores):
    """A SentencePiece model file of the given pieces, written field by field:
    wire type 2 is a length and bytes, 0 a number, 5 a float."""
    def field(number, value):
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        key = varint(number << 3 | (0 if isinstance(value, int) else 2))
        return key + (varint(value) if isinstance(value, int) else varint(len(value)) + value)

    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    piece = lambda name, score, kind: field(1, field(1, name.encode()) + field(2, score) + field(3, kind))
    rows = [piece("<unk>", 0.0, 2), *(piece(f"<0x{b:02X}>", 0.0, 6) for b in range(256))]
    rows += [piece(name.replace(" ", "▁"), score, 1) for name, score in scores.items()]
    unigram_with_bytes = field(2, field(3, 1) + field(35, 1))
    texts_as_they_are = field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    return b"".join(rows) + unigram_with_bytes + texts_as_they_are


def test_ids_are_those_of_sentencepiece():
    rng = random.Random(5)
    names = {"".join(rng.choices("abcd é", k=rng.randint(1, 5))) for _ in range(300)} - {"c"}
    names = {n for n in names if " " not in n[1:]} | {" ", "a", "b"}
    data = unigram_model({n: -rng.uniform(1, 12) for n in sorted(names)})
    codec, known = PieceCodec(data), SentencePieceProcessor(model_proto=data)
    texts = ["".join(rng.choices("abcdé  xż", k=rng.choice([1, 9, 70, 900]))) for _ in range(200)]
    for text in texts:
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == known.encode(text)
        assert codec.decode(codec.encode(text)) == text


def test_texts_come_back_and_scores_are_highest(spark, model):
    codec, rng = PieceCodec(model), random.Random(2)
    texts = list(ODD_TEXTS) + [" a", "a ", "  two   gaps ", "▁ literal ▁▁", "\u0000\U0010ffff", "=" * 999, "abcd" * 2000, prose(rng, 400)]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    found = decode_pieces(encode_pieces(frame, model), model).orderBy("doc_id").collect()
    assert [r.decoded for r in found] == texts
    scores = dict(codec.pieces.values())
    for row in found:
        ids = np.frombuffer(row.ids or b"", "<u4").tolist()
        if row.text is not None and all(i in scores for i in ids):
            assert sum(scores[i] for i in ids) == pytest.approx(best_total(codec, " " + row.text))
    assert decode_pieces(encode_pieces(frame.limit(0), model), model).collect() == []


def test_ids_leave_the_window_before_the_text_ends(model):
    codec, read = PieceCodec(model), []

    class Watched(str):
        def __getitem__(self, key):
            read.append(key.stop if isinstance(key, slice) else key)
            return str.__getitem__(self, key)

    next(codec.search(Watched("understanding" * 1000)))
    assert max(read) < 1000
