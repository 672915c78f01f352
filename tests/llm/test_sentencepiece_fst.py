"""The compiled transducer gives the ids that SentencePiece gives."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_file

from pitlane.llm.sentencepiece_fst import Transducer, compiled, decode_ids, encode_texts


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    draw = random.Random(3)
    parts = ["a", "aa", "the", "ing", " ", "  ", "é", "▁", "\n", "梦", "😀", "http", "//", "==", "\t", "ab", "00", "The"]
    return (["", " ", "  \n", "x" * 300] + [" " * n + "b" for n in range(40)]
            + ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(1000)])


def test_bpe_ids_and_texts(model_path):
    transducer, library = Transducer(compiled(model_path)), sentencepiece.SentencePieceProcessor(model_file=model_path)
    for text in made_up_texts():
        ids = transducer.encode(text)
        assert ids == library.encode(text)
        assert transducer.decode(ids) == library.decode(ids)


def test_unigram_takes_the_cheapest_path(tmp_path):
    model = model_file.ModelProto()
    model.trainer_spec.model_type = 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3.1, 1), ("a", -2.3, 1), ("b", -2.6, 1),
                               ("ab", -3.75, 1), ("▁a", -4.2, 1), ("ba", -4.05, 1), ("bab", -5.9, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = tmp_path / "small.model"
    path.write_bytes(model.SerializeToString())
    transducer, library = Transducer(compiled(str(path))), sentencepiece.SentencePieceProcessor(model_file=str(path))
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choices("aabb z", k=draw.randint(1, 12)))
        assert transducer.encode(text) == library.encode(text), text


def test_rows_round_trip(spark, model_path):
    rows = [(1, "a line\nand  more é😀", 0), (2, None, 0), (3, "", 0), (None, "x", 0), (1, "again", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    decoded = decode_ids(encode_texts(documents, model_path), model_path)
    assert sorted((str(row.doc_id), row.text) for row in decoded.collect()) == sorted(
        (str(i), text or "") for i, text, _ in rows)
    assert encode_texts(documents.limit(0), model_path).count() == 0


def test_a_word_is_encoded_once_whatever_follows_it(model_path):
    transducer = Transducer(compiled(model_path))
    for text in ("a house, a house. (house)", "one house\nhouse,"):
        transducer.encode(text)
    assert {part for part in transducer if "house" in part} == {" house", "house"}
