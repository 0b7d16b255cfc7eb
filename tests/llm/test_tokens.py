"""Piece encoding and token counts against the libraries that define them."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from shelfwise.llm.sentence_pieces import PieceTransducer, decode_pieces, encode_pieces
from shelfwise.llm.token_counts import PairMerges, token_counts

FIXED = ["", "a", "   ", "aaaa aaaaa bbbbbb", "don't we'll <|endoftext|> x<|startoftext|>y", "ΣΑΣ ΟΔΟΣ İstanbul ǅ ﬁ", "é é \x1c \x85 a",
         "漢字 かな 🎉🎉", "1234567 12,5 !!!???", "a\n\nb\t\tc  d    e ", "x" * 500, "ab" * 300 + "  q", "<s> </s> <0x41>", "\r\n \r\n"]


def random_texts(count: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices("abetihnoszé ñ  \n.,!#=-_'0189ÀΩж漢🎉", k=draw.randint(1, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_counts_equal_the_library(folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    texts = FIXED + random_texts(1500)
    with open(path, "rb") as file:
        counted = PairMerges(file.read()).count(texts)
    assert counted == [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_pieces_equal_the_library_and_decode_back(folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        pieces = PieceTransducer(file.read())
    for text in FIXED + random_texts(1500):
        ids = pieces.encode(text)
        assert ids.tolist() == library.encode(text)
        assert pieces.decode(ids) == text


def test_unigram_model_takes_the_cheapest_path(tmp_path):
    model = model_format.ModelProto()
    kinds = model_format.ModelProto.SentencePiece
    rows = [("<unk>", 0, kinds.UNKNOWN), ("<s>", 0, kinds.CONTROL), ("</s>", 0, kinds.CONTROL)]
    rows += [(f"<0x{b:02X}>", 0, kinds.BYTE) for b in range(256)]
    rows += [("▁", -3, kinds.NORMAL), ("a", -2.5, kinds.NORMAL), ("b", -2.7, kinds.NORMAL), ("ab", -3.1, kinds.NORMAL),
             ("ba", -4.0, kinds.NORMAL), ("▁ab", -5.3, kinds.NORMAL), ("aba", -6.9, kinds.NORMAL)]
    for piece, score, kind in rows:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.remove_extra_whitespaces = False
    path = tmp_path / "small.model"
    path.write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(path))
    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choices("aabb ñ", k=draw.randint(1, 12)))
        assert PieceTransducer(model.SerializeToString()).encode(text).tolist() == library.encode(text)


def test_tables_with_odd_rows(spark):
    rows = [(1, "two words", 7), (1, "two words", 7), (2, None, None), (None, "", 1), (3, "long " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    decoded = {(r["doc_id"], r["text"]): r for r in decode_pieces(encode_pieces(docs)).collect()}
    assert all(r["decoded"] == text for (_, text), r in decoded.items())
    assert decoded[2, None]["piece_ids"] is None and decoded[None, ""]["piece_ids"] == []
    counts = sorted(token_counts(docs).collect(), key=lambda r: (r["n_tokens"], r["n_bytes"]))
    assert [(r["n_bytes"], r["n_tokens"]) for r in counts] == [(0, 0), (0, 0), (9, 2), (9, 2), (250_000, 50_000)]
    assert token_counts(docs.where("false")).count() == encode_pieces(docs.where("false")).count() == 0
