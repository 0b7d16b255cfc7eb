"""SentencePiece encoding and decoding by weighted finite-state transducers.

A model file is compiled into three transducers: the normaliser (the space
mark and the leading space), the pieces, and a fallback from any character to
its UTF-8 bytes. Their composition with an input is a lattice over the input's
characters; its shortest path in the tropical semiring (weights add along a
path, the smallest sum wins) is the encoding.

For unigram models a piece weighs its negative log probability. In models with
pair merges the weight sits between neighbours: two pieces may stand side by
side at weight 0 if merging their joint text gives back the same two pieces,
else at infinity. A sequence in which all neighbours agree is what merging the
whole text gives, so exactly one path has a finite weight.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from shelfwise.llm.arrow_text import text_slices

SPACE = "▁"
#: What a task remembers at most before it starts anew; results don't depend on it.
KNOWN_CHUNKS = 250_000
KNOWN_PAIRS = 250_000
UNKNOWN_PENALTY = 10.0


#: Ways to cut a text at borders between kinds of characters, the finest first.
CHUNKS = [
    re.compile(rf"{SPACE}*[^\W\d_²³¹¼-¾]+|{SPACE}*(?:[^\w{SPACE}\n]|[_²³¹¼-¾])+|{SPACE}*\d+|{SPACE}+|\n"),
    re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"),
    re.compile(r"(?s).+"),
]


class PieceTransducer:
    """A compiled model: ``encode`` texts to piece ids and ``decode`` them."""

    def __init__(self, definition: bytes):
        model = model_format.ModelProto()
        model.ParseFromString(definition)
        rules, trainer, kinds = model.normalizer_spec, model.trainer_spec, model_format.ModelProto.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave characters and spaces as they are can be compiled")
        if trainer.model_type not in (trainer.BPE, trainer.UNIGRAM) or trainer.treat_whitespace_as_suffix:
            raise ValueError("only unigram and pair-merge models with leading spaces can be compiled")
        self.merging = trainer.model_type == trainer.BPE
        self.leading = SPACE if rules.add_dummy_prefix else ""
        self.scores = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        if len(byte_ids) < 256:
            raise ValueError("the model has no byte fallback")
        self.packed_bytes = [byte_ids[b].to_bytes(4, "little") for b in range(256)]
        self.packed_ids = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.unknown = UNKNOWN_PENALTY - min(self.scores.values())
        self.surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        for byte, i in byte_ids.items():
            self.surfaces[i] = bytes([byte])
        # where no piece reaches over a border between kinds of characters, the lattice falls apart there
        self.chunks = next(c for c in CHUNKS if all(c.fullmatch(p) or len(c.findall(p)) == 1 for p in self.ids))
        self.agreed: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """``text`` after all merges, best score first and then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if score == -inf:
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _agree(self, left: str, right: str) -> bool:
        pair = (left, right)
        if (known := self.agreed.get(pair)) is None:
            if len(self.agreed) > KNOWN_PAIRS:
                self.agreed.clear()
            known = self.agreed[pair] = self._merged(left + right) == [left, right]
        return known

    def _agreeing(self, text: str) -> list[str]:
        """The last piece of the one path of finite weight to each position."""
        scores, agreed, lasts = self.scores, self.agreed, [""]
        for end in range(1, len(text) + 1):
            for start in range(end - 1, max(end - self.longest, 0) - 1, -1):  # one piece fits: try short ones first
                last = text[start:end]
                if last in scores or end - start == 1:
                    if not start:
                        break
                    known = agreed.get((lasts[start], last))
                    if known or known is None and self._agree(lasts[start], last):
                        break
            lasts.append(last)
        return lasts

    def _cheapest(self, text: str) -> list[str]:
        """The last piece of the path of least weight to each position."""
        weights, lasts = [0.0] + [inf] * len(text), [""] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if piece in self.scores or end - start == 1:
                    weight = weights[start] - self.scores.get(piece, -self.unknown)
                    if weight < weights[end]:
                        weights[end], lasts[end] = weight, piece
        return lasts

    def shortest_path(self, text: str) -> list[str]:
        """The pieces of the path with the smallest weight through ``text``."""
        lasts = self._agreeing(text) if self.merging else self._cheapest(text)
        path, end = [], len(text)
        while end:
            path.append(lasts[end])
            end -= len(lasts[end])
        return path[::-1]

    def _packed(self, chunk: str) -> bytes:
        packed, ids = b"", self.packed_ids
        for piece in self.shortest_path(chunk):
            packed += ids[piece] if piece in ids else b"".join(map(self.packed_bytes.__getitem__, piece.encode()))
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text``; none for an empty text."""
        if not text:
            return np.zeros(0, np.int32)
        chunks = self.chunks.findall(self.leading + text.replace(" ", SPACE))
        known = self.known
        try:
            packed = b"".join(map(known.__getitem__, chunks))
        except KeyError:
            if len(known) > KNOWN_CHUNKS:
                known.clear()
            for chunk in set(chunks).difference(known):
                known[chunk] = self._packed(chunk)
            packed = b"".join(map(known.__getitem__, chunks))
        return np.frombuffer(packed, "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; broken byte sequences become U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.leading and text.startswith(" ") else text


@lru_cache(maxsize=1)
def compiled(definition: bytes) -> PieceTransducer:
    """The transducer of a model file, kept for the next tasks of a worker."""
    return PieceTransducer(definition)


def _model(docs: DataFrame, model: str | None):
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())  # one model file


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with the column ``piece_ids`` added: the encoding of each whole text.

    ``model`` is the path of a SentencePiece model with byte fallback, by
    default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. No
    begin or end pieces are added. An empty text has no ids; a null text has
    null ids. A column that is already called ``piece_ids`` is replaced.
    """
    definition = _model(docs, model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compiled(definition.value)
        for batch in batches:
            for part in text_slices(batch):
                ids = [None if t is None else pieces.encode(t) for t in part["text"].to_pylist()]
                column = pa.array(ids, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, "piece_ids"])

    docs = docs.drop("piece_ids")
    return docs.mapInArrow(encoded, StructType([*docs.schema, StructField("piece_ids", ArrayType(IntegerType()))]))


def decode_pieces(rows: DataFrame, model: str | None = None) -> DataFrame:
    """``rows`` with the column ``decoded`` added: the text of each ``piece_ids``.

    Null ids give a null text. Decoding gives back what was encoded, but for
    the space mark U+2581, which comes back as a space. A column that is
    already called ``decoded`` is replaced.
    """
    definition = _model(rows, model)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compiled(definition.value)
        for batch in batches:
            column = batch["piece_ids"]
            texts = [pieces.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None for ids in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    rows = rows.drop("decoded")
    return rows.mapInArrow(decoded, StructType([*rows.schema, StructField("decoded", StringType())]))
