"""Token counts of whole texts under a byte-pair vocabulary with word ends.

Texts are cut into pre-tokens by the vocabulary's own pattern. Pre-tokens that
a task has not met before are held together as ragged arrays of symbols and
merged in step: in each round every sequence applies its lowest-ranked pair
wherever it stands, until no sequence has a pair that merges. The symbols that
survive are the tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices

KNOWN_WORDS = 500_000
NEVER = np.iinfo(np.int32).max


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PairMerges:
    """The merges of a vocabulary file, applied to many words at once."""

    def __init__(self, definition: bytes):
        parts = json.loads(definition)
        model, (split, *_) = parts["model"], parts["pre_tokenizer"]["pretokenizers"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.specials = [t["content"] for t in parts["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) or r"(?!)")
        letters = byte_letters()
        self.inner = np.array([ids[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([ids[letters[b] + end] for b in range(256)], np.int64)
        self.size = len(ids)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.known: dict[str, int] = {}

    def pre_tokens(self, text: str) -> list[str]:
        # letters are lower-cased one by one, so a capital sigma never takes its final form
        return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def count_symbols(self, words: list[str]) -> np.ndarray:
        """Symbols left of each non-empty word once all its merges are applied."""
        raw = [w.encode() for w in words]
        counts = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(counts) - 1
        symbols[ends] = self.last[data[ends]]
        owners = np.repeat(np.arange(len(words)), counts)
        while len(symbols) > 1:
            keys = symbols[:-1] * self.size + symbols[1:]
            found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.where((self.pairs[found] == keys) & (owners[:-1] == owners[1:]), self.ranks[found], NEVER)
            starts = np.flatnonzero(np.diff(owners[:-1], prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(rank))))
            chosen = (rank == lowest) & (rank != NEVER)
            if not chosen.any():
                break
            # in a run like a a a the pairs overlap: every second one merges, from the left
            place = np.arange(len(chosen))
            run = place - np.maximum.accumulate(np.where(chosen, -1, place))
            chosen &= run % 2 == 1
            at = np.flatnonzero(chosen)
            symbols[at] = self.merged[rank[at]]
            counts -= np.bincount(owners[at], minlength=len(counts))
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            stays[:-1] &= lowest != NEVER  # a word without a pair to merge is done
            symbols, owners = symbols[stays], owners[stays]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; the strings of special tokens count as one."""
        extra = [0] * len(texts)
        words = []
        for i, text in enumerate(texts):
            if any(s in text for s in self.specials):
                extra[i] = len(self.special.findall(text))
                words.append(list(chain.from_iterable(map(self.pre_tokens, self.special.split(text)))))
            else:
                words.append(self.pre_tokens(text))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set(chain.from_iterable(words)).difference(self.known))
        if new:
            self.known.update(zip(new, self.count_symbols(new).tolist(), strict=True))
        return [n + sum(map(self.known.__getitem__, w)) for n, w in zip(extra, words, strict=True)]


@lru_cache(maxsize=1)
def compiled(definition: bytes) -> PairMerges:
    """The merges of a vocabulary file, kept for the next tasks of a worker."""
    return PairMerges(definition)


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs``.

    ``vocabulary`` is the path of a tokenizer file with word-end byte-pair
    merges, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR
    names. No begin or end tokens are added. A null text counts as empty: no
    bytes and no tokens. Other columns are ignored; repeated rows are counted
    each.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary file

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = compiled(definition.value)
        for batch in batches:
            for part in text_slices(batch):
                texts = [t or "" for t in part["text"].to_pylist()]
                sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], sizes, pa.array(merges.count(texts), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        counted, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
