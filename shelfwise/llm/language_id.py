"""Language identification by prediction with partial matching over bytes.

Each language has a tree of byte contexts of up to three bytes, counted once on
a bounded training sample and then frozen. A byte costs its code length in the
longest context in which it was seen; every longer context that was seen
without it adds the cost of an escape. The language in which a whole text has
the shortest code wins.

The trees are laid out as sorted tables with one column per language, in which
escapes are already added up, so that a byte usually takes one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import text_slices, utf8

DEPTH = 3
TRAINING_DOCUMENTS = 1_500
SLICE = 500_000

_LETTERS = np.full(256, 0x20, np.uint32)  # all but letters and bytes of longer characters count as space
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def context_keys(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number; texts begin after spaces."""
    folded = _LETTERS[raw]
    keys = folded.copy()
    place = np.arange(len(raw)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, DEPTH + 1):
        before = np.full(len(raw), 0x20, np.uint32)
        before[back:] = folded[:-back]
        before[place < back] = 0x20
        keys |= before << np.uint32(8 * back)
    return keys


class ContextTrees:
    """Frozen context trees of several languages. ``counts``: language, key, n."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        column = counts["lang"].map({name: i for i, name in enumerate(self.languages)}).to_numpy(np.int64)
        keys, n = counts["key"].to_numpy(np.uint32), counts["n"].to_numpy(np.float64)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for depth in range(DEPTH + 1):
            seen, at = np.unique(keys & np.uint32(2 ** (8 * (depth + 1)) - 1), return_inverse=True)
            table = np.zeros((len(seen), len(self.languages)))
            np.add.at(table, (at, column), n)
            contexts, of = np.unique(seen >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.languages)))
            np.add.at(total, of, table)
            np.add.at(kinds, of, table > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                own = np.log2((total + kinds)[of] / table)
            costs = np.where(table > 0, own, escapes[of] + self._costs(seen, depth - 1))
            self.levels.append((seen, costs.astype(np.float32), contexts, escapes.astype(np.float32)))

    def _costs(self, keys: np.ndarray, depth: int) -> np.ndarray:
        """Bits for the last byte of each key, a column per language, from ``depth`` down."""
        if depth < 0:
            return np.full((len(keys), len(self.languages)), 8.0, np.float32)
        seen, costs, contexts, escapes = self.levels[depth]
        keys = keys & np.uint32(2 ** (8 * (depth + 1)) - 1)
        at = np.minimum(np.searchsorted(seen, keys), len(seen) - 1)
        found = costs[at]
        new = np.flatnonzero(seen[at] != keys)
        if len(new):
            rest = keys[new]
            found[new] = self._costs(rest, depth - 1)
            context = rest >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            found[new] += np.where((contexts[at] == context)[:, None], escapes[at], np.float32(0))
        return found

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each whole text takes, a column per language.

        Long texts are added up in parts, each with the bytes before it as context.
        """
        raw, offsets = utf8(texts)
        lengths = np.zeros((len(texts), len(self.languages)))
        for first in range(0, len(raw), SLICE):
            last, begin = min(first + SLICE, len(raw)), max(0, first - DEPTH)
            keys = context_keys(raw[begin:last], np.clip(offsets, begin, last) - begin)[first - begin :]
            starts = np.clip(offsets, first, last) - first
            filled = np.flatnonzero(np.diff(starts))
            lengths[filled] += np.add.reduceat(self._costs(keys, DEPTH), starts[filled], axis=0, dtype=np.float64)
        return lengths


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            names = np.array(part["lang"].to_pylist(), object)
            keys = context_keys(*utf8(part["text"]))
            sizes = np.diff(utf8(part["text"])[1])
            for name in sorted(set(names)):
                seen, n = np.unique(keys[np.repeat(names == name, sizes)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "key", "n"])


def train_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> ContextTrees | None:
    """Context trees from about ``per_language`` documents of each ``lang``.

    The documents are those with the smallest hashes of their ids, whatever
    the order or the partitions. Rows without a text or language teach nothing;
    None if no row is left.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * shares[F.col("lang")])
    counts = chosen.mapInArrow(_count_contexts, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    table = counts.toPandas()  # bounded by the training sample
    return ContextTrees(table) if len(table) else None


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs``, from its whole text.

    ``docs`` has doc_id, text and lang; ``lang`` is read only in training, from
    the rows that satisfy ``learn_from`` (all by default). ``score`` is the
    share of the chosen language when each language's code length is read as a
    probability. A text that is null or has no letter is ``und`` with score 0;
    so is every text if nothing could be learned. Ties go to the first
    language by code point.
    """
    trees = train_languages(docs if learn_from is None else docs.where(learn_from))
    frozen = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the training sample

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = frozen.value
        for batch in batches:
            for part in text_slices(batch, max_bytes=SLICE):
                names, scores = ["und"] * part.num_rows, np.zeros(part.num_rows)
                if trees is not None:
                    bits = trees.code_lengths(part["text"])
                    best = bits.argmin(axis=1)
                    share = 1 / np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
                    for i, text in enumerate(part["text"].to_pylist()):
                        if text and (text[0].isalpha() or any(map(str.isalpha, text))):
                            names[i], scores[i] = trees.languages[best[i]], share[i]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        identified, f"doc_id {kind}, lang_pred string, score double")
