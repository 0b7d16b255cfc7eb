"""Finding stretches of text that repeat with a fixed period.

A run is a stretch of words with smallest period q, at least ``SHORTEST`` words
and three periods long, that cannot be extended. Comparing such a run with
itself q words later gives at least ``max(SHORTEST - q, 2 q)`` equal words. So a
run with q up to 16 holds two equal 16-grams q words apart, one with q up to 32
two equal 32-grams, and so on. A gram that is no shorter than the period recurs
for the first time exactly one period later. It is therefore enough to look at
neighbouring occurrences of each gram within a document, and their number grows
with the text even where one word fills it.

Every such pair is a seed on the diagonal of its lag and is extended in both
directions. Seeds in a part of a diagonal that is already covered are passed
over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import mix, text_slices

SHORTEST = 24
PERIODS = 3
GRAM = 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def seeds(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and lags of equal neighbouring grams, for one gram length after another.

    ``words`` has the words of several documents as numbers, and ``ends`` the
    end of each word's document.
    """
    left = ends - np.arange(len(words))
    grams, width = words.view(np.uint64), 1
    alive = np.arange(len(words))
    while len(alive):
        if width >= GRAM:
            order = alive[np.argsort(grams[alive], kind="stable")]
            same = (grams[order[1:]] == grams[order[:-1]]) & (ends[order[1:]] == ends[order[:-1]])
            lags = order[1:] - order[:-1]
            near = same & (lags <= width) & ((lags > width // 2) | (width == GRAM))
            yield order[:-1][near], lags[near]
            # only a gram that recurs can be part of a longer one that does
            again = np.append(same, False) | np.insert(same, 0, False)
            alive = np.sort(order[again])
        grams = np.append(mix(grams[:-width] * _FACTOR + grams[width:]), grams[-width:]) if width < len(grams) else grams
        width *= 2
        alive = alive[left[alive] >= width]


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words at the beginning of ``a`` and ``b`` are the same."""
    first, size = 0, 64
    most = min(len(a), len(b))
    while first < most:
        last = min(first + size, most)
        differ = np.flatnonzero(a[first:last] != b[first:last])
        if len(differ):
            return first + int(differ[0])
        first, size = last, 2 * size
    return most


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in several documents, in order."""
    runs = []
    for positions, lags in seeds(words, ends):
        covered: dict[int, int] = {}
        order = np.argsort(positions)
        for at, lag in zip(positions[order].tolist(), lags[order].tolist(), strict=True):
            if at < covered.get(lag, 0):
                continue
            end = int(ends[at])
            begin = int(np.searchsorted(ends, end))  # the first word of the document
            after = agreeing(words[at : end - lag], words[at + lag : end])
            before = agreeing(words[begin:at][::-1], words[begin + lag : at + lag][::-1])
            covered[lag] = at + after
            length = before + after + lag
            if length >= max(SHORTEST, PERIODS * lag):
                runs.append((at - before, length, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run holds after its first period, with one space between them."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return b" ".join(w for w, k in zip(words, kept, strict=True) if k) if runs else b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` (start, length, period in words) and ``collapsed`` of every row of ``docs``.

    Words are what stands between spaces and U+0009 to U+000D; they are
    compared as written and numbered from 0. ``runs`` are in order of start and
    period. ``collapsed`` is the text with one period left of each run and
    single spaces. A null or empty text has no runs and collapses to an empty
    text; an empty table gives an empty result. Repeated rows are treated
    each, other columns are ignored. Texts of any length are searched whole, in
    time that grows with their length times its logarithm.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            for part in text_slices(batch):
                texts = [(t or "").encode().split() for t in part["text"].to_pylist()]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                stops = np.cumsum(sizes)
                words = np.fromiter((hash(w) for words in texts for w in words), np.int64, int(stops[-1]))
                per_text: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                for start, length, period in find_runs(words, np.repeat(stops, sizes)):
                    owner = int(np.searchsorted(stops, start, side="right"))
                    per_text[owner].append((start - int(stops[owner] - sizes[owner]), length, period))
                found = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in runs] for runs in per_text]
                collapsed = [_collapsed(words, runs).decode() for words, runs in zip(texts, per_text, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, run), pa.array(collapsed, pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        searched, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                  "runs array<struct<start: long, length: long, period: long>>, collapsed string")
