"""Helpers for text columns inside Arrow tasks: slices, words and word shingles.

The functions here work on plain NumPy arrays over many texts at once. All
bounds are on memory, never on the texts: a task walks its batches in slices
of about ``SLICE_BYTES`` of text, and a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SHINGLE_WORDS = 5


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row slices of at most ``max_bytes`` of text, or one row."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the n + 1 offsets; null is empty."""
    column = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every output bit is usable."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def powers(count: int) -> np.ndarray:
    """``_STEP`` to the power 0, 1, ... ``count - 1``, modulo 2^64."""
    factors = np.full(max(count, 1), _STEP)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the n + 1 offsets of each text's words.

    Words are runs of bytes other than space and 0x09 to 0x0D; A to Z count
    as lower case.
    """
    inside = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    counted = np.concatenate([[0], np.cumsum(begins)])
    letters = raw[inside]
    if not len(letters):
        return np.zeros(0, np.uint64), counted[offsets]
    starts = np.flatnonzero(begins[inside])
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    lower = np.where((letters >= 65) & (letters <= 90), letters | 0x20, letters)
    return mix(np.add.reduceat(BYTE_VALUES[lower] * powers(int(lengths.max()))[place], starts)), counted[offsets]


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one hash, of its whole word sequence; a text
    without words, or null, has none.
    """
    words, at = word_hashes(*utf8(texts))
    weights = mix(np.arange(1, width + 1, dtype=np.uint64))
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * weights[k]
    rolled = mix(rolled)
    sets = []
    for first, last in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if last - first >= width:
            sets.append(np.unique(rolled[first : last - width + 1]))
        elif last > first:
            short = words[first:last] * weights[: last - first]
            sets.append(mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(last - first)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
