"""Document fingerprints: all shingle hashes below a fixed threshold.

A fingerprint keeps the same share of every text's shingles, so it grows with
the text, fingerprints of parts merge into that of the whole, and the share of
a short text that a long one contains can be estimated. The smallest hash is
always kept, so that no text with a shingle has an empty fingerprint; merging
keeps that rule.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import BYTE_VALUES, mix, powers, text_slices, utf8

SHINGLE_BYTES = 16
KEEP_ONE_IN = 16
THRESHOLD = np.uint64(2**64 // KEEP_ONE_IN)


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted hashes of its 16-byte shingles that are below the threshold.

    A shorter text is one shingle; an empty or null one has none.
    """
    raw, offsets = utf8(texts)
    rolled, width = BYTE_VALUES[raw], 1
    steps = powers(SHINGLE_BYTES)
    while width < SHINGLE_BYTES:  # joins each run with the one that follows it
        rolled = rolled[: max(len(rolled) - width, 0)] + rolled[width:] * steps[width]
        width *= 2
    hashes = mix(rolled)
    kept = np.flatnonzero(hashes < THRESHOLD)
    low = hashes[kept]
    firsts = np.searchsorted(kept, offsets[:-1])
    lasts = np.searchsorted(kept, offsets[1:] - SHINGLE_BYTES, side="right")
    out = []
    for start, end, first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist(), firsts.tolist(), lasts.tolist(), strict=True):
        if last > first:
            out.append(np.unique(low[first:last]))
        elif end - start >= SHINGLE_BYTES:
            out.append(hashes[start : end - SHINGLE_BYTES + 1].min(keepdims=True))
        elif end > start:
            part = (BYTE_VALUES[raw[start:end]] * steps[: end - start]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(part + np.uint64(end - start)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The fingerprint of two parts taken together."""
    both = np.union1d(one, other)
    return both[: max(1, int(np.searchsorted(both, THRESHOLD)))]


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated share of the first text's shingles that the other has too."""
    return len(np.intersect1d(one, other, assume_unique=True)) / len(one) if len(one) else 1.0


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Containment both ways, the smaller: 1 only for texts that contain each other."""
    return min(containment(one, other), containment(other, one))


def fingerprint_text(sketch: np.ndarray) -> str:
    """A fingerprint as text: 16 hex digits for each hash, in rising order."""
    return sketch.astype(">u8").tobytes().hex()


def range_number(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``value``, by bisection."""
    size = 1 << len(bounds).bit_length()
    table = F.lit([*bounds, *[2**63 - 1] * (size - len(bounds))]).cast("array<long>")
    steps = [size >> i for i in range(1, size.bit_length())]
    return F.aggregate(F.lit(steps or [0]).cast("array<int>"), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= value, at + step).otherwise(at))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each row with the one after it; borrowed rows only serve the row before."""
    held = None
    for batch in batches:
        for part in text_slices(batch):
            rows = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks().to_batches()[0]
            held = rows.slice(rows.num_rows - 1)
            if rows.num_rows < 2:
                continue
            texts = [t or "" for t in rows["text"].to_pylist()]
            mixed = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, texts[1:], strict=False)]
            own, edited = sketches(rows["text"]), sketches(pa.array(mixed, pa.large_string()))
            out = {
                "doc_id": rows["doc_id"][:-1],
                "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in mixed]),
                "fingerprint": pa.array(map(fingerprint_text, own[:-1]), pa.string()),
                "edited_fingerprint": pa.array(map(fingerprint_text, edited), pa.string()),
                "near_edited": pa.array(map(likeness, own, edited), pa.float64()),
                "near_next": pa.array(map(likeness, own, own[1:]), pa.float64()),
            }
            yield pa.RecordBatch.from_pydict(out).filter(pa.compute.invert(rows["borrowed"][:-1]))


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited form of it, and how near they are.

    The edited form has the last floor(n / 2) of n characters replaced by the
    first as many (or all) of the next document by ascending ``doc_id``; the
    first follows the last. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next, where near is the estimated
    likeness. Null texts count as empty. Rows that share a doc_id follow each
    other by text; rows without one come first.

    Texts move once, into ranges of ids. The first row of each range is also
    lent to the range before, so that every row meets the one after it.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(F.col("doc_id").cast("long"))
    cuts = ids.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    place = F.coalesce(range_number(F.col("doc_id"), sorted(set(cuts or []))), F.lit(0))
    firsts = ids.groupBy(place.alias("range")).agg(
        F.min(F.struct("doc_id")).alias("first")).orderBy("range").collect()  # a row per range
    lent = [(row["first"]["doc_id"], firsts[i - 1]["range"]) for i, row in enumerate(firsts)]
    lent = F.broadcast(spark.createDataFrame(lent, "first long, lent_to int"))  # a row per range
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), place.alias("range"))
    rows = rows.join(lent, F.col("doc_id").eqNullSafe(F.col("first")), "left")
    copies = F.filter(F.array(F.struct(F.col("range"), F.lit(False).alias("borrowed")), F.struct(F.col("lent_to").alias("range"), F.lit(True).alias("borrowed"))),
                      lambda c: c["range"].isNotNull())
    rows = rows.select("doc_id", "text", F.explode(copies).alias("copy")).select("doc_id", "text", "copy.*")
    rows = rows.repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "borrowed", "doc_id", "text")
    return rows.select("doc_id", "text", "borrowed").mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
