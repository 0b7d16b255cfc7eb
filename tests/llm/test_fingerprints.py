"""Fingerprints of neighbouring and edited texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from shelfwise.llm.fingerprints import containment, fingerprint_neighbours, fingerprint_text, likeness, merge, sketches


def test_edited_texts_and_next_documents(spark):
    draw = random.Random(8)
    texts = {i * 7: "".join(draw.choices("abcdefgh é漢\n", k=draw.choice([0, 1, 9, 40, 900, 4000]))) for i in range(300)}
    texts |= {14: None, 21: texts[28], 2093: "last"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, range int").repartition(6)
    found = {r["doc_id"]: r for r in fingerprint_neighbours(docs).collect()}
    order = sorted(texts)
    assert sorted(found) == order
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        text, other = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        own, mixed = sketches(pa.array([text, edited]))
        assert found[i]["fingerprint"] == fingerprint_text(own) and found[i]["edited_fingerprint"] == fingerprint_text(mixed)
        assert found[i]["near_next"] == likeness(own, sketches(pa.array([other]))[0])
        assert 0 <= found[i]["near_edited"] <= 1
    long = [r for r in found.values() if r["n_chars"] >= 4000]
    assert abs(np.mean([r["near_edited"] for r in long]) - 0.5) < 0.05
    assert found[21]["fingerprint"] == found[28]["fingerprint"] and found[21]["near_next"] == 1


def test_parts_merge_and_are_contained():
    draw = random.Random(9)
    text = "".join(draw.choices("abcdefghijklmnop ", k=60_000))
    whole, start, end, part = sketches(pa.array([text, text[:30_015], text[30_000:], text[20_000:24_000]]))
    assert np.array_equal(merge(start, end), whole)
    assert containment(part, whole) == 1 and containment(start, end) < 0.01


def test_repeated_rows_missing_ids_and_few_rows(spark):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (None, "c")], "doc_id long, text string")
    assert fingerprint_neighbours(docs).count() == 4
    alone = fingerprint_neighbours(docs.where("doc_id is null")).collect()
    assert [r["near_next"] for r in alone] == [1.0]
    assert fingerprint_neighbours(docs.where("false")).count() == 0
