"""Periodic runs against a comparison of every text with itself at every lag."""

from __future__ import annotations

import random

import numpy as np

from shelfwise.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All maximal stretches per period, without those that have a smaller period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        first = 0
        while first + period < len(words):
            last = first
            while last + period < len(words) and words[last] == words[last + period]:
                last += 1
            length = last - first + period
            smaller = any(s <= first and first + length <= s + n for s, n, _ in found)
            if last > first and length >= max(24, 3 * period) and not smaller:
                found.append((first, length, period))
            first = max(last, first + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_text(draw: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(draw.randint(1, 5)):
        words += draw.choices(range(draw.choice([2, 3, 50])), k=draw.randint(0, 40))
        block = draw.choices(range(draw.choice([1, 2, 4, 30])), k=draw.choice([1, 2, 3, 7, 8, 9, 16, 17, 31, 33, 70]))
        words += (block * 6)[: draw.randint(len(block), 5 * len(block) + 5)]
    return words


def test_runs_equal_a_plain_comparison():
    draw = random.Random(11)
    for _ in range(120):
        texts = [made_text(draw) for _ in range(draw.randint(1, 4))] + [[]]
        sizes = [len(t) for t in texts]
        stops = np.cumsum(sizes)
        words = np.array([w * 7919 + 1 for t in texts for w in t], np.int64)
        want = [(s + int(stop) - size, n, p) for t, stop, size in zip(texts, stops, sizes, strict=True) for s, n, p in plain_runs(t)]
        assert find_runs(words, np.repeat(stops, sizes)) == want


def test_texts_of_every_kind(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one  two\nthree"), (5, "x " * 24), (6, "x " * 23), (7, "a b c " * 8 + "end"),
            (7, "a b c " * 8 + "end"), (None, "Ü ü " * 12), (9, "word " * 300_000), (10, "a b " * 30)]
    docs = spark.createDataFrame([(i, t, "r", 3) for i, t in rows], "doc_id long, text string, runs string, collapsed int")
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert periodic_runs(docs).count() == len(rows)
    assert all(found[i]["runs"] == [] and found[i]["collapsed"] == "" for i in (1, 2, 3))
    assert found[4]["collapsed"] == "one two three"
    assert found[5]["runs"] == [(0, 24, 1)] and found[5]["collapsed"] == "x" and found[6]["runs"] == []
    assert found[7]["runs"] == [(0, 24, 3)] and found[7]["collapsed"] == "a b c end"
    assert found[None]["runs"] == [(0, 24, 2)]
    assert found[9]["runs"] == [(0, 300_000, 1)] and found[9]["collapsed"] == "word"
    assert found[10]["collapsed"] == "a b"


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
