"""The source mix against its definition, worked out by repeated sharing."""

from __future__ import annotations

import re
from collections import defaultdict

from shelfwise.llm.mixing import mix_sources, mixed_documents


def shared_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    full: dict[str | None, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        open_weight = sum(w for n, w in weights.items() if n not in full)
        targets = {n: rest * w / open_weight for n, w in weights.items() if n not in full}
        above = {n: 3.0 * sizes[n] for n, t in targets.items() if t > 3 * sizes[n]}
        if not above:
            return full | targets
        full |= above


def rows() -> list[tuple]:
    found = []
    for i in range(3000):
        source = ["big", "big", "big", "b", "c", None, "Ä", "tiny"][i % 8] if i % 50 or i % 8 != 7 else "z"
        found.append((i, "word " * (i % 97) + ("x" * 5000 if i % 100 == 0 else ""), source if source != "tiny" or i < 60 else "c", 1))
    return [*found, (4000, None, "b", 1), (4001, "", "empty", 1), (4002, " \t ", None, 1)]


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, words int").repartition(7)
    result = {r["doc_id"]: r for r in mix_sources(docs).collect()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, text, source, _ in rows():
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert result[i]["size"] == size and 0 <= result[i]["taken"] <= 3 * size
        sizes[source] += size
        taken[source] += result[i]["taken"]
        largest[source] = max(largest[source], size)
    targets = shared_targets(dict(sizes))
    for i, _, source, _ in rows():
        assert result[i]["source_size"] == sizes[source]
        assert abs(result[i]["target"] - targets[source]) < 1e-6 * (1 + targets[source])
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    again = {r["doc_id"]: r["taken"] for r in mix_sources(docs.repartition(3)).collect()}
    assert again == {i: r["taken"] for i, r in result.items()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = defaultdict(int)
    for r in mixed.collect():
        copies[r["doc_id"]] += 1
    assert all(copies[i] * r["size"] == r["taken"] for i, r in result.items())


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, "c", None)], "doc_id long, text string, source string")
    assert mix_sources(docs).count() == 3
    assert mix_sources(docs.where("false")).count() == mixed_documents(docs.where("false")).count() == 0


def test_no_document_is_taken_more_than_three_times(spark):
    """Not even one without words, in a source that is used up."""
    rows = [(i, "word " * 50, "a") for i in range(20)] + [(100, "few words", "b")] + [(i, None, "b") for i in range(101, 140)]
    copies = defaultdict(int)
    for r in mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        copies[r["doc_id"]] += 1
    assert copies[100] == 3 and max(copies.values()) == 3
