"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from shelfwise.llm.arrow_text import shingle_sets
from shelfwise.llm.components import component_labels
from shelfwise.llm.crowded_buckets import links_in_buckets
from shelfwise.llm.near_duplicates import BAND_BINS, near_duplicate_groups, without_near_duplicates
from shelfwise.llm.one_permutation import probe_orders, signatures
from shelfwise.llm.rare_shingles import unlinked_candidates


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(texts: dict[int, str | None]) -> dict[int, int]:
    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = sorted((label[i], label[j]), reverse=True)
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def texts_with_copies(seed: int) -> dict[int, str | None]:
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", " \n ", "one", "ONE", "one two", "one two three four five", "a b", "A B"]
    for size in (7, 12, 40, 90, 300):
        for _ in range(4):
            words = [f"w{draw.randrange(3000)}" for _ in range(size)]
            for _ in range(draw.choice([1, 3, 12])):
                edited = list(words)
                for _ in range(draw.randrange(0, 2 + size // 25)):
                    edited[draw.randrange(size)] = f"x{draw.randrange(3000)}"
                texts.append(draw.choice([" ", "\n", "  "]).join(edited))
    draw.shuffle(texts)
    return dict(enumerate(texts, 100))


def test_groups_equal_all_pairs(spark):
    texts = texts_with_copies(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, node string").repartition(5)
    rows = near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == by_all_pairs(texts)
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(shingles(t)) for i, t in texts.items()}
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert {r["doc_id"] for r in without_near_duplicates(docs).collect()} == kept == set(by_all_pairs(texts).values())


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "the same seven words stand in both"
    docs = spark.createDataFrame([(5, text), (5, text), (3, text), (None, text), (9, None)], "doc_id long, text string")
    found = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect()), key=str)
    assert found == [(3, 3, True), (5, 3, False), (5, 3, False), (9, 9, True), (None, None, True)]
    assert sorted((r["doc_id"] for r in without_near_duplicates(docs).collect()), key=str) == [3, 9, None]
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id - 1 as low", "id as high").union(spark.createDataFrame([(500, 501)], "low long, high long"))
    labels = {r["node"]: r["component"] for r in component_labels(links).collect()}
    assert labels == {i: 0 for i in range(1, 200)} | {501: 500}


def test_signatures_agree_as_often_as_sets_do():
    draw = np.random.default_rng(3)
    for size in (4, 40, 4000):
        shares = []
        for _ in range(60):
            values = np.unique(draw.integers(0, 2**63, 5 * size // 4, dtype=np.uint64) * np.uint64(2))
            one, other = values[: size], values[size // 4 :]
            both = signatures([one, np.sort(other)], probe_orders())
            shares.append((both[0] == both[1]).mean() - len(np.intersect1d(one, other)) / len(values))
        assert abs(np.mean(shares)) < 0.05


def band_values(texts: list[str]) -> np.ndarray:
    """Per text and band of the signature, the values whose texts meet in a bucket."""
    return signatures(shingle_sets(pa.array(texts)), probe_orders()).reshape(len(texts), -1, BAND_BINS)


def pair_in_a_crowd() -> dict[int, str]:
    """Two similar texts that meet only in buckets full of texts unlike both but like each other."""
    draw = random.Random(5)

    def words(count: int) -> list[str]:
        return [f"w{draw.randrange(10**9)}" for _ in range(count)]

    pairs = [(common + words(4), common + words(4)) for common in (words(30) for _ in range(4000))]
    one, other = (band_values([" ".join(p[k]) for p in pairs]) for k in (0, 1))
    meeting = (one == other).all(axis=2)
    best = min((n, i) for i, n in enumerate(meeting.sum(axis=1).tolist()) if n)[1]
    common, crowd = pairs[best][0][:30], []
    for band in np.flatnonzero(meeting[best]):
        def meets(tails: list[list[str]], band: int = band) -> list[list[str]]:
            same = (band_values([" ".join(common + tail) for tail in tails])[:, band] == one[best, band]).all(axis=1)
            return [tail for tail, met in zip(tails, same.tolist(), strict=True) if met]

        theirs = meets([words(24) for _ in range(2000)])[0]
        crowd += [" ".join(common + tail) for tail in meets([theirs + words(8) for _ in range(1000)])[:80]]
    return dict(enumerate([*(" ".join(p) for p in pairs[best]), *crowd]))


def test_similar_texts_in_crowded_buckets_are_linked(spark):
    texts = pair_in_a_crowd()
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert groups[1] == 0
    assert groups == by_all_pairs(texts)


def test_lists_of_the_same_shingles_give_few_pairs(spark):
    """Sets of 160 of the same 200 shingles; some drop only a few and are similar."""
    draw = np.random.default_rng(8)
    kept = [np.sort(draw.permutation(200)[: draw.choice([160, 160, 160, 180])]) for _ in range(700)]
    sets = spark.createDataFrame([(i, i, i, [int(x) for x in s]) for i, s in enumerate(kept)],
                                 "doc_id long, component long, set_key long, shingles array<long>")
    pairs, crowded = unlinked_candidates(sets, 75)
    crowd = {r["doc_id"] for r in crowded.collect()}
    covered = {(r["low"], r["high"]) for r in pairs.collect()}
    assert len(covered) < 700 * 256 / 4
    held = np.zeros((700, 200), int)
    for i, s in enumerate(kept):
        held[i, s] = 1
    common = held @ held.T
    both = held.sum(axis=1)[:, None] + held.sum(axis=1)
    similar = np.argwhere(np.triu(100 * common >= 75 * (both - common), 1)).tolist()
    assert len(similar) > 100 and all((a, b) in covered or {a, b} <= crowd for a, b in similar)

    links = links_in_buckets(spark.range(700).selectExpr("1L as bucket", "id as doc_id"), sets, 75, slice_shingles=20_000)
    assert links.count() < 700 * 6
    labels = {r["node"]: r["component"] for r in component_labels(links).collect()}
    want = list(range(700))
    for _ in range(20):
        for a, b in similar:
            want[a] = want[b] = min(want[a], want[b])
    assert [labels.get(i, i) for i in range(700)] == want
