"""Shards: exact sizes, gapless slots, and draws that follow their distribution."""

from __future__ import annotations

from math import comb

from pyspark.sql import functions as F

from shelfwise.llm import sharding
from shelfwise.llm.sharding import communication_matrix, hypergeometric, shard_documents, write_shards


def test_draws_follow_the_distribution(spark):
    good, rest, drawn, draws = 7, 12, 9, 40_000
    counts = spark.range(draws).select(hypergeometric(F.lit(good), F.lit(rest), F.lit(drawn), F.col("id")).alias("k")).groupBy("k").count()
    found = {r["k"]: r["count"] for r in counts.collect()}
    want = {k: draws * comb(good, k) * comb(rest, drawn - k) / comb(good + rest, drawn) for k in range(8)}
    assert set(found) <= set(want)
    assert sum((found.get(k, 0) - w) ** 2 / w for k, w in want.items()) < 30  # 7 degrees of freedom


def test_certain_draws(spark):
    cases = [(0, 5, 3, 0), (5, 0, 3, 3), (5, 4, 0, 0), (5, 4, 9, 5), (0, 0, 0, 0), (10**12, 0, 10**11, 10**11)]
    rows = spark.createDataFrame(cases, "g long, r long, n long, want long")
    assert rows.where(hypergeometric(F.col("g"), F.col("r"), F.col("n"), F.lit(1)) != F.col("want")).count() == 0


def test_matrix_keeps_both_margins(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SPREAD_AT", 8)
    sizes = [0, 1, 2, 50_000, 7, 300, 300, 41, 9, 12, 13, 0, 77]
    table = spark.createDataFrame(list(enumerate(sizes)), "part long, rows long")
    sent = {r["part"]: r["sent"] for r in communication_matrix(table, 5, seed=4).collect()}
    assert [sum(sent[i]) for i in range(len(sizes))] == sizes
    columns = [sum(c) for c in zip(*sent.values(), strict=True)]
    assert sum(columns) == sum(sizes) and max(columns) - min(columns) <= 1


def test_every_row_is_dealt_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", 100)
    docs = spark.range(0, 5000, 1, 7).select(F.when(F.col("id") % 10 != 0, F.col("id") % 4000).alias("doc_id"), F.col("id").alias("line"),
                                             F.lit("x").alias("shard"), F.lit(1).alias("row"), F.lit(2).alias("part"))
    placed = shard_documents(docs, shards=3, seed=2)
    rows = placed.collect()
    assert placed.columns == ["doc_id", "line", "row", "part", "shard", "slot"]
    assert sorted(r["line"] for r in rows) == list(range(5000))
    for shard, size in enumerate([1667, 1667, 1666]):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    # neighbours in a shard come from everywhere
    first = [r["line"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))][:1667]
    assert sum(abs(a - b) for a, b in zip(first, first[1:], strict=False)) / 1666 > 1400
    write_shards(placed, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 5000 and back.where("shard = 1").count() == 1667


def test_few_rows_and_none(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert shard_documents(none).collect() == []
    one = shard_documents(spark.createDataFrame([(None, None)], "doc_id long, text string")).collect()
    assert [(r["shard"], r["slot"]) for r in one] == [(0, 0)]
