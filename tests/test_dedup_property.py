"""First/latest row per key does not depend on arrival order or partitioning."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators import dedup
from shelfwise.operators.dedup import first_per_key, latest_per_key

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(1, 50), st.sampled_from(["a", "b", None, ""]), st.text(max_size=3)),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]),
)


def brute_first(rows):
    best = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        best.setdefault(r[2] or "", r)
    return sorted(best.values(), key=repr)


@settings(max_examples=15, deadline=None)
@given(ROWS, st.integers(1, 5))
def test_first_row_per_key(spark, rows, parts):
    shuffled = rows[:]
    random.Random(parts).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, "batch_id long, row_no long, k string, v string").repartition(parts)
    got = sorted((tuple(r) for r in first_per_key(df, ["k"], ["batch_id", "row_no"]).collect()), key=repr)
    assert got == brute_first(rows)
    latest = {r["k"]: (r["batch_id"], r["row_no"]) for r in latest_per_key(df, ["k"], ["batch_id", "row_no"]).collect()}
    for k in {r[2] for r in rows}:
        assert latest[k] == max((r[0], r[1]) for r in rows if r[2] == k)


def test_large_tables_get_tasks_by_their_size(spark, scratch, monkeypatch):
    # one key has half of the rows; null and '' are one key
    rows = spark.range(4000).select(
        (F.col("id") % 7).alias("batch_id"), F.col("id").alias("row_no"),
        F.when(F.col("id") % 2 == 1, F.col("id").cast("string")).when(F.col("id") % 4 == 0, "").alias("k"))
    rows.write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    firsts, latest = first_per_key(lines, ["k"], ["batch_id", "row_no"]), latest_per_key(lines, ["k"], ["batch_id", "row_no"])
    monkeypatch.setattr(dedup, "TASK_BYTES", 1000)
    for pick, want in ((first_per_key, firsts), (latest_per_key, latest)):
        got = pick(lines, ["k"], ["batch_id", "row_no"])
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
        assert got.select(F.spark_partition_id()).distinct().count() > 8  # the session's shuffle partitions
