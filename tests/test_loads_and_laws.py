"""Idempotent loads, streaming restarts and the laws the reports obey."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfwise.operators import dedup
from shelfwise.plans import demand, orders, pivot, profit
from shelfwise.sources.tables import read_table

SCHEMA = "batch_id long, row_no long, k string, v string, d date"


def test_fingerprints_of_large_tables(spark, small_dir, monkeypatch):
    want = orders.order_line_fingerprint(spark, small_dir).collect()
    monkeypatch.setattr(dedup, "TASK_BYTES", 4000)
    got = orders.order_line_fingerprint(spark, small_dir)
    assert sorted(got.collect(), key=repr) == sorted(want, key=repr)
    assert got.select(F.spark_partition_id()).distinct().count() > 8  # the session's shuffle partitions


def test_jobs_on_keys_leave_long_texts_out_of_the_shuffle(spark, small_dir):
    for job in (orders.order_line_fingerprint, orders.order_business_day, orders.order_quantity_price_parse,
                orders.orders_in_date_window, orders.stored_orders_page, pivot.pivot_calculated_columns):
        assert "product_name" not in job(spark, small_dir)._jdf.queryExecution().executedPlan().toString(), job


def test_demand_laws(spark, odd_dir):
    s = demand.demand_summary(spark, odd_dir).collect()
    assert s
    for r in s:
        assert r["sum_7"] <= r["sum_14"] <= r["sum_28"] <= r["sum_60"] <= r["sum_90"]
    by_product = {r["product_id"]: r["sum_28"] for r in s}
    clusters = demand.cluster_demand_summary(spark, odd_dir).groupBy("product_id").agg(F.sum("sum_28").alias("s"))
    assert {r["product_id"]: r["s"] for r in clusters.collect()} == by_product


def test_result_does_not_depend_on_partitioning(spark, odd_dir):
    a = demand.trailing_windows_many_dates(spark, odd_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = demand.trailing_windows_many_dates(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)


def test_attribution_adds_up(spark, odd_dir):
    rows = profit.sales_attribution(spark, odd_dir).collect()
    assert all(r["template_units"] + r["search_units"] + r["organic_units"] == r["units"] for r in rows)


def test_subtotals_equal_leaves(spark, odd_dir):
    p = pivot.order_pivot_report(spark, odd_dir)
    leaves = p.where("level = 2").groupBy("cluster", "month").agg(F.sum("line_count").alias("n"))
    subs = p.where("level = 1").select("cluster", "month", F.col("line_count").alias("n"))
    assert leaves.exceptAll(subs).count() == 0 and subs.exceptAll(leaves).count() == 0


def test_ledger_batches_equal_one_shot_load(spark, small_dir, scratch):
    from shelfwise.plans import ledger
    lines = read_table(spark, small_dir, "accrual_lines")
    store = ledger.accrual_store(spark, os.path.join(scratch, "ledger"))
    store.load_batches(lines)
    cols = ledger.ACCRUAL_COLUMNS
    stored = store.table().select(*cols)
    once = ledger.accrual_export_load(spark, small_dir).select(*cols)
    assert stored.exceptAll(once).count() == 0 and once.exceptAll(stored).count() == 0
    assert all(c["inserted"] == 0 for c in [store.load(lines.where(F.col("batch_id") == 500000))])


def test_quarantine_counts_rejects(spark, small_dir, scratch):
    stored = orders.order_export_load(spark, small_dir)
    _, rejects = orders.business_day(stored)
    n = orders.quarantine(rejects, os.path.join(scratch, "rejects"))
    assert n == orders.with_order_day(stored).where(F.col("day").isNull()).count()
    back = spark.read.parquet(os.path.join(scratch, "rejects"))
    assert back.count() == n and set(r["reason"] for r in back.collect()) <= {"null", "blank", "malformed", "impossible date"}
