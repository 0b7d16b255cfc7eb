"""Learned and approximate jobs, checked against held-out data, brute
force or exact counts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.simulation import SCHEMA, supply_clusters
from shelfwise.plans import dashboards, demand, forecast
from shelfwise.plans.orders import is_live, load_facts
from shelfwise.functions import numbers


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_velocity_on_held_out_month(spark, size):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    facts = load_facts(spark, folder)
    fc = forecast.level_forecast(spark, facts, "2025-08-31", 30)
    products = fc.select("product_id").distinct()
    actual = forecast.dense_daily_units(spark, facts, products, "2025-09-01", "2025-09-30")
    base = demand.summarize(spark, facts, ["2025-08-31"]).select("product_id", "velocity")
    j = actual.join(fc, ["product_id", "day"]).join(base, "product_id", "left").fillna(0, subset=["velocity"])
    r = j.agg(F.sum(F.abs(F.col("units") - F.col("forecast_units"))).alias("model"),
              F.sum(F.abs(F.col("units") - F.col("velocity"))).alias("base"),
              F.sum("units").alias("sold"), F.sum("forecast_units").alias("expected"),
              F.count(F.lit(1)).alias("n"), F.min("forecast_units").alias("lo")).first()
    assert r["n"] == products.count() * 30
    assert r["lo"] >= 0
    assert r["model"] <= r["base"]
    if size == "sf0.1":  # fewer products leave the total to single bulk orders
        assert abs(r["expected"] - r["sold"]) <= 0.2 * r["sold"]


def test_forecast_level_by_hand(spark):
    facts = spark.createDataFrame(
        [(dt.date(2025, 8, 29), "p", 8), (dt.date(2025, 8, 31), "p", 2), (dt.date(2025, 9, 1), "p", 99),
         (dt.date(2025, 5, 1), "gone", 5), (dt.date(2025, 8, 31), "back", -3)], "day date, product_id string, units long")
    levels = {r["product_id"]: (r["level"], r["newest"]) for r in forecast.faded_level(facts, "2025-08-31", half_life=1).collect()}
    assert levels["p"] == (pytest.approx((2 + 8 / 4) / (1 + 1 / 2 + 1 / 4)), 0) and levels["back"] == (0.0, 0)
    got = {(r["product_id"], r["day"]): r["forecast_units"]
           for r in forecast.level_forecast(spark, facts, "2025-08-31", 2, half_life=1).collect()}
    assert set(got) == {(p, dt.date(2025, 9, d)) for p in ("p", "back") for d in (1, 2)}


def test_each_product_takes_what_did_better(spark):
    """Steady sales for a month follow the mean; a bulk order long ago follows the velocity."""
    first = dt.date(2025, 5, 1)
    facts = [(first + dt.timedelta(days=i), "steady", 4) for i in range(123)] + [(dt.date(2025, 7, 30), "bulk", 3000), (dt.date(2025, 8, 30), "bulk", 1)]
    facts = spark.createDataFrame(facts, "day date, product_id string, units long")
    got = {r["product_id"]: r["forecast_units"] for r in forecast.level_forecast(spark, facts, "2025-08-31", 30).collect()}
    velocity = {r["product_id"]: float(r["velocity"]) for r in demand.summarize(spark, facts, ["2025-08-31"]).collect()}
    old = {r["product_id"]: float(r["velocity"]) for r in demand.summarize(spark, facts, ["2025-08-01"]).collect()}
    faded = {r["product_id"]: r["level"] for r in forecast.faded_level(facts, "2025-08-01").collect()}
    assert got["steady"] == pytest.approx(4)
    assert got["bulk"] == pytest.approx(velocity["bulk"] if old["bulk"] < faded["bulk"] else
                                        {r["product_id"]: r["level"] for r in forecast.faded_level(facts, "2025-08-31").collect()}["bulk"])


def test_spend_response_matches_least_squares(spark):
    days = [dt.date(2025, 9, d) for d in range(1, 8)]
    spend = [0, 100, 200, 0, 300, 50, 0]
    units = [3, 5, 8, 0, 11, 4, 3]  # nothing is sold or advertised on the fourth day
    facts = spark.createDataFrame([(d, "p", u) for d, u in zip(days, units) if u], "day date, product_id string, units long")
    search = spark.createDataFrame([(d, "p", float(s), 0.0) for d, s in zip(days, spend) if s],
                                   "day date, sku string, money_spent double, money_spent_cpc double")
    template = spark.createDataFrame([], "day date, sku string, money_spent double, campaign_id long")
    r = forecast.spend_response(facts, search, template).first()
    slope, intercept = np.polyfit(spend, units, 1)
    assert r["days"] == 7
    assert r["units_per_rouble"] == pytest.approx(slope)
    assert r["organic_units_per_day"] == pytest.approx(intercept)


def test_supply_never_exceeds_own_stock_and_balances():
    rows = pd.DataFrame([
        {"product_id": "p", "cluster": ["a", "b"], "velocity": [5, 2], "fbo_available": [30, 0], "fbo_inbound": [10, 0],
         "safety_days": [4, 4], "own_ready": 20, "own_coming": 6},
        {"product_id": "q", "cluster": ["a", "b"], "velocity": [0, 0], "fbo_available": [7, 0], "fbo_inbound": [0, 0],
         "safety_days": [4, 4], "own_ready": 9, "own_coming": 0}])
    out = pd.concat(supply_clusters(iter([rows, rows.head(0)]), dt.date(2025, 10, 1), 60, 7, 10))
    assert list(out.columns) == [c.split()[0] for c in SCHEMA.split(", ")]
    assert (out.opening - out.sold == out.closing).all() and (out.closing >= 0).all() and (out.own_stock >= 0).all()
    p = out[out["product_id"] == "p"]
    daily = p.groupby("day").agg(moved=("moved", "sum"), own=("own_stock", "first"), bought=("purchased", "first"))
    own = 20
    for t, row in enumerate(daily.itertuples()):
        own += (6 if t == 10 else 0) + (daily.bought.iloc[t - 10] if t >= 10 else 0)
        assert row.moved <= own
        own -= row.moved
        assert own == row.own
    for cluster, first in (("a", 10), ("b", 0)):
        c = p[p.cluster == cluster].reset_index(drop=True)
        assert all(c.arrivals[t] == (first if t == 7 else 0) + (c.moved[t - 7] if t >= 7 else 0) for t in range(60))
        assert (c.sold.iloc[30:] == c.demand.iloc[30:]).all()
    q = out[out["product_id"] == "q"]
    assert (q.moved == 0).all() and (q.purchased == 0).all() and q.cover_days.isna().all()


def test_approximate_dashboards_are_close(spark, odd_dir):
    facts = load_facts(spark, odd_dir)
    approx = dashboards.distinct_per_day(facts)
    exact = facts.groupBy("day").agg(F.countDistinct("order_id").alias("o"), F.countDistinct("product_id").alias("p"))
    for r in approx.join(exact, "day").collect():
        assert abs(r["orders_approx"] - r["o"]) <= 0.05 * r["o"]
        assert abs(r["products_approx"] - r["p"]) <= 0.05 * r["p"]
    q = dashboards.amount_quantiles(facts).collect()
    live = facts.where(is_live("status")).withColumn("a", numbers.plain_decimal("amount").cast("double")) \
        .where(F.col("a").isNotNull() & F.col("amount").isNotNull())
    values = {}
    for r in live.select("product_id", "a").collect():
        values.setdefault(r["product_id"], []).append(r["a"])
    for r in q:
        v = np.sort(values[r["product_id"]])
        n = len(v)
        assert r["lines"] == n
        for col, target in (("p50", 0.5), ("p90", 0.9)):
            rank = np.searchsorted(v, r[col], side="right")
            assert abs(rank - target * n) <= max(1, 0.01 * n) + 1
