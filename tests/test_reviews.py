"""Reviews on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.plans.reviews import price_ranges, search_performance, status_paths


def test_status_paths(spark):
    made = [("a", "2025-09-03 10:00:00", "等待发货", "2025-09-03 10:00:00"), ("a", "2025-09-03 10:00:00", " 已送达 ", "2025-09-05 10:30:00"),
            ("a", "2025-09-03 10:00:00", "已送达", "2025-09-06 00:00:00"), ("a", "2025-09-03 10:00:00", "已退回", "2025-09-05 12:30:00"),
            ("b", "—", "已送达", "2025-09-05 10:00:00"), ("b", "—", "运输中", "2025-09-05 10:00:00"), ("c", "2025-09-03 10:00:00", None, "2025-09-05 10:00:00")]
    rows = spark.createDataFrame([(o, o, t, o, s, since) for o, t, s, since in made],
                                 "order_id string, shipment_id string, ordered_at string, offer_id string, status string, status_since string")
    found = {tuple(r) for r in status_paths(rows.withColumn("status_since", rows.status_since.cast("timestamp"))).collect()}
    assert found == {(dt.date(2025, 9, 1), "等待发货 > 已送达 > 已退回", 1, 48.5, 2.0), (None, "运输中 > 已送达", 1, None, None)}


def test_price_ranges(spark):
    day = dt.date(2025, 9, 1)
    facts = spark.createDataFrame([("1", day, "10,00"), ("1", day, "20,00"), ("2", day, "60,00"), ("9", day, "0"), ("9", day, "30,00")],
                                  "product_id string, day date, unit_price string")
    products = spark.createDataFrame([("1", "x"), ("2", "x"), ("3", None)], "product_id string, category string")
    found = {tuple(r)[:3]: tuple(r)[4:] for r in price_ranges(facts, products).collect()}
    assert found[2, "x", "1"] == (2, 15.0, Decimal(10), Decimal(20))
    assert found[1, "x", None] == (3, 30.0, Decimal(10), Decimal(60))
    assert found[1, "", None] == found[2, "", "9"] == (1, 30.0, Decimal(30), Decimal(30))
    assert found[0, None, None] == (4, 30.0, Decimal(10), Decimal(60)) and len(found) == 6


def test_search_performance(spark):
    made = [(1, 1, 1, "Red  Cup", "2", "10"), (2, 1, 1, "Red  Cup", "2", "12"), (1, 2, 1, "red cup ", "0", "3"), (1, 2, 2, "hat", "0", "5"),
            (1, 5000000001, 1, "red cup", "9", "9"), (1, 1, 3, " ", "1", "1"), (1, 1, 4, None, "1", "1")]
    rows = spark.createDataFrame(made, "report_id long, campaign_id long, position long, search_query string, orders string, money_spent string").selectExpr(
        "*", "'d' as date_from", "'d' as date_to", "'d' as date", "'s' as sku", "'1' as clicks", "'1' as models", "'100,5' as orders_money", "'0' as models_money")
    found = {r["query"]: tuple(r)[1:] for r in search_performance(rows).collect()}
    assert found == {"red cup": (2, 2.0, 4.0, 201.0, 15.0, 3.75), "hat": (1, 1.0, 1.0, 100.5, 5.0, 5.0)}
