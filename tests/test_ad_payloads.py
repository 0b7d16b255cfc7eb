"""Landed ad report payloads in every envelope shape (made-up reports)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from shelfwise.sources.ad_reports import read_payloads, search_download_rows, template_report_rows


def dump(folder, name, obj):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        json.dump(obj, f, ensure_ascii=False)


def test_template_envelopes(spark, scratch):
    dump(scratch, "a.json", {"11": {"report": {"rows": [
        {"date": "2025-09-01", "sku": "100", "title": "t1", "moneySpent": "1 234,50", "views": "10"},
        {"date": "01.09.2025", "sku": "101", "searchQuery": "q", "moneySpent": "—"}]}},
        "12": {"report": {"rows": [{"sku": "102", "title": "t3"}]}}})
    dump(scratch, "b.json", {"report": {"rows": [{"date": "2025/9/2", "sku": "103", "title": "t4"}]}})
    rows = template_report_rows(read_payloads(spark, scratch), F.lit(13).cast("bigint")).collect()
    got = {(r["campaign_id"], r["position"]): (r["sku"], r["name"], r["money_spent"], r["date"]) for r in rows}
    assert got == {
        (11, 1): ("100", "t1", "1 234,50", "2025-09-01"),
        (11, 2): ("101", "q", "—", "01.09.2025"),
        (12, 1): ("102", "t3", None, None),
        (13, 1): ("103", "t4", None, "2025/9/2"),
    }


def test_search_envelopes(spark, scratch):
    dump(scratch, "c.json", {"rows": [{"SKU": "100", "MoneySpent": "5,00", "Orders": "1"}]})
    dump(scratch, "d.json", {"report": {"rows": [{"SKU": "101", "MoneySpentFromCPC": "2,00"}]}})
    df = search_download_rows(read_payloads(spark, scratch), F.lit(dt.date(2025, 9, 1)), F.lit(5).cast("bigint"))
    got = {r["sku"]: (r["day"], r["fetch_id"], r["money_spent"], r["money_spent_cpc"]) for r in df.collect()}
    assert got == {"100": (dt.date(2025, 9, 1), 5, "5,00", None), "101": (dt.date(2025, 9, 1), 5, None, "2,00")}


def test_stock_and_dimension_payloads(spark, scratch):
    from decimal import Decimal

    from shelfwise.sources.api_payloads import dimension_rows, stock_rows
    stock_dir, dims_dir = os.path.join(scratch, "stock"), os.path.join(scratch, "dims")
    os.makedirs(stock_dir)
    os.makedirs(dims_dir)
    dump(stock_dir, "s.json", {"result": {"rows": [
        {"sku": 100, "warehouse_name": "ВОСОПА ХАБ", "item_code": "AB1", "free_to_sell_amount": 5, "promised_amount": 2},
        {"sku": 101, "warehouse_name": "x", "item_code": "AB2"}]}})
    dump(dims_dir, "d.json", {"result": [{"offer_id": "AB1", "sku": 100, "depth": 1090, "width": 100, "height": 10},
                                         {"offer_id": "AB2", "sku": 101, "depth": 300}]})
    s = stock_rows(read_payloads(spark, stock_dir), F.lit(dt.date(2025, 9, 27)))
    assert sorted((r["sku"], r["free_to_sell"], r["promised"], r["reserved"]) for r in s.collect()) == [
        (100, 5, 2, 0), (101, 0, 0, 0)]
    d = {r["offer_id"]: r["litres"] for r in dimension_rows(read_payloads(spark, dims_dir)).collect()}
    assert d == {"AB1": Decimal("1.09"), "AB2": Decimal("0.00")}
