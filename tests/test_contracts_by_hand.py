"""Results worked out by hand, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import exports, ledger, logistics, orders, pivot
from shelfwise.settings import DEFAULT
from shelfwise.sinks.export import typed_record, write_json_lines
from shelfwise.sources.sheets import read_records, records_to_table


def order_lines(spark, rows):
    """Rows of (batch, row, order, units, price, amount)."""
    made = [(b, n, o, "s", "2025-09-01 10:00:00", None, "f", "5", "lamp", None, u, p, a, None) for b, n, o, u, p, a in rows]
    return spark.createDataFrame(made, "batch_id long, row_no long, " + ", ".join(f"{c} string" for c in orders.TEXT_COLUMNS))


def test_delivery_hours_by_acceptance_day(spark):
    """Both date spellings meet, the type may be padded, and 42.5 gives 42."""
    rows = [("01.09.2025", "Доставка покупателю", "05.08.2025", 42.0), ("02.09.2025", " Доставка покупателю ", "2025-08-05", 43.0),
            ("02.09.2025", "Доставка покупателю", "2025-08-05", float("nan")), ("02.09.2025", "Доставка покупателю", "05.08.2025", 0.0),
            ("02.09.2025", "Доставка покупателю", None, 99.0), ("02.09.2025", "Возврат", "05.08.2025", 99.0), ("x", "Доставка покупателю", "2025-08-06", 7.0)]
    lines = spark.createDataFrame([(1, i, d, k, f"s{i}", "p", "i", "1", a, "1", h) for i, (d, k, a, h) in enumerate(rows)],
                                  "batch_id long, row_no long, accrual_date string, charge_type string, shipment_id string, product_id string, "
                                  "item_name string, total string, accepted_date string, logistics_fee string, delivery_hours double")
    found = sorted(tuple(r) for r in ledger.accrual_hours(ledger.stored_accruals(lines)).collect())
    assert found == [(dt.date(2025, 8, 5), 42, 2), (dt.date(2025, 8, 6), 7, 1)]


def test_calculated_columns_at_any_width(spark, scratch):
    rows = [(1, 1, "a", "3", "100,00", "250.00"), (1, 2, "b", "2", "10000000000.00", "5.00"), (1, 3, "c", "123456789", "2", "300000000000.25"),
            (1, 4, "d", "x", None, "7")]
    order_lines(spark, rows).write.parquet(f"{scratch}/order_lines.parquet")
    found = {r["order_id"]: tuple(r)[4:] for r in pivot.pivot_calculated_columns(spark, scratch).collect()}
    assert found["a"] == (300.0, 50.0, 16.6667)
    assert found["b"] == (2e10, 2e10 - 5, 100.0)
    assert found["c"][:2] == (246913578.0, 246913578.0 - 300000000000.25)
    assert found["d"] == (0.0, -7.0, 0.0)


def test_formulas_use_each_level_s_sums_and_those_before(spark):
    rows = spark.createDataFrame([("A", "x", "m", 10.0, 4.0, 2), ("A", "y", "m", 30.0, 1.0, 0), ("B", "x", "m", 0.0, 5.0, 0)],
                                 "cluster string, status string, month string, revenue double, cost double, units long")
    spec = pivot.PivotSpec(rows=("cluster", "status"), cols=("month",), sums=("revenue", "cost", "units"), fallback=-1.0,
                           formulas=(("profit", "revenue_sum - cost_sum"), ("unit_profit", "try_divide(profit, units_sum)")))
    found = {(r["cluster"], r["status"]): (r["profit"], r["unit_profit"]) for r in pivot.pivot_levels(rows, spec).collect()}
    assert found == {("A", "x"): (6, 3), ("A", "y"): (29, -1), ("B", "x"): (-5, -1), ("A", None): (35, 17.5), ("B", None): (-5, -1), (None, None): (30, 15)}


def test_only_charges_of_the_report_s_shipments_are_read(spark, odd_dir):
    """Cutting the ledger first gives the fees that the whole ledger gives."""
    lines, products, rules, hours = logistics._inputs(spark, odd_dir, "2025-09-01", "2025-09-14", DEFAULT)
    whole = logistics.priced_lines(lines, products, ledger.load_accruals(spark, odd_dir), rules, logistics.hour_multipliers(hours, rules))
    cut = logistics.fee_lines(spark, odd_dir, "2025-09-01", "2025-09-14")
    columns = ["order_id", "shipment_id", "offer_id", "fee", "source"]
    assert cut.select(columns).exceptAll(whole.select(columns)).count() == 0 and cut.count() == whole.count()


def test_typed_records_and_back(spark, scratch, odd_dir):
    rows = [("1", ' a "b"\n台灯 ', Decimal("1200.0000"), 0.15, 7, True), ("2", "", Decimal("0.5000"), float("nan"), None, False),
            ("3", None, Decimal("-100.0100"), 1200.0, 0, None), ("4", "x", None, float("inf"), -20, None), ("5", "x", Decimal(0), 1e20, 1, None)]
    table = spark.createDataFrame(rows, "product_id string, `long name` string, price decimal(18,4), rate double, weight long, light boolean")
    records = table.select("product_id", typed_record(table).alias("record"))
    texts = {r["product_id"]: r["record"] for r in records.collect()}
    assert json.loads(texts["1"]) == {"fields": {"product_id": [{"type": "text", "text": "1"}], "long name": [{"type": "text", "text": ' a "b"\n台灯 '}],
                                                 "price": 1200, "rate": 0.15, "weight": 7, "light": True}}
    assert json.loads(texts["2"]) == {"fields": {"product_id": [{"type": "text", "text": "2"}], "price": 0.5, "light": False}}
    assert '"price":1200,' in texts["1"] and '"rate":1200,' in texts["3"] and '"price":-100.01,' in texts["3"] and '"price":0,' in texts["5"]
    write_json_lines(records, f"{scratch}/records")
    kinds = spark.createDataFrame([(c, c, {"string": 1, "boolean": 7}.get(t, 2)) for c, t in table.dtypes], "field_id string, field_name string, field_type int")
    back = records_to_table(read_records(spark, f"{scratch}/records"), kinds, keep_record_id=False)
    want = table.select(F.col("product_id"), F.nullif("long name", F.lit("")).alias("long name"), F.col("price").cast("double").alias("price"),
                        F.when(~F.isnan("rate") & (F.col("rate") < 1e300), F.col("rate")).alias("rate"), F.col("weight").cast("double").alias("weight"), "light")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert exports.catalogue_sheet_records(spark, odd_dir, f"{scratch}/catalogue").count() == spark.read.text(f"{scratch}/catalogue").count()


def test_exports_read_back(spark, odd_dir, scratch):
    from shelfwise.plans import inventory, profit
    report = exports.profit_report_csv_export(spark, odd_dir, f"{scratch}/csv").collect()
    want = profit.daily_profit_report(spark, odd_dir).select("product_id", "day", "profit", "total_profit", "payout").collect()
    assert sorted(tuple(map(str, r)) for r in report) == sorted(tuple("None" if v is None else str(v) for v in r) for r in want)
    records = exports.plan_sheet_records_export(spark, odd_dir, f"{scratch}/plan").collect()
    plan = {(r["report_date"], r["product_id"]): r.asDict() for r in inventory.purchase_plan(spark, odd_dir).collect()}
    assert len(records) == len(plan)
    for r in records:
        fields, row = json.loads(r["record"]), plan[r["report_date"], r["product_id"]]
        assert set(fields) == {k for k, v in row.items() if v is not None}
        assert all(float(fields[k]) == pytest.approx(float(v)) for k, v in row.items() if isinstance(v, (int, float, Decimal)) and not isinstance(v, bool))
