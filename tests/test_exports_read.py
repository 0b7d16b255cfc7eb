"""Export files with raw headers, a byte-order mark and quoted cells."""

from __future__ import annotations

import os

import pytest

from shelfwise.plans.orders import stored_orders
from shelfwise.sources.exports import MissingColumnError, read_accrual_export, read_order_export

# Made-up export rows for the test (not real orders).
ORDER_CSV = (
    "\ufeff订单号;发货号码;正在处理中;货号;Ozon ID;商品名称;状态;数量;您的价格;发货的金额;配送集群;发运日期\n"
    '1-1;1-1-1;2025-09-01 10:00:00;AB1;100.0;"lamp; small";已送达;"1,200";1 234,50;1234.50;Южный Берег;\n'
    "1-1;1-1-1;2025-09-01 10:00:00;AB1;100.0;lamp;已取消;1;1,00;1.00;;\n"
    "2-1;2-1-1;2025-09-02 11:00:00;ab1 ;100;lamp;;;;;;\n"
)


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_order_export_reads_as_text(spark, scratch):
    path = write(scratch, "orders.csv", ORDER_CSV)
    df = read_order_export(spark, path, 7)
    assert df.columns[:4] == ["batch_id", "row_no", "order_id", "shipment_id"]
    rows = df.orderBy("row_no").collect()
    assert [r["order_id"] for r in rows] == ["1-1", "1-1", "2-1"]
    assert rows[0]["product_name"] == "lamp; small" and rows[0]["units"] == "1,200"
    assert all(r["batch_id"] == 7 for r in rows)
    stored = stored_orders(df).collect()
    assert len(stored) == 2
    assert {r["order_id"]: r["status"] for r in stored}["1-1"] == "已送达"


def test_missing_key_column_fails(spark, scratch):
    path = write(scratch, "bad.csv", "订单号;状态\n1;x\n")
    with pytest.raises(MissingColumnError):
        read_order_export(spark, path, 1)


def test_ledger_headers_match_by_substring(spark, scratch):
    text = ("Дата начисления;Тип начисления;Номер отправления или идентификатор услуги (ID);SKU;"
            "Название товара или услуги;Итого, руб.;Среднее время доставки, часы\n"
            "01.09.2025;Доставка покупателю;1-1-1;100;lamp;-63,50;30.5\n")
    df = read_accrual_export(spark, write(scratch, "ledger.csv", text), 3)
    r = df.first()
    assert (r["shipment_id"], r["total"], r["delivery_hours"]) == ("1-1-1", "-63,50", 30.5)
    assert r["logistics_fee"] is None


def test_large_export_is_read_by_many_tasks_in_file_order(spark, scratch):
    """The first row of a key wins, also where cells have line breaks and a file many blocks."""
    rows = "".join(f'{i % 700}-1;s;2025-09-01 10:00:00;a;1;"lamp\n{i}";x;1;1;1;c;\n' for i in range(2000))
    path = write(scratch, "orders.csv", ORDER_CSV.splitlines()[0] + "\n" + rows)
    whole = read_order_export(spark, path, 1)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, "8192")
    try:
        split = read_order_export(spark, path, 1)
        assert split.exceptAll(whole).count() == 0 and split.count() == 2000
        firsts = {r["order_id"]: r["product_name"] for r in stored_orders(split).collect()}
        assert firsts == {f"{i}-1": f"lamp\n{i}" for i in range(700)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
