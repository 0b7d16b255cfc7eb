"""Marketplace export files (semicolon CSV) to the stored-table schema.

Files are read as records by ``shelfwise.sources.records``, so that a large
export with line breaks in its cells is still shared out among many tasks, in
UTF-8 or another encoding. Every cell is text, and the export's headers —
written in the seller's or the marketplace's language — are resolved to
our column names through an alias table: an exact, case-insensitive match
first, then (for the ledger) a match on a header that contains the alias.
A missing key column fails the batch before anything is written. Columns
are renamed by position, so raw headers with dots or duplicate case do not
break the read.

Each row gets the export's ``batch_id`` and, as ``row_no``, its line in the
file, so "first row per key" is well defined when the batch is loaded
into a stored table.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.records import read_records

# Header aliases of the order export: our column -> headers the export uses.
ORDER_ALIASES = {
    "order_id": ["订单号", "订单号码"],
    "shipment_id": ["发货号码"],
    "ordered_at": ["正在处理中"],
    "offer_id": ["货号"],
    "product_id": ["Ozon ID"],
    "product_name": ["商品名称"],
    "shipped_at": ["发运日期"],
    "status": ["状态"],
    "units": ["数量"],
    "amount": ["发货的金额"],
    "unit_price": ["您的价格"],
    "cluster": ["配送集群"],
}
ORDER_KEY = ["order_id", "shipment_id", "ordered_at", "offer_id"]

# Header aliases of the charge ledger export: our column -> ledger headers.
ACCRUAL_ALIASES = {
    "accrual_date": ["Дата начисления"],
    "charge_type": ["Тип начисления"],
    "shipment_id": ["Номер отправления или идентификатор услуги"],
    "product_id": ["SKU"],
    "item_name": ["Название товара или услуги"],
    "total": ["Итого, руб."],
    "accepted_date": ["Дата принятия заказа в обработку или оказания услуги"],
    "logistics_fee": ["Логистика"],
    "delivery_hours": ["Среднее время доставки, часы"],
}
ACCRUAL_KEY = ["accrual_date", "charge_type", "shipment_id", "product_id", "item_name", "total"]


class MissingColumnError(ValueError):
    """An export lacks a key column; the batch is not loaded."""


def resolve_headers(headers: Sequence[str], aliases: dict[str, list[str]], required: Sequence[str],
                    contains: bool = False) -> dict[int, str]:
    """Header position -> our column name."""
    norm = [h.replace("\ufeff", "").strip().lower() for h in headers]
    found: dict[int, str] = {}
    for col, names in aliases.items():
        wanted = [n.lower() for n in [col, *names]]
        pos = next((i for i, h in enumerate(norm) if h in wanted and i not in found), None)
        if pos is None and contains:
            pos = next((i for i, h in enumerate(norm) if i not in found and any(w in h for w in wanted)), None)
        if pos is not None:
            found[pos] = col
    missing = [c for c in required if c not in found.values()]
    if missing:
        raise MissingColumnError(f"export lacks key columns: {', '.join(missing)}")
    return found


def read_export(spark: SparkSession, path: str, batch_id: int, aliases: dict[str, list[str]],
                key: Sequence[str], sep: str = ";", contains: bool = False) -> DataFrame:
    """Read one export file as text columns named by ``aliases``."""
    records = read_records(spark, path)
    header = records.orderBy("line").first()
    if header is None:
        raise MissingColumnError("the export is empty")
    headers = next(csv.reader([header["text"]], delimiter=sep))
    positions = resolve_headers(headers, aliases, key, contains)
    raw = [f"c{i}" for i in range(len(headers))]
    cells = F.from_csv("text", ", ".join(f"{c} string" for c in raw), {"sep": sep, "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})
    rows = records.where(F.col("line") > header["line"]).select("line", cells.alias("cells")).select("line", "cells.*")
    named = rows.select("line", *[F.col(raw[i]).alias(name) for i, name in sorted(positions.items())])
    missing = [c for c in aliases if c not in positions.values()]
    named = named.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])
    return named.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        (F.col("line") - header["line"]).alias("row_no"),
        *aliases.keys(),
    )


def read_order_export(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Read one order export batch."""
    return read_export(spark, path, batch_id, ORDER_ALIASES, ORDER_KEY)


def read_accrual_export(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Read one ledger export batch."""
    df = read_export(spark, path, batch_id, ACCRUAL_ALIASES, ACCRUAL_KEY, contains=True)
    return df.withColumn("delivery_hours", F.col("delivery_hours").try_cast("double"))
