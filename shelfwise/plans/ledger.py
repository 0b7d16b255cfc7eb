"""The marketplace charge ledger (accruals).

The stored ledger keeps one row per charge key (charge date, charge type,
shipment, product, item name, total; exact text, null equal to '') — the
first in (batch_id, row_no) order — so overlapping monthly exports and
files landed twice add nothing. Two charges that differ only in how the
same date is written are different keys, as the exports treat them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import dates, keys, numbers
from shelfwise.operators.dedup import first_per_key
from shelfwise.settings import DEFAULT, ReportSettings, day_range
from shelfwise.sinks.store import InsertIfAbsentStore
from shelfwise.sources.tables import ACCRUAL_LINES, read_table

ACCRUAL_KEY = ["accrual_date", "charge_type", "shipment_id", "product_id", "item_name", "total"]
ACCRUAL_COLUMNS = [
    "batch_id", "row_no", "accrual_date", "charge_type", "shipment_id", "product_id",
    "item_name", "total", "accepted_date", "logistics_fee", "delivery_hours",
]


def stored_accruals(accrual_lines: DataFrame) -> DataFrame:
    """First row per charge key, with the charge day read."""
    first = first_per_key(accrual_lines.select(*ACCRUAL_COLUMNS), ACCRUAL_KEY, ["batch_id", "row_no"])
    return first.withColumn("accrual_day", dates.iso_or_dotted_day("accrual_date"))


def load_accruals(spark: SparkSession, folder: str, charge_type: str | None = None) -> DataFrame:
    """The stored ledger built from every export batch, whole or of one charge
    type. The type is part of a charge's key, so it is chosen at the scan."""
    lines = read_table(spark, folder, ACCRUAL_LINES)
    return stored_accruals(lines if charge_type is None else lines.where(F.col("charge_type") == charge_type))


def accrual_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger: each charge key once, first row wins."""
    return load_accruals(spark, folder)


def accrual_store(spark: SparkSession, path: str) -> InsertIfAbsentStore:
    """The stored ledger, loaded batch by batch (insert-if-absent, per-batch
    counts in its progress table), partitioned by charge day — a function of
    the charge date, which is part of the key."""
    return InsertIfAbsentStore(
        spark, path, ACCRUAL_KEY, ["batch_id", "row_no"], "accrual_day",
        lambda df: dates.iso_or_dotted_day(F.col("accrual_date")),
    )


def delivery_charges(stored: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Stored charges of the delivery-to-buyer type (exact text)."""
    return stored.where(F.col("charge_type") == F.lit(settings.delivery_charge_type))


def shipment_fees(stored: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Actual delivery fee per shipment: sum over its delivery charges of the
    absolute first-token reading of the logistics fee (null or blank 0)."""
    fee = F.abs(numbers.first_token_decimal("logistics_fee"))
    return delivery_charges(stored, settings).groupBy("shipment_id").agg(
        F.round(F.sum(fee), 2).cast("decimal(18,2)").alias("actual_fee"),
        F.count(F.lit(1)).cast("bigint").alias("charges"),
    )


def shipment_actual_fee(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Actual delivery fee and charge count per shipment."""
    return shipment_fees(load_accruals(spark, folder, settings.delivery_charge_type), settings)


def accrual_hours(stored: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Average delivery hours per day on which orders were accepted, from the
    positive values of their delivery charges, rounded half to even."""
    hours = F.col("delivery_hours")
    known = stored.where((F.trim("charge_type") == settings.delivery_charge_type) & (hours > 0) & ~F.isnan(hours))
    day = dates.iso_or_dotted_day("accepted_date")
    return known.where(day.isNotNull()).groupBy(day.alias("day")).agg(
        F.bround(F.avg(hours.try_cast("decimal(18,6)")), 0).cast("bigint").alias("hours"),
        F.count(F.lit(1)).cast("bigint").alias("charges"),
    )


def delivery_hours_from_accruals(spark: SparkSession, folder: str,
                                 settings: ReportSettings = DEFAULT) -> DataFrame:
    """Average delivery hours per order acceptance day from the delivery charges."""
    lines = read_table(spark, folder, ACCRUAL_LINES)
    # the type is part of a charge's key, so it can be chosen before the charges are de-duplicated
    return accrual_hours(stored_accruals(lines.where(F.trim("charge_type") == settings.delivery_charge_type)), settings)


def accepted_delivery_charges(stored: DataFrame, first: str, last: str,
                              settings: ReportSettings = DEFAULT) -> DataFrame:
    """Delivery charges whose order was accepted in [first, last], selected
    by acceptance date rather than charge date."""
    acc = dates.iso_or_dotted_day("accepted_date")
    return (
        delivery_charges(stored, settings)
        .withColumn("accepted_day", acc)
        .where(F.col("accepted_day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
        .select(*ACCRUAL_KEY, "accepted_day",
                numbers.locale_number("logistics_fee").alias("logistics_fee"), "delivery_hours")
    )


def delivery_accruals_by_acceptance(spark: SparkSession, folder: str, first: str = "2025-09-01",
                                    last: str = "2025-09-07",
                                    settings: ReportSettings = DEFAULT) -> DataFrame:
    """Delivery charges of orders accepted on the chosen days."""
    return accepted_delivery_charges(load_accruals(spark, folder, settings.delivery_charge_type), first, last, settings)


def per_day_reads_first_wins(accrual_lines: DataFrame, days: list[str]) -> DataFrame:
    """Stack per-day reads of the ledger in day order and keep the first row
    per record identity (batch_id, row_no) in (day, batch_id, row_no) order.

    Each row belongs to one day, so the stack of per-day reads is one
    filtered scan; the identity then de-duplicates exact repeats.
    """
    day = dates.iso_or_dotted_day("accrual_date")
    reads = accrual_lines.withColumn("accrual_day", day).where(
        F.col("accrual_day").isin([F.to_date(F.lit(d)) for d in days])
    )
    return first_per_key(
        reads.select("batch_id", "row_no", "accrual_day", "charge_type", "shipment_id", "total"),
        ["batch_id", "row_no"], ["accrual_day", "batch_id", "row_no", "charge_type", "shipment_id", "total"],
        exact_text=False,
    )


def multi_batch_union_first_wins(spark: SparkSession, folder: str, first: str = "2025-09-01",
                                 last: str = "2025-09-07") -> DataFrame:
    """Per-day ledger reads stacked, first row per record identity."""
    return per_day_reads_first_wins(read_table(spark, folder, ACCRUAL_LINES), day_range(first, last))


def charge_totals(stored: DataFrame) -> DataFrame:
    """Sum of charge totals (locale reading) per (charge day, product key)."""
    return (
        stored.withColumn("product_id", keys.product_key("product_id"))
        .where(F.col("product_id").isNotNull() & F.col("accrual_day").isNotNull())
        .groupBy(F.col("accrual_day").alias("day"), "product_id")
        .agg(F.sum(numbers.locale_decimal("total")).cast("double").alias("charges"))
    )
