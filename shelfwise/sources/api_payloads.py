"""Landed marketplace API payloads (JSON) to table rows.

* warehouse stock: ``{"result": {"rows": [{sku, warehouse_name, item_code,
  free_to_sell_amount, promised_amount, reserved_amount}, ...]}}``;
* product dimensions: ``{"result": [{offer_id, sku, depth, width, height,
  weight, dimension_unit, weight_unit}, ...]}`` (millimetres assumed).

Payloads are read as VARIANT (see ``ad_reports.read_payloads``) and unnested
with ``explode``; every file is read in full, with no row cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _get(row: Column, field: str, dtype: str) -> Column:
    return F.try_variant_get(row, f"$.{field}", dtype)


def stock_rows(payloads: DataFrame, snapshot_date: Column) -> DataFrame:
    """Warehouse stock rows in the ``stock_snapshots`` shape."""
    rows = payloads.select(F.explode(F.try_variant_get("payload", "$.result.rows", "array<variant>")).alias("r"))
    return rows.select(
        snapshot_date.alias("snapshot_date"),
        _get(F.col("r"), "sku", "bigint").alias("sku"),
        _get(F.col("r"), "warehouse_name", "string").alias("warehouse_name"),
        _get(F.col("r"), "item_code", "string").alias("item_code"),
        F.coalesce(_get(F.col("r"), "free_to_sell_amount", "bigint"), F.lit(0)).alias("free_to_sell"),
        F.coalesce(_get(F.col("r"), "promised_amount", "bigint"), F.lit(0)).alias("promised"),
        F.coalesce(_get(F.col("r"), "reserved_amount", "bigint"), F.lit(0)).alias("reserved"),
    )


def dimension_rows(payloads: DataFrame) -> DataFrame:
    """Product dimensions with litres = depth x width x height / 10^6 rounded
    to 2 decimals; a missing dimension counts 0."""
    rows = payloads.select(F.explode(F.try_variant_get("payload", "$.result", "array<variant>")).alias("r"))
    dims = {d: F.coalesce(_get(F.col("r"), d, "decimal(20,3)"), F.lit(0).cast("decimal(20,3)"))
            for d in ("depth", "width", "height")}
    litres = F.round(dims["depth"] * dims["width"] * dims["height"] / F.lit(1_000_000), 2)
    return rows.select(
        _get(F.col("r"), "offer_id", "string").alias("offer_id"),
        _get(F.col("r"), "sku", "bigint").alias("sku"),
        *[v.alias(k) for k, v in dims.items()],
        litres.cast("decimal(18,2)").alias("litres"),
    )
