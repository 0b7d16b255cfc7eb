"""Stored tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
ORDER_STATUS_EXPORTS = "order_status_exports"
ACCRUAL_LINES = "accrual_lines"
AD_CAMPAIGNS = "ad_campaigns"
TEMPLATE_AD_ROWS = "template_ad_rows"
SEARCH_AD_ROWS = "search_ad_rows"
PRODUCTS = "products"
STOCK_SNAPSHOTS = "stock_snapshots"
OWN_STOCK = "own_stock"
CLUSTER_TREE = "cluster_tree"
DELIVERY_HOURS = "delivery_hours"
TARIFF_RULES = "tariff_rules"


def table_path(folder: str, name: str) -> str:
    """The path of a table under a folder."""
    path = os.path.join(folder, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in folder else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table as it is now; projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))
