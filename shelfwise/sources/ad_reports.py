"""Landed advertising report payloads (JSON) to report rows.

Template-ad reports arrive as ``{"<campaign id>": {"report": {"rows": [...]}}}``
or ``{"report": {"rows": [...]}}`` with the campaign given by the request;
search-ad downloads as ``{"rows": [...]}`` or ``{"report": {"rows": [...]}}``
for one day. Payloads are read as VARIANT, so the envelope shapes and any
extra fields need no schema; rows are unnested with their 1-based position
and the metrics kept as the text the report wrote (they are read later by
the locale reader). Each file is one report or download.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEMPLATE_FIELDS = {
    "date": "date", "sku": "sku", "title": "title", "search_query": "searchQuery",
    "views": "views", "clicks": "clicks", "orders": "orders", "orders_money": "ordersMoney",
    "money_spent": "moneySpent", "models": "models", "models_money": "modelsMoney",
    "avg_bid": "avgBid", "drr": "drr",
}
SEARCH_FIELDS = {
    "sku": "SKU", "offer_id": "OfferID", "title": "Title", "category": "Category",
    "views": "Views", "clicks": "Clicks", "orders": "Orders", "orders_money": "OrdersMoney",
    "money_spent": "MoneySpent", "money_spent_cpc": "MoneySpentFromCPC",
    "orders_cpc": "ordersFromCPC", "orders_money_cpc": "ordersMoneyFromCPC",
}


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One VARIANT ``payload`` per JSON document, with its file."""
    return (spark.read.option("singleVariantColumn", "payload").option("multiLine", True).json(path)
            .withColumn("file", F.col("_metadata.file_path")))


def _rows(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$.rows", "array<variant>"),
                      F.try_variant_get(v, "$.report.rows", "array<variant>"))


def _text(row: Column, field: str) -> Column:
    return F.try_variant_get(row, f"$.{field}", "string")


def template_report_rows(payloads: DataFrame, campaign_id: Column | None = None) -> DataFrame:
    """Rows of template-ad reports: (campaign_id, position, fields as text).

    A payload keyed by campaign ids gives one report per key; a bare report
    takes ``campaign_id`` (a column, e.g. from the request log).
    """
    as_map = F.try_variant_get("payload", "$", "map<string,variant>")
    keyed = payloads.where(_rows(F.col("payload")).isNull()).select(
        "file", F.explode(as_map).alias("campaign", "report"))
    keyed = keyed.select("file", F.col("campaign").cast("bigint").alias("campaign_id"),
                         _rows(F.col("report")).alias("rows"))
    bare = payloads.where(_rows(F.col("payload")).isNotNull()).select(
        "file", (campaign_id if campaign_id is not None else F.lit(None).cast("bigint")).alias("campaign_id"),
        _rows(F.col("payload")).alias("rows"))
    reports = keyed.unionByName(bare)
    rows = reports.select("file", "campaign_id", F.posexplode("rows").alias("pos", "row"))
    name = F.coalesce(_text(F.col("row"), "title"), _text(F.col("row"), "searchQuery"))
    return rows.select(
        "file", "campaign_id", (F.col("pos") + 1).cast("bigint").alias("position"),
        *[_text(F.col("row"), src).alias(dst) for dst, src in TEMPLATE_FIELDS.items()],
        name.alias("name"),
    )


def search_download_rows(payloads: DataFrame, day: Column, fetch_id: Column) -> DataFrame:
    """Rows of search-ad downloads stamped with their day and download id."""
    rows = payloads.select("file", day.alias("day"), fetch_id.alias("fetch_id"),
                           F.explode(_rows(F.col("payload"))).alias("row"))
    return rows.select("fetch_id", "day", *[_text(F.col("row"), src).alias(dst)
                                            for dst, src in SEARCH_FIELDS.items()])
