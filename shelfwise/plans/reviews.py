"""Periodic reviews over the whole history: status paths, prices and searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import dates, keys, numbers
from shelfwise.plans import ads, pivot
from shelfwise.plans.orders import ORDER_KEY, is_live, load_facts
from shelfwise.settings import DEFAULT, ReportSettings
from shelfwise.sources.tables import ORDER_LINES, ORDER_STATUS_EXPORTS, PRODUCTS, TEMPLATE_AD_ROWS, read_table

#: Order statuses in the order in which they follow each other.
STATUS_ORDER = ["等待发货", "运输中", "已送达", "已退回", "已取消"]
DELIVERED, RETURNED = STATUS_ORDER[2:4]


def _hours(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 3_600_000_000


def status_paths(exports: DataFrame) -> DataFrame:
    """Order lines per order week and status path, with mean delivery and return hours.

    Exports repeat a line's status, so each status counts once, at its earliest
    time. A path joins a line's statuses in that order; equal times follow the
    usual course of an order. Lines without a readable order time have no week.
    """
    names = [f"k{i}" for i in range(len(ORDER_KEY))]
    status = F.trim("status")
    rows = exports.where(status != "").select(
        *[k.alias(n) for k, n in zip(keys.exact_key(*ORDER_KEY), names, strict=True)], status.alias("status"),
        F.col("status_since").cast("timestamp_ntz").alias("since"))
    first = rows.groupBy(*names, "status").agg(F.min("since").alias("since"))
    place = F.array_position(F.lit(STATUS_ORDER), F.col("status"))
    step = F.struct("since", F.when(place > 0, place).otherwise(len(STATUS_ORDER) + 1).alias("place"), "status")
    lines = first.groupBy(*names).agg(
        F.array_sort(F.collect_list(step)).alias("steps"),  # a row per status of one line
        F.min(F.when(F.col("status") == DELIVERED, F.col("since"))).alias("delivered"),
        F.min(F.when(F.col("status") == RETURNED, F.col("since"))).alias("returned"))
    lines = lines.withColumn("ordered", dates.wall_clock(names[ORDER_KEY.index("ordered_at")]))
    lines = lines.withColumn("path", F.array_join("steps.status", " > "))
    week = F.to_date(F.date_trunc("week", "ordered"))
    return lines.groupBy(week.alias("week"), "path").agg(
        F.count("*").alias("lines"), F.avg(_hours("ordered", "delivered")).alias("delivery_hours"),
        F.avg(_hours("delivered", "returned")).alias("return_hours"))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per order week and status path, with delivery and return times."""
    return status_paths(read_table(spark, folder, ORDER_STATUS_EXPORTS))


def price_ranges(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Count, mean, lowest and highest price per category, product and month,
    with a subtotal per category (level 1) and a total (level 0) per month.

    Every level is taken over its own order lines. Prices of 0 don't count.
    """
    lines = facts.select("product_id", F.date_format("day", "yyyy-MM").alias("month"), numbers.comma_decimal("unit_price").alias("price"))
    lines = lines.where("price > 0").join(products.select("product_id", "category"), "product_id", "left")
    lines = lines.withColumn("category", F.coalesce("category", F.lit("")))
    sets = [["category", "product_id", "month"], ["category", "month"], ["month"]]
    table = lines.groupingSets([[F.col(c) for c in s] for s in sets], "category", "product_id", "month").agg(
        (2 - F.grouping("product_id") - F.grouping("category")).cast("int").alias("level"), F.count("*").alias("price_count"),
        F.avg(F.col("price").cast("double")).alias("price_avg"), F.min("price").alias("price_min"), F.max("price").alias("price_max"))
    return table.select("level", "category", "product_id", "month", "price_count", "price_avg", "price_min", "price_max")


def price_range_report(spark: SparkSession, folder: str) -> DataFrame:
    """Selling prices by category and product against month, with subtotals."""
    return price_ranges(load_facts(spark, folder), read_table(spark, folder, PRODUCTS))


SEARCH_METRICS = ["clicks", "orders", "models", "orders_money", "models_money", "money_spent"]


def search_performance(rows: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Ad spend and results per buyer search text, whatever its case and spacing.

    A row that was downloaded again counts once, from the newest report.
    """
    row_key = ["campaign_id", "date_from", "date_to", "position", "date", "sku", "search_query"]
    newest = rows.groupBy(*row_key).agg(F.max_by(F.struct(*SEARCH_METRICS), "report_id").alias("m"))
    query = F.trim(F.regexp_replace(F.lower("search_query"), r"(?U)\s+", " "))
    named = newest.where(~F.col("campaign_id").cast("string").isin(*settings.blocked_campaigns)).withColumn("query", query).where("query <> ''")
    named = named.select("query", "campaign_id", *[numbers.locale_decimal(F.col(f"m.{m}")).alias(m) for m in SEARCH_METRICS])
    total = {m: F.sum(m).cast("double") for m in SEARCH_METRICS}
    table = named.groupBy("query").agg(
        F.count_distinct("campaign_id").alias("campaigns"), total["clicks"].alias("clicks"),
        F.sum(F.col("orders") + F.col("models")).cast("double").alias("orders"),
        F.sum(F.col("orders_money") + F.col("models_money")).cast("double").alias("revenue"), total["money_spent"].alias("spend"))
    return table.withColumn("cost_per_order", F.try_divide("spend", "orders"))


def search_query_performance(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Spend, revenue and cost per order of every buyer search text."""
    return search_performance(read_table(spark, folder, TEMPLATE_AD_ROWS), settings)


def restated_revenue(order_lines: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Per order day and product, revenue as first exported and as it stands now.

    One aggregate per order line takes its first and its newest exported row.
    Cancelled lines bring nothing. A line counts as changed if its status did.
    """
    status = F.coalesce(F.trim("status"), F.lit(""))
    revenue = F.when(status != settings.cancelled_status, F.coalesce(numbers.plain_decimal("amount"), F.lit(0))).otherwise(F.lit(0))
    state = F.struct(status.alias("status"), revenue.cast("decimal(18,2)").alias("revenue"), "ordered_at", "product_id")
    place = F.struct("batch_id", "row_no")
    lines = order_lines.groupBy(*[k.alias(f"k{i}") for i, k in enumerate(keys.exact_key(*ORDER_KEY))]).agg(
        F.min_by(state, place).alias("first"), F.max_by(state, place).alias("newest"))
    day = F.to_date(dates.wall_clock("first.ordered_at"))
    lines = lines.withColumn("day", day).where(F.col("day").isNotNull())
    sums = lines.groupBy("day", keys.order_product("first.product_id").alias("product_id")).agg(
        F.count("*").alias("lines"), F.count_if(F.col("first.status") != F.col("newest.status")).alias("changed"),
        F.sum("first.revenue").cast("decimal(18,2)").alias("stored_revenue"), F.sum("newest.revenue").cast("decimal(18,2)").alias("current_revenue"))
    return sums.withColumn("correction", (F.col("current_revenue") - F.col("stored_revenue")).cast("decimal(18,2)"))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Past revenue restated for order lines whose status changed after their first export."""
    return restated_revenue(read_table(spark, folder, ORDER_LINES))


AD_COST_PIVOT = pivot.PivotSpec(
    rows=("category", "product_id"), cols=("month",), sums=("units", "revenue", "search_spend", "template_spend"), count_name=None,
    formulas=(
        ("ad_spend", "search_spend_sum + template_spend_sum"),
        ("ad_share", "try_divide(ad_spend, revenue_sum)"),
        ("unit_ad_cost", "try_divide(ad_spend, units_sum)"),
    ))


def ad_cost_shares(facts: DataFrame, search: DataFrame, template: DataFrame, products: DataFrame,
                   settings: ReportSettings = DEFAULT) -> DataFrame:
    """Ad spend against revenue per category and product (level 2), category (1)
    and month (0). Each feed is added up per product and month before they meet.
    """
    month = F.date_format("day", "yyyy-MM").alias("month")

    def feed(rows: DataFrame, product: str, **sums: Column) -> DataFrame:
        product_id = F.coalesce(keys.product_key(product), F.lit("")).alias("product_id")
        return rows.where(F.col("day").isNotNull()).groupBy(product_id, month).agg(*[F.sum(v).alias(n) for n, v in sums.items()])

    sales = feed(facts.where(is_live()), "product_id", units=F.col("units"), revenue=F.coalesce(numbers.plain_decimal("amount"), F.lit(0)))
    found = feed(search, "sku", search_spend=F.col("money_spent") + F.col("money_spent_cpc"))
    shown = feed(ads.exclude_values(template, "campaign_id", settings.blocked_campaigns), "sku", template_spend=F.col("money_spent"))
    rows = sales.unionByName(found, allowMissingColumns=True).unionByName(shown, allowMissingColumns=True)
    known = products.groupBy(keys.product_key("product_id").alias("product_id")).agg(F.min("category").alias("category"))
    rows = rows.fillna(0).join(known, "product_id", "left").withColumn("category", F.coalesce("category", F.lit("")))
    table = pivot.pivot_levels(rows, AD_COST_PIVOT)
    return table.select(
        "level", "category", "product_id", "month", F.col("units_sum").cast("bigint").alias("units"), F.col("revenue_sum").cast("decimal(18,2)").alias("revenue"),
        F.col("search_spend_sum").cast("double").alias("search_spend"), F.col("template_spend_sum").cast("double").alias("template_spend"),
        "ad_spend", "ad_share", "unit_ad_cost")


def ad_cost_share_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Where advertising eats the margin: ad spend against revenue, with subtotals."""
    return ad_cost_shares(load_facts(spark, folder), ads.load_search_ads(spark, folder), ads.load_template_ads(spark, folder), read_table(spark, folder, PRODUCTS))
