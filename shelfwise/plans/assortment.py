"""Which products matter, and which sell together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import numbers
from shelfwise.operators.running import total_before
from shelfwise.plans.orders import is_live, load_facts

#: A basket with more products is paired in slices of about so many.
BASKET_SLICE = 500


def classify_products(facts: DataFrame, first: str, last: str) -> DataFrame:
    """Revenue class and steadiness class of every product with a live line.

    Products are A as long as those before them, by revenue, bring less than 80%
    of it, B below 95%, then C. The variation of a product's weekly units, their
    standard deviation over their mean, makes it X up to 0.5, Y up to 1, else Z.
    The range [first, last] must be whole weeks.
    """
    weeks = ((dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days + 1) // 7
    lines = facts.where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))) & is_live())
    week = F.floor(F.date_diff("day", F.to_date(F.lit(first))) / 7)
    weekly = lines.groupBy("product_id", week.alias("week")).agg(
        F.sum(numbers.plain_decimal("amount")).alias("revenue"), F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(18,0)").alias("units"))
    products = weekly.groupBy("product_id").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    ranked = total_before(products, [F.col("revenue").desc(), F.col("product_id")], "revenue", "before")
    total = ranked.agg(F.sum("revenue").cast("double").alias("total"))
    share = F.coalesce(F.try_divide(F.col("before").cast("double"), F.col("total")), F.lit(0.0))
    # weeks without sales count: they add nothing to either sum
    spread = F.sqrt((weeks * F.col("squares") - F.col("units") * F.col("units")).cast("double"))
    return ranked.crossJoin(F.broadcast(total)).select(
        "product_id", "revenue", share.alias("share_before"), F.try_divide(spread, F.col("units").cast("double")).alias("variation")).select(
        "product_id", "revenue", "share_before", F.when(F.col("share_before") < 0.80, "A").when(F.col("share_before") < 0.95, "B").otherwise("C").alias("value_class"),
        "variation", F.when(F.col("variation") <= 0.5, "X").when(F.col("variation") <= 1, "Y").otherwise("Z").alias("demand_class"))


def product_classes(spark: SparkSession, folder: str, first: str = "2025-03-03", last: str = "2025-09-28") -> DataFrame:
    """Revenue class (A, B, C) and steadiness class (X, Y, Z) of every product sold in 30 weeks."""
    return classify_products(load_facts(spark, folder, first, last), first, last)


def bought_together(facts: DataFrame, basket_slice: int = BASKET_SLICE) -> DataFrame:
    """Orders per pair of products, and how far they exceed what chance would give.

    A product counts once per order. Orders meet themselves by a join on their
    id; one with very many products is cut into slices, and each pair of slices
    is a group of its own, so that many tasks share its pairs.
    """
    baskets = facts.where(is_live()).select("order_id", "product_id").distinct()
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("size"))
    orders = sizes.agg(F.count("*").alias("orders"))
    slices = F.ceil(F.col("size") / basket_slice).cast("int")
    own = F.pmod(F.xxhash64("product_id"), F.col("slices")).cast("int")
    shared = baskets.join(sizes.where("size > 1"), "order_id").withColumn("slices", slices)
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    left = shared.select("order_id", F.col("product_id").alias("product_a"), own.alias("row"), every.alias("column"))
    right = shared.select("order_id", F.col("product_id").alias("product_b"), own.alias("column"), every.alias("row"))
    pairs = left.join(right, ["order_id", "row", "column"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    each = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = pairs.join(each.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
    pairs = pairs.join(each.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
    lift = F.col("orders_together").cast("double") * F.col("orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(orders)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """How often each two products are bought in one order, against chance."""
    return bought_together(load_facts(spark, folder))
