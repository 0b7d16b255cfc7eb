"""Fast dashboard figures over the whole order history.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary): each task builds
a fixed-size sketch, so a day or product with a huge number of lines costs
no more shuffle than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import numbers
from shelfwise.plans.orders import is_live, load_facts

# Relative standard deviation of the distinct-count sketch; 5% error is
# about five standard deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def distinct_per_day(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct orders and products per order day."""
    return facts.groupBy("day").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("orders_approx"),
        F.approx_count_distinct("product_id", rsd).cast("bigint").alias("products_approx"),
    )


def daily_distinct_orders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct orders and products per order day."""
    return distinct_per_day(load_facts(spark, folder))


def amount_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of live line amounts."""
    live = facts.where(is_live("status")).withColumn(
        "amount_value", numbers.plain_decimal("amount").cast("double")
    ).where(F.col("amount_value").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount_value", [0.5, 0.9], accuracy)
    return live.groupBy("product_id").agg(q.alias("q"), F.count(F.lit(1)).cast("bigint").alias("lines")).select(
        "product_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "lines"
    )


def order_value_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per product."""
    return amount_quantiles(load_facts(spark, folder))


# Order statuses as the order export writes them (Chinese labels) and the
# names used for the status columns.
STATUSES = {
    "delivered": "已送达",
    "in_transit": "运输中",
    "awaiting": "等待发货",
    "cancelled": "已取消",
    "returned": "已退回",
}


def status_mix(facts: DataFrame) -> DataFrame:
    """Lines per status and the return rate per (product, month).

    return_rate = returned / (delivered + returned), 0 when neither; a line
    counts under its trimmed status, unknown or null statuses only in
    ``lines``. One conditional aggregate, partially combined per task.
    """
    status = F.trim("status")
    counts = [F.count_if(status == label).cast("bigint").alias(name) for name, label in STATUSES.items()]
    agg = facts.groupBy("product_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"), *counts)
    settled = F.col("delivered") + F.col("returned")
    return agg.withColumn("return_rate", numbers.safe_ratio(F.col("returned").cast("double"), settled))


def order_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per status and the return rate per product and month."""
    return status_mix(load_facts(spark, folder))
