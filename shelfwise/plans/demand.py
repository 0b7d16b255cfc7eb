"""Demand: trailing window sums, velocity, peak day and daily summaries.

All demand jobs start from order facts reduced to one unit total per
(product, day). The hot product that holds a large share of all lines thus
costs one row per day after the map-side partial aggregate, and the window
fold that follows works on days, not lines.

Velocity (units a day) is the self-weighted mean of the three highest
window rates ``sum_w / w``: sum of ``trunc(rate * rate / T)`` over the top
three, ``T`` their sum. A fixed-weight variant and an untruncated variant
are offered as well.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import keys, numbers
from shelfwise.operators.windows import (
    adaptive_velocity,
    with_adaptive_velocity,
    daily_totals,
    fixed_weight_velocity,
    top_rates,
    trailing_sums,
)
from shelfwise.plans.orders import load_facts
from shelfwise.settings import DEFAULT, ReportSettings, day_range

FIXED_WEIGHTS = (0.4, 0.3, 0.15, 0.1, 0.05)


def _span(targets: Sequence[str], widest: int) -> tuple[str, str]:
    first = min(dt.date.fromisoformat(t) for t in targets) - dt.timedelta(days=widest - 1)
    return first.isoformat(), max(targets)


def summarize(spark: SparkSession, facts: DataFrame, targets: Sequence[str] | DataFrame,
              group: Sequence[str] = ("product_id",),
              settings: ReportSettings = DEFAULT, with_peak: bool = True) -> DataFrame:
    """Demand summary per (target_date, group) for any number of target dates.

    The order facts are scanned once; days outside the widest window of
    every target are pruned before the daily aggregate.
    """
    if isinstance(targets, DataFrame):
        daily = daily_totals(facts, list(group))
    else:
        first, last = _span(targets, max(settings.windows))
        daily = daily_totals(facts, list(group), first=first, last=last)
    sums = trailing_sums(
        spark, daily, list(group), targets, settings.windows,
        peak_days=settings.peak_days if with_peak else None,
    )
    out = with_adaptive_velocity(sums, settings.windows, settings.top_k)
    cols = ["target_date", *group] + [f"sum_{w}" for w in settings.windows] + ["velocity"]
    if with_peak:
        cols.append(f"peak_{settings.peak_days}")
    return out.select(*cols)


def demand_summary(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Window sums, velocity and 28-day peak per product at the target date."""
    facts = load_facts(spark, folder, *_span([settings.target_date], max(settings.windows)))
    return summarize(spark, facts, [settings.target_date], settings=settings)


def trailing_windows_many_dates(spark: SparkSession, folder: str, first: str = "2025-09-01",
                                last: str = "2025-09-30",
                                settings: ReportSettings = DEFAULT) -> DataFrame:
    """The demand summary for every day of a range, from one order scan."""
    facts = load_facts(spark, folder, first, last, max(settings.windows))
    return summarize(spark, facts, day_range(first, last), settings=settings)


def cluster_demand(spark: SparkSession, facts: DataFrame, targets: Sequence[str],
                   settings: ReportSettings = DEFAULT) -> DataFrame:
    """Demand per (product, delivery cluster), without the peak."""
    f = facts.withColumn("cluster", keys.cluster_key("cluster"))
    return summarize(spark, f, targets, group=("product_id", "cluster"),
                     settings=settings, with_peak=False)


def cluster_demand_summary(spark: SparkSession, folder: str,
                           settings: ReportSettings = DEFAULT) -> DataFrame:
    """Window sums and velocity per product and delivery cluster."""
    facts = load_facts(spark, folder, *_span([settings.target_date], max(settings.windows)))
    return cluster_demand(spark, facts, [settings.target_date], settings)


def order_window_sums(spark: SparkSession, folder: str, target: str = "2025-07-31",
                      settings: ReportSettings = DEFAULT) -> DataFrame:
    """Window sums per offer code (trimmed, upper case) for one target day."""
    first, last = _span([target], max(settings.windows))
    facts = load_facts(spark, folder, first, last).withColumn("offer_id", F.upper(F.trim("offer_id")))
    daily = daily_totals(facts, ["offer_id"], first=first, last=last)
    sums = trailing_sums(spark, daily, ["offer_id"], [target], settings.windows)
    return sums.select("offer_id", *[f"sum_{w}" for w in settings.windows])


def peak_daily_sales(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Largest one-day unit total in the last 28 days and the earliest day
    reaching it."""
    t = settings.target_date
    first, last = _span([t], settings.peak_days)
    daily = daily_totals(load_facts(spark, folder, first, last), ["product_id"], first=first, last=last)
    peak = trailing_sums(spark, daily, ["product_id"], [t], [settings.peak_days],
                         peak_days=settings.peak_days)
    return peak.select("product_id", F.col(f"peak_{settings.peak_days}").alias("peak_28"), "peak_day")


def best_peak_product(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The single product with the highest peak (ties: smallest product id).

    A top-1 over the per-product peaks, which Spark runs as a distributed
    take-ordered.
    """
    peaks = peak_daily_sales(spark, folder, settings)
    return peaks.orderBy(F.col("peak_28").desc(), F.col("product_id").asc()).limit(1).select(
        "product_id", "peak_28"
    )


def _target_sums(spark, folder, settings) -> DataFrame:
    return demand_summary(spark, folder, settings)


def fixed_weight(spark: SparkSession, folder: str, weights: Sequence[float] = FIXED_WEIGHTS,
                 settings: ReportSettings = DEFAULT) -> DataFrame:
    """Fixed-weight velocity per product."""
    s = _target_sums(spark, folder, settings)
    return s.select("product_id", fixed_weight_velocity(settings.windows, weights).alias("velocity"))


def adaptive(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Adaptive velocity per product, with and without truncated terms."""
    s = _target_sums(spark, folder, settings)
    return s.select(
        "product_id",
        adaptive_velocity(settings.windows, settings.top_k, truncate=True).alias("velocity"),
        adaptive_velocity(settings.windows, settings.top_k, truncate=False).alias("velocity_exact"),
    )


def top_window_rates(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The highest window rates per product, descending."""
    s = _target_sums(spark, folder, settings)
    return s.select("product_id", top_rates(settings.windows, settings.top_k).alias("top_rates"))


def daily_summary(facts: DataFrame, first: str, last: str) -> DataFrame:
    """Per (day, product): units, sum of unit prices, plain mean price, lines.

    The mean is unweighted by units, as the order summary reports it;
    unreadable prices count 0. Cancelled lines are included.
    """
    f = facts.where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
    price = F.coalesce(numbers.comma_decimal("unit_price"), F.lit(0).cast("decimal(18,2)"))
    agg = f.groupBy("day", "product_id").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.sum(price).alias("price_sum"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    return agg.select(
        "day", "product_id", "units",
        F.round("price_sum", 2).cast("decimal(18,2)").alias("price_sum"),
        F.round(F.col("price_sum") / F.col("lines"), 2).cast("decimal(18,2)").alias("price_mean"),
        "lines",
    )


def daily_order_summary(spark: SparkSession, folder: str, first: str = "2025-09-01",
                        last: str = "2025-09-15") -> DataFrame:
    """Units, price sum and plain mean price per order day and product."""
    return daily_summary(load_facts(spark, folder, first, last), first, last)
