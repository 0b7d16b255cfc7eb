"""Learned demand and ad response, and a replenishment simulation.

* ``demand_forecast``: each product's daily demand for the next days is a mean
  of its daily units over the whole history that weighs recent days more, or the
  rule-based velocity where that did better in the last month.
* ``ad_spend_sales_response``: per product, a least-squares line of daily units
  on daily ad spend from one pass of sums: the intercept estimates organic units
  per day, the slope units per rouble of spend.
* ``replenishment_schedule``: day-by-day stock per product and cluster, supplied
  from the seller's own stock and purchases. Products are independent, so the
  work spreads over all partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import simulation
from shelfwise.operators.broadcast import day_table
from shelfwise.plans import ads, demand
from shelfwise.plans.demand import cluster_demand
from shelfwise.plans.inventory import cluster_names, cluster_stock, own_by_snapshot
from shelfwise.operators.snapshots import latest_on_or_before
from shelfwise.plans.orders import load_facts
from shelfwise.settings import DEFAULT, ReportSettings, day_range
from shelfwise.sources.tables import CLUSTER_TREE, OWN_STOCK, PRODUCTS, STOCK_SNAPSHOTS, read_table


# The simulation helper only needs the standard library and pandas; it is
# shipped to the Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(simulation)


def _shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


def dense_daily_units(spark: SparkSession, facts: DataFrame, products: DataFrame,
                      first: str, last: str) -> DataFrame:
    """Units per (product, day) for every product and day in [first, last],
    0 where nothing sold."""
    lo, hi = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    daily = facts.where(F.col("day").between(lo, hi)).groupBy("product_id", "day").agg(
        F.sum("units").alias("units"))
    spine = products.crossJoin(day_table(spark, day_range(first, last), "day"))
    return spine.join(daily, ["product_id", "day"], "left").fillna(0, subset=["units"])


def faded_level(facts: DataFrame, end: str, half_life: int = 28) -> DataFrame:
    """product_id, ``level`` and ``newest`` (age of the last line in days) at ``end``.

    The level is the mean of the product's daily units since its first line,
    days without sales included, with weights that halve every ``half_life``
    days. Returned units never bring it below 0.
    """
    last = F.to_date(F.lit(end))
    fade = 0.5 ** (1 / half_life)
    age = F.date_diff(last, F.col("day"))
    sums = facts.where(F.col("day") <= last).groupBy("product_id").agg(
        F.sum(F.coalesce("units", F.lit(0)) * F.pow(F.lit(fade), age)).alias("faded"),
        F.max(age).alias("oldest"), F.min(age).alias("newest"))
    weight = (1 - F.pow(F.lit(fade), F.col("oldest") + 1)) / (1 - fade)
    return sums.select("product_id", F.greatest(F.col("faded") / weight, F.lit(0.0)).alias("level"), "newest")


def level_forecast(spark: SparkSession, facts: DataFrame, train_end: str, horizon: int = 30,
                   half_life: int = 28, active_days: int = 90) -> DataFrame:
    """Forecast units per day for ``horizon`` days after ``train_end`` for
    every product sold in the ``active_days`` up to it.

    A product takes its faded level or its velocity, as the demand summary has
    it: the one that, taken ``horizon`` days earlier, came closer to its daily
    units since. Single bulk orders spoil the one or the other.
    """
    earlier = _shift(train_end, -horizon)
    velocity = demand.summarize(spark, facts, [earlier, train_end], with_peak=False).groupBy("product_id").agg(
        *[F.max(F.when(F.col("target_date") == F.to_date(F.lit(d)), F.col("velocity"))).cast("double").alias(n)
          for n, d in (("old_velocity", earlier), ("velocity", train_end))])
    levels = faded_level(facts, train_end, half_life).where(F.col("newest") < active_days).join(
        faded_level(facts, earlier, half_life).select("product_id", F.col("level").alias("old_level")), "product_id", "left")
    since = demand.daily_totals(facts, ["product_id"], first=_shift(earlier, 1), last=train_end)
    levels = levels.join(velocity, "product_id", "left").fillna(0.0)
    daily = since.select("product_id", F.coalesce("units", F.lit(0)).cast("double").alias("units"))

    def error(name: str):
        """The sum of daily errors; days without sales have no row and add the forecast itself."""
        return F.sum(F.abs(F.col("units") - F.col(name)) - F.col(name)).alias(f"{name}_error")

    errors = daily.join(levels, "product_id").groupBy("product_id").agg(error("old_level"), error("old_velocity"))
    levels = levels.join(errors, "product_id", "left").fillna(0.0)
    steadier = (F.col("old_velocity_error") + horizon * F.col("old_velocity")) < (F.col("old_level_error") + horizon * F.col("old_level"))
    level = levels.select("product_id", F.greatest(F.when(steadier, F.col("velocity")).otherwise(F.col("level")), F.lit(0.0)).alias("forecast_units"))
    future = day_table(spark, day_range(_shift(train_end, 1), _shift(train_end, horizon)), "day")
    return level.crossJoin(future).select("product_id", "day", "forecast_units")


def demand_forecast(spark: SparkSession, folder: str, train_end: str = "2025-08-31",
                    horizon: int = 30) -> DataFrame:
    """Daily demand forecast per product for the days after the training end."""
    return level_forecast(spark, load_facts(spark, folder), train_end, horizon)


def spend_response(facts: DataFrame, search: DataFrame, template: DataFrame,
                   settings: ReportSettings = DEFAULT) -> DataFrame:
    """Least-squares response of daily units to daily ad spend per product.

    It covers every day from the product's first sale or ad to the last day of
    the data. Days with neither only add to the number of days, so that they
    need no rows of their own."""
    units = facts.groupBy("day", "product_id").agg(F.sum("units").cast("double").alias("units"))
    s = search.groupBy("day", F.col("sku").alias("product_id")).agg(
        (F.sum("money_spent") + F.sum("money_spent_cpc")).alias("s"))
    t = ads.exclude_values(template, "campaign_id", settings.blocked_campaigns).groupBy(
        "day", F.col("sku").alias("product_id")).agg(F.sum("money_spent").alias("t"))
    spend = s.join(t, ["day", "product_id"], "full").select(
        "day", "product_id", (F.coalesce("s", F.lit(0)) + F.coalesce("t", F.lit(0))).cast("double").alias("spend"))
    active = units.join(spend, ["day", "product_id"], "full").fillna(0.0, subset=["units", "spend"])
    last = active.agg(F.max("day").alias("last_day"))
    x, y = F.col("spend"), F.col("units")
    sums = active.groupBy("product_id").agg(
        F.min("day").alias("first_day"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"), F.sum(y * y).alias("yy"))
    sums = sums.crossJoin(F.broadcast(last)).withColumn("days", (F.date_diff("last_day", "first_day") + 1).cast("bigint"))
    n = F.col("days")
    sums = sums.select("product_id", "days", (F.col("x") / n).alias("mean_spend"), (F.col("y") / n).alias("mean_units"),
                       (F.col("xx") / n - F.pow(F.col("x") / n, 2)).alias("vx"),
                       (F.col("yy") / n - F.pow(F.col("y") / n, 2)).alias("vy"),
                       (F.col("xy") / n - F.col("x") * F.col("y") / n / n).alias("cov"))
    slope = F.when(F.col("vx") > 1e-9, F.col("cov") / F.col("vx")).otherwise(0.0)
    fit = F.when((F.col("vx") > 1e-9) & (F.col("vy") > 1e-9), F.pow("cov", F.lit(2)) / F.col("vx") / F.col("vy")).otherwise(0.0)
    return sums.select(
        "product_id", "days", "mean_spend", "mean_units",
        (F.col("mean_units") - slope * F.col("mean_spend")).alias("organic_units_per_day"),
        slope.alias("units_per_rouble"), fit.alias("r2"))


def ad_spend_sales_response(spark: SparkSession, folder: str) -> DataFrame:
    """Organic units per day and units per rouble of ad spend per product."""
    return spend_response(load_facts(spark, folder), ads.load_search_ads(spark, folder),
                          ads.load_template_ads(spark, folder))


def replenishment_schedule(spark: SparkSession, facts: DataFrame, products: DataFrame,
                           stock_snapshots: DataFrame, own_stock: DataFrame, cluster_tree: DataFrame,
                           as_of: str, horizon: int = 60, transfer_days: int = 7,
                           settings: ReportSettings = DEFAULT) -> DataFrame:
    """Daily stock, arrivals, demand and transfers per product and cluster for
    ``horizon`` days after ``as_of``, with the product's own stock and purchases.

    Own stock abroad and at home can be moved at once; what is still on its way
    to the seller arrives after ``settings.transit_days``, as new purchases do.
    """
    demand = cluster_demand(spark, facts, [as_of], settings).select(
        "product_id", F.col("cluster").alias("cluster_key"), "velocity")
    stock = cluster_stock(stock_snapshots, cluster_tree, as_of)
    own = own_by_snapshot(latest_on_or_before(own_stock, as_of), settings).select(
        "product_id", (F.col("overseas") + F.col("local")).alias("own_ready"),
        (F.col("express") + F.col("fast") + F.col("slow") + F.col("purchased")).alias("own_coming"))
    spine = products.select("product_id").distinct().crossJoin(cluster_names(cluster_tree)).withColumn(
        "cluster_key", F.upper("cluster"))
    numbers = ["velocity", "fbo_available", "fbo_inbound", "safety_days"]
    lines = spine.join(demand, ["product_id", "cluster_key"], "left").join(stock, ["product_id", "cluster"], "left")
    lines = lines.select("product_id", "cluster", *[F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("bigint").alias(c) for c in numbers])
    # one row per product: its clusters share its own stock, and their number is that of the cluster tree
    inputs = lines.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("cluster", *numbers))).alias("c"))
    inputs = inputs.select("product_id", *[F.col(f"c.{c}").alias(c) for c in ("cluster", *numbers)])
    inputs = inputs.join(own, "product_id", "left").fillna(0, subset=["own_ready", "own_coming"])
    start = dt.date.fromisoformat(as_of) + dt.timedelta(days=1)
    run, purchase_days = simulation.supply_clusters, settings.transit_days
    return inputs.mapInPandas(lambda parts: run(parts, start, horizon, transfer_days, purchase_days), simulation.SCHEMA)


def replenishment_schedule_simulation(spark: SparkSession, folder: str,
                                      settings: ReportSettings = DEFAULT) -> DataFrame:
    """Day-by-day stock, transfers and purchases per product and cluster."""
    day = settings.target_date
    tables = [read_table(spark, folder, t) for t in (PRODUCTS, STOCK_SNAPSHOTS, OWN_STOCK, CLUSTER_TREE)]
    return replenishment_schedule(spark, load_facts(spark, folder, day, day, max(settings.windows)), *tables, day, settings=settings)
