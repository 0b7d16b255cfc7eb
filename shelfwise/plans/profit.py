"""Daily profit per product: unit economics, attribution, totals and margins.

The report grain is (day, product) over every catalogue product and report
day. Facts are aggregated to that grain before they meet the spine: daily
logistics (units, amount, prices, delivery cost), the ad roll-up and the
purchase plan (days of cover and velocity). Money is exact decimal
arithmetic rounded half away from zero (``r2``, ``r4``):

    selling_cost  = r2(avg_price * commission + fixed_fee + avg_logistics)
    gross         = r2(avg_price - landed_cost - selling_cost)
    template_cost = r2(template_spend / units)
    search_cost   = r2((search_spend + search_spend_cpc) / units)
    profit        = r2(gross - template_cost - search_cost)
    total_x       = r2(x * units);  payout = r2(amount - selling - ads)
    gross_margin  = r4(gross / avg_price);  net_margin = r4(total_profit / amount)

Ratios are 0 unless their denominator is positive. Ad spend on a day without
units is not part of the totals (it is visible in the ad roll-up).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.broadcast import day_table
from shelfwise.plans import ads, inventory, logistics
from shelfwise.plans.orders import load_facts
from shelfwise.settings import DEFAULT, ReportSettings
from shelfwise.sources.tables import OWN_STOCK, PRODUCTS, STOCK_SNAPSHOTS, read_table

M = "decimal(18,2)"
R = "decimal(18,4)"

REPORT_COLUMNS = [
    "category", "name", "offer_id", "product_id", "day", "list_price", "landed_cost", "avg_price",
    "selling_cost", "gross", "template_cost", "search_cost", "profit", "units", "template_units",
    "search_units", "organic_units", "cover_overseas", "cover_express", "implied_stock", "amount",
    "total_goods_cost", "total_selling_cost", "total_template_cost", "total_search_cost",
    "total_profit", "payout", "organic_share", "template_share", "search_share", "gross_margin",
    "net_margin",
]


def _d(c: str, dtype: str = "decimal(28,6)") -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype)


def _ratio(num: Column, den: Column, places: int, dtype: str) -> Column:
    """round(num / den) half away from zero, 0 unless den > 0.

    Operands are cast to narrow decimals first so that Spark keeps at least
    14 fraction digits in the quotient and the final rounding is exact.
    """
    q = num.cast("decimal(24,6)") / den.cast("decimal(20,4)")
    return F.when(den > 0, F.round(q, places)).otherwise(F.lit(0)).cast(dtype)


def _per_unit(num: Column) -> Column:
    return _ratio(num, F.col("units"), 2, M)


def profit_inputs(spark: SparkSession, products: DataFrame, daily: DataFrame, rollup: DataFrame,
                  plan: DataFrame | None, days: Sequence[str]) -> DataFrame:
    """The (day, product) spine with every fact attached; missing facts 0."""
    spine = products.select(
        "product_id", "offer_id", "category", "name", "list_price", "landed_cost",
        "commission_rate", "fixed_fee",
    ).crossJoin(day_table(spark, list(days), "day"))
    df = spine.join(daily.select("day", "product_id", "units", "amount", "avg_price", "avg_logistics"),
                    ["day", "product_id"], "left")
    df = df.join(rollup, ["day", "product_id"], "left")
    if plan is not None:
        df = df.join(
            plan.select(F.col("report_date").alias("day"), "product_id", "cover_3", "cover_4",
                        F.col("velocity").alias("plan_velocity")),
            ["day", "product_id"], "left",
        )
    return df.fillna(0, subset=["units"])


def with_unit_economics(df: DataFrame) -> DataFrame:
    """Adds selling cost, gross, ad costs and profit per unit."""
    avg_price = _d("avg_price", M)
    selling = F.round(avg_price * _d("commission_rate", "decimal(12,6)") + _d("fixed_fee", "decimal(18,4)")
                      + _d("avg_logistics", M), 2).cast(M)
    first = df.withColumns({
        "selling_cost": selling,
        "template_cost": _per_unit(_d("mb_money_spent")),
        "search_cost": _per_unit(_d("op_money_spent") + _d("op_money_spent_cpc")),
    })
    gross = F.round(avg_price - _d("landed_cost", "decimal(18,4)") - F.col("selling_cost"), 2).cast(M)
    second = first.withColumn("gross", gross)
    profit_ = F.round(F.col("gross") - F.col("template_cost") - F.col("search_cost"), 2).cast(M)
    return second.withColumn("profit", profit_)


def with_attribution(df: DataFrame) -> DataFrame:
    """Adds template, search and organic units and their shares."""
    units = F.col("units")

    def share(x: str) -> Column:
        return _ratio(F.col(x) * 100, units, 2, M)

    first = df.withColumns({
        "template_units": (F.floor(_d("mb_orders")) + F.floor(_d("mb_models"))).cast("bigint"),
        "search_units": F.floor(_d("op_orders")).cast("bigint"),
    })
    second = first.withColumn(
        "organic_units", (units - F.col("template_units") - F.col("search_units")).cast("bigint"))
    return second.withColumns({n: share(n.replace("_share", "_units"))
                               for n in ("template_share", "search_share", "organic_share")})


def with_totals(df: DataFrame) -> DataFrame:
    """Adds totals, payout, margins and implied stock."""
    units = F.col("units").cast("decimal(20,0)")

    def total(x) -> Column:
        c = F.col(x) if isinstance(x, str) else x
        return F.round(c * units, 2).cast(M)

    amount = _d("amount", M)
    first = df.withColumns({
        "total_goods_cost": total(_d("landed_cost")),
        "total_selling_cost": total("selling_cost"),
        "total_template_cost": total("template_cost"),
        "total_search_cost": total("search_cost"),
        "total_profit": total("profit"),
        "gross_margin": _ratio(F.col("gross"), _d("avg_price", M), 4, R),
        "implied_stock": (F.coalesce(F.col("cover_4"), F.lit(0))
                          * F.coalesce(F.col("plan_velocity"), F.lit(0))).cast("bigint"),
    })
    return first.withColumns({
        "payout": F.round(amount - F.col("total_selling_cost") - F.col("total_template_cost")
                          - F.col("total_search_cost"), 2).cast(M),
        "net_margin": _ratio(F.col("total_profit"), amount, 4, R),
    })


def _facts(spark: SparkSession, folder: str, settings: ReportSettings, with_plan: bool):
    days = settings.report_days
    products = read_table(spark, folder, PRODUCTS)
    facts = load_facts(spark, folder, days[0], days[-1], max(settings.windows))
    daily = logistics.daily_logistics(spark, folder, days[0], days[-1], settings, facts)
    rollup = ads.ad_rollup(ads.load_search_ads(spark, folder), ads.load_template_ads(spark, folder),
                           days[0], days[-1], settings)
    plan = None
    if with_plan:
        plan = inventory.plan(
            spark, facts, products, read_table(spark, folder, STOCK_SNAPSHOTS),
            read_table(spark, folder, OWN_STOCK), days, settings,
        )
    return profit_inputs(spark, products, daily, rollup, plan, days)


def unit_economics(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Costs and profit per unit for every product and report day."""
    df = with_unit_economics(_facts(spark, folder, settings, with_plan=False))
    return df.select("day", "product_id", "selling_cost", "gross", "template_cost", "search_cost", "profit")


def sales_attribution(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Units split into template-ad, search-ad and organic."""
    df = with_attribution(_facts(spark, folder, settings, with_plan=False))
    return df.select("day", "product_id", F.col("units").cast("bigint").alias("units"), "template_units",
                     "search_units", "organic_units", "template_share", "search_share", "organic_share")


def daily_margins(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Totals, payout and margins for every product and report day."""
    df = with_totals(with_unit_economics(_facts(spark, folder, settings, with_plan=True)))
    return df.select("day", "product_id", "total_goods_cost", "total_selling_cost", "total_template_cost",
                     "total_search_cost", "total_profit", "payout", "gross_margin", "net_margin",
                     "implied_stock")


def profit_report(spark: SparkSession, products: DataFrame, daily: DataFrame, rollup: DataFrame,
                  plan: DataFrame, days: Sequence[str]) -> DataFrame:
    """The 32-column daily profit report. ``plan`` is the purchase plan of
    the same days (it supplies days of cover and velocity)."""
    df = profit_inputs(spark, products, daily, rollup, plan, days)
    df = with_totals(with_attribution(with_unit_economics(df)))
    return df.select(
        "category", "name", "offer_id", "product_id", "day",
        F.coalesce(F.col("list_price"), F.lit(0)).cast(M).alias("list_price"),
        F.coalesce(F.col("landed_cost"), F.lit(0)).cast(M).alias("landed_cost"),
        F.coalesce(F.col("avg_price"), F.lit(0)).cast(M).alias("avg_price"),
        "selling_cost", "gross", "template_cost", "search_cost", "profit",
        F.col("units").cast("bigint").alias("units"), "template_units", "search_units", "organic_units",
        F.coalesce(F.col("cover_3"), F.lit(0)).cast("bigint").alias("cover_overseas"),
        F.coalesce(F.col("cover_4"), F.lit(0)).cast("bigint").alias("cover_express"),
        "implied_stock",
        F.coalesce(F.col("amount"), F.lit(0)).cast(M).alias("amount"),
        "total_goods_cost", "total_selling_cost", "total_template_cost", "total_search_cost",
        "total_profit", "payout", "organic_share", "template_share", "search_share",
        "gross_margin", "net_margin",
    )


def daily_profit_report(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The 32-column daily profit report."""
    days = settings.report_days
    products = read_table(spark, folder, PRODUCTS)
    facts = load_facts(spark, folder, days[0], days[-1], max(settings.windows))
    daily = logistics.daily_logistics(spark, folder, days[0], days[-1], settings, facts)
    rollup = ads.ad_rollup(ads.load_search_ads(spark, folder), ads.load_template_ads(spark, folder),
                           days[0], days[-1], settings)
    plan = inventory.plan(
        spark, facts, products, read_table(spark, folder, STOCK_SNAPSHOTS),
        read_table(spark, folder, OWN_STOCK), days, settings,
    )
    return profit_report(spark, products, daily, rollup, plan, days)
