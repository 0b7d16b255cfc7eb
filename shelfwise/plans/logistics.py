"""Delivery cost: hours, tariffs, the fee waterfall and daily logistics.

A live order line's delivery fee is, in order of preference:

1. ``11 x units`` for a light, small product (flat fee);
2. the shipment's actual delivery charge from the ledger, when positive
   (a shipment's fee repeats on each of its lines);
3. the tariff estimate: ``base x coefficient + amount x percent / 100``,
   where ``base`` is the volume-bracket fee on or after the tariff boundary
   and ``46 + 10 x max(0, ceil(litres - 1))`` before it, and the coefficient
   and percent depend on the day's average delivery hours (clamped to
   29..61).

Everything is computed per product or per day first (volumes, brackets,
hours, shipment fees) and joined to lines on equality keys; only the rule
tables are broadcast, after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import dates, keys
from shelfwise.operators.broadcast import day_table
from shelfwise.operators.ranges import bracket_lookup
from shelfwise.plans.ledger import charge_totals, delivery_charges, load_accruals, shipment_fees, stored_accruals
from shelfwise.plans.orders import ORDER_KEY, live_lines, load_facts, ordered_between
from shelfwise.settings import DEFAULT, ReportSettings
from shelfwise.sources.tables import ACCRUAL_LINES, DELIVERY_HOURS, ORDER_LINES, PRODUCTS, TARIFF_RULES, read_table

LITRES = "decimal(18,2)"
FEE = "decimal(18,4)"
RATE = "decimal(12,6)"


# ------------------------------------------------------------------ hours

def sheet_hours(delivery_hours: DataFrame, zone: str = DEFAULT.hours_zone) -> DataFrame:
    """Average delivery hours per local day of the hours sheet (half even)."""
    day = dates.epoch_day(F.col("day_ms"), zone, "ms")
    return delivery_hours.groupBy(day.alias("day")).agg(
        F.bround(F.avg("hours"), 0).cast("bigint").alias("hours"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    )


def delivery_hours_from_sheet(spark: SparkSession, folder: str,
                              settings: ReportSettings = DEFAULT) -> DataFrame:
    """Average delivery hours per local day of the hours sheet."""
    return sheet_hours(read_table(spark, folder, DELIVERY_HOURS), settings.hours_zone)


def days_without_hours(spark: SparkSession, hours: DataFrame, days: Sequence[str]) -> DataFrame:
    """Report days that have no hours (a side output of the cost jobs)."""
    return day_table(spark, list(days), "day").join(hours.select("day"), "day", "left_anti")


def hour_multipliers(hours: DataFrame, tariff_rules: DataFrame,
                     settings: ReportSettings = DEFAULT) -> DataFrame:
    """Coefficient and percent of price for each day's clamped hours."""
    rules = tariff_rules.where(F.col("rule_kind") == "hours").select(
        F.col("low").cast("bigint").alias("clamped_hours"), "coefficient", "percent"
    )
    clamped = F.least(F.greatest(F.col("hours"), F.lit(settings.min_hours)), F.lit(settings.max_hours))
    return hours.select("day", "hours", clamped.cast("bigint").alias("clamped_hours")).join(
        rules, "clamped_hours", "left"
    ).select("day", "hours", "clamped_hours", "coefficient", "percent")


def delivery_hour_multiplier(spark: SparkSession, folder: str,
                             settings: ReportSettings = DEFAULT) -> DataFrame:
    """Tariff coefficient and percent per day of the hours sheet."""
    hours = sheet_hours(read_table(spark, folder, DELIVERY_HOURS), settings.hours_zone)
    return hour_multipliers(hours, read_table(spark, folder, TARIFF_RULES), settings)


# ------------------------------------------------------------------ volumes

def product_volumes(products: DataFrame) -> DataFrame:
    """Package volume in litres from millimetre dimensions (a null dimension
    counts 0), rounded half away from zero to 2 decimals."""
    dims = [F.coalesce(F.col(c), F.lit(0)).cast("decimal(20,0)") for c in ("depth_mm", "width_mm", "height_mm")]
    litres = F.round(dims[0] * dims[1] * dims[2] / F.lit(1_000_000), 2).cast(LITRES)
    return products.select("product_id", "offer_id", litres.alias("litres"))


def product_volume_load(spark: SparkSession, folder: str) -> DataFrame:
    """Package volume in litres per product."""
    return product_volumes(read_table(spark, folder, PRODUCTS))


def volume_brackets(tariff_rules: DataFrame) -> DataFrame:
    """The volume-bracket rows of the tariff rules."""
    return tariff_rules.where(F.col("rule_kind") == "volume").select(
        "position", "low", "high", F.col("fee").cast(FEE).alias("fee")
    )


def bracket_fees(products: DataFrame, tariff_rules: DataFrame) -> DataFrame:
    """Base fee of each product under the volume-bracket tariff."""
    vol = product_volumes(products).withColumn("v", F.greatest(F.col("litres"), F.lit(0).cast(LITRES)))
    return bracket_lookup(vol, "product_id", "v", volume_brackets(tariff_rules), ["fee"]).select(
        "product_id", "litres", "position", "fee"
    )


def volume_bracket_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-bracket base fee per product."""
    return bracket_fees(read_table(spark, folder, PRODUCTS), read_table(spark, folder, TARIFF_RULES))


# ------------------------------------------------------------------ lines

def tariff_litres(litres) -> F.Column:
    """Litres the tariff charges: null or 0 taken as 1, negative as 0."""
    c = F.col(litres) if isinstance(litres, str) else litres
    return (
        F.when(c.isNull() | (c == 0), F.lit(1).cast(LITRES))
        .when(c < 0, F.lit(0).cast(LITRES))
        .otherwise(c).cast(LITRES)
    )


def product_tariffs(products: DataFrame, tariff_rules: DataFrame) -> DataFrame:
    """Per product: tariff litres, new (bracket) and old (per-litre) base fee.

    Unknown products are charged as 1 litre; the row keyed by a null
    product id carries that fallback.
    """
    vol = product_volumes(products).select("product_id", "litres")
    vol = vol.withColumn("litres_t", tariff_litres("litres"))
    fallback = products.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("product_id"), F.lit(None).cast(LITRES).alias("litres"),
        F.lit(1).cast(LITRES).alias("litres_t"),
    )
    vol = vol.unionByName(fallback)
    distinct_l = vol.select(F.col("litres_t").alias("lk")).distinct()
    fees = bracket_lookup(distinct_l, "lk", "lk", volume_brackets(tariff_rules), ["fee"]).select(
        "lk", F.col("fee").alias("new_base")
    )
    old = (F.lit(46) + F.lit(10) * F.greatest(F.lit(0), F.ceil(F.col("litres_t") - 1))).cast(FEE)
    return vol.join(fees, F.col("litres_t") == F.col("lk"), "left").select(
        "product_id", "litres", "litres_t", F.col("new_base").cast(FEE).alias("new_base"),
        old.alias("old_base"),
    )


def estimate_lines(lines: DataFrame, products: DataFrame, tariff_rules: DataFrame,
                   multipliers: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Tariff estimate of each live line (null when its day has no hours)."""
    pt = product_tariffs(products, tariff_rules)
    known = pt.where(F.col("product_id").isNotNull())
    unknown = pt.where(F.col("product_id").isNull()).select(
        *[F.col(c).alias(f"u_{c}") for c in ("litres_t", "new_base", "old_base")]
    )
    boundary = F.to_date(F.lit(settings.tariff_boundary))
    df = (
        lines.join(known, "product_id", "left")
        .crossJoin(F.broadcast(unknown))
        .join(multipliers.select("day", "hours", "coefficient", "percent"), "day", "left")
    )
    is_known = F.col("litres_t").isNotNull()
    new_base = F.when(is_known, F.col("new_base")).otherwise(F.col("u_new_base"))
    old_base = F.when(is_known, F.col("old_base")).otherwise(F.col("u_old_base"))
    is_new = F.col("day") >= boundary
    base = F.when(is_new, new_base).otherwise(old_base).cast(FEE)
    raw = base * F.col("coefficient").cast(RATE) + F.col("amount") * F.col("percent").cast(RATE) / F.lit(100)
    return (
        df.withColumn("rule", F.when(is_new, F.lit("new")).otherwise(F.lit("old")))
        .withColumn("base", base)
        .withColumn("line_litres", F.when(is_known, F.col("litres_t")).otherwise(F.col("u_litres_t")))
        .withColumn("estimate", F.when(F.col("coefficient").isNotNull(), F.round(raw, 2)).cast("decimal(18,2)"))
        .drop("u_litres_t", "u_new_base", "u_old_base", "litres_t", "new_base", "old_base", "litres")
    )


def priced_lines(lines: DataFrame, products: DataFrame, stored_accruals: DataFrame,
                 tariff_rules: DataFrame, multipliers: DataFrame,
                 settings: ReportSettings = DEFAULT) -> DataFrame:
    """Live lines with their fee and its source: flat, actual or estimate."""
    est = estimate_lines(lines, products, tariff_rules, multipliers, settings)
    fees = shipment_fees(stored_accruals, settings).select("shipment_id", "actual_fee")
    flat = products.select("product_id", F.col("light_small"))
    df = est.join(fees, "shipment_id", "left").join(flat, "product_id", "left")
    is_flat = F.coalesce(F.col("light_small"), F.lit(False))
    has_actual = F.coalesce(F.col("actual_fee"), F.lit(0)) > 0
    fee = (
        F.when(is_flat, (F.col("units") * settings.flat_fee_per_unit).cast("decimal(18,2)"))
        .when(has_actual, F.col("actual_fee"))
        .otherwise(F.col("estimate"))
    ).cast("decimal(18,2)")
    source = F.when(is_flat, "flat").when(has_actual, "actual").otherwise("estimate")
    return df.withColumn("fee", fee).withColumn("source", source)


def _inputs(spark: SparkSession, folder: str, first: str, last: str, settings: ReportSettings,
            facts: DataFrame | None = None):
    facts = load_facts(spark, folder, first, last) if facts is None else facts
    lines = live_lines(facts, first, last, settings.cancelled_status)
    products = read_table(spark, folder, PRODUCTS)
    rules = read_table(spark, folder, TARIFF_RULES)
    hours = sheet_hours(read_table(spark, folder, DELIVERY_HOURS), settings.hours_zone)
    return lines, products, rules, hours


def _shipment_charges(spark: SparkSession, folder: str, first: str, last: str, settings: ReportSettings) -> DataFrame:
    """Stored delivery charges of the shipments ordered in [first, last].

    The shipment is part of a charge's key, so the ledger is cut to these
    shipments before its charges are de-duplicated.
    """
    shipments = ordered_between(read_table(spark, folder, ORDER_LINES), first, last).select("shipment_id").distinct()
    charges = delivery_charges(read_table(spark, folder, ACCRUAL_LINES), settings)
    return stored_accruals(charges.join(shipments, "shipment_id", "left_semi"))


def tariff_estimate(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Tariff estimate of each live order line of the logistics days."""
    lines, products, rules, hours = _inputs(spark, folder, settings.logistics_first,
                                            settings.logistics_last, settings)
    est = estimate_lines(lines, products, rules, hour_multipliers(hours, rules, settings), settings)
    return est.select(*ORDER_KEY, "day", "rule", "base", "estimate")


def fee_lines(spark: SparkSession, folder: str, first: str, last: str,
              settings: ReportSettings = DEFAULT, facts: DataFrame | None = None) -> DataFrame:
    """Live order lines of [first, last] with their fee and fee source."""
    lines, products, rules, hours = _inputs(spark, folder, first, last, settings, facts)
    return priced_lines(lines, products, _shipment_charges(spark, folder, first, last, settings), rules,
                        hour_multipliers(hours, rules, settings), settings)


def fee_waterfall(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Fee and fee source of each live order line of the logistics days."""
    return fee_lines(spark, folder, settings.logistics_first, settings.logistics_last, settings).select(
        *ORDER_KEY, "fee", "source"
    )


def order_line_enrichment(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT,
                          missing: Observation | None = None) -> DataFrame:
    """Day hours, product volume and shipment actual fee of each live line.

    The fee rules need hours: lines whose day has none are counted, and their
    days listed, in ``missing`` or in the observed metrics ``missing_hours``.
    """
    lines, products, rules, hours = _inputs(spark, folder, settings.logistics_first,
                                            settings.logistics_last, settings)
    vol = product_volumes(products).select("product_id", "litres")
    charges = _shipment_charges(spark, folder, settings.logistics_first, settings.logistics_last, settings)
    fees = shipment_fees(charges, settings).select("shipment_id", "actual_fee")
    return (
        lines.join(hours.select("day", "hours"), "day", "left")
        .join(vol, "product_id", "left")
        .join(fees, "shipment_id", "left")
        .observe(missing or "missing_hours", F.count_if(F.col("hours").isNull()).alias("lines"),
                 F.collect_set(F.when(F.col("hours").isNull(), F.col("day"))).alias("days"))
        .select(
            *ORDER_KEY, "hours",
            F.when(F.coalesce(F.col("litres"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("litres")).cast(LITRES).alias("litres"),
            F.coalesce(F.col("actual_fee"), F.lit(0)).cast("decimal(18,2)").alias("actual_fee"),
        )
    )


def daily_costs(priced: DataFrame) -> DataFrame:
    """Per (day, product): units, amount, average price, logistics and
    logistics per unit. A group with any unpriced line has null logistics."""
    agg = priced.groupBy("day", "product_id").agg(
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("amount").alias("amount"),
        F.sum("fee").alias("fee_sum"),
        F.count_if(F.col("fee").isNull()).alias("unpriced"),
    )
    logistics = F.when(F.col("unpriced") == 0, F.col("fee_sum"))

    def per_unit(c):
        return F.when(F.col("units") > 0, F.round(c / F.col("units"), 2)).otherwise(F.lit(0))

    return agg.select(
        "day", "product_id", "units",
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        per_unit(F.col("amount")).cast("decimal(18,2)").alias("avg_price"),
        logistics.cast("decimal(18,2)").alias("logistics"),
        F.when(logistics.isNotNull(), per_unit(logistics)).cast("decimal(18,2)").alias("avg_logistics"),
    )


def daily_logistics(spark: SparkSession, folder: str, first: str, last: str,
                    settings: ReportSettings = DEFAULT, facts: DataFrame | None = None) -> DataFrame:
    """Daily delivery cost; pass ``facts`` to share one order scan with
    other parts of a report."""
    return daily_costs(fee_lines(spark, folder, first, last, settings, facts))


def daily_logistics_cost(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT,
                         gaps_path: str | None = None) -> DataFrame:
    """Units, revenue, prices and delivery cost per day and product.

    Report days without delivery hours, whose cost may lack, are listed in a
    table at ``gaps_path`` if that is given.
    """
    if gaps_path:
        logistics_report_gaps(spark, folder, settings).write.mode("overwrite").parquet(gaps_path)
    return daily_logistics(spark, folder, settings.logistics_first, settings.logistics_last, settings)


def logistics_report_gaps(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Report days of the daily logistics cost that have no delivery hours."""
    hours = sheet_hours(read_table(spark, folder, DELIVERY_HOURS), settings.hours_zone)
    return days_without_hours(spark, hours, settings.logistics_days)


def logistics_cost_by_cluster_month(spark: SparkSession, folder: str,
                                    settings: ReportSettings = DEFAULT) -> DataFrame:
    """Delivery cost per cluster and month, split by fee source."""
    lines, products, rules, hours = _inputs(spark, folder, settings.logistics_first,
                                            settings.logistics_last, settings)
    lines = lines.withColumn("cluster_label", keys.cluster_label("cluster"))
    charges = _shipment_charges(spark, folder, settings.logistics_first, settings.logistics_last, settings)
    priced = priced_lines(lines, products, charges, rules,
                          hour_multipliers(hours, rules, settings), settings)
    priced = priced.withColumnRenamed("cluster", "cluster_raw").withColumnRenamed("cluster_label", "cluster")
    df = priced.withColumn("month", F.date_format("day", "yyyy-MM"))

    def part(src: str | None, name: str):
        v = F.col("fee") if src is None else F.when(F.col("source") == src, F.col("fee"))
        return F.coalesce(F.sum(v), F.lit(0)).cast("decimal(18,2)").alias(name)

    return df.groupBy("cluster", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        part(None, "fee_total"), part("flat", "flat_total"),
        part("actual", "actual_total"), part("estimate", "estimate_total"),
    )


def charges_vs_orders_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger charges next to order units per (day, product), both sides'
    date and id spellings normalised before the join."""
    left = charge_totals(load_accruals(spark, folder))
    right = (
        load_facts(spark, folder)
        .withColumn("product_id", keys.product_key("product_id"))
        .groupBy("day", "product_id")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    )
    return left.join(right, ["day", "product_id"], "inner").select("day", "product_id", "charges", "units")

