"""Inventory planning: stock tiers, days of cover, purchase and cluster plans.

Stock comes in eight ordered tiers: marketplace stock available and inbound
(``stock_snapshots``), then the seller's own stock overseas, in transit by
express, fast and slow channel, local and purchased (``own_stock``). Days
of cover accumulate whole days tier by tier at the current velocity:

    cover_i = sum for j <= i of trunc(units_j / v)     (0 when v = 0)
    promotable  = max(0, cover_8 - safety) * v
    purchase    = max(0, peak_28 * 15 + (safety - cover_8) * v + v * 20)
    cover_after = trunc(purchase / v + cover_8)
    stock_value = trunc(r2((t1 + t2 + t3) * r2(landed) / 11.5)
                        + r2((t4 + ... + t8) * r2(purchase_cost)))

Stock tables are aggregated to (snapshot date, product) before they meet the
product x date spine; the spine itself is products x report dates, both
small, so every join here is on pre-aggregated data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import keys
from shelfwise.operators.broadcast import calendar_days, day_table
from shelfwise.operators.snapshots import latest_on_or_before, snapshot_for_days
from shelfwise.plans.demand import cluster_demand, summarize
from shelfwise.plans.orders import load_facts
from shelfwise.settings import DEFAULT, ReportSettings
from shelfwise.sources.tables import (
    CLUSTER_TREE, OWN_STOCK, PRODUCTS, STOCK_SNAPSHOTS, read_table,
)

TIERS = ["fbo_available", "fbo_inbound", "overseas", "express", "fast", "slow", "local", "purchased"]
LANDED_TIERS = TIERS[:3]
PURCHASE_TIERS = TIERS[3:]


# ------------------------------------------------------------ cluster lookup

def cluster_lookup(cluster_tree: DataFrame) -> DataFrame:
    """Warehouse name key -> cluster. A name under several clusters belongs
    to the smallest cluster_id, and within it to the smallest warehouse_id."""
    lc = cluster_tree.select(
        "cluster_id", F.col("name").alias("cluster"), "cluster_label", "safety_days",
        F.explode("logistic_clusters").alias("lc"),
    )
    wh = lc.select("*", F.explode("lc.warehouses").alias("wh")).select(
        keys.name_key(F.col("wh.name")).alias("name_key"),
        F.col("wh.warehouse_id").alias("warehouse_id"),
        "cluster_id", "cluster", "cluster_label", "safety_days",
    )
    best = wh.groupBy("name_key").agg(
        F.min_by(
            F.struct("warehouse_id", "cluster_id", "cluster", "cluster_label", "safety_days"),
            F.struct("cluster_id", "warehouse_id"),
        ).alias("b")
    )
    return best.select("name_key", "b.*")


def cluster_lookup_build(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse-to-cluster lookup on normalised names."""
    return cluster_lookup(read_table(spark, folder, CLUSTER_TREE))


def warehouse_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every warehouse name spelling and its normalised key."""
    stock = read_table(spark, folder, STOCK_SNAPSHOTS).select(F.col("warehouse_name").alias("raw"))
    tree = read_table(spark, folder, CLUSTER_TREE).select(
        F.explode("logistic_clusters").alias("lc")
    ).select(F.explode("lc.warehouses").alias("wh")).select(F.col("wh.name").alias("raw"))
    raw = stock.unionByName(tree).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", keys.name_key("raw").alias("name_key"))


# ------------------------------------------------------------ marketplace stock

def warehouse_stock(stock_snapshots: DataFrame, cluster_tree: DataFrame) -> DataFrame:
    """Rows per (snapshot, sku, normalised warehouse) tagged with the
    warehouse's cluster ('UNKNOWN' when no cluster lists it). Exact repeated
    rows count once."""
    lookup = cluster_lookup(cluster_tree).select("name_key", "cluster")
    rows = stock_snapshots.distinct().withColumn("warehouse", keys.name_key("warehouse_name"))
    tagged = rows.join(lookup, F.col("warehouse") == F.col("name_key"), "left")
    return tagged.groupBy("snapshot_date", "sku", "warehouse").agg(
        F.coalesce(F.first("cluster", ignorenulls=True), F.lit("UNKNOWN")).alias("cluster"),
        F.sum("free_to_sell").cast("bigint").alias("free_to_sell"),
        F.sum("promised").cast("bigint").alias("promised"),
        F.sum("reserved").cast("bigint").alias("reserved"),
    )


def warehouse_stock_load(spark: SparkSession, folder: str) -> DataFrame:
    """Marketplace stock per snapshot, sku and warehouse, tagged with its cluster."""
    return warehouse_stock(read_table(spark, folder, STOCK_SNAPSHOTS),
                           read_table(spark, folder, CLUSTER_TREE))


def fbo_totals(wh_stock: DataFrame) -> DataFrame:
    """Stock per (sku, cluster) of one snapshot, plus one row per sku with
    cluster null holding the sums over clusters."""
    return wh_stock.groupingSets(
        [["sku", "cluster"], ["sku"]], "sku", "cluster"
    ).agg(
        F.sum("free_to_sell").cast("bigint").alias("free_to_sell"),
        F.sum("promised").cast("bigint").alias("promised"),
    )


def fbo_stock_totals(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Marketplace stock per sku and cluster at the latest snapshot, with sku totals."""
    latest = latest_on_or_before(read_table(spark, folder, STOCK_SNAPSHOTS), settings.target_date)
    return fbo_totals(warehouse_stock(latest, read_table(spark, folder, CLUSTER_TREE)))


def fbo_by_snapshot(stock_snapshots: DataFrame) -> DataFrame:
    """Marketplace stock per (snapshot_date, product), exact repeats once."""
    return stock_snapshots.distinct().groupBy("snapshot_date", "sku").agg(
        F.sum("free_to_sell").cast("bigint").alias("fbo_available"),
        F.sum("promised").cast("bigint").alias("fbo_inbound"),
    ).select("snapshot_date", F.col("sku").cast("string").alias("product_id"),
             "fbo_available", "fbo_inbound")


# ------------------------------------------------------------ own stock

def own_rows(own_stock: DataFrame) -> DataFrame:
    """Own-stock rows with product ids from barcodes and units null as 0."""
    return own_stock.select(
        "snapshot_date", "tier", F.trim("channel").alias("channel"),
        keys.barcode_product("barcode").alias("product_id"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def own_by_snapshot(own_stock: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Own stock per (snapshot_date, product) split into the six own tiers.
    Several rows of a tier add up; transit splits by trimmed channel."""
    r = own_rows(own_stock)
    ch = settings.channel_names

    def tier_sum(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, F.col("units")).otherwise(0)).cast("bigint").alias(name)

    transit = F.col("tier") == "transit"
    return r.groupBy("snapshot_date", "product_id").agg(
        tier_sum(F.col("tier") == "overseas", "overseas"),
        tier_sum(transit & (F.col("channel") == ch["express"]), "express"),
        tier_sum(transit & (F.col("channel") == ch["fast"]), "fast"),
        tier_sum(transit & (F.col("channel") == ch["slow"]), "slow"),
        tier_sum(F.col("tier") == "local", "local"),
        tier_sum(F.col("tier") == "purchased", "purchased"),
    )


def own_stock_tiers(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Own stock per product and tier at the latest snapshot."""
    r = latest_on_or_before(own_rows(read_table(spark, folder, OWN_STOCK)), settings.target_date)
    return r.where(F.col("tier").isin("overseas", "local", "purchased", "transit")).groupBy(
        "product_id", "tier"
    ).agg(F.sum("units").cast("bigint").alias("units"))


def transit_by_channel(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """In-transit units per product split by channel."""
    r = latest_on_or_before(own_rows(read_table(spark, folder, OWN_STOCK)), settings.target_date)
    ch = settings.channel_names
    names = {v: k for k, v in ch.items()}
    known = r.where((F.col("tier") == "transit") & F.col("channel").isin(list(names)))
    return known.groupBy("product_id").agg(
        *[F.sum(F.when(F.col("channel") == ch[n], F.col("units")).otherwise(0)).cast("bigint").alias(n)
          for n in ("express", "fast", "slow")]
    )


# ------------------------------------------------------------ tiers per report day

def tiers_for_days(spark: SparkSession, stock_snapshots: DataFrame, own_stock: DataFrame,
                   days: Sequence[str], settings: ReportSettings = DEFAULT) -> DataFrame:
    """Tier units per (report_date, product) at the latest snapshot of each
    table on or before the report date. Only those snapshots are summed."""
    fbo_map = F.broadcast(snapshot_for_days(spark, stock_snapshots, days))
    fbo = fbo_by_snapshot(stock_snapshots.join(fbo_map, "snapshot_date", "left_semi"))
    fbo_d = fbo.join(fbo_map, "snapshot_date").drop("snapshot_date")
    own_map = F.broadcast(snapshot_for_days(spark, own_stock, days))
    own = own_by_snapshot(own_stock.join(own_map, "snapshot_date", "left_semi"), settings)
    own_d = own.join(own_map, "snapshot_date").drop("snapshot_date")
    return fbo_d.join(own_d, ["report_date", "product_id"], "full")


def product_spine(products: DataFrame, spark: SparkSession, days: Sequence[str],
                  cols: Sequence[str] = ("product_id",)) -> DataFrame:
    """Every product x report date, so unsold products get rows."""
    return products.select(*cols).crossJoin(day_table(spark, list(days), "report_date"))


def cover_columns(v: Column) -> list[Column]:
    """cover_1 ... cover_8: cumulative whole days of cover over the tiers."""
    out, acc = [], None
    for i, t in enumerate(TIERS, start=1):
        term = F.when(v > 0, (F.col(t) / v).cast("bigint")).otherwise(F.lit(0)).cast("bigint")
        acc = term if acc is None else acc + term
        out.append(acc.alias(f"cover_{i}"))
    return out


def stock_value_column(settings: ReportSettings = DEFAULT) -> Column:
    """Landed tiers at landed cost converted from roubles, the others at
    purchase cost, each part rounded to cents, the total truncated."""
    landed = F.round(F.coalesce(F.col("landed_cost"), F.lit(0)).cast("decimal(18,4)"), 2)
    pcost = F.round(F.coalesce(F.col("purchase_cost"), F.lit(0)).cast("decimal(18,4)"), 2)
    landed_units = sum((F.col(t) for t in LANDED_TIERS[1:]), F.col(LANDED_TIERS[0]))
    purchase_units = sum((F.col(t) for t in PURCHASE_TIERS[1:]), F.col(PURCHASE_TIERS[0]))
    landed_value = F.round(landed_units.cast("decimal(20,0)") * landed
                           / F.lit(settings.rouble_per_yuan).cast("decimal(6,2)"), 2)
    purchase_value = F.round(purchase_units.cast("decimal(20,0)") * pcost, 2)
    return (landed_value + purchase_value).cast("bigint")


def plan_columns(df: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Promotable surplus, purchase parts, cover after purchase and stock value
    from velocity, peak_28, tier units, covers and unit costs."""
    v = F.col("velocity")
    safety = F.lit(settings.safety_days)
    parts = df.withColumns({
        "promotable": (F.greatest(F.lit(0), F.col("cover_8") - safety) * v).cast("bigint"),
        "overseas_buffer": (F.col("peak_28") * settings.overseas_peak_days).cast("bigint"),
        "cover_gap": ((safety - F.col("cover_8")) * v).cast("bigint"),
        "transit_buffer": (v * settings.transit_days).cast("bigint"),
        "stock_value": stock_value_column(settings),
    })
    purchase = F.greatest(
        F.lit(0), F.col("overseas_buffer") + F.col("cover_gap") + F.col("transit_buffer")
    ).cast("bigint")
    with_purchase = parts.withColumn("purchase", purchase)
    cover_after = F.when(v > 0, (F.col("purchase") / v + F.col("cover_8")).cast("bigint")).otherwise(
        F.col("cover_8")).cast("bigint")
    return with_purchase.withColumn("cover_after", cover_after)


PLAN_COLUMNS = (
    ["report_date", "product_id", "velocity", "peak_28"] + TIERS
    + [f"cover_{i}" for i in range(1, 9)]
    + ["promotable", "purchase", "cover_after", "stock_value"]
)


def plan(spark: SparkSession, facts: DataFrame, products: DataFrame, stock_snapshots: DataFrame,
         own_stock: DataFrame, days: Sequence[str], settings: ReportSettings = DEFAULT) -> DataFrame:
    """The purchase plan for every product and report day.

    One order scan serves all report days (demand for many target dates);
    stock is aggregated per snapshot and mapped to report days.
    """
    demand = summarize(spark, facts, list(days), settings=settings).select(
        F.col("target_date").alias("report_date"), "product_id", "velocity",
        F.col(f"peak_{settings.peak_days}").alias("peak_28"),
    )
    tiers = tiers_for_days(spark, stock_snapshots, own_stock, days, settings)
    spine = product_spine(products, spark, days, ("product_id", "landed_cost", "purchase_cost"))
    df = (
        spine.join(demand, ["report_date", "product_id"], "left")
        .join(tiers, ["report_date", "product_id"], "left")
        .fillna(0, subset=["velocity", "peak_28", *TIERS])
    )
    df = df.select("*", *cover_columns(F.col("velocity")))
    return plan_columns(df, settings)


def _plan_inputs(spark: SparkSession, folder: str, days: list[str] | None = None,
                 settings: ReportSettings = DEFAULT):
    """The plan's tables; with report ``days``, only the orders that their windows reach."""
    reach = (min(days), max(days), max(settings.windows)) if days else ()
    return (
        load_facts(spark, folder, *reach),
        read_table(spark, folder, PRODUCTS),
        read_table(spark, folder, STOCK_SNAPSHOTS),
        read_table(spark, folder, OWN_STOCK),
    )


def purchase_plan(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The purchase plan for every product and report day."""
    return plan(spark, *_plan_inputs(spark, folder, settings.report_days, settings), settings.report_days, settings).select(*PLAN_COLUMNS)


def plan_at_target(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """The purchase plan at the target date only."""
    return plan(spark, *_plan_inputs(spark, folder, [settings.target_date], settings), [settings.target_date], settings)


def days_of_cover(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Velocity and cumulative days of cover per product."""
    return plan_at_target(spark, folder, settings).select(
        "product_id", "velocity", *[f"cover_{i}" for i in range(1, 9)]
    )


def promotable_surplus(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Units beyond the safety cover per product."""
    return plan_at_target(spark, folder, settings).select("product_id", "promotable")


def purchase_quantity(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Units to buy today per product, with its three parts."""
    return plan_at_target(spark, folder, settings).select(
        "product_id", "overseas_buffer", "cover_gap", "transit_buffer", "purchase"
    )


def cover_after_purchase(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Days of cover once the purchase arrives, per product."""
    return plan_at_target(spark, folder, settings).select("product_id", "cover_after")


def stock_value(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Stock value only needs stock and costs, so no order scan."""
    products = read_table(spark, folder, PRODUCTS)
    tiers = tiers_for_days(spark, read_table(spark, folder, STOCK_SNAPSHOTS),
                           read_table(spark, folder, OWN_STOCK), [settings.target_date], settings)
    spine = product_spine(products, spark, [settings.target_date],
                          ("product_id", "landed_cost", "purchase_cost"))
    df = spine.join(tiers, ["report_date", "product_id"], "left").fillna(0, subset=TIERS)
    return df.select("product_id", stock_value_column(settings).alias("stock_value"))


# ------------------------------------------------------------ clusters

def cluster_names(cluster_tree: DataFrame) -> DataFrame:
    """Cluster names with their safety days."""
    return cluster_tree.select(F.col("name").alias("cluster"), "safety_days")


def report_spine(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Every product x report day x cluster."""
    products = read_table(spark, folder, PRODUCTS).select("product_id", "offer_id")
    clusters = cluster_names(read_table(spark, folder, CLUSTER_TREE)).select("cluster")
    return (
        products.crossJoin(day_table(spark, settings.report_days, "report_date"))
        .crossJoin(clusters)
        .select("report_date", "product_id", "offer_id", "cluster")
    )


def cluster_stock(stock_snapshots: DataFrame, cluster_tree: DataFrame, as_of: str) -> DataFrame:
    """Marketplace stock per (product, cluster) at the latest snapshot on or before ``as_of``."""
    latest = warehouse_stock(latest_on_or_before(stock_snapshots, as_of), cluster_tree)
    return latest.groupBy(F.col("sku").cast("string").alias("product_id"), "cluster").agg(
        F.sum("free_to_sell").cast("bigint").alias("fbo_available"),
        F.sum("promised").cast("bigint").alias("fbo_inbound"),
    )


def cluster_plan(spark: SparkSession, facts: DataFrame, products: DataFrame, stock_snapshots: DataFrame,
                 cluster_tree: DataFrame, report_date: str,
                 settings: ReportSettings = DEFAULT) -> DataFrame:
    """Marketplace cover per (product, cluster) against the cluster's own
    safety days, with units to replenish or to promote."""
    demand = cluster_demand(spark, facts, [report_date], settings).select(
        "product_id", F.col("cluster").alias("cluster_key"), "velocity"
    )
    stock = cluster_stock(stock_snapshots, cluster_tree, report_date)
    clusters = cluster_names(cluster_tree)
    spine = products.select("product_id").crossJoin(clusters).withColumn(
        "cluster_key", F.upper(F.col("cluster"))
    )
    v = F.col("velocity")
    df = (
        spine.join(demand, ["product_id", "cluster_key"], "left")
        .join(stock, ["product_id", "cluster"], "left")
        .fillna(0, subset=["velocity", "fbo_available", "fbo_inbound", "safety_days"])
    )
    cover_a = F.when(v > 0, (F.col("fbo_available") / v).cast("bigint")).otherwise(0).cast("bigint")
    cover_i = cover_a + F.when(v > 0, (F.col("fbo_inbound") / v).cast("bigint")).otherwise(0).cast("bigint")
    return (
        df.withColumn("cover_available", cover_a)
        .withColumn("cover_inbound", cover_i)
        .withColumn("replenish", (F.greatest(F.lit(0), F.col("safety_days") - F.col("cover_inbound")) * v).cast("bigint"))
        .withColumn("promotable", (F.greatest(F.lit(0), F.col("cover_inbound") - F.col("safety_days")) * v).cast("bigint"))
        .withColumn("report_date", F.to_date(F.lit(report_date)))
        .select("report_date", "product_id", "cluster", F.col("velocity").cast("bigint").alias("velocity"),
                "fbo_available", "fbo_inbound", "cover_available", "cover_inbound",
                F.col("safety_days").cast("bigint").alias("safety_days"), "replenish", "promotable")
    )


def cluster_replenishment_plan(spark: SparkSession, folder: str,
                               settings: ReportSettings = DEFAULT) -> DataFrame:
    """Cover per product and cluster against its safety days."""
    day = settings.target_date
    return cluster_plan(
        spark, load_facts(spark, folder, day, day, max(settings.windows)), read_table(spark, folder, PRODUCTS),
        read_table(spark, folder, STOCK_SNAPSHOTS), read_table(spark, folder, CLUSTER_TREE),
        settings.target_date, settings,
    )


def cover_history(spark: SparkSession, facts: DataFrame, products: DataFrame, stock_snapshots: DataFrame,
                  own_stock: DataFrame, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Total stock and days of cover per product at every marketplace
    snapshot date, velocity taken at that date."""
    snap_days = calendar_days(stock_snapshots.select(F.col("snapshot_date").alias("target_date")), "target_date")
    demand = summarize(spark, facts, snap_days, settings=settings, with_peak=False).select(
        F.col("target_date").alias("snapshot_date"), "product_id", "velocity"
    )
    fbo = fbo_by_snapshot(stock_snapshots)
    own = own_by_snapshot(own_stock, settings)
    spine = products.select("product_id").crossJoin(
        snap_days.withColumnRenamed("target_date", "snapshot_date")
    )
    df = (
        spine.join(demand, ["snapshot_date", "product_id"], "left")
        .join(fbo, ["snapshot_date", "product_id"], "left")
        .join(own, ["snapshot_date", "product_id"], "left")
        .fillna(0, subset=["velocity", *TIERS])
    )
    total = sum((F.col(t) for t in TIERS[1:]), F.col(TIERS[0]))
    return df.select(
        "snapshot_date", "product_id", F.col("velocity").cast("bigint").alias("velocity"),
        total.cast("bigint").alias("total_units"),
        cover_columns(F.col("velocity"))[-1],
    )


def stock_cover_history(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Total stock and days of cover per product at every snapshot date."""
    return cover_history(spark, *_plan_inputs(spark, folder), settings)
