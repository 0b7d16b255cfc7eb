"""Business rules on small hand-made inputs (worked examples)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.even_fill import fill_report_days
from shelfwise.operators.ranges import bracket_lookup
from shelfwise.operators.windows import adaptive_velocity, fixed_weight_velocity, trailing_sums
from shelfwise.plans import inventory, logistics, pivot, profit
from shelfwise.settings import ReportSettings

W = (7, 14, 28, 60, 90)


def sums_frame(spark, rows):
    return spark.createDataFrame(rows, "id string, sum_7 long, sum_14 long, sum_28 long, sum_60 long, sum_90 long")


def test_velocities(spark):
    df = sums_frame(spark, [
        ("a", 70, 98, 168, 240, 270),       # rates 10, 7, 6, 4, 3
        ("flat2", 14, 28, 56, 120, 180),    # every rate 2
        ("flat10", 70, 140, 280, 600, 900), # every rate 10
        ("none", 0, 0, 0, 0, 0),
    ]).select("id", adaptive_velocity(W).alias("v"), adaptive_velocity(W, truncate=False).alias("x"),
              fixed_weight_velocity(W, (0.4, 0.3, 0.15, 0.1, 0.05)).alias("f"))
    got = {r["id"]: r for r in df.collect()}
    assert got["a"]["v"] == 7 and got["a"]["f"] == pytest.approx(7.55)
    assert got["flat2"]["v"] == 0 and got["flat10"]["v"] == 9
    assert got["flat10"]["x"] == pytest.approx(10.0)
    assert got["none"]["v"] == 0 and got["none"]["x"] == 0.0


def test_window_edges(spark):
    daily = spark.createDataFrame(
        [("p", dt.date(2025, 7, 31), 1), ("p", dt.date(2025, 8, 1), 10), ("p", dt.date(2025, 8, 7), 100),
         ("p", dt.date(2025, 8, 8), 1000), ("q", dt.date(2025, 1, 1), 5)],
        "product_id string, day date, units long")
    out = trailing_sums(spark, daily, ["product_id"], ["2025-08-07"], (7, 14), peak_days=7).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["sum_7"], r["sum_14"], r["peak_7"], r["peak_day"]) == (110, 111, 100, dt.date(2025, 8, 7))


def test_even_fill(spark):
    rows = spark.createDataFrame(
        [(1, p, dt.date(2025, 9, 1), dt.date(2025, 9, 3)) for p in range(1, 9)]
        + [(2, p, dt.date(2025, 9, 1), dt.date(2025, 9, 5)) for p in range(1, 3)],
        "report_id long, position long, date_from date, date_to date")
    got = {(r["report_id"], r["position"]): r["day"].day for r in fill_report_days(rows).collect()}
    assert [got[(1, p)] for p in range(1, 9)] == [1, 1, 1, 2, 2, 2, 3, 3]
    assert [got[(2, p)] for p in range(1, 3)] == [1, 2]


def plan_row(spark, v=7, peak=12, tiers=(50, 20, 100, 30, 0, 0, 10, 70), landed=230, purchase=15):
    cols = inventory.TIERS
    df = spark.createDataFrame(
        [(v, peak, *tiers, Decimal(landed), Decimal(purchase))],
        "velocity long, peak_28 long, " + ", ".join(f"{c} long" for c in cols)
        + ", landed_cost decimal(18,4), purchase_cost decimal(18,4)")
    df = df.select("*", *inventory.cover_columns(F.col("velocity")))
    return inventory.plan_columns(df, ReportSettings()).first()


def test_cover_purchase_and_value(spark):
    r = plan_row(spark)
    assert [r[f"cover_{i}"] for i in range(1, 9)] == [7, 9, 23, 27, 27, 27, 28, 38]
    assert r["promotable"] == 0
    assert (r["overseas_buffer"], r["cover_gap"], r["transit_buffer"], r["purchase"]) == (180, 14, 140, 334)
    assert r["cover_after"] == 85
    assert r["stock_value"] == 5050
    assert plan_row(spark, v=0)["cover_8"] == 0


# Made-up tariff for the test: hour rules and four volume brackets.
def tariff(spark):
    hours = [("hours", i, float(h), float(h), c, p, None) for i, (h, c, p) in
             enumerate([(29, 1.0, 0.0), (30, 1.05, 0.5), (61, 1.8, 4.0)], start=1)]
    vol = [("volume", 1, 0.0, 0.2, None, None, Decimal(17)), ("volume", 2, 0.201, 0.4, None, None, Decimal(19)),
           ("volume", 3, 0.401, 1.1, None, None, Decimal(25)), ("volume", 4, 1.101, float("inf"), None, None, Decimal(40))]
    return spark.createDataFrame(hours + vol, "rule_kind string, position int, low double, high double, "
                                              "coefficient double, percent double, fee decimal(18,4)")


def test_bracket_between_brackets_takes_last(spark):
    vals = spark.createDataFrame([("a", 0.2005), ("b", 0.3), ("c", 500.0)], "k string, v double")
    out = bracket_lookup(vals, "k", "v", logistics.volume_brackets(tariff(spark)), ["fee"])
    assert {r["k"]: (r["position"], int(r["fee"])) for r in out.collect()} == {
        "a": (4, 40), "b": (2, 19), "c": (4, 40)}


def test_tariff_estimates(spark):
    products = spark.createDataFrame(
        [("p1", "o1", 1090, 100, 10, False), ("p2", "o2", 370, 100, 10, False)],
        "product_id string, offer_id string, depth_mm long, width_mm long, height_mm long, light_small boolean")
    lines = spark.createDataFrame(
        [("l1", "s1", "p1", dt.date(2025, 8, 31), 1, Decimal(1000)),
         ("l2", "s2", "p1", dt.date(2025, 9, 1), 1, Decimal(1000)),
         ("l3", "s3", "p2", dt.date(2025, 9, 2), 1, Decimal(1000)),
         ("l4", "s4", "unknown", dt.date(2025, 9, 3), 1, Decimal(1000))],
        "order_id string, shipment_id string, product_id string, day date, units long, amount decimal(18,2)")
    hours = spark.createDataFrame([(dt.date(2025, 8, 31), 30), (dt.date(2025, 9, 1), 30), (dt.date(2025, 9, 2), 70)],
                                  "day date, hours long")
    mult = logistics.hour_multipliers(hours, tariff(spark))
    est = logistics.estimate_lines(lines, products, tariff(spark), mult, ReportSettings())
    got = {r["order_id"]: (r["rule"], r["estimate"]) for r in est.collect()}
    assert got["l1"] == ("old", Decimal("63.80"))
    assert got["l2"] == ("new", Decimal("31.25"))
    assert got["l3"] == ("new", Decimal("74.20"))
    assert got["l4"] == ("new", None)


def test_unit_economics_example(spark):
    df = spark.createDataFrame(
        [(4, Decimal("4000"), Decimal("1000"), Decimal("61.30"), 0.2, Decimal(30), Decimal(230),
          Decimal(200), Decimal(60), Decimal(20), Decimal(1), Decimal(1), Decimal(1), 0, 0)],
        "units long, amount decimal(18,2), avg_price decimal(18,2), avg_logistics decimal(18,2), "
        "commission_rate double, fixed_fee decimal(18,4), landed_cost decimal(18,4), mb_money_spent decimal(30,6), "
        "op_money_spent decimal(30,6), op_money_spent_cpc decimal(30,6), mb_orders decimal(30,6), "
        "mb_models decimal(30,6), op_orders decimal(30,6), cover_4 long, plan_velocity long")
    r = profit.with_totals(profit.with_attribution(profit.with_unit_economics(df))).first()
    assert (r["selling_cost"], r["gross"], r["template_cost"], r["search_cost"], r["profit"]) == (
        Decimal("291.30"), Decimal("478.70"), Decimal("50.00"), Decimal("20.00"), Decimal("408.70"))
    assert (r["template_units"], r["search_units"], r["organic_units"]) == (2, 1, 1)
    assert (r["template_share"], r["search_share"], r["organic_share"]) == (Decimal("50.00"), Decimal("25.00"), Decimal("25.00"))
    assert (r["total_profit"], r["payout"]) == (Decimal("1634.80"), Decimal("2554.80"))
    assert (r["gross_margin"], r["net_margin"]) == (Decimal("0.4787"), Decimal("0.4087"))


def test_pivot_mean_smallest_and_largest(spark):
    rows = spark.createDataFrame([("north", "new", "2025-09", 2.0), ("north", "new", "2025-09", 4.0),
                                  ("north", "done", "2025-09", 9.0), ("north", "done", "2025-09", None)],
                                 "cluster string, status string, month string, price double")
    spec = pivot.PivotSpec(rows=("cluster", "status"), cols=("month",), means=("price",), lows=("price",), highs=("price",))
    got = {(r["level"], r["status"]): (r["price_avg"], r["price_min"], r["price_max"], r["line_count"])
           for r in pivot.pivot_levels(rows, spec).collect()}
    assert got == {(2, "new"): (3.0, 2.0, 4.0, 2), (2, "done"): (9.0, 9.0, 9.0, 2),
                   (1, None): (5.0, 2.0, 9.0, 4), (0, None): (5.0, 2.0, 9.0, 4)}


def test_ratio_of_sums_at_every_level(spark):
    rows = spark.createDataFrame(
        [("A", "x", "m", Decimal(10), 100), ("A", "y", "m", Decimal(30), 100), ("B", "x", "m", Decimal(0), 200)],
        "cluster string, status string, month string, spend decimal(10,2), revenue long")
    spec = pivot.PivotSpec(rows=("cluster", "status"), cols=("month",), sums=("spend", "revenue"),
                           ratios={"ratio": ("spend_sum", "revenue_sum")})
    out = {(r["level"], r["cluster"], r["status"]): r["ratio"] for r in pivot.pivot_levels(rows, spec).collect()}
    assert out[(0, None, None)] == pytest.approx(0.10)
    assert out[(1, "A", None)] == pytest.approx(0.20)
    assert out[(2, "A", "x")] == pytest.approx(0.10)


def test_display_order_puts_subtotals_after_groups(spark):
    p = spark.createDataFrame(
        [(2, "Б", "b", 1.0), (2, "Б", "a", 2.0), (1, "Б", None, 3.0), (2, "", "a", 4.0), (1, "", None, 4.0),
         (0, None, None, 7.0)], "level int, cluster string, status string, amount_sum double")
    got = [(r["level"], r["cluster"], r["status"]) for r in pivot.display_order(p).orderBy("position").collect()]
    assert got == [(2, "", "a"), (1, "", None), (2, "Б", "a"), (2, "Б", "b"), (1, "Б", None), (0, None, None)]
    got = [(r["level"], r["cluster"], r["status"]) for r in pivot.measure_order(p).orderBy("position").collect()]
    assert got == [(2, "", "a"), (1, "", None), (2, "Б", "a"), (2, "Б", "b"), (1, "Б", None), (0, None, None)]


def test_positions_within_a_hot_group(spark, scratch):
    from pyspark.sql import functions as F

    from shelfwise.operators.ranking import positions_within
    # one group holds most of a million rows with gaps, over several files in no order
    rows = spark.range(1_000_000).select(
        F.when(F.col("id") % 50 == 0, F.concat(F.lit("g"), F.col("id") % 7)).otherwise("hot").alias("g"), (F.col("id") * 3 + 1).alias("pos"))
    rows.repartition(9, F.hash("pos")).write.parquet(f"{scratch}/rows")
    stored = spark.read.parquet(f"{scratch}/rows")
    plain = stored.selectExpr("g", "pos", "row_number() over (partition by g order by pos) - 1 as rank0", "count(*) over (partition by g) as group_size")
    found = positions_within(stored, "g", "pos").select("g", "pos", "rank0", "group_size")
    assert found.count() == 1_000_000
    assert found.exceptAll(plain).count() == 0


def test_missing_days_of_a_partly_dated_report(spark):
    from shelfwise.plans.ads import template_ads
    # four rows over two days: the split counts the dated rows too
    made = [(1, 9, p, day, f"s{p}") for p, day in [(1, "2025-09-05"), (2, None), (3, None), (4, "2025-09-01")]]
    metrics = ["views", "clicks", "orders", "orders_money", "money_spent", "models", "models_money"]
    rows = spark.createDataFrame(made, "campaign_id long, report_id long, position long, date string, sku string").selectExpr(
        "*", "date'2025-09-01' as date_from", "date'2025-09-02' as date_to", "'t' as title", "'q' as search_query", *[f"'1' as {m}" for m in metrics])
    campaigns = spark.createDataFrame([(1, "c", "on")], "campaign_id long, title string, state string")
    days = {r["sku"]: str(r["day"]) for r in template_ads(rows, campaigns).collect()}
    assert days == {"s1": "2025-09-05", "s2": "2025-09-01", "s3": "2025-09-02", "s4": "2025-09-01"}
