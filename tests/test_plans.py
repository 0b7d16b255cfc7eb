"""Physical plan properties: no Python in the hot path, one order scan for
many report days, filters and projections at the Parquet scan."""

from __future__ import annotations

import pytest

from shelfwise.plans import ads, demand, inventory, logistics, pivot, profit


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(text: str, table: str) -> int:
    return text.count(f"{table}.parquet")


def test_no_python_in_report_plans(spark, small_dir):
    for df in (inventory.purchase_plan(spark, small_dir), profit.daily_profit_report(spark, small_dir),
               pivot.order_pivot_report(spark, small_dir)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_one_order_scan_for_many_days(spark, small_dir):
    one = plan_text(demand.demand_summary(spark, small_dir))
    many = plan_text(demand.trailing_windows_many_dates(spark, small_dir))
    assert scans_of(one, "order_lines") == scans_of(many, "order_lines") == 1
    assert "NestedLoopJoin" not in many and "CartesianProduct" not in many


def test_day_filter_and_columns_reach_the_scan(spark, small_dir):
    text = ads.ad_daily_rollup(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(day,2025-09-01)" in text.replace(" ", "")
    facts_plan = plan_text(demand.demand_summary(spark, small_dir))
    assert "product_name" not in facts_plan and "shipped_at" not in facts_plan


@pytest.mark.parametrize("job", [inventory.purchase_plan, logistics.daily_logistics_cost, profit.daily_profit_report])
def test_order_time_is_filtered_at_the_scan(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "ordered_at" in line]
    assert scans and all("GreaterThanOrEqual(ordered_at" in line for line in scans)
