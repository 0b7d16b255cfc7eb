"""The stored template-ad table, refreshed by reports with a count of what each one did.

The table has one row per (campaign, day, sku) and a partition per day. Reports
are applied in order of their id, all in one plan. Fields that a report does not
have keep their stored value, and only the days that the reports touch are
rewritten. Applying stored reports again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.upserts import replay_upserts
from shelfwise.plans.ads import TEMPLATE_METRICS, template_rows, with_campaigns
from shelfwise.session import scratch_path, scratch_table
from shelfwise.sinks.store import PartitionUpsertStore, replace_partitions
from shelfwise.sources.tables import AD_CAMPAIGNS, TEMPLATE_AD_ROWS, read_table

KEY = ["campaign_id", "day", "sku"]
FIELDS = ["name", *TEMPLATE_METRICS]


def template_ad_changes(reports: DataFrame) -> DataFrame:
    """One row per report and key, from the largest position; fields as
    ``replay_upserts`` takes them. A report has a field if any of its rows has."""
    rows = latest_per_key(template_rows(reports), ["report_id", *KEY], ["position"])
    filled = {"name": F.coalesce("title", "search_query"), **{m: F.col(m) for m in TEMPLATE_METRICS}}
    has = reports.groupBy("report_id").agg(*[F.bool_or(c.isNotNull()).alias(f"has_{f}") for f, c in filled.items()])
    return rows.join(has, "report_id").select(
        "report_id", *KEY, *[F.when(F.col(f"has_{f}"), F.struct(F.col(f).alias("v"))).alias(f) for f in FIELDS])


def refresh_template_ads(spark: SparkSession, path: str, reports: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Applies whole reports to the stored table at ``path``.

    Returns, per report, its rows and how many keys it inserted, matched and
    modified.
    """
    changes = scratch_table(template_ad_changes(reports), "template-ad-changes")
    table = PartitionUpsertStore(spark, path, KEY, ["report_id"], "day").table()
    if table is None:
        table = with_campaigns(changes.limit(0).select("report_id", *KEY, *[F.col(f"{f}.v").alias(f) for f in FIELDS]), campaigns.limit(0))
    days = [r[0] for r in changes.select("day").distinct().collect()]
    touched = F.col("day").isin([d for d in days if d is not None]) | (F.col("day").isNull() & F.lit(None in days))
    stored = table.where(touched).select("report_id", *KEY, *[F.struct(F.col(f).alias("v")).alias(f) for f in FIELDS])
    steps = scratch_table(replay_upserts(changes, stored, "report_id", KEY, FIELDS), "template-ad-steps")

    after = latest_per_key(steps, KEY, ["report_id", "new"]).select("report_id", *KEY, *FIELDS)
    replace_partitions(with_campaigns(after, campaigns), path, "day")
    counts = [F.count_if(F.col(c)).alias(c) for c in ("inserted", "matched", "modified")]
    counts = steps.where("new").groupBy("report_id").agg(*counts)
    return reports.groupBy("report_id").agg(F.count("*").alias("rows_read")).join(counts, "report_id", "left").fillna(0)


def template_ad_store_refresh(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """What each template-ad report did to the stored table, which begins empty
    unless ``path`` names one."""
    return refresh_template_ads(spark, path or scratch_path(spark, "template-ads"), read_table(spark, folder, TEMPLATE_AD_ROWS),
                                read_table(spark, folder, AD_CAMPAIGNS))
