"""Advertising: report loads (upserts), selections and roll-ups.

Two ad feeds arrive as repeated downloads:

* template-ad reports per campaign, ``(report_id, position)`` a report and
  its row; undated reports get their days by an even split of their rows
  over the requested range; per (campaign, day, sku) the row of the newest
  report wins;
* search-ad downloads per day and product; per (day, sku) the newest
  ``fetch_id`` wins, ties inside one download broken by the larger spend,
  then the larger revenue.

Metrics are money or count text read with the locale reader. Internally they
stay exact decimals so that sums do not depend on partitioning; reports cast
them to doubles at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import dates, numbers
from shelfwise.operators.broadcast import day_table
from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.even_fill import fill_report_days
from shelfwise.settings import DEFAULT, ReportSettings, day_range
from shelfwise.sources.tables import AD_CAMPAIGNS, SEARCH_AD_ROWS, TEMPLATE_AD_ROWS, read_table

TEMPLATE_METRICS = ["views", "clicks", "orders", "orders_money", "money_spent", "models", "models_money"]
SEARCH_METRICS = ["views", "clicks", "orders", "orders_money", "money_spent", "money_spent_cpc",
                  "orders_cpc", "orders_money_cpc"]


def _as_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in cols})


# ------------------------------------------------------------ template ads

def undated_report_days(rows: DataFrame) -> DataFrame:
    """Days for the rows of reports whose rows all have no date."""
    counts = rows.groupBy("report_id").agg(F.count("date").alias("__dated"))
    undated = rows.join(counts.where(F.col("__dated") == 0), "report_id", "left_semi")
    return fill_report_days(undated)


def template_rows(rows: DataFrame) -> DataFrame:
    """Report rows with their day, name and metrics (exact decimals, lacking ones 0).

    Dated rows read their day; undated rows get theirs from the even fill,
    which counts all rows of their report. Rows without sku are dropped.
    """
    dated = rows.where(F.col("date").isNotNull()).withColumn("day", dates.ad_report_day("date"))
    gaps = rows.where(F.col("date").isNull()).select("report_id").distinct()
    undated = fill_report_days(rows.join(gaps, "report_id", "left_semi")).where(F.col("date").isNull())
    return dated.unionByName(undated).where(F.col("sku").isNotNull()).select(
        "campaign_id", "day", "sku", "report_id", "position",
        F.coalesce("title", "search_query").alias("name"),
        *[numbers.locale_decimal(m).alias(m) for m in TEMPLATE_METRICS],
    )


def with_campaigns(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Template ads with their campaign's title and state."""
    camp = campaigns.select("campaign_id", F.col("title").alias("campaign_title"), "state")
    return ads.join(camp, "campaign_id", "left").select(
        "campaign_id", "day", "sku", "name", "campaign_title", "state", *TEMPLATE_METRICS, "report_id"
    )


def template_ads(rows: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The stored template-ad table, one row per (campaign, day, sku): the
    newest report wins, then the larger position."""
    return with_campaigns(latest_per_key(template_rows(rows), ["campaign_id", "day", "sku"], ["report_id", "position"]), campaigns)


def load_template_ads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored template-ad table built from the report rows (exact decimals)."""
    return template_ads(read_table(spark, folder, TEMPLATE_AD_ROWS), read_table(spark, folder, AD_CAMPAIGNS))


def template_ad_report_load(spark: SparkSession, folder: str) -> DataFrame:
    """Template-ad reports flattened, dated and upserted per (campaign, day, sku)."""
    return _as_double(load_template_ads(spark, folder), TEMPLATE_METRICS)


def even_date_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Days given to the rows of undated reports by the even split."""
    rows = read_table(spark, folder, TEMPLATE_AD_ROWS)
    return undated_report_days(rows).select("report_id", "position", "day")


def exclude_values(df: DataFrame, field: str, excluded: Sequence[str],
                   case_insensitive: bool = True) -> DataFrame:
    """Drop rows whose field (or any element of an array field) is listed;
    rows with a null field are kept."""
    values = [v.lower() for v in excluded] if case_insensitive else list(excluded)
    dtype = dict(df.dtypes)[field]
    if dtype.startswith("array"):
        arr = F.transform(F.col(field), lambda x: F.lower(x.cast("string"))) if case_insensitive else F.col(field)
        hit = F.arrays_overlap(arr, F.array(*[F.lit(v) for v in values]))
    else:
        text = F.col(field).cast("string")
        text = F.lower(text) if case_insensitive else text
        hit = text.isin(values)
    return df.where(~F.coalesce(hit, F.lit(False)))


def template_ads_excluding_campaigns(spark: SparkSession, folder: str,
                                     settings: ReportSettings = DEFAULT) -> DataFrame:
    """Template-ad rows without the blocked campaigns."""
    rows = read_table(spark, folder, TEMPLATE_AD_ROWS)
    return exclude_values(rows, "campaign_id", settings.blocked_campaigns).select(
        "report_id", "position", "campaign_id", "sku", "money_spent"
    )


def rows_for_days(rows: DataFrame, days: Sequence[str]) -> DataFrame:
    """Rows whose date text is any spelling of a listed day, with that day.
    Rows without date or sku are dropped."""
    spell = day_table(rows.sparkSession, list(days), "day").select(
        "day", F.explode(dates.day_spellings(F.col("day"))).alias("spelling")
    ).distinct()
    kept = rows.where(F.col("date").isNotNull() & F.col("sku").isNotNull())
    return kept.join(F.broadcast(spell), F.trim(F.col("date")) == F.col("spelling"))


def ad_rows_for_days(spark: SparkSession, folder: str,
                     days: Sequence[str] = ("2025-09-01", "2025-09-02")) -> DataFrame:
    """Template-ad rows of the chosen days, whatever spelling their date has."""
    rows = read_table(spark, folder, TEMPLATE_AD_ROWS)
    return rows_for_days(rows, days).select("report_id", "position", "campaign_id", "sku", "day")


# ------------------------------------------------------------ campaigns

def campaigns_with_states(campaigns: DataFrame, states: Sequence[str],
                          ids: Sequence[int] = ()) -> DataFrame:
    """Campaigns on the state allow-list and, when given, the id list; an
    empty list keeps everything."""
    df = campaigns
    if states:
        df = df.where(F.col("state").isin(list(states)))
    if ids:
        df = df.where(F.col("campaign_id").isin(list(ids)))
    return df


def campaigns_by_state(spark: SparkSession, folder: str,
                       states: Sequence[str] = ("CAMPAIGN_STATE_RUNNING", "CAMPAIGN_STATE_STOPPED"),
                       ids: Sequence[int] = ()) -> DataFrame:
    """Campaigns on the state allow-list (and id list when given)."""
    return campaigns_with_states(read_table(spark, folder, AD_CAMPAIGNS), states, ids).select(
        "campaign_id", "title", "state", "placement"
    )


def flatten_lists(df: DataFrame, sep: str = ", ") -> DataFrame:
    """List columns become one joined text, nested values JSON text."""
    out = df
    for name, dtype in df.dtypes:
        if dtype.startswith("array"):
            out = out.withColumn(name, F.array_join(F.col(name).cast("array<string>"), sep))
        elif dtype.startswith("struct") or dtype.startswith("map"):
            out = out.withColumn(name, F.to_json(F.col(name)))
    return out


def flatten_for_display(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign records with their placement list as one text."""
    flat = flatten_lists(read_table(spark, folder, AD_CAMPAIGNS))
    return flat.select("campaign_id", "title", "state", F.col("placement").alias("placement_text"), "budget")


def campaign_efficiency(template: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Spend, attributed revenue, orders, click rate and return on ad spend
    per campaign over the whole history."""
    agg = template.groupBy("campaign_id").agg(
        F.countDistinct("day").cast("bigint").alias("days"),
        F.sum("money_spent").alias("spend"),
        (F.sum("orders_money") + F.sum("models_money")).alias("revenue"),
        (F.sum("orders") + F.sum("models")).alias("orders"),
        F.sum("clicks").alias("clicks"), F.sum("views").alias("views"),
    )
    camp = campaigns.select("campaign_id", "title", "state")
    return agg.join(camp, "campaign_id", "left").select(
        "campaign_id", "title", "state", "days",
        F.col("spend").cast("double").alias("spend"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("orders").cast("double").alias("orders"),
        numbers.safe_ratio(F.col("clicks").cast("double"), F.col("views").cast("double")).alias("ctr"),
        numbers.safe_ratio(F.col("revenue").cast("double"), F.col("spend").cast("double")).alias("roas"),
    )


def campaign_spend_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, revenue, orders, click rate and return on ad spend per campaign."""
    return campaign_efficiency(load_template_ads(spark, folder), read_table(spark, folder, AD_CAMPAIGNS))


# ------------------------------------------------------------ search ads

def search_ads(rows: DataFrame) -> DataFrame:
    """The stored search-ad table, one row per (day, sku): the newest
    download wins; inside one download the larger spend, then revenue."""
    parsed = rows.select(
        "fetch_id", "day", "sku", "offer_id", "title", "category",
        *[numbers.locale_decimal(m).alias(m) for m in SEARCH_METRICS],
    )
    latest = latest_per_key(parsed, ["day", "sku"], ["fetch_id", "money_spent", "orders_money"])
    return latest.select("day", "sku", "offer_id", "title", "category", *SEARCH_METRICS, "fetch_id")


def load_search_ads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored search-ad table built from the downloads (exact decimals)."""
    return search_ads(read_table(spark, folder, SEARCH_AD_ROWS))


def search_ad_report_load(spark: SparkSession, folder: str) -> DataFrame:
    """Search-ad downloads upserted per (day, sku), newest download winning."""
    return _as_double(load_search_ads(spark, folder), SEARCH_METRICS)


def guarded_spend_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Spend over revenue per stored search-ad row, 0 where undefined."""
    s = load_search_ads(spark, folder)
    return s.select("day", "sku", numbers.guarded_divide("money_spent", "orders_money").alias("ratio"))


def backfill_gaps(spark: SparkSession, stored: DataFrame, raw: DataFrame, first: str, last: str) -> DataFrame:
    """Per day of an inclusive range: stored keys, distinct downloads and
    whether the day has nothing stored."""
    days = day_table(spark, day_range(first, last), "day")
    rows = stored.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    downloads = raw.groupBy("day").agg(F.countDistinct("fetch_id").alias("downloads"))
    return (
        days.join(rows, "day", "left").join(downloads, "day", "left")
        .select("day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce("downloads", F.lit(0)).cast("bigint").alias("downloads"))
        .withColumn("missing", F.col("rows") == 0)
    )


def ad_backfill_gap_report(spark: SparkSession, folder: str, first: str = "2025-03-01",
                           last: str = "2025-09-30") -> DataFrame:
    """Stored rows and downloads per day of a range, flagging empty days."""
    raw = read_table(spark, folder, SEARCH_AD_ROWS)
    return backfill_gaps(spark, search_ads(raw), raw, first, last)


# ------------------------------------------------------------ roll-up

SEARCH_SUMS = {
    "op_orders": "orders", "op_orders_money": "orders_money", "op_money_spent": "money_spent",
    "op_orders_cpc": "orders_cpc", "op_orders_money_cpc": "orders_money_cpc",
    "op_money_spent_cpc": "money_spent_cpc",
}
TEMPLATE_SUMS = {
    "mb_orders": "orders", "mb_models": "models", "mb_orders_money": "orders_money",
    "mb_models_money": "models_money", "mb_money_spent": "money_spent",
}
ROLLUP_COLUMNS = list(SEARCH_SUMS) + list(TEMPLATE_SUMS)


def ad_rollup(search: DataFrame, template: DataFrame, first: str, last: str,
              settings: ReportSettings = DEFAULT) -> DataFrame:
    """Search-ad and template-ad sums per (day, product) side by side.

    Both sides are aggregated first, then full-outer joined on the
    coalesced key; a side without the key gives 0. Exact decimals.
    """
    lo, hi = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    s = search.where(F.col("day").between(lo, hi)).groupBy("day", F.col("sku").alias("product_id")).agg(
        *[F.sum(src).alias(dst) for dst, src in SEARCH_SUMS.items()]
    )
    t = exclude_values(template.where(F.col("day").between(lo, hi)), "campaign_id",
                       settings.blocked_campaigns)
    t = t.groupBy("day", F.col("sku").alias("product_id")).agg(
        *[F.sum(src).alias(dst) for dst, src in TEMPLATE_SUMS.items()]
    )
    joined = s.join(t, ["day", "product_id"], "full")
    return joined.select(
        "day", "product_id",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ROLLUP_COLUMNS],
    )


def ad_daily_rollup(spark: SparkSession, folder: str, settings: ReportSettings = DEFAULT) -> DataFrame:
    """Search and template ad totals per day and product, side by side."""
    r = ad_rollup(load_search_ads(spark, folder), load_template_ads(spark, folder),
                  settings.ad_first, settings.ad_last, settings)
    return _as_double(r, ROLLUP_COLUMNS)
