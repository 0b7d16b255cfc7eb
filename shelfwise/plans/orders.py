"""Order lines: the stored table, order facts and the jobs that read them.

The stored order table keeps, per order-line key (order id, shipment id,
order time, offer code; exact text, null equal to ''), the first row in
(batch_id, row_no) order. Later copies of a line, even with a newer status,
never replace it, so replaying an export or loading overlapping exports
changes nothing.

*Order facts* are the stored lines every demand, logistics and pivot job
reads: product id without a trailing ``.0``, the business day of the order
time (lines whose time does not read are left out) and units as an integer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import dates, keys, numbers
from shelfwise.functions.fingerprint import md5_key
from shelfwise.operators.dedup import first_per_key
from shelfwise.settings import DEFAULT
from shelfwise.sources.tables import ORDER_LINES, read_table

ORDER_KEY = ["order_id", "shipment_id", "ordered_at", "offer_id"]
ORDER_COLUMNS = [
    "batch_id", "row_no", "order_id", "shipment_id", "ordered_at", "shipped_at",
    "offer_id", "product_id", "product_name", "status", "units", "unit_price",
    "amount", "cluster",
]
TEXT_COLUMNS = ORDER_COLUMNS[2:]
# Columns the reports read; the long product name and the ship time are
# left out before the de-duplicating shuffle.
FACT_COLUMNS = [c for c in ORDER_COLUMNS if c not in ("product_name", "shipped_at")]
# Columns that choose the stored line of each key. Jobs that return little more
# than the key add what they need and leave the other texts out of the shuffle.
LINE_COLUMNS = ["batch_id", "row_no", *ORDER_KEY]
QUANTITY_COLUMNS = [*LINE_COLUMNS, "units", "unit_price", "amount"]


def stored_orders(order_lines: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """The stored order table: first row per key in (batch_id, row_no) order."""
    return first_per_key(order_lines.select(*columns), ORDER_KEY, ["batch_id", "row_no"])


def with_order_day(stored: DataFrame) -> DataFrame:
    """Adds the order time read as wall-clock time and its day."""
    ts = dates.wall_clock("ordered_at")
    return stored.withColumn("ordered_ts", ts).withColumn("day", F.to_date(F.col("ordered_ts")))


def order_facts(stored: DataFrame) -> DataFrame:
    """Stored lines with a readable order day, normalised product and units.

    ``units`` becomes an integer (commas dropped, blank 0); ``amount``,
    ``unit_price`` and ``cluster`` stay as written for the jobs that read
    them their own way.
    """
    return (
        with_order_day(stored)
        .where(F.col("day").isNotNull())
        .withColumn("product_id", keys.order_product("product_id"))
        .withColumn("units", numbers.grouped_integer("units"))
    )


def facts_from_store(spark: SparkSession, store_path: str, first: str | None = None,
                     last: str | None = None) -> DataFrame:
    """Order facts read from the stored order table (see
    ``shelfwise.streaming.loads.order_store``), which is already
    de-duplicated and partitioned by ``order_day``: a day range prunes
    partitions at the scan, so a report reads only the days it needs
    instead of re-deduplicating every export. Pass the result to the
    DataFrame-level jobs (``demand.summarize``, ``inventory.plan``, ...)."""
    stored = spark.read.parquet(store_path)
    if first is not None:
        stored = stored.where(F.col("order_day") >= F.to_date(F.lit(first)))
    if last is not None:
        stored = stored.where(F.col("order_day") <= F.to_date(F.lit(last)))
    return order_facts(stored.select(*FACT_COLUMNS))


def ordered_between(lines: DataFrame, first: str | None, last: str | None, earlier_days: int = 0) -> DataFrame:
    """Lines whose order time text lies in [first - earlier_days, last].

    All copies of a line share that text, so this can come before they are
    de-duplicated; the plain comparison reaches the Parquet scan.
    """
    if first is not None:
        start = dt.date.fromisoformat(first) - dt.timedelta(days=earlier_days)
        lines = lines.where(F.col("ordered_at") >= start.isoformat())
    if last is not None:
        end = dt.date.fromisoformat(last) + dt.timedelta(days=1)
        lines = lines.where(F.col("ordered_at") < end.isoformat())
    return lines


def load_facts(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None,
               earlier_days: int = 0) -> DataFrame:
    """Order facts de-duplicated from the exports, of all days or of the days
    [first, last] and ``earlier_days`` before them."""
    lines = ordered_between(read_table(spark, folder, ORDER_LINES), first, last, earlier_days)
    return order_facts(stored_orders(lines, FACT_COLUMNS))


def is_live(status_col: str = "status", cancelled: str = DEFAULT.cancelled_status):
    """A line is live unless its trimmed status is the cancelled status."""
    return ~F.coalesce(F.trim(F.col(status_col)) == F.lit(cancelled), F.lit(False))


# ---------------------------------------------------------------- load jobs

def order_export_load(spark: SparkSession, folder: str, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """The stored order table built from every export batch."""
    return stored_orders(read_table(spark, folder, ORDER_LINES), columns)


def load_audit(order_lines: DataFrame) -> DataFrame:
    """Per batch: rows read, distinct keys, keys already stored by an earlier
    batch and keys inserted, as a replay of all batches in order reports."""
    k = [c.alias(f"k{i}") for i, c in enumerate(keys.exact_key(*ORDER_KEY))]
    kn = [f"k{i}" for i in range(len(k))]
    per_key_batch = order_lines.select("batch_id", *k).groupBy(*kn, "batch_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_key_batch.groupBy(*kn).agg(
        F.min("batch_id").alias("first_batch"),
        F.collect_list(F.struct("batch_id", "n")).alias("seen"),
    )
    seen = per_key.select("first_batch", F.inline("seen"))
    return seen.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).cast("bigint").alias("unique_keys"),
        F.sum(F.when(F.col("batch_id") > F.col("first_batch"), 1).otherwise(0)).cast("bigint").alias("already_stored"),
        F.sum(F.when(F.col("batch_id") == F.col("first_batch"), 1).otherwise(0)).cast("bigint").alias("inserted"),
    )


def order_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch load counts of a replay of every export batch."""
    return load_audit(read_table(spark, folder, ORDER_LINES))


def new_lines_of_batch(order_lines: DataFrame, batch_id=None) -> DataFrame:
    """Lines of one batch (the newest by default) whose key no earlier batch
    holds, one per key from its smallest row_no.

    A stored key can only match if its order time text is the same, so the
    earlier lines are first cut to the order days that occur in the batch
    (unreadable times share one bucket): a broadcast of calendar days that
    keeps the anti join to the history of those days.
    """
    if batch_id is None:
        target = order_lines.agg(F.max("batch_id").alias("__b"))
    else:
        target = order_lines.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("__b"))
    target = F.broadcast(target)
    day_text = F.coalesce(F.to_date(dates.wall_clock("ordered_at")).cast("string"), F.lit("?"))
    batch = order_lines.join(target, F.col("batch_id") == F.col("__b")).drop("__b")
    days = F.broadcast(batch.select(day_text.alias("__d")).distinct())
    earlier = (order_lines.join(target, F.col("batch_id") < F.col("__b"))
               .join(days, day_text == F.col("__d"), "left_semi")
               .select(*[c.alias(f"k{i}") for i, c in enumerate(keys.exact_key(*ORDER_KEY))]))
    firsts = first_per_key(batch, ORDER_KEY, ["row_no"])
    probe = firsts.select("*", *[c.alias(f"p{i}") for i, c in enumerate(keys.exact_key(*ORDER_KEY))])
    cond = [F.col(f"p{i}") == F.col(f"k{i}") for i in range(len(ORDER_KEY))]
    return probe.join(earlier, cond, "left_anti").select(*order_lines.columns)


def new_order_detection(spark: SparkSession, folder: str) -> DataFrame:
    """New keys of the newest export batch."""
    return new_lines_of_batch(read_table(spark, folder, ORDER_LINES)).select(
        "batch_id", "row_no", *ORDER_KEY, "status"
    )


# -------------------------------------------------------- per-line cleaning

def business_day(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order time read as wall-clock time and its business day.

    Returns (lines with ``ordered_ts``, ``day``, ``valid``; rejected lines
    with their ``reason``). Rejects are kept, not dropped, so they can be
    written to a quarantine table and counted.
    """
    out = with_order_day(stored).withColumn("valid", F.col("ordered_ts").isNotNull())
    rejects = out.where(~F.col("valid")).select(
        *ORDER_KEY, "batch_id", "row_no", dates.wall_clock_reject_reason("ordered_at").alias("reason")
    )
    return out, rejects


def quarantine(rejects: DataFrame, path: str) -> int:
    """Append rejected lines (with their reason) to a quarantine table and
    return how many were rejected."""
    kept = rejects.persist()
    try:
        n = kept.count()
        kept.write.mode("append").parquet(path)
    finally:
        kept.unpersist()
    return n


def order_business_day(spark: SparkSession, folder: str) -> DataFrame:
    """Order time, business day and validity of every stored line."""
    out, _ = business_day(order_export_load(spark, folder, LINE_COLUMNS))
    return out.select(*ORDER_KEY, "ordered_ts", "day", "valid")


def order_line_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The key fingerprint of every stored line."""
    return order_export_load(spark, folder, LINE_COLUMNS).select(
        *ORDER_KEY, md5_key(*ORDER_KEY).alias("fingerprint")
    )


def typed_quantities(stored: DataFrame) -> DataFrame:
    """Quantities, prices and amounts of order lines as numbers."""
    return stored.select(
        *ORDER_KEY,
        numbers.grouped_integer("units").alias("units_value"),
        numbers.comma_decimal("unit_price").alias("price_value"),
        numbers.plain_decimal("amount").alias("amount_value"),
        F.col("units"), F.col("unit_price"), F.col("amount"),
    )


def order_quantity_price_parse(spark: SparkSession, folder: str, failures: Observation | None = None) -> DataFrame:
    """Quantity, price and amount of every stored line as numbers.

    Values that fail to read are null and are counted per column while the
    result is computed; read the counts from ``failures``, or from the query's
    observed metrics under the name ``unreadable_values``.
    """
    typed = typed_quantities(order_export_load(spark, folder, QUANTITY_COLUMNS))
    failed = [F.count_if(F.col(f"{c}_value").isNull()).alias(f"{c}_failed") for c in ("units", "price", "amount")]
    return typed.observe(failures or "unreadable_values", *failed).select(
        *ORDER_KEY, "units_value", "price_value", "amount_value"
    )


# ---------------------------------------------------------------- selections

def select_days(include_days: Sequence[str] = (), start: str | None = None,
                end: str | None = None, days_back: int | None = None,
                today: str | None = None) -> list[str] | tuple[str, str]:
    """The order days to read: an explicit list, else an inclusive range
    (both ends needed), else the ``days_back`` days before ``today``."""
    if include_days:
        return list(include_days)
    if start and end:
        return (start, end)
    if days_back and today:
        t = dt.date.fromisoformat(today)
        return ((t - dt.timedelta(days=days_back)).isoformat(), (t - dt.timedelta(days=1)).isoformat())
    raise ValueError("no day selection given")


def lines_in_days(stored: DataFrame, selection) -> DataFrame:
    """Stored lines whose order day is in a list or an inclusive range."""
    df = with_order_day(stored).where(F.col("day").isNotNull())
    if isinstance(selection, tuple):
        lo, hi = selection
        return df.where(F.col("day").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))
    return df.where(F.col("day").isin([F.to_date(F.lit(d)) for d in selection]))


def orders_in_date_window(spark: SparkSession, folder: str, include_days: Sequence[str] = (),
                          start: str | None = "2025-06-01", end: str | None = "2025-06-30",
                          days_back: int | None = 7, today: str | None = "2025-10-01") -> DataFrame:
    """Stored lines selected by order day (list, range or last days)."""
    sel = select_days(include_days, start, end, days_back, today)
    lines = ordered_between(read_table(spark, folder, ORDER_LINES), min(sel), max(sel))
    return lines_in_days(stored_orders(lines, [*LINE_COLUMNS, "product_id"]), sel).select(
        *ORDER_KEY, keys.order_product("product_id").alias("product_id"), "day"
    )


def live_lines(facts: DataFrame, first: str, last: str,
               cancelled: str = DEFAULT.cancelled_status) -> DataFrame:
    """Live order facts of the days [first, last]: cancelled lines dropped,
    null statuses kept, amount as a decimal (null 0)."""
    return (
        facts.where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
        .where(is_live("status", cancelled))
        .withColumn("status", F.trim("status"))
        .withColumn("amount", F.coalesce(numbers.plain_decimal("amount"), F.lit(0).cast("decimal(18,2)")))
    )


def live_order_lines(spark: SparkSession, folder: str, first: str = "2025-09-01",
                     last: str = "2025-09-07") -> DataFrame:
    """Live stored lines of the chosen days, as the logistics job reads them."""
    return live_lines(load_facts(spark, folder, first, last), first, last).select(
        *ORDER_KEY, "product_id", "day", "status", "units", "amount"
    )


def page(stored: DataFrame, skip: int, limit: int) -> DataFrame:
    """One page of stored lines in key order (code points, null as '').

    A top-k sort: each partition keeps only its first skip + limit rows.
    """
    order = [c.asc() for c in keys.exact_key(*ORDER_KEY)] + [F.col("batch_id"), F.col("row_no")]
    rows = stored.orderBy(*order).offset(skip).limit(limit)
    w = Window.orderBy(*order)
    return rows.withColumn("position", (F.row_number().over(w) + F.lit(skip)).cast("bigint"))


def stored_orders_page(spark: SparkSession, folder: str, skip: int = 100, limit: int = 50) -> DataFrame:
    """One page of stored lines in key order, with positions."""
    stored = order_export_load(spark, folder, [*LINE_COLUMNS, "product_id", "status"])
    return page(stored, skip, limit).select(
        "position", *ORDER_KEY, "product_id", "status"
    )


_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
_BOOLEAN_TEXT = ["true", "false", "yes", "no", "1", "0"]


def column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Whether each text column holds only numbers, only booleans or neither.

    One aggregate pass computes every column's counts; the result is then
    turned into one row per column.
    """
    aggs = []
    for c in columns:
        t = F.trim(F.col(c))
        blank = F.col(c).isNull() | (t == "")
        aggs += [
            F.count_if(~blank).alias(f"{c}__nb"),
            F.count_if(~blank & t.rlike(_NUMBER_TEXT)).alias(f"{c}__num"),
            F.count_if(~blank & F.lower(t).isin(_BOOLEAN_TEXT)).alias(f"{c}__bool"),
        ]
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nb").alias("non_blank"),
                 F.col(f"{c}__num").alias("numeric"), F.col(f"{c}__bool").alias("booleans"))
        for c in columns
    ]))
    long = wide.select(rows)
    return long.select(
        "column_name",
        F.col("non_blank").cast("bigint").alias("non_blank"),
        F.col("numeric").cast("bigint").alias("numeric"),
        F.when((F.col("non_blank") > 0) & (F.col("numeric") == F.col("non_blank")), F.lit("number"))
        .when((F.col("non_blank") > 0) & (F.col("booleans") == F.col("non_blank")), F.lit("boolean"))
        .otherwise(F.lit("string")).alias("inferred"),
    )


def column_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Number, boolean or text: the inferred type of every export column."""
    return column_types(read_table(spark, folder, ORDER_LINES), TEXT_COLUMNS)

