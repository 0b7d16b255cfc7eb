"""Latest snapshot on or before a day, for one or many report days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.broadcast import day_table


def latest_on_or_before(df: DataFrame, as_of: str, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the latest ``date_col`` on or before ``as_of`` (one date for
    the whole table). The chosen date is a one-row aggregate joined back."""
    d = F.to_date(F.lit(as_of))
    eligible = df.where(F.col(date_col) <= d)
    latest = eligible.agg(F.max(date_col).alias("__latest"))
    return eligible.join(F.broadcast(latest), F.col(date_col) == F.col("__latest")).drop("__latest")


def snapshot_for_days(spark: SparkSession, df: DataFrame, days: Sequence[str],
                      date_col: str = "snapshot_date", out: str = "report_date") -> DataFrame:
    """Map each report day to the latest ``date_col`` on or before it.

    Returns (``out``, ``date_col``). Both sides are small: report days come
    from a parameter and snapshot dates are calendar days.
    """
    dates = df.select(date_col).distinct()
    rd = day_table(spark, list(days), out)
    return (
        rd.join(dates, F.col(date_col) <= F.col(out))
        .groupBy(out).agg(F.max(date_col).alias(date_col))
    )
