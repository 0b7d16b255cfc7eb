"""What is broadcast, and why its size is bounded.

Only two kinds of tables are broadcast by hint here:

* tables built from a parameter list (report days, target days): their size
  is the length of that list;
* tables of calendar days derived from the data (distinct snapshot dates):
  at most one row per day, a few thousand for a decade.

Rule and dimension tables (tariff rules, the cluster tree, campaigns) carry
no hint: Spark broadcasts them by their statistics under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks
the real size at run time, falling back to a shuffled join when a table
outgrows the threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def day_table(spark: SparkSession, days: list[str], name: str = "day") -> DataFrame:
    """A small table of calendar days from a parameter list (bounded by it).

    A run of consecutive days is generated on the executors from its first
    day; any other list is sent as literal rows.
    """
    parsed = sorted(dt.date.fromisoformat(d) for d in set(days))
    if parsed and (parsed[-1] - parsed[0]).days == len(parsed) - 1:
        table = spark.range(len(parsed)).select(
            F.date_add(F.lit(parsed[0]), F.col("id").cast("int")).alias(name))
    else:
        table = spark.createDataFrame([(d,) for d in parsed], f"{name} date")
    return F.broadcast(table)


def calendar_days(df: DataFrame, column: str) -> DataFrame:
    """Distinct calendar days of ``column``, broadcast: one row per day."""
    return F.broadcast(df.select(column).distinct())
