"""Running totals over one order of all rows, without one task seeing them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import scratch_table


def total_before(df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows that come earlier in ``order``, and 0 for the first.

    The rows are dealt into ranges of the order. Each range adds up its own rows,
    and the totals of the ranges before it, a row each, are added to them.
    ``order`` must tell any two rows apart.
    """
    ranges = scratch_table(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "running-total")
    before = (Window.unboundedPreceding, -1)
    totals = ranges.groupBy("__range").agg(F.sum(value).alias("__total"))
    offsets = totals.select("__range", F.sum("__total").over(Window.orderBy("__range").rowsBetween(*before)).alias("__offset"))
    here = F.sum(value).over(Window.partitionBy("__range").orderBy(*order).rowsBetween(*before))
    zero = F.lit(0)
    return ranges.withColumn(name, here).join(offsets, "__range").withColumn(
        name, F.coalesce(F.col(name), zero) + F.coalesce("__offset", zero)).drop("__range", "__offset")
