"""Even date fill for undated report rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ranking import positions_within


def even_bucket(rank0: Column, n: Column, d: Column) -> Column:
    """0-based bucket of the row at 0-based ``rank0`` when n rows are cut
    into d consecutive buckets, the first n mod d of them one row larger."""
    q = F.floor(n / d).cast("bigint")
    r = (n - q * d).cast("bigint")
    big = r * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1))).otherwise(
        r + F.floor((rank0 - big) / F.greatest(q, F.lit(1)))
    ).cast("int")


def fill_report_days(rows: DataFrame, report: str = "report_id", position: str = "position",
                     date_from: str = "date_from", date_to: str = "date_to",
                     out: str = "day") -> DataFrame:
    """Give each row of a report a day, splitting all the report's rows in
    position order evenly over its requested day range.

    Positions within a report come from ``positions_within``, so even a
    report holding most of the rows is ranked across many tasks.
    """
    ranked = positions_within(rows, report, position)
    d = F.datediff(F.col(date_to), F.col(date_from)) + 1
    bucket = even_bucket(F.col("rank0"), F.col("group_size"), d)
    return ranked.withColumn(out, F.date_add(F.col(date_from), bucket)).drop("rank0", "group_size")
