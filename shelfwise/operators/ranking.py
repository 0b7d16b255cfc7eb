"""Row positions within groups without gathering a group into one task.

A plain ``row_number()`` window puts every row of a group in one task, so
one group holding a large share of the rows makes one slow, memory-bound
task. Here a group is cut into fixed blocks of its position numbers. Each
block ranks its own rows, and a small table of block sizes gives every block
its offset within the group. The blocks depend on the rows alone, so the
result is the same at any size and on any partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 100_000


def positions_within(df: DataFrame, group: str, position: str) -> DataFrame:
    """Adds ``rank0`` (0-based rank of the row in its group by the whole
    number ``position``) and ``group_size``. Rows of a group that share a
    position are ranked next to each other."""
    blocked = df.withColumn("__block", F.floor(F.col(position) / BLOCK))
    local = blocked.withColumn(
        "__local", F.row_number().over(Window.partitionBy(group, "__block").orderBy(position)) - 1)
    sizes = blocked.groupBy(group, "__block").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(group).alias("__group"), F.col("__block").alias("__of"),
        F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__offset"),
        F.sum("__size").over(Window.partitionBy(group)).alias("group_size"),
    )
    same = F.col(group).eqNullSafe(F.col("__group")) & F.col("__block").eqNullSafe(F.col("__of"))
    return (local.join(offsets, same)
            .withColumn("rank0", (F.col("__offset") + F.col("__local")).cast("bigint"))
            .drop("__block", "__local", "__offset", "__group", "__of"))
