"""Upserts of many batches, replayed in order by one plan."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def replay_upserts(changes: DataFrame, stored: DataFrame, batch: str, keys: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """What each batch does to a stored table, and the table's rows afterwards.

    ``changes`` has a row per batch and key, ``stored`` a row per key with the
    batch that wrote it last; null keys equal each other. Each field is a struct
    with one value ``v``, or null if the batch does not have the field: the value
    before it then stays. A batch older than the stored row changes nothing.

    Returns all rows of both with ``new`` (from ``changes``), ``inserted``,
    ``matched`` and ``modified``, and in the fields the values after the batch.
    The last row of a key by ``batch`` and ``new`` is what the table then holds.
    """
    columns = [batch, *keys, *fields]
    rows = stored.select(*columns, F.lit(False).alias("new")).unionByName(changes.select(*columns, F.lit(True).alias("new")))
    key = Window.partitionBy(*keys)
    rows = rows.withColumn("version", F.max(F.when(~F.col("new"), F.col(batch))).over(key))
    rows = rows.withColumns({f: F.when(F.col("version").isNull() | (F.col(batch) >= F.col("version")), F.col(f)) for f in fields})
    order = key.orderBy(batch, "new")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    held = {f: F.last(f, ignorenulls=True) for f in fields}
    changed = reduce(or_, [~held[f].over(before).eqNullSafe(held[f].over(after)) for f in fields])
    known = F.col("version").isNotNull() | (F.row_number().over(order) > 1)
    return rows.select(
        batch, *keys, "new", (F.col("new") & ~known).alias("inserted"), (F.col("new") & known).alias("matched"),
        (F.col("new") & known & changed).alias("modified"), *[held[f].over(after)["v"].alias(f) for f in fields])
