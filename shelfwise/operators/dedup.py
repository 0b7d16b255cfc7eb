"""First or latest row per key.

Both are one hash-partitioned aggregate: ``min_by``/``max_by`` of the whole
row ordered by an explicit ordering, so "first" never depends on arrival
order or partitioning. Partial aggregation runs before the shuffle, so
exact repeats and hot keys are combined map-side.

That aggregate sorts whole rows, so a task needs memory for all rows it is
given. Large inputs are therefore dealt out to as many tasks as their size
needs, whatever the size of files and the number of shuffle partitions: first
by key and order, which also shares out the copies of a hot key, then by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import exact_key


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


#: Bytes of stored tables that one task sorts; in memory they take 10 to 20 times as much.
TASK_BYTES = 8 << 20


def _tasks(df: DataFrame) -> int | None:
    """How many tasks the tables that ``df`` reads need; None if one is enough or
    Spark does not know their size, as for the micro-batches of a stream."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    if not TASK_BYTES < size < 1 << 50:
        return None
    return max(-(-size // TASK_BYTES), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _best_rows(df: DataFrame, keys: dict[str, Column], row: Column, order: Sequence, latest: bool) -> DataFrame:
    """``row`` with the smallest or largest ``order`` of each key, as ``__row``."""
    best, most = (F.max_by, F.max) if latest else (F.min_by, F.min)
    ordering = F.struct(*_cols(order))
    named = [c.alias(name) for name, c in keys.items()]
    tasks = _tasks(df)
    if tasks is None:
        return df.groupBy(*named).agg(best(row, ordering).alias("__row"))
    share = F.pmod(F.xxhash64(ordering), F.lit(tasks)).alias("__share")
    rows = df.select(*named, share, row.alias("__row"), ordering.alias("__order"))
    shared = rows.repartition(tasks, *keys, "__share").groupBy(*keys, "__share").agg(
        best("__row", "__order").alias("__row"), most("__order").alias("__order"))
    return shared.repartition(tasks, *keys).groupBy(*keys).agg(best("__row", "__order").alias("__row"))


def _pick(df: DataFrame, keys: Sequence, order: Sequence, latest: bool,
          exact_text: bool) -> DataFrame:
    if exact_text:
        # Keys compare as text with null = '', but the row keeps its own
        # spelling, so the whole row travels in the struct.
        named = {f"__k{i}": k for i, k in enumerate(exact_key(*keys))}
        row = F.struct(*[F.col(c) for c in df.columns])
        return _best_rows(df, named, row, order, latest).select("__row.*")
    # Typed keys are grouping columns themselves, so filters on them are
    # pushed below the aggregate (and on to the scan).
    names = [k for k in keys if isinstance(k, str)]
    named = {k if isinstance(k, str) else f"__k{i}": c for i, (k, c) in enumerate(zip(keys, _cols(keys)))}
    row = F.struct(*[F.col(c) for c in df.columns if c not in names])
    return _best_rows(df, named, row, order, latest).select(*names, "__row.*").select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence, order: Sequence,
                  exact_text: bool = True) -> DataFrame:
    """The first row per key in ``order``; all columns of that row unchanged.

    With ``exact_text`` the keys compare as exact text with null equal to ''.
    """
    return _pick(df, keys, order, latest=False, exact_text=exact_text)


def latest_per_key(df: DataFrame, keys: Sequence, order: Sequence,
                   exact_text: bool = False) -> DataFrame:
    """The row with the largest ``order`` per key (newest download wins)."""
    return _pick(df, keys, order, latest=True, exact_text=exact_text)
