"""Trailing calendar-window sums for one or many target dates.

Lines are first reduced to one total per (key, day); each daily total is
then expanded to the target dates whose widest window holds it (a filter of
the parameter-sized target list, no join) and folded by conditional sums.
The order table is scanned once whatever the number of target dates, and a
hot product costs one row per day, not one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F




def daily_totals(facts: DataFrame, keys: Sequence[str], day: str = "day",
                 value: str = "units", first: str | None = None,
                 last: str | None = None) -> DataFrame:
    """One total per (keys, day), optionally only for days in [first, last]."""
    df = facts
    if first is not None:
        df = df.where(F.col(day) >= F.to_date(F.lit(first)))
    if last is not None:
        df = df.where(F.col(day) <= F.to_date(F.lit(last)))
    return df.groupBy(*keys, day).agg(F.sum(value).alias(value))


def trailing_sums(spark: SparkSession, daily: DataFrame, keys: Sequence[str],
                  targets: Sequence[str] | DataFrame, windows: Sequence[int],
                  peak_days: int | None = None, day: str = "day",
                  value: str = "units") -> DataFrame:
    """Window sums ``sum_w`` per (target_date, keys).

    ``targets`` is a list of ISO days or a DataFrame with a ``target_date``
    column of calendar days (broadcast: one row per day). A key appears for a target date when it has a line in the widest
    window.
    With ``peak_days`` the largest daily total in that window is added as
    ``peak_<n>`` and the earliest day reaching it as ``peak_day``.
    """
    widest = max(windows)
    if isinstance(targets, DataFrame):
        tt = F.broadcast(targets.select("target_date").distinct())
        joined = daily.join(
            tt,
            (F.col(day) <= F.col("target_date"))
            & (F.col(day) >= F.date_sub(F.col("target_date"), widest - 1)),
        )
    elif len(targets) == 1:
        t = F.to_date(F.lit(targets[0]))
        joined = daily.where(
            (F.col(day) <= t) & (F.col(day) >= F.date_sub(t, widest - 1))
        ).withColumn("target_date", t)
    else:
        # Each daily row is expanded to the target dates whose widest window
        # holds it: a per-row filter of the (parameter-sized) target list,
        # so no join and no pair of rows is ever compared.
        tlist = F.array(*[F.to_date(F.lit(t)) for t in sorted(targets)])
        mine = F.filter(tlist, lambda t: (t >= F.col(day)) & (t <= F.date_add(F.col(day), widest - 1)))
        joined = daily.withColumn("target_date", F.explode(mine))
    age = F.datediff(F.col("target_date"), F.col(day))
    aggs: list[Column] = [
        F.coalesce(F.sum(F.when(age < w, F.col(value))), F.lit(0)).cast("bigint").alias(f"sum_{w}")
        for w in windows
    ]
    if peak_days:
        in_peak = age < peak_days
        aggs.append(
            F.coalesce(F.max(F.when(in_peak, F.col(value))), F.lit(0)).cast("bigint").alias(f"peak_{peak_days}")
        )
        aggs.append(
            F.min_by(F.col(day), F.when(in_peak, F.struct(-F.col(value), F.col(day)))).alias("peak_day")
        )
    return joined.groupBy("target_date", *keys).agg(*aggs)


def window_rates(windows: Sequence[int]) -> Column:
    """The rates sum_w / w of every window, in window order."""
    return F.array(*[F.col(f"sum_{w}") / F.lit(float(w)) for w in windows])


def top_rates(windows: Sequence[int], k: int = 3) -> Column:
    """The k largest window rates, descending."""
    return F.slice(F.sort_array(window_rates(windows), asc=False), 1, k)


def adaptive_velocity(windows: Sequence[int], k: int = 3, truncate: bool = True) -> Column:
    """Self-weighted mean of the top-k rates: sum of rate * rate / T over the
    top k, T their sum; each term truncated unless ``truncate`` is False;
    0 when T is 0."""
    top = top_rates(windows, k)
    parts = [F.element_at(top, i) for i in range(1, min(k, len(windows)) + 1)]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    terms = [p * p / total for p in parts]
    if truncate:
        terms = [F.floor(t).cast("bigint") for t in terms]
    acc = terms[0]
    for t in terms[1:]:
        acc = acc + t
    zero = F.lit(0).cast("bigint") if truncate else F.lit(0.0)
    return F.when(total > 0, acc).otherwise(zero)


def with_adaptive_velocity(df: DataFrame, windows: Sequence[int], k: int = 3, name: str = "velocity",
                           truncate: bool = True) -> DataFrame:
    """``adaptive_velocity`` as two projections: the sorted top rates are
    computed once per row and the terms read them, instead of repeating
    the sort inside every term."""
    top = df.withColumn("__top", top_rates(windows, k))
    parts = [F.element_at(F.col("__top"), i) for i in range(1, min(k, len(windows)) + 1)]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    terms = [p * p / total for p in parts]
    if truncate:
        terms = [F.floor(t).cast("bigint") for t in terms]
    acc = terms[0]
    for t in terms[1:]:
        acc = acc + t
    zero = F.lit(0).cast("bigint") if truncate else F.lit(0.0)
    return top.withColumn(name, F.when(total > 0, acc).otherwise(zero)).drop("__top")


def fixed_weight_velocity(windows: Sequence[int], weights: Sequence[float]) -> Column:
    """Sum of weight * sum_w / w; weights are not normalised."""
    acc = None
    for w, wt in zip(windows, weights):
        term = F.lit(float(wt)) * F.col(f"sum_{w}") / F.lit(float(w))
        acc = term if acc is None else acc + term
    return acc
