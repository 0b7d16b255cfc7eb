"""Pivot reports over order rows.

A pivot spec is rows x columns x measures. Aggregation is one
``GROUPING SETS`` pass: the leaf level (every row and column dimension),
one subtotal level per proper prefix of the row dimensions and the grand
total, each per column key. Calculated measures are formulas over the
*sums* of their inputs at each level (a ratio of sums, never a mean of
ratios). A wide form pivots column keys into columns on explicit values,
so no extra pass is needed to discover them.

The input rows of the order pivot are order facts with
``cluster`` (trimmed, upper case, null as ''), ``status`` (trimmed, null as
''), ``month`` (``yyyy-MM`` of the order day), ``amount`` (null or
unreadable as 0) and ``units``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import formatting, keys, numbers
from shelfwise.plans.orders import ORDER_KEY, QUANTITY_COLUMNS, load_facts, stored_orders, typed_quantities
from shelfwise.sources.tables import ORDER_LINES, read_table

AMOUNT = "decimal(30,6)"


@dataclass(frozen=True)
class PivotSpec:
    """rows, cols: dimension columns; sums, means, lows, highs: measure columns
    to add up, average, or take the smallest or largest value of; ratios: name ->
    (numerator measure, denominator measure) evaluated on sums per level.

    formulas: (name, Spark SQL text) of further measures. Each level computes them
    in order from its own aggregates (``<measure>_sum`` and so on), the ratios and
    the formulas before. Write divisions as ``try_divide``; a result that is null,
    infinite or not a number becomes ``fallback``."""

    rows: tuple[str, ...]
    cols: tuple[str, ...]
    sums: tuple[str, ...] = ()
    means: tuple[str, ...] = ()
    lows: tuple[str, ...] = ()
    highs: tuple[str, ...] = ()
    count_name: str | None = "line_count"
    ratios: dict = field(default_factory=dict)
    formulas: tuple[tuple[str, str], ...] = ()
    fallback: float = 0.0


ORDER_PIVOT = PivotSpec(
    rows=("cluster", "status"), cols=("month",), sums=("amount", "units"),
    ratios={"avg_price": ("amount_sum", "units_sum")},
)


def pivot_input(facts: DataFrame) -> DataFrame:
    """Order facts as pivot rows."""
    amount = F.coalesce(numbers.plain_decimal("amount", AMOUNT), F.lit(0).cast(AMOUNT))
    return facts.select(
        *ORDER_KEY,
        keys.cluster_label("cluster").alias("cluster"),
        keys.status_label("status").alias("status"),
        F.date_format("day", "yyyy-MM").alias("month"),
        amount.alias("amount"),
        F.col("units").cast("bigint").alias("units"),
    )


def load_pivot_input(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot rows from the stored order lines."""
    return pivot_input(load_facts(spark, folder))


def pivot_levels(rows: DataFrame, spec: PivotSpec = ORDER_PIVOT) -> DataFrame:
    """Long pivot: ``level`` = number of row dimensions kept (leaf = all).

    Null dimension values of the grouped-out levels mark subtotals; the
    input never holds nulls in dimensions ('' stands for missing).
    """
    r, c = list(spec.rows), list(spec.cols)
    sets = [r[:i] + c for i in range(len(r), -1, -1)]
    aggs = [F.sum(m).alias(f"{m}_sum") for m in spec.sums]
    aggs += [F.avg(m).alias(f"{m}_avg") for m in spec.means]
    aggs += [F.min(m).alias(f"{m}_min") for m in spec.lows]
    aggs += [F.max(m).alias(f"{m}_max") for m in spec.highs]
    if spec.count_name:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias(spec.count_name))
    level = sum((1 - F.grouping(d) for d in r[1:]), 1 - F.grouping(r[0])) if r else F.lit(0)
    out = rows.groupingSets(sets, *(r + c)).agg(*aggs, level.cast("int").alias("level"))
    for name, (num, den) in spec.ratios.items():
        out = out.withColumn(name, F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))
                             .otherwise(F.lit(0.0)))
    for name, formula in spec.formulas:
        out = out.withColumn(name, numbers.finite(F.expr(formula), spec.fallback))
    return out


def order_pivot(rows: DataFrame) -> DataFrame:
    """The order pivot (cluster, status by month) with subtotals and total."""
    p = pivot_levels(rows, ORDER_PIVOT)
    return p.select(
        "level", "cluster", "status", "month",
        F.col("amount_sum").cast("double").alias("amount_sum"), "line_count",
        F.coalesce(F.col("units_sum"), F.lit(0)).cast("bigint").alias("units_sum"),
        "avg_price",
    )


def order_pivot_report(spark: SparkSession, folder: str) -> DataFrame:
    """The order pivot over all stored lines."""
    return order_pivot(load_pivot_input(spark, folder))


def slice_rows(rows: DataFrame, contains: dict[str, str] | None = None,
               ranges: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Slicers: case-insensitive substring on dimensions, inclusive ranges on
    measures. Applied to rows before grouping; no match gives no rows."""
    df = rows
    for c, needle in (contains or {}).items():
        df = df.where(F.lower(F.col(c)).contains(needle.lower()))
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            df = df.where(F.col(c) >= F.lit(lo))
        if hi is not None:
            df = df.where(F.col(c) <= F.lit(hi))
    return df


def pivot_slicers(spark: SparkSession, folder: str) -> DataFrame:
    """The order pivot after a cluster slicer and an amount range."""
    rows = slice_rows(load_pivot_input(spark, folder), {"cluster": "берег"}, {"amount": (500, 5000)})
    return order_pivot(rows)


def filter_rows(rows: DataFrame, predicate: str | Column) -> DataFrame:
    """An ad-hoc row filter given as Spark SQL text or a Column (and, or,
    comparisons, IN, RLIKE with ``(?i)`` for case-insensitive patterns);
    a null comparison drops the row."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return rows.where(F.coalesce(cond, F.lit(False)))


ROW_FILTER = (
    "(status = '已送达' AND units >= 2) OR "
    "(cluster RLIKE '(?i)^(ЮЖНЫЙ|ЗАПАДНЫЙ)' AND month IN ('2025-08', '2025-09'))"
)


def pivot_row_filter(spark: SparkSession, folder: str, predicate: str = ROW_FILTER) -> DataFrame:
    """Pivot rows kept by an ad-hoc predicate."""
    rows = filter_rows(load_pivot_input(spark, folder), predicate)
    return rows.select(*ORDER_KEY, "cluster", "status", "month", "units",
                       F.col("amount").cast("double").alias("amount"))


def measure_ranges(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each measure, one row per measure."""
    wide = rows.agg(*[f(m).cast("double").alias(f"{m}__{f.__name__}")
                      for m in measures for f in (F.min, F.max)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}__min").alias("min_value"),
                 F.col(f"{m}__max").alias("max_value")) for m in measures
    ])))


def pivot_measure_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum and maximum of each pivot measure."""
    return measure_ranges(load_pivot_input(spark, folder), ["amount", "units"])


def wide(rows: DataFrame, row_dim: str, col_dim: str, measure: str, values: Sequence[str],
         prefix: str = "m_") -> DataFrame:
    """Wide pivot on explicit column values; empty cells 0."""
    p = rows.groupBy(row_dim).pivot(col_dim, list(values)).agg(F.sum(measure))
    return p.select(row_dim, *[
        F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("double").alias(prefix + v.replace("-", "_"))
        for v in values
    ])


MONTHS = ["2025-03", "2025-04", "2025-05", "2025-06", "2025-07", "2025-08", "2025-09"]


def pivot_wide_form(spark: SparkSession, folder: str, months: Sequence[str] = tuple(MONTHS)) -> DataFrame:
    """Revenue per cluster with one column per month."""
    return wide(load_pivot_input(spark, folder), "cluster", "month", "amount", months)


def display_order(pivot: DataFrame) -> DataFrame:
    """Number a two-level pivot's rows: labels in Unicode root collation,
    each subtotal right after its group, the grand total last.

    The pivot is already aggregated (clusters x statuses), so numbering it
    in one ordered window is cheap.
    """
    total_last = F.when(F.col("level") == 0, 1).otherwise(0)
    sub_after = F.when(F.col("level") == 1, 1).otherwise(0)
    order = [total_last, F.collate(F.coalesce("cluster", F.lit("")), "UNICODE"), sub_after,
             F.collate(F.coalesce("status", F.lit("")), "UNICODE")]
    return pivot.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def pivot_display_order(spark: SparkSession, folder: str, month: str = "2025-09") -> DataFrame:
    """One month's pivot numbered in display order."""
    p = order_pivot_report(spark, folder).where(F.col("month") == month)
    return display_order(p).select("position", "level", "cluster", "status", "amount_sum")


def measure_order(pivot: DataFrame, measure: str = "amount_sum") -> DataFrame:
    """Number a two-level pivot's rows by a measure: groups by their total
    descending, leaves by value descending, subtotal after each group, the
    grand total last."""
    group_total = F.max(F.when(F.col("level") == 1, F.col(measure))).over(Window.partitionBy("cluster"))
    df = pivot.withColumn("__group", group_total)
    total_last = F.when(F.col("level") == 0, 1).otherwise(0)
    sub_after = F.when(F.col("level") == 1, 1).otherwise(0)
    order = [total_last, F.col("__group").desc(), F.col("cluster").asc(), sub_after,
             F.col(measure).desc(), F.col("status").asc()]
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint")).drop("__group")


def pivot_sort_by_measure(spark: SparkSession, folder: str, month: str = "2025-09") -> DataFrame:
    """One month's pivot numbered by revenue."""
    p = order_pivot_report(spark, folder).where(F.col("month") == month)
    return measure_order(p).select("position", "level", "cluster", "status", "amount_sum")


def measure_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot measures as display text."""
    p = order_pivot_report(spark, folder)
    return p.select("level", "cluster", "status", "month",
                    formatting.money_text("amount_sum").alias("amount_text"),
                    formatting.count_text("line_count").alias("count_text"))


def apply_formulas(df: DataFrame, formulas: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Calculated columns in order; each formula may use earlier ones.

    A formula is Spark SQL text or a Column; for guarded division write
    ``coalesce(try_divide(a, b), fallback)``.
    """
    out = df
    for name, expr in formulas:
        out = out.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)
    return out


ORDER_FORMULAS = [
    ("list_value", "p * u"),
    ("discount", "list_value - a"),
    # in doubles, since a quotient of wide decimals keeps only six decimals
    ("discount_pct", "coalesce(try_divide(double(100 * discount), double(list_value)), 0)"),
]


def pivot_calculated_columns(spark: SparkSession, folder: str,
                             formulas: Sequence[tuple[str, str]] = tuple(ORDER_FORMULAS)) -> DataFrame:
    """Order rows with ordered calculated columns."""
    typed = typed_quantities(stored_orders(read_table(spark, folder, ORDER_LINES), QUANTITY_COLUMNS))
    base = typed.select(
        *ORDER_KEY,
        *[F.coalesce(value, F.lit(0).cast(typed.schema[value].dataType)).alias(name)
          for name, value in (("p", "price_value"), ("u", "units_value"), ("a", "amount_value"))],
    )
    out = apply_formulas(base, formulas)
    names = [n for n, _ in formulas]
    return out.select(*ORDER_KEY, *[F.round(n, 4).cast("double").alias(n) for n in names])

