"""Hosted-sheet records to a flat table.

A sheet export is JSON lines ``{"record_id": ..., "fields": {field: cell}}``
plus the sheet's field schema (field id, field name, field type). Cells are
typed and nested: numbers, checkboxes, rich text as a list of segments,
selects as objects or lists of objects, dates as epoch milliseconds.

Field types: 1 text, 2 number, 3 single select, 4 multi select, 5 date,
7 checkbox. Numbers become doubles, checkboxes booleans (1, true, yes, y, t),
dates calendar days in a zone, and anything else text taken from the first
of ``text``, ``value``, ``name``, ``title`` or ``label``; a list gives its
first item or all items joined. Cells are read as VARIANT, so any nesting is
handled by expressions; only the field schema (one row per sheet column) is
collected to the driver to name the output columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import epoch_day

TEXT_KEYS = ["text", "value", "name", "title", "label"]
TRUE_WORDS = ["1", "true", "yes", "y", "t"]
RECORD_SCHEMA = "record_id string, fields map<string, variant>"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Sheet records as (record_id, fields map of VARIANT cells)."""
    return spark.read.schema(RECORD_SCHEMA).json(path)


def _scalar_text(v: Column) -> Column:
    return F.coalesce(*[F.try_variant_get(v, f"$.{k}", "string") for k in TEXT_KEYS],
                      F.try_variant_get(v, "$", "string"))


def cell_text(cell: Column, join_sep: str | None = None) -> Column:
    """Text of a cell: scalar, object or list (first item, or all joined).
    A select cell may hold its list under ``value``."""
    items = F.coalesce(F.try_variant_get(cell, "$", "array<variant>"), F.try_variant_get(cell, "$.value", "array<variant>"))
    texts = F.transform(items, _scalar_text)
    listed = F.array_join(texts, join_sep) if join_sep is not None else F.try_element_at(texts, F.lit(1))
    return F.when(items.isNotNull(), listed).otherwise(_scalar_text(cell))


def cell_value(cell: Column, field_type: int, zone: str, join_sep: str | None) -> Column:
    """A cell read by its field type."""
    if field_type == 2:
        return F.coalesce(F.try_variant_get(cell, "$", "double"), cell_text(cell).try_cast("double"))
    if field_type == 7:
        return F.lower(F.trim(cell_text(cell))).isin(TRUE_WORDS)
    if field_type == 5:
        ms = F.coalesce(F.try_variant_get(cell, "$", "bigint"), cell_text(cell).try_cast("bigint"))
        return epoch_day(ms, zone, "ms")
    return cell_text(cell, join_sep)


def records_to_table(records: DataFrame, field_schema: DataFrame, keep_record_id: bool = True,
                     zone: str = "Asia/Shanghai", join_sep: str | None = None) -> DataFrame:
    """Flatten sheet records by the sheet's field schema
    (``field_id``, ``field_name``, ``field_type``); ids map to names."""
    fields = field_schema.select("field_id", "field_name", "field_type").collect()
    cols = [cell_value(F.col("fields")[f["field_id"]], int(f["field_type"]), zone, join_sep).alias(f["field_name"])
            for f in fields]
    return records.select(*(["record_id"] if keep_record_id else []), *cols)


def records_on_days(table: DataFrame, day_field: str, days: list[str],
                    condition: Column | str | None = None) -> DataFrame:
    """Sheet rows whose local day (a date field) is any of ``days`` and that
    meet an extra condition; the union of per-day reads as one filter."""
    keep = F.col(day_field).isin([F.to_date(F.lit(d)) for d in days])
    if condition is not None:
        keep = keep & (F.expr(condition) if isinstance(condition, str) else condition)
    return table.where(keep)
