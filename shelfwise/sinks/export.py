"""Report exports: fully quoted CSV and JSON-lines sheet records."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import local_midnight_millis


def write_quoted_csv(df: DataFrame, path: str, order: Sequence[str]) -> None:
    """UTF-8 CSV with a header and every cell quoted, rows in ``order``.

    The global sort range-partitions the rows, so part files are written in
    parallel and read back in order; no single task holds the whole report.
    Numbers are written plainly, dates as ``yyyy-MM-dd``, nulls as empty
    quoted cells and embedded quotes doubled.
    """
    (df.orderBy(*order).write.mode("overwrite")
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_text_csv(spark, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written report back with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", True).option("encoding", "UTF-8").csv(path))


def sheet_records(df: DataFrame, date_cols: Sequence[str], zone: str) -> DataFrame:
    """One JSON object per row for a hosted sheet: dates as epoch
    milliseconds of local midnight in ``zone``, whole numbers as integers,
    null values left out of the object."""
    fields = [
        local_midnight_millis(F.col(c), zone).alias(c) if c in date_cols else F.col(c)
        for c in df.columns
    ]
    return df.withColumn("record", F.to_json(F.struct(*fields)))


def typed_record(df: DataFrame) -> Column:
    """Each row as the JSON record of a hosted sheet with typed columns.

    ``{"fields": {column: cell}}``, where a text cell is a list with one segment,
    a number has no fraction if it is whole, and empty cells (null, '', not a
    number, infinite) are left out, so that writing the record overwrites nothing.
    """
    cells = []
    for name, kind in df.dtypes:
        value = F.col(f"`{name}`")
        if kind == "string":
            cell = F.when(value != "", F.to_json(F.array(F.struct(F.lit("text").alias("type"), value.alias("text")))))
        elif kind in ("double", "float"):
            whole = (value == F.floor(value)) & (F.abs(value) < 1e15)
            number = F.when(whole, value.try_cast("bigint").cast("string")).otherwise(value.cast("string"))
            cell = F.when(~F.isnan(value) & (F.abs(value) < float("inf")), number)
        elif kind.startswith("decimal"):
            cell = F.when(value == F.floor(value), F.floor(value).cast("string")).otherwise(F.regexp_replace(value.cast("string"), "0+$", ""))
        else:  # whole numbers and booleans
            cell = value.cast("string")
        cells.append(F.concat(F.lit(json.dumps(name, ensure_ascii=False) + ":"), cell))
    return F.concat(F.lit('{"fields":{'), F.concat_ws(",", *cells), F.lit("}}"))


def write_json_lines(records: DataFrame, path: str, column: str = "record") -> None:
    """Write one record text per line."""
    records.select(column).write.mode("overwrite").text(path)
