"""Delimited uploads whose separator, encoding and header offset are unknown.

1. **Records.** ``shelfwise.sources.records`` reads every file as records, many
   tasks to a file, whatever its encoding.
2. **Layout.** Per file, the separator and number of fields that most records
   share outside quotes, from the first such record on. That one is the header;
   whatever stands above it is a title.
3. **Rows.** Records below the header become rows. Cells that stand for "no value"
   become null. Columns take their declared type, or become numeric when all
   their cells are plain numbers.

What fits no row is returned as a reject with its file, line and reason. Only the
distinct layouts are collected, not the files or their records.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import scratch_table
from shelfwise.sources.records import read_records, without_quoted_cells

SEPARATORS = (",", ";", "\t", "|")
NO_VALUE = ("", "NULL", "null", "N/A", "n/a", "NA", "na")
#: Codes with leading zeros or more digits than a double holds stay text.
NUMBER = r"^-?(0|[1-9][0-9]{0,14})(\.[0-9]+)?$"
NOT_A_NUMBER = ("nan", "NaN")


class Uploads(NamedTuple):
    """What a folder of uploads holds."""

    rows: DataFrame  #: the typed rows, each with its file as ``_source``
    rejects: DataFrame  #: _source, line, reason and raw text of what fits no row
    files: DataFrame  #: file, encoding, sep, fields, header and header_line


def _fields(bare: Column, sep: Column) -> Column:
    """The number of fields: separators outside quoted cells, plus one."""
    return F.length(bare) - F.length(F.replace(bare, sep, F.lit(""))) + 1


def _measured(records: DataFrame, separators: Sequence[str]) -> DataFrame:
    """Adds ``counts``, the number of fields by each separator, and ``stray``: a
    quote that opens a cell but does not close it. Both are worked out once."""
    bare = without_quoted_cells(F.col("text"))
    found = F.transform(F.array(bare), lambda b: F.struct(
        F.array(*[_fields(b, F.lit(sep)) for sep in separators]).alias("counts"), b.rlike(r'(^|[,;\t|])"').alias("stray")))
    return records.withColumn("found", F.get(found, F.lit(0))).select("*", "found.*").drop("found")


def layouts(records: DataFrame, separators: Sequence[str] = SEPARATORS) -> DataFrame:
    """Per file: encoding, separator, number of fields, header and the header's line.

    A separator counts if, from the first record with its number of fields on,
    at least half of the lines have that number. Of several, the one that splits
    off most cells is taken, where lines below that do not fit weigh heavily
    against it: a pattern of the title lines ends with them. A file without a
    separator has a single column.
    """
    return _layouts(_measured(records, separators), separators)


def _layouts(records: DataFrame, separators: Sequence[str]) -> DataFrame:
    # Texts stay out of the grouping; only the headers are looked up afterwards.
    ends = records.groupBy("file").agg(F.max(F.col("line") + F.col("lines") - 1).alias("end"))
    shapes = records.groupBy("file", "encoding", "counts").agg(
        F.count("*").alias("agree"), F.sum("lines").alias("covered"), F.min("line").alias("header_line"))
    shapes = shapes.select("*", F.posexplode("counts").alias("at", "fields")).withColumn(
        "sep", F.get(F.array(*map(F.lit, separators)), F.col("at")))
    shapes = shapes.groupBy("file", "encoding", "sep", "fields").agg(
        F.sum("agree").alias("agree"), F.sum("covered").alias("covered"), F.min("header_line").alias("header_line"))
    share = F.col("covered") / (F.col("end") - F.col("header_line") + 1)
    splits = (F.col("fields") > 1) & (share >= 0.5)
    best = F.max_by(F.struct("sep", "fields", "header_line"),
                    F.struct(splits, F.when(~splits, -F.col("fields")), F.col("agree") * (F.col("fields") - 1) * F.pow(share, F.lit(16)), "agree", "sep"))
    chosen = shapes.join(ends, "file").groupBy("file", "encoding").agg(best.alias("best")).select("file", "encoding", "best.*")
    chosen = scratch_table(chosen, "shapes")
    headers = records.select("file", F.col("line").alias("header_line"), F.col("text").alias("header"))
    return chosen.join(headers, ["file", "header_line"]).select("file", "encoding", "sep", "fields", "header", "header_line")


def column_names(header: str, sep: str) -> list[str]:
    """The header's cells; empty and repeated names get their position."""
    names: list[str] = []
    for position, cell in enumerate(next(csv.reader([header], delimiter=sep)), 1):
        name = cell.strip() or f"column_{position}"
        while name in names:
            name = f"{name}_{position}"
        names.append(name)
    return names


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Casts each of ``columns`` whose values are all plain numbers to double."""
    cells = {c: F.trim(F.col(f"`{c}`")) for c in columns}
    plain = {c: F.when(~v.isin(*NOT_A_NUMBER), v) for c, v in cells.items()}
    numeric = df.agg(F.lit(0), *[F.bool_and(v.rlike(NUMBER)).alias(str(i)) for i, v in enumerate(plain.values())]).first()[1:]
    casts = {c: plain[c].try_cast("double") for c, is_number in zip(columns, numeric, strict=True) if is_number}
    return df.select(*[casts.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns])


def ingest(spark: SparkSession, folder: str, types: Mapping[str, str] | None = None, keys: Sequence[str] = (),
           eight_bit: str = "windows-1251") -> Uploads:
    """The rows, rejects and layouts of all files below ``folder``.

    ``types`` declares columns (name to SQL type); a row with a cell that is no
    such value is rejected. The other columns' types follow from their values.
    In the columns of ``keys``, only an empty cell means "no value". ``eight_bit``
    is the encoding of files that are neither UTF-8 nor Chinese. Rows without any
    value are left out, and columns that a file lacks are null.
    """
    types = types or {}
    records = scratch_table(_measured(read_records(spark, folder, eight_bit), SEPARATORS), "records")
    files = scratch_table(_layouts(records, SEPARATORS), "layouts")
    body = records.drop("encoding").join(files, "file").where(F.col("line") > F.col("header_line"))
    place = F.array_position(F.array(*map(F.lit, SEPARATORS)), F.col("sep")).cast("int")
    body = body.withColumn("fits", ~F.col("stray") & (F.element_at("counts", place) == F.col("fields")))
    rejects = body.where(~F.col("fits")).select(F.col("file").alias("_source"), "line", F.concat(F.lit("does not fit "), "fields", F.lit(" columns")).alias("reason"),
                             F.col("text").alias("raw"))
    body, rows = body.where("fits"), None
    for layout in files.select("sep", "header").distinct().collect():
        names = column_names(layout["header"], layout["sep"])
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        parsed = F.from_csv("text", schema, {"sep": layout["sep"], "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})
        same = (F.col("sep") == layout["sep"]) & (F.col("header") == layout["header"])
        cells = [F.when(~F.col(f"c{i}").isin(*([""] if name in keys else NO_VALUE)), F.col(f"c{i}")).alias(name)
                 for i, name in enumerate(names)]
        # inline, because the cells of a struct would each parse the record again
        part = body.where(same).select(F.struct("file", "line", "text").alias("_record"), F.inline(F.array(parsed))).select("_record", *cells)
        part = part.where(F.coalesce(*[F.col(f"`{name}`") for name in names]).isNotNull())
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    if rows is None:
        raise ValueError(f"no readable delimited files under {folder}")

    declared = {c: F.trim(F.col(f"`{c}`")).try_cast(t) if t != "string" else F.col(f"`{c}`") for c, t in types.items() if c in rows.columns}
    wrong = [F.when(F.col(f"`{c}`").isNotNull() & v.isNull(), f"{c} is no {types[c]}") for c, v in declared.items()]
    reason = F.concat_ws(", ", *wrong) if wrong else F.lit("")
    rejects = rejects.unionByName(rows.where(reason != "").select(
        F.col("_record.file").alias("_source"), "_record.line", reason.alias("reason"), F.col("_record.text").alias("raw")))
    columns = [c for c in rows.columns if c != "_record"]
    rows = rows.where(reason == "").select(F.col("_record.file").alias("_source"), *[declared.get(c, F.col(f"`{c}`")).alias(c) for c in columns])
    return Uploads(infer_types(rows, [c for c in columns if c not in types]), rejects, files)


def load_uploads(uploads: Uploads, target: str) -> None:
    """Writes the tables ``rows``, ``rejects`` and ``files`` below ``target``."""
    for name, table in uploads._asdict().items():
        table.write.parquet(f"{target}/{name}")
