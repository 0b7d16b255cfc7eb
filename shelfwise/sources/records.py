"""Records of delimited text files of any size, read by many tasks.

A quoted cell may hold line breaks, so a record can span several lines, and a
file is cut into blocks without regard to either. A line with an odd number of
quotes opens or closes such a cell. Each block counts these lines; the sums over
the blocks before it tell whether it begins inside a cell, and give its lines
their numbers in the file. Only the lines of records that span several are then
brought together.

The encoding is found per file: UTF-8 if every line is valid, else GB18030 if
every line can be that and most of its letters are common ones, else the
eight-bit encoding of the caller's choice.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.session import scratch_table

#: Quotes further apart than so many lines are strays, not the ends of one cell.
RECORD_LINES = 10_000
UTF8, CHINESE = "utf-8", "gb18030"
#: A letter of two bytes in GB18030, as ISO-8859-1 shows it.
_PAIR = r"([\x81-\xFE])[\x40-\x7E\x80-\xFE]"


def without_quoted_cells(text: Column) -> Column:
    """The record without the cells that are in quotes; quotes inside other cells stay."""
    return F.regexp_replace(F.replace(text, F.lit('""'), F.lit("")), r'(^|[,;\t|])"[^"]*"(?=[,;\t|]|\r?\z)', "$1")


@F.pandas_udf(StringType())
def _decoded(raw: pd.Series, encoding: pd.Series) -> pd.Series:
    return pd.Series([None if r is None else r.decode(e, "replace") for r, e in zip(raw, encoding, strict=True)], dtype=object)


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """file, line (from 1), raw and ``cell`` of every line; ``cell`` numbers the quoted
    cell with line breaks that the line belongs to, and is null elsewhere."""
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("raw"),
        ((F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("turns"))
    blocks = lines.groupBy("file", "block").agg(F.sum("turns").alias("turns"), F.count("*").alias("lines"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file", "block", F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
        (F.sum("turns").over(Window.partitionBy("file")) % 2 == 0).alias("paired"))
    here = Window.partitionBy("file", "block").orderBy("id")
    lines = lines.select("*", F.row_number().over(here).alias("at"), F.sum("turns").over(here).alias("turned")).join(blocks, ["file", "block"])
    after = F.col("turns_before") + F.col("turned")
    inside = F.when((after - F.col("turns")) % 2 == 1, after - F.col("turns")).when(after % 2 == 1, after)
    return lines.select("file", (F.col("lines_before") + F.col("at")).alias("line"), "raw", F.when(F.col("paired"), inside).alias("cell"))


def _encodings(lines: DataFrame, eight_bit: str) -> DataFrame:
    """The encoding of each file."""
    latin = F.when(~F.is_valid_utf8("raw"), F.decode(F.col("raw").cast("binary"), "ISO-8859-1"))
    leads = F.regexp_replace(latin, _PAIR, "$1")
    seen = lines.select("file", F.is_valid_utf8("raw").alias("utf8"),
                        F.regexp_replace(latin, _PAIR, "").rlike(r"[\x80-\xFF]").alias("broken"),
                        F.regexp_count(leads, F.lit(r"[\x80-\xFF]")).alias("letters"),
                        F.regexp_count(leads, F.lit(r"[\xA1-\xD7]")).alias("common"))
    seen = seen.groupBy("file").agg(F.bool_and("utf8").alias("utf8"), F.bool_or("broken").alias("broken"),
                                    F.sum("letters").alias("letters"), F.sum("common").alias("common"))
    chinese = ~F.col("broken") & (2 * F.col("common") >= F.col("letters"))
    return seen.select("file", F.when(F.col("utf8"), UTF8).when(chinese, CHINESE).otherwise(eight_bit).alias("encoding"))


def read_records(spark: SparkSession, path: str, eight_bit: str = "windows-1251") -> DataFrame:
    """file, encoding, line, lines and text of every record in all files below ``path``.

    ``line`` is the number of its first line in the file and ``lines`` how many
    it spans. Line breaks inside quotes stay as they are; a byte-order mark and
    blank lines are left out. Lines that are joined by stray quotes, not by a
    quoted cell between separators, are records of their own.
    """
    lines = scratch_table(_numbered_lines(spark, path), "lines")
    parts = lines.where("cell is not null")
    wide = parts.groupBy("file", "cell").count().where(F.col("count") > RECORD_LINES).select("file", "cell")
    joined = parts.join(wide, ["file", "cell"], "left_anti").groupBy("file", "cell").agg(
        F.sort_array(F.collect_list(F.struct("line", "raw"))).alias("parts"))
    joined = joined.select("file", "parts", F.array_join("parts.raw", "\n").alias("raw"))
    joined = joined.withColumn("whole", ~without_quoted_cells(F.col("raw")).contains('"'))
    one = F.lit(1).cast("long").alias("lines")
    records = lines.where("cell is null").unionByName(parts.join(wide, ["file", "cell"], "left_semi")).select("file", "line", one, "raw").unionByName(
        joined.where("whole").select("file", F.get("parts", F.lit(0))["line"].alias("line"), F.size("parts").cast("long").alias("lines"), "raw")).unionByName(
        joined.where("not whole").select("file", F.inline("parts")).select("file", "line", one, "raw"))

    encodings = scratch_table(_encodings(lines, eight_bit), "encodings")
    records = records.join(encodings, "file")
    text: Column = F.col("raw")
    if encodings.where(F.col("encoding") != UTF8).limit(1).count():  # only then do texts pass through Python
        other = F.when(F.col("encoding") != UTF8, F.col("raw").cast("binary"))
        text = F.coalesce(_decoded(other, "encoding"), text)
    text = F.regexp_replace(F.regexp_replace(text, "^\ufeff", ""), r"\r\z", "")
    return records.select("file", "encoding", "line", "lines", text.alias("text")).where(F.trim("text") != "")
