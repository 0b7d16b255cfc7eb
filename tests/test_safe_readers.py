"""One bad cell never ends a job, and stores neither lose nor hide rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.functions import dates, keys, numbers
from shelfwise.sinks.export import read_text_csv, write_quoted_csv
from shelfwise.sources.tables import read_table


def read(spark, reader, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(reader("t")).collect()]


def test_numbers(spark):
    assert read(spark, numbers.comma_decimal, "9" * 20, "1,5") == [None, Decimal("1.50")]
    assert read(spark, numbers.plain_decimal, "9" * 20, "") == [None, 0]
    assert read(spark, numbers.strict_number, "12\n", "12", "1 2,5") == [None, 12.0, 12.5]


def test_days(spark):
    assert read(spark, dates.any_day, "9" * 17, "1756684800000") == [None, dt.date(2025, 9, 1)]
    assert read(spark, dates.wall_clock, "2025-09-30 23:59:60", "2025-09-30 23:59:59") == [None, dt.datetime(2025, 9, 30, 23, 59, 59)]


def test_keys(spark):
    assert read(spark, keys.product_key, "1.0000001", "1e-7", "5e45", "1.23e2", "0012.0", "OZN7", "1.5") == [
        "1.0000001", "1e-7", "5e45", "123", "12", "7", "1.5"]


def test_csv_cells_come_back_unchanged(spark, scratch):
    cells = [" pad name ", 'a "quoted" cell', "two\nlines", "ё, ö", "\t"]
    write_quoted_csv(spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string"), f"{scratch}/out", ["i"])
    back = read_text_csv(spark, f"{scratch}/out", ["i", "c"]).collect()
    assert {int(r["i"]): r["c"] for r in back} == dict(enumerate(cells))


def test_appended_rows_are_read(spark, scratch):
    rows = spark.range(5)
    rows.write.parquet(f"{scratch}/t.parquet")
    assert read_table(spark, scratch, "t").count() == 5
    rows.write.mode("append").parquet(f"{scratch}/t.parquet")
    assert read_table(spark, scratch, "t").count() == 10
