"""Text readers: numbers, dates, keys and names, on hand-made cells."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import dates, keys, numbers

NBSP = "\u00a0"


def one_col(spark, values, name="raw"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


NUMBER_CASES = [
    # text, locale, strict, first_token, prefix
    ("5782,00", 5782.0, 5782.0, 5782.0, 5782.0),
    ("1 234,56", 1234.56, 1234.56, 1234.56, 1234.56),
    (f"1{NBSP}234,56", 1234.56, None, 1.0, 1234.56),
    ("1,234.56", 1234.56, None, 1.234, 1234.56),
    ("1.234,56", 1234.56, None, 1.234, 1234.56),
    ("1,234,567", 0.0, None, 1.234, 1.234),
    ("-63,5", -63.5, -63.5, 63.5, -63.5),
    ("₽12", 12.0, None, 12.0, 0.0),
    ("—", 0.0, None, 0.0, 0.0),
    ("", 0.0, None, 0.0, 0.0),
    (None, 0.0, None, 0.0, 0.0),
]


def test_number_readers(spark):
    df = one_col(spark, [c[0] for c in NUMBER_CASES]).select(
        "raw",
        numbers.locale_number("raw").alias("locale"),
        numbers.strict_number("raw").alias("strict"),
        numbers.first_token_number("raw").alias("first"),
        numbers.prefix_number("raw").alias("prefix"),
    )
    got = {r["raw"]: (r["locale"], r["strict"], r["first"], r["prefix"]) for r in df.collect()}
    for raw, *want in NUMBER_CASES:
        assert got[raw] == pytest.approx(tuple(want), nan_ok=True) or got[raw] == tuple(want), raw


def test_locale_failure_flag(spark):
    df = one_col(spark, ["1,234,567", "abc", "—", "12,5", None]).select(
        "raw", numbers.locale_failed("raw").alias("failed"))
    got = {r["raw"]: r["failed"] for r in df.collect()}
    assert got == {"1,234,567": True, "abc": True, "—": False, "12,5": False, None: False}


def test_first_token_integer_rounds_half_even(spark):
    df = one_col(spark, ["2,5", "3.5", "-63,5"]).select("raw", numbers.first_token_integer("raw").alias("i"))
    assert {r["raw"]: r["i"] for r in df.collect()} == {"2,5": 2, "3.5": 4, "-63,5": 64}


def test_order_export_numbers(spark):
    df = spark.createDataFrame(
        [("1,200", "1 234,50", "1234.50"), ("", None, " "), ("x", "1,2,3", "12,5")],
        "units string, unit_price string, amount string",
    ).select(numbers.grouped_integer("units").alias("u"), numbers.comma_decimal("unit_price").alias("p"),
             numbers.plain_decimal("amount").alias("a"))
    rows = [tuple(None if v is None else float(v) for v in r) for r in df.collect()]
    assert rows == [(1200.0, 1234.5, 1234.5), (0.0, 0.0, 0.0), (None, None, None)]


def test_any_day_spellings(spark):
    cells = ["2025/8/21", "2025.8.21", "2025-08-21 23:59:59", "21.08.2025", "1755705600000",
             "1755705600", "2025-02-30", "junk", "123"]
    df = one_col(spark, cells).select("raw", dates.any_day("raw", "Asia/Shanghai").alias("d"),
                                      dates.any_day("raw", "UTC").alias("u"))
    got = {r["raw"]: (r["d"], r["u"]) for r in df.collect()}
    day = dt.date(2025, 8, 21)
    for c in cells[:4]:
        assert got[c] == (day, day)
    assert got["1755705600000"] == (day, dt.date(2025, 8, 20))
    assert got["1755705600"] == (day, dt.date(2025, 8, 20))
    assert got["2025-02-30"] == (None, None)
    assert got["junk"] == (None, None) and got["123"] == (None, None)


def test_epoch_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1755705600000,)], "ms long").select(
            dates.epoch_day(F.col("ms"), "Asia/Shanghai").alias("d"))
        assert df.first()["d"] == dt.date(2025, 8, 21)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_rejects(spark):
    cells = ["2025-08-07 23:59:59", "2025-02-30 10:00:00", "", None, "N/A", "2025-8-7 1:00:00"]
    df = one_col(spark, cells).select("raw", dates.wall_clock("raw").alias("ts"),
                                      dates.wall_clock_reject_reason("raw").alias("why"))
    got = {r["raw"]: (r["ts"], r["why"]) for r in df.collect()}
    assert got["2025-08-07 23:59:59"] == (dt.datetime(2025, 8, 7, 23, 59, 59), None)
    assert got["2025-02-30 10:00:00"] == (None, "impossible date")
    assert got[""] == (None, "blank") and got[None] == (None, "null")
    assert got["N/A"] == (None, "malformed") and got["2025-8-7 1:00:00"] == (None, "malformed")


def test_product_keys(spark):
    cells = ["123.0", "1.23e2", "OZN123", ' "OZN123"', f"{NBSP}123 ", "00123", "AB-1", "", "1.5"]
    df = one_col(spark, cells).select("raw", keys.product_key("raw").alias("k"))
    got = {r["raw"]: r["k"] for r in df.collect()}
    for c in cells[:6]:
        assert got[c] == "123", c
    assert got["AB-1"] == "AB-1" and got[""] is None and got["1.5"] == "1.5"


def test_name_key_is_idempotent_and_case_free(spark):
    cells = ["  ВОСОПА   хаб ", "восопа хаб", f"ВОСОПА{NBSP}ХАБ", "ЗЕРЁТУ_РФЦ", "зерету_рфц", "ABC _X", "ABC_X"]
    df = one_col(spark, cells).select("raw", keys.name_key("raw").alias("k"))
    df = df.select("raw", "k", keys.name_key("k").alias("kk"))
    rows = {r["raw"]: r for r in df.collect()}
    assert {rows[c]["k"] for c in cells[:3]} == {"ВОСОПА ХАБ"}
    assert rows["ЗЕРЁТУ_РФЦ"]["k"] == rows["зерету_рфц"]["k"] == "ЗЕРЕТУ_РФЦ"
    assert rows["ABC _X"]["k"] != rows["ABC_X"]["k"]
    assert all(r["k"] == r["kk"] for r in rows.values())


def test_barcode_and_order_product(spark):
    df = spark.createDataFrame([(' "OZN1000000003" ', "1000000003.0")], "b string, p string").select(
        keys.barcode_product("b").alias("b"), keys.order_product("p").alias("p"))
    assert tuple(df.first()) == ("1000000003", "1000000003")


def test_guarded_divide(spark):
    df = spark.createDataFrame([(10.0, 2.0), (1.0, 0.0), (None, 1.0), (1.0, None)], "a double, b double")
    got = [r[0] for r in df.select(numbers.guarded_divide("a", "b")).collect()]
    assert got == [5.0, 0.0, 0.0, 0.0]
