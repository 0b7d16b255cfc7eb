"""Readers for date and time text.

Exports write days as ``yyyy-MM-dd``, ``dd.MM.yyyy``, ``yyyy/M/d``, with a
time part, or as epoch seconds or milliseconds. Every reader returns null for
text it cannot read and for impossible dates such as 2025-02-30, so bad
cells can be counted and quarantined instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ymd(y: Column, m: Column, d: Column) -> Column:
    """A date from year, month and day parts; null when impossible."""
    text = F.format_string(
        "%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int")
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def iso_or_dotted_day(c) -> Column:
    """``yyyy-MM-dd`` or ``dd.MM.yyyy`` (the ledger's two spellings)."""
    t = F.trim(_col(c))
    iso = F.regexp_extract(t, r"^(\d{4})-(\d{2})-(\d{2})$", 0)
    dot = F.regexp_extract(t, r"^(\d{2})\.(\d{2})\.(\d{4})$", 0)
    return (
        F.when(iso != "", ymd(F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2)))
        .when(dot != "", ymd(F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2)))
    )


def ad_report_day(c) -> Column:
    """``yyyy-MM-dd``, ``dd.MM.yyyy`` or ``yyyy/M/d`` as ad reports write them."""
    t = F.trim(_col(c))
    slash = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
    return F.coalesce(
        iso_or_dotted_day(t),
        F.when(
            t.rlike(slash),
            ymd(F.regexp_extract(t, slash, 1), F.regexp_extract(t, slash, 2),
                F.regexp_extract(t, slash, 3)),
        ),
    )


def epoch_day(epoch: Column, zone: str, unit: str = "ms") -> Column:
    """Calendar day in ``zone`` of an epoch instant; independent of the
    session time zone."""
    ts = F.timestamp_millis(epoch) if unit == "ms" else F.timestamp_seconds(epoch)
    local = F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz"))
    return F.to_date(local)


LAST_MILLISECOND = 253_402_214_400_000  # 9999-12-31, UTC
_YMD_ANYWHERE = r"(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})"
_DMY = r"^(\d{2})\.(\d{2})\.(\d{4})$"


def any_day(c, zone: str = "Asia/Shanghai") -> Column:
    """Every spelling found in the exports, first rule that applies:

    1. a year-month-day anywhere in the text (``-``, ``/`` or ``.``);
    2. ``dd.MM.yyyy``;
    3. a digit string of at least 10^12 as epoch milliseconds, at least 10^9
       as epoch seconds, read as a day in ``zone``; null after the year 9999.
    """
    t = F.trim(_col(c))
    has_ymd = t.rlike(_YMD_ANYWHERE)
    digits = t.rlike(r"^\d{1,18}$")
    n = F.when(digits, t.cast("bigint"))
    return (
        F.when(has_ymd, ymd(F.regexp_extract(t, _YMD_ANYWHERE, 1),
                            F.regexp_extract(t, _YMD_ANYWHERE, 2),
                            F.regexp_extract(t, _YMD_ANYWHERE, 3)))
        .when(t.rlike(_DMY), ymd(F.regexp_extract(t, _DMY, 3),
                                 F.regexp_extract(t, _DMY, 2),
                                 F.regexp_extract(t, _DMY, 1)))
        .when(n >= F.lit(LAST_MILLISECOND), F.lit(None).cast("date"))
        .when(n >= F.lit(10**12), epoch_day(n, zone, "ms"))
        .when(n >= F.lit(10**9), epoch_day(n, zone, "s"))
    )


_WALL_CLOCK = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def wall_clock(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read exactly, with no zone (TIMESTAMP_NTZ).

    Blank, malformed and impossible times give null.
    """
    t = _col(c)
    parts = [F.regexp_extract(t, _WALL_CLOCK, i).cast("int") for i in range(1, 7)]
    return F.when(t.rlike(_WALL_CLOCK) & (parts[5] < 60), F.try_make_timestamp_ntz(*parts))


def wall_clock_reject_reason(c) -> Column:
    """Why an order time was rejected, or null when it reads."""
    t = _col(c)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(F.trim(t) == "", F.lit("blank"))
        .when(~t.rlike(_WALL_CLOCK), F.lit("malformed"))
        .when(wall_clock(t).isNull(), F.lit("impossible date"))
    )


def day_spellings(day: Column) -> Column:
    """The spellings an ad report may use for a day, as an array."""
    return F.array(
        F.date_format(day, "yyyy-MM-dd"),
        F.date_format(day, "dd.MM.yyyy"),
        F.date_format(day, "yyyy/M/d"),
        F.date_format(day, "yyyy/MM/dd"),
    )


def local_midnight_millis(day: Column, zone: str) -> Column:
    """Epoch milliseconds of midnight of ``day`` in ``zone``."""
    ntz = F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))
    return _ntz_utc_millis(F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz))


def _ntz_utc_millis(ntz_utc: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ that holds a UTC wall clock."""
    days = F.unix_date(F.to_date(ntz_utc))
    secs = (
        F.hour(ntz_utc) * 3600 + F.minute(ntz_utc) * 60 + F.second(ntz_utc)
    ).cast("bigint")
    return days.cast("bigint") * 86_400_000 + secs * 1000
