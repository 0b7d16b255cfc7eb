"""Readers for number text as the exports write it.

Each export family writes numbers its own way, so each has its own reader.
All of them are plain column expressions (regular expressions, ``translate``
and checked casts), so they run inside whole-stage code generation.

* ``locale_number``       ad reports: either decimal mark, grouping spaces,
  junk characters dropped; failures read as 0 and are flagged.
* ``strict_number``       ad metrics read strictly: whole text or null.
* ``first_token_number``  ledger charges: the first unsigned number.
* ``prefix_number``       pivot cells: the leading number, else 0.
* ``grouped_integer`` / ``comma_decimal`` / ``plain_decimal``  order export
  quantities (commas group thousands) and prices (comma is the decimal mark).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"
# Texts the ad exports write for "no value"; they read as 0 without failing.
EMPTY_TOKENS = ["", "-", "—", "NaN", "None", "null"]

_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_SIGNED_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
MONEY = "decimal(30,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c) -> Column:
    """Trim all Unicode white space, the no-break space included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def _resolve_marks(t: Column) -> Column:
    """Decide the decimal mark when commas and points may both occur.

    The last separator is the decimal mark when both kinds occur and the
    other kind is dropped; commas alone are decimal marks. ``translate``
    maps a comma to a point and deletes points in one step.
    """
    return F.when(t.rlike(r",[^.]*$"), F.translate(t, ",.", ".")).otherwise(F.translate(t, ",", ""))


def locale_clean(c) -> Column:
    """The text the locale reader tries to read as a number: every character
    but digits, separators and minus removed, the decimal mark resolved."""
    return _resolve_marks(F.regexp_replace(_col(c), r"[^0-9,.\-]", ""))


def locale_is_empty(c) -> Column:
    """True for the texts the exports write for no value."""
    return unicode_trim(c).isin(EMPTY_TOKENS)


def locale_failed(c) -> Column:
    """True when a non-null, non-empty text could not be read."""
    return _col(c).isNotNull() & ~locale_is_empty(c) & locale_clean(c).try_cast(MONEY).isNull()


def locale_decimal(c, dtype: str = MONEY) -> Column:
    """Locale reading as an exact decimal; null, empty and failures give 0."""
    return F.coalesce(locale_clean(c).try_cast(dtype), F.lit(0).cast(dtype))


def locale_number(c) -> Column:
    """Locale reading as a double; null, empty and failures give 0."""
    return locale_decimal(c).cast("double")


def strict_number(c) -> Column:
    """Ordinary spaces removed, commas as points, whole text or null."""
    t = F.translate(F.regexp_replace(_col(c), " ", ""), ",", ".")
    return F.when(t.rlike(_SIGNED_DECIMAL), t.try_cast("double"))


def first_token_decimal(c, dtype: str = MONEY) -> Column:
    """First unsigned number (comma or point as decimal mark), else 0."""
    t = F.regexp_replace(F.coalesce(_col(c), F.lit("")), " ", "")
    tok = F.regexp_extract(t, r"([0-9]+([.,][0-9]+)?)", 1)
    return F.coalesce(F.translate(tok, ",", ".").try_cast(dtype), F.lit(0).cast(dtype))


def first_token_number(c) -> Column:
    """The first-token reading as a double."""
    return first_token_decimal(c).cast("double")


def first_token_integer(c) -> Column:
    """The first-token value rounded half to even."""
    return F.bround(first_token_decimal(c), 0).cast("bigint")


def prefix_number(c) -> Column:
    """Leading number after resolving separators as the locale reader does."""
    t = _resolve_marks(F.regexp_replace(_col(c), f"[ {NBSP}]", ""))
    tok = F.regexp_extract(t, r"^(-?[0-9]+(\.[0-9]+)?)", 1)
    return F.coalesce(tok.try_cast("double"), F.lit(0.0))


def is_blank(c) -> Column:
    """Null or only white space."""
    return _col(c).isNull() | (unicode_trim(c) == "")


def grouped_integer(c) -> Column:
    """Quantity text: commas group thousands; blank 0; unreadable null."""
    t = F.regexp_replace(unicode_trim(c), ",", "")
    return (
        F.when(is_blank(c), F.lit(0).cast("bigint"))
        .when(t.rlike(r"^-?[0-9]{1,18}\z"), t.try_cast("bigint"))
    )


def comma_decimal(c, dtype: str = "decimal(18,2)") -> Column:
    """Price text: spaces dropped, comma as decimal mark; blank 0; else null."""
    t = F.translate(F.regexp_replace(_col(c), f"[ {NBSP}]", ""), ",", ".")
    return (
        F.when(is_blank(c), F.lit(0).cast(dtype))
        .when(t.rlike(_SIGNED_DECIMAL), t.try_cast(dtype))
    )


def plain_decimal(c, dtype: str = "decimal(18,2)") -> Column:
    """Decimal-point text, trimmed; blank 0; unreadable null."""
    t = unicode_trim(c)
    return (
        F.when(is_blank(c), F.lit(0).cast(dtype))
        .when(t.rlike(_SIGNED_DECIMAL), t.try_cast(dtype))
    )


def safe_ratio(num, den, fallback=0.0) -> Column:
    """num / den, or the fallback when the denominator is not positive."""
    num, den = _col(num), _col(den)
    return F.when(den > 0, num / den).otherwise(F.lit(fallback))


def finite(value, fallback=0.0) -> Column:
    """The value as a double, or the fallback if it is null, NaN or infinite."""
    v = _col(value).cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v).otherwise(F.lit(fallback))


def guarded_divide(num, den, fallback=0.0) -> Column:
    """num / den with a fallback for zero, null, NaN or infinite results."""
    return finite(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), fallback)
