"""Display formats for pivot measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(c, places: int = 2, currency: str = "₽", before: bool = False) -> Column:
    """Rounded half away from zero, grouped with commas, with a currency sign.

    The value is rounded as a decimal first, so ``format_number``'s own
    half-even rounding never changes it.
    """
    col = F.col(c) if isinstance(c, str) else c
    rounded = F.round(col.cast("decimal(38,10)"), places)
    body = F.format_number(rounded, places)
    return F.concat(F.lit(currency + " "), body) if before else F.concat(body, F.lit(" " + currency))


def count_text(c) -> Column:
    """An integer with grouping commas."""
    col = F.col(c) if isinstance(c, str) else c
    return F.format_number(col.cast("bigint"), 0)
