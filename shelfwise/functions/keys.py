"""Key cleaning: product ids, barcodes, warehouse and cluster names.

Ids reach us as ``1000000003``, ``1000000003.0``, ``1.000000003e9``, quoted,
padded or as ``OZN`` barcodes; names differ in spacing, case and the
spelling of Ё. These expressions map every spelling onto one join key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_key(c) -> Column:
    """One id for every spelling of a product key.

    No-break spaces removed, trimmed, double quotes removed, a leading
    ``OZN`` dropped. A number with an integral value becomes its integer
    digits (no sign, no leading zeros); other text stays as it is; empty
    text gives null.
    """
    t = F.trim(F.regexp_replace(_col(c), "\u00a0", ""))
    t = F.regexp_replace(t, '"', "")
    t = F.regexp_replace(t, "^OZN", "")
    plain = F.regexp_extract(t, r"^[-+]?0*([0-9]+)(\.0*)?\z", 1)
    num = F.when(t.rlike(_NUMERIC), t.try_cast("decimal(38,12)"))
    integral = (num == F.floor(num)) & (num.cast("double") == t.try_cast("double"))
    return (
        F.when(t == "", F.lit(None).cast("string"))
        .when(plain != "", plain)
        .when(integral, F.abs(num).cast("decimal(38,0)").cast("string"))
        .otherwise(t)
    )


def order_product(c) -> Column:
    """Product id of an order line: the id without a trailing ``.0``."""
    return F.regexp_replace(_col(c), r"\.0$", "")


def barcode_product(c) -> Column:
    """Product id of a stock barcode: white space and double quotes
    removed, a leading ``OZN`` dropped."""
    t = F.regexp_replace(_col(c), r"(?U)[\s\"]", "")
    return F.regexp_replace(t, "^OZN", "")


def name_key(c) -> Column:
    """Warehouse name key: white-space runs (no-break space included) to one
    space, trimmed, Ё/ё written Е, upper case."""
    t = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    t = F.regexp_replace(t, r"(?U)^\s+|\s+$", "")
    return F.upper(F.translate(t, "Ёё", "ЕЕ"))


def cluster_key(c) -> Column:
    """Delivery cluster of an order line for grouping: white-space runs
    collapsed, trimmed, upper case; blank gives null."""
    t = F.upper(F.regexp_replace(F.regexp_replace(_col(c), r"(?U)\s+", " "),
                                 r"(?U)^\s+|\s+$", ""))
    return F.when(t != "", t)


def cluster_label(c) -> Column:
    """Delivery cluster as the pivot shows it: trimmed, upper case, null as ''."""
    return F.coalesce(F.upper(F.trim(_col(c))), F.lit(""))


def status_label(c) -> Column:
    """Order status as the pivot shows it: trimmed, null as ''."""
    return F.coalesce(F.trim(_col(c)), F.lit(""))


def exact_key(*cols) -> list[Column]:
    """Key columns compared as exact text with null equal to ''."""
    return [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
