"""Row fingerprints used as unique keys of stored tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\u001f"


def md5_key(*cols, sep: str = UNIT_SEPARATOR) -> Column:
    """Lower-case hex MD5 of the key texts joined by ``sep``; null as ''."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
