"""Range lookup of a value in an ordered list of closed brackets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def bracket_lookup(values: DataFrame, key: str, value: str, brackets: DataFrame,
                   payload: list[str], eps: float = 1e-9) -> DataFrame:
    """Attach the first bracket (by ``position``) with low - eps <= v <= high + eps.

    A value in no bracket (between two of them) takes the bracket with the
    largest position. ``brackets`` is a rule table, joined with a nested
    loop against the distinct values (Spark broadcasts it by size). Adds
    ``position`` and the ``payload`` columns.
    """
    b = brackets.select("position", "low", "high", *payload)
    v = F.col(value).cast("double")
    hits = (
        values.select(key, value).distinct()
        .join(b, (v >= F.col("low") - eps) & (v <= F.col("high") + eps))
        .groupBy(key)
        .agg(F.min_by(F.struct("position", *payload), F.col("position")).alias("__b"))
        .select(key, "__b.*")
    )
    last = b.orderBy(F.col("position").desc()).limit(1).select(
        *[F.col(c).alias(f"__last_{c}") for c in ["position", *payload]]
    )
    out = values.join(hits, key, "left").crossJoin(F.broadcast(last))
    for c in ["position", *payload]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"__last_{c}"))).drop(f"__last_{c}")
    return out
