"""Links between sets that share a bucket with very many others.

A bucket is cut into slices of bounded size. Every two slices meet in a group of
their own, so that many tasks share a large bucket. Within a group each set is
counted against all others at once. Only confirmed links leave the group, and
no more than it takes to join what belongs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_SHINGLES = 1 << 18


def _links(table: pa.Table, percent: int) -> pa.Table:
    sets = table["shingles"].combine_chunks()
    ids, group = table["doc_id"].to_numpy(), table["component"].to_numpy().copy()
    sizes = np.asarray(sets.value_lengths(), np.int64)
    ends = np.cumsum(sizes)
    known, at = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    lows, highs = [], []
    for i in range(len(ids)):
        mark = np.zeros(len(known), np.int32)
        mark[at[ends[i] - sizes[i] : ends[i]]] = 1
        common = np.add.reduceat(mark[at], ends - sizes)
        for j in np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (group != group[i])).tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                lows.append(min(ids[i], ids[j]))
                highs.append(max(ids[i], ids[j]))
    return pa.table({"low": pa.array(lows, pa.int64()), "high": pa.array(highs, pa.int64())})


def links_in_buckets(members: DataFrame, sets: DataFrame, percent: int, slice_shingles: int = SLICE_SHINGLES) -> DataFrame:
    """Links (low, high) that join all similar sets of a bucket (bucket, doc_id).

    ``sets`` has doc_id, component and shingles, distinct longs. Sets of one
    component are taken as joined. Similar means a Jaccard similarity of
    ``percent`` in a hundred or more.
    """
    rows = members.join(sets.select("doc_id", "component", F.size("shingles").alias("n")), "doc_id")
    buckets = rows.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"),
                                         F.ceil(F.sum("n") / slice_shingles).cast("int").alias("slices")).where("first < last")
    own = F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int")
    cells = members.join(buckets, "bucket").select("bucket", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
    cells = cells.select("bucket", "doc_id", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))

    def compared(table: pa.Table) -> pa.Table:
        return _links(table, percent)

    found = cells.join(sets.select("doc_id", "component", "shingles"), "doc_id").groupBy("bucket", "one", "two").applyInArrow(compared, "low long, high long")
    return found.distinct()
