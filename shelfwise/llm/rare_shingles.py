"""Pairs of sets that may be similar although no link joins them yet, without all pairs.

All sets are sorted by one order, rarest shingle first. If two sets are similar
enough, the first shingle that they share stands early in both, since what
follows it must hold all that they have in common. So only early shingles are
joined, each with the sizes of sets that its place still allows. A text with
many shingles of its own has no early one that others know, and drops out.

Where very many texts are made of the same few shingles, as in lists, even early
ones are common. Such crowded groups give no pairs: their texts are returned
instead, to be compared where they stand (``crowded_buckets``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

#: Sizes of one class differ by about three in a hundred.
SIZE_CLASSES = 32
#: A shingle that so many sets of about one size have early on gives no pairs.
CROWD = 256


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) * SIZE_CLASSES).cast("int")


def unlinked_candidates(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """(distinct pairs, crowded ids) that cover all similar pairs of different components.

    A similar pair is among the pairs (low, high), or both its ids (doc_id) are
    crowded. There are at most ``CROWD`` pairs for each early shingle of a set.

    ``sets`` has doc_id, component, shingles, an array of distinct longs, and
    set_key, which tells apart the sets of texts that share an id.
    Similar means a Jaccard similarity of ``percent`` in a hundred or more.
    """
    # Similar sets of n and m shingles share at least percent * (n + m) / (100 + percent).
    whole = 100 + percent
    rows = sets.select("doc_id", "set_key", F.explode("shingles").alias("shingle"))
    known = rows.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = rows.join(known, "shingle").groupBy("doc_id", "set_key").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("known"))
    sizes = sets.select("doc_id", "set_key", "component", F.size("shingles").cast("long").alias("n"))
    placed = sizes.join(shared, ["doc_id", "set_key"]).where(100 * (F.col("n") - F.size("known")) <= (100 - percent) * F.col("n")).select(
        "doc_id", "component", "n", F.posexplode("known").alias("nth", "one"), (F.col("n") - F.size("known")).alias("own"))
    placed = placed.select("doc_id", "component", "n", F.col("one.shingle").alias("shingle"), (F.col("n") - F.col("own") - F.col("nth")).alias("rest"))

    # As the smaller set of a pair, and as the larger one for each class of sizes that the smaller may have.
    smaller = placed.where(whole * F.col("rest") >= 2 * percent * F.col("n")).withColumns(
        {"larger": F.lit(0), "size_class": _size_class(F.col("n"))})
    least = F.ceil(percent * F.col("n") / 100)
    most = F.least("n", F.floor(whole * F.col("rest") / percent) - F.col("n"))
    larger = placed.where(most >= least).withColumns(
        {"larger": F.lit(1), "size_class": F.explode(F.sequence(_size_class(least), _size_class(most)))})
    early = staged(smaller.unionByName(larger), "early")

    # Of two components one is not the first of its key, so members of the first are never paired with each other.
    key = ["shingle", "size_class"]
    groups = early.groupBy(*key).agg(F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("sets"))
    groups = staged(groups.where("first < last"), "groups")
    crowded = early.join(groups.where(F.col("sets") > CROWD), key, "left_semi").select("doc_id").distinct()
    mixed = early.join(groups.where(F.col("sets") <= CROWD), key)
    one = mixed.where("component > first").alias("one")
    other = mixed.alias("other")
    both = F.col("one.n") + F.col("other.n")
    pairs = one.join(other, [F.col(f"one.{k}") == F.col(f"other.{k}") for k in key] + [
        F.col("one.larger") == 1 - F.col("other.larger"),
        F.col("one.component") > F.col("other.component"),
        whole * F.least("one.rest", "other.rest") >= percent * both])
    pairs = pairs.select(F.least("one.doc_id", "other.doc_id").alias("low"), F.greatest("one.doc_id", "other.doc_id").alias("high")).distinct()
    return pairs, crowded
