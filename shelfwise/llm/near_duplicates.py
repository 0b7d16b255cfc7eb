"""Near-duplicate groups of documents: MinHash candidates, exact confirmation.

How it runs:

1. one pass over the texts gives each document the size of its shingle set, a
   key of that set and, from a one-permutation signature, one bucket key per
   band. Documents with equal sets form a class and go on as one node, so a
   large group of copies costs one row;
2. buckets with several nodes are turned into stars: every member is paired
   with the most shared member of each eighth of the bucket (by a hash of the
   id), never with all others. A member shared by many buckets is the text
   that the others were edited from, so it links to them;
3. each pair is confirmed on the full shingle sets and links are joined into
   components;
4. members of a bucket that still lie in different components are compared
   through their rarest shingles, which misses no similar pair, and what is
   confirmed joins their components. Where very many texts consist of the same
   few shingles, they are compared within their buckets, a slice of a bucket
   against another per task, and only links leave the task.

With 32 bands of 4 bins, two sets at the threshold of 0.75 miss each other in
all bands with a probability of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.arrow_text import mix, shingle_sets, text_slices
from shelfwise.llm.components import component_labels
from shelfwise.llm.crowded_buckets import links_in_buckets
from shelfwise.llm.one_permutation import BINS, probe_orders, signatures
from shelfwise.llm.rare_shingles import unlinked_candidates
from shelfwise.llm.staging import staged

BAND_BINS = 4
CENTRES = 8
SIMILAR_PERCENT = 75


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    orders = probe_orders()
    weights = mix(np.arange(1, BINS + 1, dtype=np.uint64)).reshape(-1, BAND_BINS)
    for batch in batches:
        for part in text_slices(batch):
            sets = shingle_sets(part["text"])
            full = [i for i, s in enumerate(sets) if len(s)]
            signed = signatures([sets[i] for i in full], orders).reshape(len(full), BINS // BAND_BINS, BAND_BINS)
            buckets = mix((signed * weights).sum(axis=2, dtype=np.uint64)).view(np.int64)
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            keys = [None] * len(sets)
            for i in full:
                keys[i] = int(sets[i].sum(dtype=np.uint64)).to_bytes(8, "big") + int(mix(sets[i]).sum(dtype=np.uint64)).to_bytes(8, "big")
            bands = buckets.shape[1]
            starts = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(buckets.ravel()))],
                names=["doc_id", "n_shingles", "set_key", "buckets"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            sets = shingle_sets(part["text"])
            starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.ListArray.from_arrays(pa.array(starts), pa.array(values))], names=["doc_id", "shingles"])


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """(bucket, doc_id, members) for each node of every bucket with several ones."""
    rows = nodes.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    return staged(rows.join(shared, "bucket"), "buckets")


def _star_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs (low, high) of nodes that share a bucket: each with the bucket's centres."""
    fame = members.groupBy("doc_id").agg(F.sum("members").alias("fame"))
    ranked = members.select("bucket", "doc_id").join(fame, "doc_id")
    place = F.struct("fame", (-F.col("doc_id")).alias("order"), "doc_id")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(CENTRES))
    best = [F.max(F.when(share == i, place))["doc_id"] for i in range(CENTRES)]
    centres = ranked.groupBy("bucket").agg(F.array(*best).alias("centres"))
    pairs = members.select("bucket", "doc_id").join(centres, "bucket").select("doc_id", F.explode("centres").alias("centre"))
    return pairs.where("centre <> doc_id").select(
        F.least("centre", "doc_id").alias("low"), F.greatest("centre", "doc_id").alias("high")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (low, high) whose full shingle sets are similar."""
    lows = sets.select(F.col("doc_id").alias("low"), F.col("shingles").alias("low_set"))
    highs = sets.select(F.col("doc_id").alias("high"), F.col("shingles").alias("high_set"))
    common = F.size(F.array_intersect("low_set", "high_set"))
    both = F.size("low_set") + F.size("high_set")
    return pairs.join(lows, "low").join(highs, "high").where(
        100 * common >= SIMILAR_PERCENT * (both - common)).select("low", "high")


def _joined_components(members: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` after all similar members of a bucket have come into one component."""
    labelled = members.select("bucket", "doc_id").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    apart = labelled.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    still = labelled.join(apart, "bucket", "left_semi").select("doc_id", "component").distinct()
    open_sets = staged(sets.join(still, "doc_id").withColumn("set_key", F.xxhash64("shingles")).dropDuplicates(["doc_id", "set_key"]), "open_sets")
    pairs, crowded = unlinked_candidates(open_sets, SIMILAR_PERCENT)
    crowd = members.select("bucket", "doc_id").join(staged(crowded, "crowded"), "doc_id")
    found = _confirmed(pairs, open_sets).unionByName(links_in_buckets(crowd, open_sets, SIMILAR_PERCENT))
    return component_labels(labels.select(F.col("component").alias("low"), F.col("node").alias("high")).unionByName(found))


def _probably_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and about one in sixteen others.

    The ids become bits of a table of bitmaps, two bytes for each. Spark sends
    it to the texts while it is below the broadcast threshold, so that texts
    without a partner never move, and else joins it like any other table.
    """
    bits = 1 << max(15, (16 * ids.count()).bit_length())
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    maps = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("map_number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map"))
    maps = staged(maps, "bitmaps")  # so that its size is known before the texts are joined
    marked = docs.withColumn("bit", bit).withColumn("map_number", F.bitmap_bucket_number("bit")).join(maps, "map_number")
    place = F.bitmap_bit_position("bit")
    byte = F.conv(F.hex(F.substring("map", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    ``docs`` needs a long ``doc_id`` and ``text``; other columns are ignored.
    Words are runs of non-space with A to Z lower-cased. Documents are linked
    if their sets of distinct five-word shingles have a Jaccard similarity of
    0.75 or more; a text of one to four words has its word sequence as its
    only shingle. ``component_id`` is the smallest id that links lead to and
    ``kept`` marks the document with that id.

    A null text or one without words has no shingles and is a component of its
    own. Rows that share a ``doc_id`` but not a text are grouped each by its own
    text. Rows without a ``doc_id`` are kept, with a null component. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = staged(texts.mapInArrow(
        _described, "doc_id long, n_shingles long, set_key binary, buckets array<long>"), "described")
    usable = described.where("doc_id is not null and set_key is not null")
    classes = usable.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    first = usable.join(classes, "set_key").where("doc_id = node")
    members = _bucket_members(first.select("doc_id", "buckets").dropDuplicates(["doc_id", "buckets"]))
    pairs = staged(_star_pairs(members), "pairs")
    ends = pairs.select(F.explode(F.array("low", "high")).alias("doc_id")).distinct()
    sets = staged(_probably_in(texts, staged(ends, "ends")).mapInArrow(_sets, "doc_id long, shingles array<long>"), "sets")
    labels = _joined_components(members, sets, component_labels(_confirmed(pairs, sets)))
    found = described.join(classes, "set_key", "left").join(labels.withColumnRenamed("node", "linked"),
                                                          F.col("node") == F.col("linked"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document for each near-duplicate group.

    Columns stay as they are. Of rows that share a ``doc_id`` one stays; rows
    without a ``doc_id`` all stay.
    """
    kept = near_duplicate_groups(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    once = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(docs.where("doc_id is null")).select(*docs.columns)
