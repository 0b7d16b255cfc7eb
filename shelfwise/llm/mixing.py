"""Mixing sources to target weights by hash thresholds.

Every document has a fixed draw between 0 and 2^40, a hash of its id. A source
takes whole passes over its documents and, for the rest of its budget, the
documents with draws below a threshold, so a smaller budget always takes a
subset of a larger one's documents. The threshold is read off histograms of
words by source and draw: the first splits all draws into 1024 buckets, each
further one only the bucket in which the budget runs out. Nothing is sorted,
and one source of any size is as many rows as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
BUCKET_BITS = 10
LEVELS = 4
DRAW_BITS = BUCKET_BITS * LEVELS


def word_counts() -> Column:
    """Runs of characters other than space and U+0009 to U+000D; none for a null text."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draws() -> Column:
    """Each document's fixed draw: the same in every run, on any partitions."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - DRAW_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Adds ``target`` to a table of source and source_size.

    Sources take the weights in turn, by code point with null last, and share
    the sum of all sizes. No target exceeds three times its source; what that
    leaves over is shared again by weight. So each target is the smaller of its
    limit and a common level times its weight. The level is found in one pass
    in order of limit by weight. The table has a row per source.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), order % len(weights) + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", MOST_PASSES * F.col("source_size"))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    # the first source that the level does not fill sets it; later sources only see higher ones
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    return levels.withColumn("level", first.over(everything)["level"]).select(
        "source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def mix_thresholds(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source: source_size, target, whole passes, and the threshold for one more.

    ``sized`` has source, words and draw of every document.
    """
    targets = staged(source_targets(sized.groupBy("source").agg(F.sum("words").alias("source_size")), weights), "targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("passes", passes)
    rest = F.when(F.col("passes") < MOST_PASSES, F.col("target") - F.col("passes") * F.col("source_size")).otherwise(0.0)
    edge = targets.where("source_size > 0").select(F.col("source").alias("of"), F.lit(0).cast("long").alias("edge"), rest.alias("rest"))
    for level in range(1, LEVELS + 1):
        bits = DRAW_BITS - level * BUCKET_BITS
        inside = F.shiftright("draw", bits + BUCKET_BITS) == F.shiftright("edge", bits + BUCKET_BITS)
        cells = sized.join(edge, F.col("source").eqNullSafe(F.col("of")) & inside)
        cells = cells.groupBy("of", "rest", F.shiftright("draw", bits).alias("bucket")).agg(F.sum("words").alias("words"))
        reached = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        cells = cells.withColumn("reached", reached).where("reached > rest and reached - words <= rest")
        edge = cells.select("of", F.shiftleft("bucket", bits).alias("edge"),
                            (F.col("rest") - F.col("reached") + F.col("words")).alias("rest"), F.col("words").alias("last"))
    # the last bucket is a single draw: it is taken if that comes closer to the target
    edge = edge.select("of", (F.col("edge") + (2 * F.col("rest") > F.col("last")).cast("long")).alias("threshold"))
    return staged(targets.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "passes", F.coalesce("threshold", F.lit(0)).alias("threshold")), "thresholds")


def _times(passes: str, draw: str, threshold: str) -> Column:
    """How often a document is taken."""
    return F.least(F.col(passes) + (F.col(draw) < F.col(threshold)).cast("long"), F.lit(MOST_PASSES))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """doc_id, size, source_size, target and taken of every row of ``docs``.

    ``docs`` has doc_id, text and source. Sizes are words, runs of characters
    other than space and U+0009 to U+000D; a null text has none. ``taken`` is
    the document's words times the passes that include it, never over three.
    Rows with a null source are one source. Rows that share a doc_id, or have
    none, are taken together. An empty table gives an empty result.
    """
    sized = staged(docs.select("doc_id", "source", word_counts().alias("words"), draws().alias("draw")), "sizes")
    plan = mix_thresholds(sized, weights).withColumnRenamed("source", "of")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", F.col("words").alias("size"), "source_size", "target", (F.col("words") * _times("passes", "draw", "threshold")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it.

    Columns stay as they are. The texts are neither moved nor sorted.
    """
    sized = staged(docs.select("source", word_counts().alias("words"), draws().alias("draw")), "sizes")
    plan = mix_thresholds(sized, weights).select(F.struct("source", "passes", "threshold").alias("mix"))
    taken = docs.select(F.struct("*").alias("row"), F.col("source").alias("row_source"), draws().alias("draw"))
    taken = taken.join(plan, F.col("row_source").eqNullSafe(F.col("mix.source")))
    times = _times("mix.passes", "draw", "mix.threshold")
    return taken.select("row", F.explode(F.array_repeat(F.lit(True), times.cast("int")))).select("row.*")
