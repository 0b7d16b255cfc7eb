"""Dealing documents into shards of equal count, in uniformly random order.

1. **Permute locally.** The rows of every partition are put in random order
   where they are, and numbered.
2. **Draw the communication matrix.** How many rows each partition sends to each
   shard is drawn as a uniform shuffle of all rows would give it: by the
   hypergeometric distribution, with the partitions' sizes and the shards' exact
   sizes as margins. The partitions are halved again and again; each time, the
   first half draws its share of what every shard has left.
3. **Exchange and permute again.** The first rows of a partition go to shard 0,
   the next to shard 1, and so on. In each shard, a second random number orders
   the rows. Its leading bits split the shard into blocks that are numbered apart
   and put together by their sizes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

SHARDS = 16
BLOCK_ROWS = 1 << 14
#: Halves of the partitions are dealt by one task until there are so many of them.
SPREAD_AT = 256
#: monotonically_increasing_id numbers the rows of a partition in its low bits.
PLACE_BITS = 33


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + x)


def hypergeometric(good: Column, rest: Column, drawn: Column, seed: Column) -> Column:
    """How many of ``drawn`` rows are good, out of ``good`` and ``rest`` others.

    Counts are weighed from about the most likely one outwards, each by its
    ratio to its neighbour. A count takes the place of the chosen one with the
    share that its weight has in all weights so far. Counts over nine standard
    deviations away, whose weight is lost in a double, are left out.
    """
    def chosen(v: Column) -> Column:
        g, r, n, middle = v["g"], v["r"], v["n"], v["middle"]
        deviation = F.sqrt(n / (g + r + 1) * g / (g + r + 1) * r * F.greatest(g + r - n, F.lit(0.0)) / (g + r + 1))
        steps = F.sequence(F.lit(0).cast("long"), F.ceil(9 * deviation + 9))

        def walk(total: Column, count: Column, upward: bool) -> Column:
            def weigh(state: Column, i: Column) -> Column:
                k = middle + i if upward else middle - i
                ratio = (g - k) * (n - k) / ((k + 1) * (r - n + k + 1)) if upward else k * (r - n + k) / ((g - k + 1) * (n - k + 1))
                after = k + 1 if upward else k - 1
                draw = F.shiftrightunsigned(F.xxhash64(v["seed"], after), 11) / float(1 << 53)
                return _let(state["weight"] * F.greatest(ratio, F.lit(0.0)), lambda w: F.struct(
                    w.alias("weight"), (state["total"] + w).alias("total"),
                    F.when(draw * (state["total"] + w) < w, after).otherwise(state["count"]).alias("count")))

            return F.aggregate(steps, F.struct(F.lit(1.0).alias("weight"), total.alias("total"), count.alias("count")), weigh)

        return _let(walk(F.lit(1.0), middle, True), lambda s: walk(s["total"], s["count"], False)["count"].cast("long"))

    g, r, n = good.cast("double"), rest.cast("double"), drawn.cast("double")
    likely = F.floor((n + 1) / (g + r + 2) * (g + 1)).cast("double")
    middle = F.least(g, n, F.greatest(F.lit(0.0), n - r, likely))
    return _let(F.struct(g.alias("g"), r.alias("r"), n.alias("n"), middle.alias("middle"), seed.alias("seed")), chosen)


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """part and ``sent``, its rows for each shard, for a table of part and rows.

    Every part sends all its rows, and the shards' sums differ by one at most.
    """
    parts = F.sort_array(F.collect_list(F.struct("part", F.col("rows").cast("long").alias("rows"))))
    total = _total(F.col("parts.rows"))
    room = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda j: F.floor((total + shards - 1 - j) / shards))
    nodes = sizes.groupBy().agg(parts.alias("parts")).select(F.lit(1).cast("long").alias("node"), "parts", room.alias("sent"))
    for level in range(math.ceil(math.log2(max(sizes.count(), 1)))):
        if 1 << level == SPREAD_AT:
            nodes = nodes.repartition(SPREAD_AT, "node")

        def deal(state: Column, good: Column) -> Column:
            rest = state["left"] - good
            taken = hypergeometric(good, rest, state["drawn"], F.xxhash64(F.lit(seed), "node", F.size(state["taken"])))
            return _let(taken, lambda t: F.struct(
                rest.alias("left"), (state["drawn"] - t).alias("drawn"), F.concat(state["taken"], F.array(t)).alias("taken")))

        half = F.ceil(F.size("parts") / 2).cast("int")
        split = nodes.select("*", F.slice("parts", F.lit(1), half).alias("first"), F.slice("parts", half + 1, F.size("parts")).alias("second"))
        start = F.struct(_total("sent").alias("left"), _total(F.col("first.rows")).alias("drawn"), F.array().cast("array<long>").alias("taken"))
        split = split.withColumn("taken", F.aggregate("sent", start, deal)["taken"])
        nodes = split.select(F.inline(F.array(
            F.struct((2 * F.col("node")).alias("node"), F.col("first").alias("parts"), F.col("taken").alias("sent")),
            F.struct((2 * F.col("node") + 1).alias("node"), F.col("second").alias("parts"),
                     F.zip_with("sent", "taken", lambda a, b: a - b).alias("sent"))))).where(F.size("parts") > 0)
    return nodes.where(F.size("parts") > 0).select(F.get("parts", F.lit(0))["part"].alias("part"), "sent")


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` with a ``shard`` from 0 and a ``slot`` from 0 within it.

    Shards differ by one row at most, slots have no gaps, and every order of the
    rows is equally likely. ``docs`` needs a doc_id; it may be null or repeated,
    and each row is dealt by itself. All columns move along, so leave out the
    texts if only the places are of interest; columns named shard or slot are
    replaced. An empty table gives an empty result.
    """
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("row"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    numbered = staged(rows.sortWithinPartitions("draw").select("row", F.monotonically_increasing_id().alias("id")), "shard-rows")
    part = F.shiftrightunsigned("id", PLACE_BITS)
    sizes = staged(numbered.groupBy(part.alias("part")).agg(F.count("*").alias("rows")), "shard-parts")
    matrix = staged(communication_matrix(sizes, shards, seed), "shard-matrix")

    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda j: _total(F.slice("sent", F.lit(1), j)))
    place = F.col("id").bitwiseAND((1 << PLACE_BITS) - 1)
    dealt = numbered.withColumn("part", part).join(matrix.select("part", ends.alias("ends")), "part")
    dealt = dealt.withColumn("shard", F.size(F.filter("ends", lambda end: end <= place)))

    total = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    bits = max(0, math.ceil(math.log2(max(total, 1) / shards / BLOCK_ROWS)))
    order = F.xxhash64("id", F.lit(seed + 1))
    # in two steps, since a shift by all 64 bits would leave the number as it is
    dealt = dealt.select("row", "id", "shard", order.alias("order"), F.shiftrightunsigned(F.shiftrightunsigned(order, 1), 63 - bits).alias("block"))
    blocks = dealt.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    local = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", "id")) - 1
    placed = dealt.withColumn("local", local).join(blocks, ["shard", "block"])
    return placed.select("row.*", "shard", (F.col("offset") + F.col("local")).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Writes rows with shard and slot as one folder per shard, its files in order of the slots."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
