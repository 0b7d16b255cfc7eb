"""Exact top-k search over dense integer vectors, block by block.

Vectors lie in blocks of neighbouring ids. A block's forward index is its
matrix, with the largest and smallest value of each component beside it. For a
query, the sum over components of the best that a block could add is an upper
bound of its scores. Each query first takes a least score from the vectors with
the highest bound; after that it reads only blocks whose bound lies above its
k-th best score.

The search is dealt out as a grid: every task holds one part of the queries and
one range of vectors, packed as small integers, so no side is ever broadcast or
gathered. Both sides of a cell are large, so that few copies travel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.staging import staged

#: Vectors and queries of one cell of the grid, at most about so many.
RANGE_ROWS = 262_144
QUERY_ROWS = 65_536
#: Smaller ranges are not worth a task.
LEAST_ROWS = 4_096
#: Vectors that share a bound, and how many blocks and queries are scored at once.
BLOCK_ROWS = 128
TILE_BLOCKS = 8
TILE_QUERIES = 1_024
PACKED = "first long, ids binary, vectors binary, width int, bytes int"


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows, in the smallest integers that hold them; shorter ones end in zeros."""
    sizes, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    low, high = values.min(initial=0), values.max(initial=0)
    kind = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))), kind)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs vectors, sorted by id, into one row a batch; of equal ids the first counts."""
    last = None
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        fresh = np.ones(len(ids), bool)
        fresh[1:] = ids[1:] != ids[:-1]
        if len(ids):
            fresh[0] = ids[0] != last
            last = ids[-1]
        if fresh.any():
            ids, rows = ids[fresh], _matrix(batch["vector"])[fresh]
            yield pa.RecordBatch.from_pylist([{"first": int(ids[0]), "ids": ids.tobytes(), "vectors": rows.tobytes(),
                                               "width": rows.shape[1], "bytes": rows.itemsize}],
                                             pa.schema({"first": pa.int64(), "ids": pa.binary(), "vectors": pa.binary(),
                                                        "width": pa.int32(), "bytes": pa.int32()}))


def _unpacked(packs: Iterable[dict], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of packed rows, with ``width`` components each."""
    ids = [np.frombuffer(p["ids"], np.int64) for p in packs]
    rows = [np.frombuffer(p["vectors"], f"i{p['bytes']}").reshape(-1, p["width"]) for p in packs]
    return np.concatenate(ids), np.concatenate([np.pad(r, ((0, 0), (0, width - r.shape[1]))) for r in rows])


def _exact_type(left: np.ndarray, right: np.ndarray) -> type:
    """The fastest number type in which all inner products and their bounds are exact."""
    reach = left.shape[1]
    for side in (left, right):
        reach *= max(abs(int(side.min(initial=0))), int(side.max(initial=0)))
    return np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Rows, ids and scores of the k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, ~scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return np.stack([rows[kept], ids[kept], scores[kept]])


def best_in_shelf(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best vectors other than its own: query rows, ids and scores.

    ``ids`` ascend, so a later vector must score more than the k-th best so far.
    """
    kind = _exact_type(queries, vectors)
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    tiles = np.arange(0, len(starts), TILE_BLOCKS)
    space, found = np.empty(TILE_BLOCKS * BLOCK_ROWS * TILE_QUERIES, kind), []
    for at in range(0, len(queries), TILE_QUERIES):
        asked, own = queries[at:at + TILE_QUERIES], query_ids[at:at + TILE_QUERIES]
        bounds = highest @ np.maximum(asked, 0).T + lowest @ np.minimum(asked, 0).T
        least = np.full(len(asked), np.iinfo(np.int64).min)  # scores must be above this
        likely = np.maximum.reduceat(bounds, tiles).argmax(axis=0)
        for tile in np.unique(likely):
            rows = np.flatnonzero(likely == tile)
            start = tile * TILE_BLOCKS * BLOCK_ROWS
            scores = asked[rows] @ vectors[start:start + TILE_BLOCKS * BLOCK_ROWS].T
            if scores.shape[1] > k:  # one of them may be the query itself
                least[rows] = np.partition(scores, -k - 1, axis=1)[:, -k - 1].astype(np.int64) - 1
        best = waiting = np.empty((3, 0), np.int64)
        for tile in tiles:
            above = bounds[tile:tile + TILE_BLOCKS] > least.astype(kind)
            rows, blocks = np.flatnonzero(above.any(axis=0)), np.flatnonzero(above.any(axis=1)) + tile
            if len(rows):
                span = slice(blocks[0] * BLOCK_ROWS, (blocks[-1] + 1) * BLOCK_ROWS)
                block, asking = vectors[span], asked if len(rows) == len(asked) else asked[rows]
                scores = np.matmul(block, asking.T, out=space[:len(block) * len(rows)].reshape(len(block), len(rows)))
                hits = scores > least[rows].astype(kind)
                some = np.flatnonzero(hits.any(axis=1))
                place, row = np.nonzero(hits[some])
                new = np.stack([rows[row], ids[span][some[place]], scores[some[place], row].astype(np.int64)])
                waiting = np.hstack([waiting, new[:, own[new[0]] != new[1]]])
            if waiting.shape[1] >= len(asked) or tile == tiles[-1]:
                best, waiting = _best(*np.hstack([best, waiting]), k), waiting[:, :0]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        found.append((best[0] + at, best[1], best[2]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's k best other vectors.

    ``vectors`` has vec_id (long) and vector (array of long); ``is_query``
    chooses the queries among its rows. Scores are exact inner products; ties
    go to the smaller id. Missing trailing components count as 0. Rows with a
    null id, vector or component take no part; of rows with the same id, the
    smallest vector counts. With fewer than k other vectors all are returned.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    usable = staged(usable, "vectors")
    chosen = usable.where(is_query)
    count = usable.count()
    lanes = max(1, -(-chosen.count() // QUERY_ROWS))
    wanted = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // lanes)
    ranges = max(1, -(-count // RANGE_ROWS), min(wanted, count // LEAST_ROWS))

    def packed(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "vector").sortWithinPartitions("vec_id", "vector").mapInArrow(_packed, PACKED)

    def every(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    part = F.spark_partition_id()
    shelves = packed(usable.repartitionByRange(ranges, "vec_id")).withColumn("range", part % ranges).withColumn("lane", every(lanes))
    asked = packed(chosen.repartition(lanes, "vec_id")).withColumn("lane", part % lanes).withColumn("range", every(ranges))
    cells = asked.withColumn("asks", F.lit(True)).unionByName(shelves.withColumn("asks", F.lit(False)))
    cells = cells.withColumn("cell", F.col("range") * lanes + F.col("lane")).drop("range", "lane")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matches(packs: list[dict]) -> Iterator[pa.RecordBatch]:
            sides = [[p for p in packs if p["asks"] == asks] for asks in (True, False)]
            if all(sides):
                width = max(p["width"] for p in packs)
                (query_ids, queries), (ids, shelf) = (_unpacked(side, width) for side in sides)
                rows, found, scores = best_in_shelf(query_ids, queries, ids, shelf, k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[rows]), pa.array(found), pa.array(scores)],
                                                 names=["query_id", "vec_id", "score"])

        packs: list[dict] = []
        for batch in batches:
            for pack in batch.to_pylist():
                if packs and pack["cell"] != packs[0]["cell"]:
                    yield from matches(packs)
                    packs = []
                packs.append(pack)
        yield from matches(packs)

    found = cells.repartitionById(ranges * lanes, "cell").sortWithinPartitions("cell", "first").mapInArrow(
        searched, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
