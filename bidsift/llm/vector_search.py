"""Exact top-k search by inner product with a KD-tree per shard.

Queries are handed to all tasks in blocks of bounded size.  Each task builds
KD-trees over its vectors: median splits along the widest dimension, with tight
bounding boxes.  A box bounds the score of everything inside it, so every query
visits its leaves from the highest bound down and stops once the bound falls
below its kth score.  That score carries over from tree to tree, and starts from
a first look at a few thousand vectors.  Queries at the same leaf are scored
together as one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsift.llm.steps import save_step

QUERY_BLOCK = 16_384  # queries sent to the tasks at a time
SHARD = 65_536  # vectors in one tree
LEAF = 512
FIRST_LOOK = 4096
NONE = -np.inf

FOUND = "query_id long, vec_id long, score long"


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """Each component as ``floor(scale * x)``; null if the vector or a component is null or not finite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


class Leaves:
    """The leaves of a KD-tree: row ranges with tight bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, ranges, waiting = np.arange(len(ids)), [], [(0, len(ids))]
        while waiting:
            low, high = waiting.pop()
            if high - low <= LEAF:
                ranges.append((low, high))
                continue
            rows = vectors[order[low:high]]
            widest = int(np.argmax(rows.max(0) - rows.min(0)))
            middle = (high - low) // 2
            order[low:high] = order[low:high][np.argpartition(rows[:, widest], middle)]
            waiting += [(low, low + middle), (low + middle, high)]
        self.ids, self.vectors, self.ranges = ids[order], vectors[order], ranges
        self.low = np.stack([self.vectors[a:b].min(0) for a, b in ranges])
        self.high = np.stack([self.vectors[a:b].max(0) for a, b in ranges])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score any vector in each leaf's box can reach, per query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


class Best:
    """The k best candidates of each query so far, ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray | None = None):
        self.query_ids, self.queries = query_ids, queries
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.least = np.full(len(queries), NONE) if least is None else least

    def kth(self) -> np.ndarray:
        return np.maximum(self.scores[:, -1], self.least)

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[rows] @ vectors.T
        scores[self.query_ids[rows, None] == ids[None, :]] = NONE
        better = scores.max(1) >= self.kth()[rows]
        better &= scores.max(1) > NONE
        rows, scores = rows[better], scores[better]
        if len(rows):
            scores = np.concatenate([self.scores[rows], scores], 1)
            again = len(np.unique(ids)) < len(ids) or np.isin(ids, self.ids[rows]).any()
            ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], 1)
            if again:  # an id takes one place, with its best score
                order = np.lexsort((-scores, ids))
                sorted_ids = np.take_along_axis(ids, order, 1)
                at, place = np.nonzero(sorted_ids[:, 1:] == sorted_ids[:, :-1])
                scores[at, order[at, place + 1]] = NONE
            order = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
            self.scores[rows] = np.take_along_axis(scores, order, 1)
            self.ids[rows] = np.take_along_axis(ids, order, 1)

    def search(self, leaves: Leaves) -> None:
        bounds = leaves.bounds(self.queries)
        active = np.arange(len(self.queries))
        while len(active):
            nearest = bounds[active].argmax(1)
            highest = bounds[active, nearest]
            going = (highest >= self.kth()[active]) & (highest > NONE)
            active, nearest = active[going], nearest[going]
            bounds[active, nearest] = NONE
            for leaf in np.unique(nearest):
                low, high = leaves.ranges[leaf]
                self.offer(active[nearest == leaf], leaves.ids[low:high], leaves.vectors[low:high])


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors for each query by integer inner product.

    Both tables have ``vec_id`` and ``vector`` (integers whose products stay below
    2**53).  A query is never its own result.  Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query with
    fewer candidates has fewer rows.  Rows with a null ``vec_id``, a null or an
    empty vector take no part, and vectors are only compared with queries of the
    same length.  Repeated rows count once, and a ``vec_id`` with several vectors counts
    with its best score.  Empty tables give no rows.
    """
    usable = "vec_id is not null and size(vector) > 0"
    vectors, queries = (
        save_step(df.filter(usable).select("vec_id", "vector", F.size("vector").alias("n")), name)
        for df, name in ((vectors, "vectors"), (queries.distinct(), "queries"))
    )
    spark = vectors.sparkSession
    found = spark.createDataFrame([], FOUND)
    for length, count in queries.groupBy("n").count().orderBy("n").collect():
        candidates = vectors.filter(F.col("n") == length)
        blocks = -(-count // QUERY_BLOCK)
        first = candidates.limit(FIRST_LOOK).toArrow()
        for block in range(blocks):
            chosen = queries.filter((F.col("n") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toArrow()
            seed = Best(chosen.column("vec_id").to_numpy(), _matrix(chosen.column("vector"), len(chosen)), k)
            if len(first):
                # Distinct candidates, so that the kth score is not reached by copies of one row.
                ids, at = np.unique(first.column("vec_id").to_numpy(), return_index=True)
                seed.search(Leaves(ids, _matrix(first.column("vector"), len(first))[at]))
            found = found.union(save_step(_search_block(candidates, seed, k), "block-results"))
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search_block(candidates: DataFrame, seed: Best, k: int) -> DataFrame:
    shared = candidates.sparkSession.sparkContext.broadcast((seed.query_ids, seed.queries, seed.scores[:, -1]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(*shared.value[:2], k, shared.value[2])
        ids, vectors = [], []

        def flush() -> None:
            if ids:
                best.search(Leaves(np.concatenate(ids), np.concatenate(vectors)))
                ids.clear()
                vectors.clear()

        for batch in batches:
            if batch.num_rows:
                ids.append(batch.column("vec_id").to_numpy())
                vectors.append(_matrix(batch.column("vector"), batch.num_rows))
            if sum(map(len, ids)) >= SHARD:
                flush()
        flush()
        rows, places = np.nonzero(best.scores > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query_ids[rows]), pa.array(best.ids[rows, places]), pa.array(best.scores[rows, places].astype(np.int64))],
            names=["query_id", "vec_id", "score"],
        )

    return candidates.select("vec_id", "vector").mapInArrow(search, FOUND)
