"""Hard-negative mining with an inverted multi-index.

For each anchor, the rows of its own label with the highest inner products are its
positives.  A hard negative of a positive is a row of another label whose score lies in a
window below the positive's own: close enough to be hard, but not so close that it may
be a positive without a label.

Each task indexes its shard of the vectors.  A codebook for each half of the vector
splits the shard into cells, one per pair of codewords.  A half can score at most its
product with the codeword plus its own length times the codeword's radius.  The sum of
both bounds the score of everything in the cell.  A heap over the two sorted bound lists
visits the cells from the highest sum down.  The search of an anchor ends when no cell
left can add to any of its windows, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidsift.llm.steps import save_step

SHARD = 65_536  # vectors in one index
ANCHOR_BLOCK = 32_768  # anchors sent to the tasks at a time
CELL = 64  # vectors a cell has on average
SAMPLE = 8192  # vectors of a shard from which its codebooks are learnt; all are indexed
STEPS = 5  # rounds of k-means
SLACK = 1e-6  # share of a bound that covers rounding

FOUND = "anchor_id long, positive long, vec_id long, score long"


class Codebook:
    """Codewords for one half of the vectors, each with its radius."""

    def __init__(self, halves: np.ndarray, size: int):
        sample = halves[:: -(-len(halves) // SAMPLE)]
        self.words = np.unique(sample, axis=0)
        self.words = self.words[:: max(1, len(self.words) // size)][:size]
        for _ in range(STEPS):
            nearest = self.nearest(sample)
            counts = np.bincount(nearest, minlength=len(self.words))
            sums = np.zeros_like(self.words)
            np.add.at(sums, nearest, sample)
            self.words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], self.words)
        self.codes = self.nearest(halves)
        self.radius = np.zeros(len(self.words))
        np.maximum.at(self.radius, self.codes, np.linalg.norm(halves - self.words[self.codes], axis=1))

    def nearest(self, halves: np.ndarray) -> np.ndarray:
        return np.argmin((self.words**2).sum(1) - 2 * halves @ self.words.T, axis=1)

    def bounds(self, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest product with anything at each codeword."""
        middle, spread = self.words @ half, np.linalg.norm(half) * self.radius
        spread += SLACK * (1 + np.abs(middle) + spread)
        return middle - spread, middle + spread


class MultiIndex:
    """The vectors of a shard in cells, one per pair of codewords."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.half = vectors.shape[1] // 2
        size = max(1, int((len(ids) / CELL) ** 0.5))
        self.books = Codebook(vectors[:, : self.half], size), Codebook(vectors[:, self.half:], size)
        cells = self.books[0].codes * len(self.books[1].words) + self.books[1].codes
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        edges = np.searchsorted(cells[order], np.arange(len(self.books[0].words) * len(self.books[1].words) + 1))
        self.edges = edges.tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """Each filled cell from the highest bound down: lowest and highest score, first row and end."""
        (low_a, high_a), (low_b, high_b) = (
            book.bounds(half) for book, half in zip(self.books, (query[: self.half], query[self.half:]))
        )
        order_a, order_b = np.argsort(-high_a).tolist(), np.argsort(-high_b).tolist()
        low_a, high_a, low_b, high_b = low_a.tolist(), high_a.tolist(), low_b.tolist(), high_b.tolist()
        heap = [(-high_a[order_a[0]] - high_b[order_b[0]], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            a, b = order_a[i], order_b[j]
            cell = a * len(order_b) + b
            if self.edges[cell] < self.edges[cell + 1]:
                yield low_a[a] + low_b[b], -bound, self.edges[cell], self.edges[cell + 1]
            if j + 1 < len(order_b):
                heappush(heap, (-high_a[a] - high_b[order_b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(order_a):
                heappush(heap, (-high_a[order_a[i + 1]] - high_b[b], i + 1, 0))


class Best:
    """The ``k`` best rows with scores from ``low`` to ``high``, ties to the smaller id."""

    def __init__(self, k: int, low: float, high: float):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def least(self) -> float:
        """A row with a lower score cannot enter."""
        return self.scores[-1] if len(self.scores) == self.k else self.low

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]


def search(index: MultiIndex, anchor: tuple[int, int, np.ndarray], windows: list[Best], same_label: bool) -> None:
    """Fill ``windows`` with the rows of the anchor's label, or of all others, and stop once none can change."""
    anchor_id, label, vector = anchor
    highest = max(window.high for window in windows)
    for low, high, first, end in index.cells(vector):
        if high < min(window.least() for window in windows):
            return
        if low > highest:
            continue  # everything in this cell scores above all windows
        rows = np.flatnonzero((index.labels[first:end] == label) == same_label) + first
        rows = rows[index.ids[rows] != anchor_id]
        if len(rows):
            scores, ids = index.vectors[rows] @ vector, index.ids[rows]
            for window in windows:
                window.offer(scores, ids)


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _search_all(rows: DataFrame, anchors: pa.Table, windows: dict[int, list[tuple]], k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every shard for each of an anchor's ``windows``: positive id, lowest and highest score."""
    shared = rows.sparkSession.sparkContext.broadcast(
        (anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"], len(anchors)), windows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(part.num_rows for part in waiting) >= SHARD:
                yield searched(waiting)
                waiting = []
        if sum(part.num_rows for part in waiting):
            yield searched(waiting)

    def searched(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        shard = pa.Table.from_batches(parts)
        index = MultiIndex(shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["vector"], len(shard)))
        anchor_ids, labels, vectors, windows = shared.value
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(4)]
        for anchor_id, label, vector in zip(anchor_ids, labels, vectors):
            if anchor_id not in windows:
                continue
            best = [Best(k, low, high) for _, low, high in windows[anchor_id]]
            search(index, (anchor_id, label, vector), best, same_label)
            for (positive, _, _), window in zip(windows[anchor_id], best):
                for column, values in zip(found, (anchor_id, positive, window.ids, window.scores.astype(np.int64))):
                    column.append(np.broadcast_to(values, len(window.ids)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(column)) for column in found], names=["anchor_id", "positive", "vec_id", "score"]
        )

    found = save_step(rows.select("vec_id", "label", "vector").mapInArrow(run, FOUND), "shard-results")
    order = Window.partitionBy("anchor_id", "positive").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """The hard negatives of each anchor, for each of its positives.

    Both tables have ``vec_id``, ``label`` and ``vector`` (integers whose products stay
    below 2**53); scores are inner products with the anchor, higher first, ties by smaller
    ``vec_id``.  An anchor's positives are its first ``positives`` other rows of the same
    label.  A positive's negatives are the first ``negatives`` rows of other labels that
    score from ``least`` to ``most`` percent of the positive's score.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    An anchor or positive with fewer rows gives fewer, and a positive with a negative
    score has no negatives.  Rows with a null ``vec_id`` or label or a null or empty vector
    take no part; of rows that share a ``vec_id`` one counts, the first by label, length and
    vector; vectors are only compared with anchors of the same length; empty tables give
    no rows; other columns are ignored.
    """
    usable = "vec_id is not null and label is not null and size(vector) > 0"

    def prepared(df: DataFrame, name: str) -> DataFrame:
        row = F.min(F.struct(F.col("label").cast("long").alias("label"), F.size("vector").alias("n"), "vector"))
        rows = df.filter(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("row"))
        return save_step(rows.select("vec_id", "row.*"), name)

    vectors, anchors = prepared(vectors, "vectors"), prepared(anchors, "anchors")
    spark = vectors.sparkSession
    found = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    for length, count in anchors.groupBy("n").count().orderBy("n").collect():
        rows, blocks = vectors.filter(F.col("n") == length), -(-count // ANCHOR_BLOCK)
        for block in range(blocks):
            in_block = (F.col("n") == length) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
            chosen = anchors.filter(in_block).toArrow()
            any_score = {anchor_id: [(0, -np.inf, np.inf)] for anchor_id in chosen["vec_id"].to_pylist()}
            nearest = save_step(_search_all(rows, chosen, any_score, positives, same_label=True), "positives")
            windows: dict[int, list[tuple]] = {}
            for row in nearest.filter("score >= 0").collect():  # at most ``positives`` rows per anchor of the block
                scores = -(-least * row.score // 100), most * row.score // 100
                windows.setdefault(row.anchor_id, []).append((row.vec_id, *scores))
            hard = _search_all(rows, chosen, windows, negatives, same_label=False).select(
                "anchor_id", F.col("positive").alias("positive_id"), "rank",
                F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"),
            )
            known = nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
            found = found.unionByName(hard.join(known, ["anchor_id", "positive_id"]))
    return found
