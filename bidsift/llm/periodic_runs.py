"""Detection of periodic runs: stretches of a text that repeat the same words over and over.

A run is a longest stretch of words with a fixed period.  Every run has a Lyndon
root, and that root is the stretch from some word to the next smaller suffix, under
the order of the words or under its reverse.  So each word gives two candidates.
Each one is extended to the right and to the left, by the longest common extension of
its two ends.

Common extensions come from suffix trees of the words and of their reversal, built by
Ukkonen's method.  One tour of a tree gives, between each two neighbouring leaves, the
depth of the lowest node they share.  A table of minima over that tour then answers
every query in constant time.

Texts are worked on one at a time, each in one task.  Before the trees are built,
stretches that cannot hold a run are left out: three words in a row that stand in a
text too rarely are never inside one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_COPIES = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
REPEATED = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
ROWS_BACK = 1000


def suffix_tree(letters: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's suffix tree of ``letters``, whose last letter must stand nowhere else.

    Returns, for every node, where its edge label starts and ends in ``letters``, and
    its children by first letter (None for a leaf).  Node 0 is the root.
    """
    open_end = len(letters)
    first, last, link, children = [0], [0], [0], [{}]

    def add(start: int, end: int, below: dict[int, int] | None) -> int:
        first.append(start)
        last.append(end)
        link.append(0)
        children.append(below)
        return len(first) - 1

    node, edge, along, waiting = 0, 0, 0, 0  # where the longest suffix still to be added ends
    for at, letter in enumerate(letters):
        waiting += 1
        unlinked = 0
        while waiting:
            if not along:
                edge = at
            below = children[node].get(letters[edge])
            if below is None:
                children[node][letter] = add(at, open_end, None)
                link[unlinked], unlinked = node, 0
            else:
                start = first[below]
                length = last[below] - start
                if along >= length:
                    node, edge, along = below, edge + length, along - length
                    continue
                if letters[start + along] == letter:
                    link[unlinked] = node
                    along += 1
                    break
                middle = add(start, start + along, {letters[start + along]: below})
                children[middle][letter] = add(at, open_end, None)
                children[node][letters[edge]] = middle
                first[below] = start + along
                link[unlinked], unlinked = middle, middle
            waiting -= 1
            if node:
                node = link[node]
            elif along:
                along -= 1
                edge = at - waiting + 1
    return first, last, children


class Extensions:
    """How far the letters from two places agree, in constant time per pair of places."""

    def __init__(self, letters: list[int]):
        first, last, children = suffix_tree(letters)
        order, shared = [], []  # suffixes from left to right, and the depth each shares with the one before it
        waiting = [(0, 0, 0)]
        while waiting:
            node, depth, low = waiting.pop()
            depth += last[node] - first[node]
            if children[node] is None:
                order.append(len(letters) - depth)
                shared.append(low)
            else:
                below = [node for _, node in sorted(children[node].items(), reverse=True)]
                waiting += [(child, depth, depth) for child in below[:-1]]
                waiting.append((below[-1], depth, low))
        self.rank = np.empty(len(letters), np.int64)
        self.rank[order] = np.arange(len(letters))
        self.lowest = [np.array(shared, np.int32)]  # minima over 1, 2, 4, ... neighbours
        while 2 << (len(self.lowest) - 1) <= len(letters):
            width, row = 1 << (len(self.lowest) - 1), self.lowest[-1]
            self.lowest.append(np.minimum(row[:-width], row[width:]))

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The common extension of each pair of different places."""
        left, right = self.rank[left], self.rank[right]
        low, high = np.minimum(left, right) + 1, np.maximum(left, right) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), np.int64)
        for step in np.unique(level):
            at = level == step
            row = self.lowest[step]
            found[at] = np.minimum(row[low[at]], row[high[at] - (1 << step)])
        return found


def next_smaller(ranks: list[int]) -> list[int]:
    """For each place, the next one with a smaller rank; the number of places where there is none."""
    found, open_places = [len(ranks)] * len(ranks), []
    for at, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            found[open_places.pop()] = at
        open_places.append(at)
    return found


def runs_of(letters: list[int], least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES) -> np.ndarray:
    """All runs in ``letters`` as rows of start, length and period, by start, then period.

    The last letter must stand nowhere else and is in no run.
    """
    forward = Extensions(letters)
    backward = Extensions(letters[-2::-1] + letters[-1:])
    found, places = [], len(letters)
    for ranks in (forward.rank, -forward.rank):
        after = np.array(next_smaller(ranks.tolist()))
        start = np.flatnonzero(after < places)
        end = after[start]
        period = end - start
        # Place x is place (places - 2 - x) of the reversal; before the first place stands the end letter.
        left = backward.between(places - 1 - start, places - 1 - end)
        right = forward.between(start, end)
        length = left + period + right
        enough = length >= np.maximum(least_words, least_copies * period)
        found.append(np.stack([start - left, length, period], 1)[enough])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def possible(numbers: np.ndarray, least_words: int, least_copies: int) -> np.ndarray:
    """Which words may lie in a run: those in three words that stand in the text often enough.

    A run with period q and at least ``least_copies * q`` words holds any three of its
    words in a row at least ``least_copies - 1`` times, and with period 1 two times
    fewer than it has words.
    """
    often = min(least_copies - 1, max(least_words, least_copies) - 2)
    if often < 2 or len(numbers) < 3:
        return np.ones(len(numbers), bool)
    size = np.uint64(numbers.max() + 1)
    words = numbers.astype(np.uint64)
    triples = (words[:-2] * size + words[1:-1]) * size + words[2:]  # equal for equal words, also past 64 bits
    order = np.argsort(triples, kind="stable")
    ordered = triples[order]
    edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
    common = np.zeros(len(triples), bool)
    common[order] = np.repeat(np.diff(edges) >= often, np.diff(edges))
    covered = np.zeros(len(numbers), bool)
    for shift in range(3):
        covered[shift:shift + len(common)] |= common
    return covered


def word_runs(words: list, least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES) -> np.ndarray:
    """All runs in a list of words as rows of start, length and period, by start, then period."""
    if len(words) < max(least_words, least_copies):
        return np.empty((0, 3), np.int64)
    known: dict = {}
    numbers = np.array([known.setdefault(word, len(known)) for word in words])
    covered = possible(numbers, least_words, least_copies)
    if not covered.any():
        return np.empty((0, 3), np.int64)
    # Each gap becomes one letter of its own, so that no run crosses it.
    kept = np.flatnonzero(covered)
    gaps = np.flatnonzero(np.diff(kept) > 1) + 1
    letters = np.insert(numbers[kept], gaps, len(known) + np.arange(len(gaps)))
    places = np.insert(kept, gaps, -1)
    runs = runs_of([*letters.tolist(), len(known) + len(gaps)], least_words, least_copies)
    runs[:, 0] = places[runs[:, 0]]
    return runs


def without_repeats(words: list, runs: np.ndarray) -> list:
    """``words`` with each run cut down to its first period."""
    if not len(runs):
        return words
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs.tolist():
        dropped[start + period:start + length] = True
    return [words[at] for at in np.flatnonzero(~dropped).tolist()]


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_copies: int = LEAST_COPIES) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    ``docs`` has ``doc_id`` and ``text``.  Words end at ASCII white space.  A run is a
    stretch with smallest period q, at least ``least_words`` words and at least
    ``least_copies`` times q, that no neighbouring word extends.  Returns ``doc_id``,
    ``runs`` (``start`` in words from 0, ``length``, ``period``; by start, then period)
    and ``collapsed``: the kept words joined by one space.

    One row per row of ``docs``, repeated rows included.  Null, empty and blank texts
    have no runs and an empty ``collapsed``; a null ``doc_id`` stays null; an empty table
    gives no rows; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_BACK):
                rows = batch.slice(at, ROWS_BACK)
                runs, collapsed = [], []
                for text in rows.column("text"):
                    words = text.as_py().split()
                    found = word_runs(words, least_words, least_copies)
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in found.tolist()])
                    collapsed.append(b" ".join(without_repeats(words, found)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(search, REPEATED)
