"""Packing whole documents into as few fixed windows as possible, by best fit in bulk steps.

Documents are sorted by length, longest first, and placed in bulk: all documents of one
length take their successors among the gaps, which are the smallest gaps that hold
them.  Where several documents want the same gap, their rank decides.  Then the gaps
are updated and the next shorter length follows.  Documents that find no gap open new
windows.  This gives the same windows as best fit on one document after another.

Documents of one length can stand for each other, and so can windows with equal gaps.  So a
step needs only their numbers: it matches ranges of document ranks with ranges of
windows.  There are at most as many lengths as tokens in a window, and a window takes few
different lengths, so the list of matched ranges is bounded by the window, not by the
corpus.  The documents themselves never leave their tasks but for one join on counts,
which gives each its rank.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidsift.llm.packing import ID_BYTES, encoder_for
from bidsift.llm.steps import save_step

WINDOW = 2048
ROWS_BACK = 10_000  # rows handed to Spark at a time

CUT = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long"
CUT_FIELDS = [part.split()[0] for part in CUT.split(", ")]
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
RANK_BITS = 48  # a length and a rank fit into one number


class Match(NamedTuple):
    """Documents of one length, from one rank on, that go to the windows from ``sequence`` on."""

    length: int
    rank: int
    sequence: int
    offset: int  # tokens already in each of these windows
    each: int  # documents per window


def match_lengths(counts: dict[int, int], window: int = WINDOW) -> list[Match]:
    """Where the documents of each length go, by length and rank.

    ``counts`` has the number of documents of each length, at most ``window`` long.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: first window and how many follow it
    matches, windows = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        updated = []
        for size in sorted(size for size in gaps if size >= length):  # the successors of this length
            each = size // length
            while gaps[size] and rank < total:
                first, many = gaps[size].pop()
                full = min(many, (total - rank) // each)
                rest = total - rank - full * each if full < many else 0
                if full or rest:
                    matches.append(Match(length, rank, first, window - size, each))
                if full:
                    updated.append((size - each * length, first, full))
                if rest:
                    updated.append((size - rest * length, first + full, 1))
                if full + (rest > 0) < many:
                    updated.append((size, first + full + (rest > 0), many - full - (rest > 0)))
                rank += full * each + rest
            if not gaps[size]:
                del gaps[size]
            if rank == total:
                break
        if rank < total:
            each = window // length
            full, rest = divmod(total - rank, each)
            matches.append(Match(length, rank, windows, 0, each))
            updated += [(window - each * length, windows, full)] if full else []
            updated += [(window - rest * length, windows + full, 1)] if rest else []
            windows += full + (rest > 0)
        for size, first, many in updated:
            if size:
                gaps[size].append((first, many))
    return matches


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """The token pieces of every document, ranked by length among the pieces of the same task."""
    end = end_id.to_bytes(ID_BYTES, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = encoder_for(tokenizer_file), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        rows: list[tuple] = []

        def written() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * len(CUT_FIELDS)
            rows.clear()
            types = [pa.int32() if name in ("piece", "task") else pa.int64() for name in CUT_FIELDS]
            return pa.RecordBatch.from_arrays([pa.array(*column) for column in zip(columns, types)], names=CUT_FIELDS)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), window * ID_BYTES)):
                    part = ids[at:at + window * ID_BYTES]
                    length = len(part) // ID_BYTES
                    rows.append((doc_id, piece, at // ID_BYTES, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
                if len(rows) >= ROWS_BACK:
                    yield written()
        yield written()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(cut, CUT)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and pack them into as few sequences of ``window`` tokens as best fit finds.

    Each document's ids are followed by ``end_id``.  Only longer documents are cut, into
    pieces of ``window`` tokens and a shorter last one.  Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (first token in its document), ``length``,
    ``ids_crc32`` (CRC-32 of its ids, 32-bit little-endian), ``sequence_id`` and
    ``offset`` there, without gaps.

    Null and empty texts give the end id alone; repeated rows are packed each; a null
    ``doc_id`` stays null; an empty table gives no rows; other columns are ignored.
    """
    pieces = save_step(cut_documents(docs, tokenizer_file, end_id, window), "token-pieces")
    per_task = save_step(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths-by-task")
    counts = {row.length: row.n for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    matches = match_lengths(counts, window)

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("rank_in_task"))
    table = np.array(sorted(matches), np.int64).reshape(-1, len(Match._fields))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, offsets, each = shared.value.T
        starts = (lengths << RANK_BITS) + ranks
        for batch in batches:
            length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
            at = np.searchsorted(starts, (length << RANK_BITS) + rank, side="right") - 1
            window_of, place_there = np.divmod(rank - ranks[at], each[at])
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + [pa.array(sequences[at] + window_of), pa.array(offsets[at] + place_there * length)],
                names=[part.split()[0] for part in PLACED.split(", ")],
            )

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(place, PLACED)
