"""The store of processed vendor records.

Every run writes its records as a partition of one Parquet table,
``records/run_id=<id>``, and its part of the insights summary as a partition of
another.  Then it adds one row to the small table of finished runs.  Readers join
with that table, so they see a run's rows all at once or not at all, and what a
stopped run left behind is never read.

A run can name earlier runs that it replaces, as a fresh run and a compaction do.
Readers then ignore those runs, and only those, so runs that finish in the meantime
lose nothing.  A run can also refresh bids: its rows then stand for all earlier rows
of the bids it holds.  Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.operators import insights
from bidsift.schemas import RAW_RECORD_COLUMNS, RAW_RECORDS, require_columns
from bidsift.sources.files import read_if_present

COMPRESSION = "zstd"  # of the tables that runs write: nearly 30% smaller than with Spark's default

RECORDS = "records"
SUMMARY_PARTIALS = "summary_partials"
FINISHED_RUNS = "finished_runs"

# One row per finished run.  ``as_of`` orders runs that refresh the same bids.
RUNS = "run_id string, as_of timestamp, replaces array<string>, refreshes boolean"


def new_run_id() -> str:
    return f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def current_runs(spark: SparkSession, store: str) -> DataFrame:
    """The finished runs that no other finished run replaces."""
    runs = read_if_present(spark, f"{store}/{FINISHED_RUNS}")
    if runs is None:
        return spark.createDataFrame([], RUNS)
    replaced = runs.select(F.explode("replaces").alias("run_id"))
    return runs.join(replaced, "run_id", "left_anti").select("run_id", "as_of", "replaces", "refreshes")


def empty_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RAW_RECORDS)


def read_record_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw records in a plain Parquet table, repeats kept; a missing table reads as empty.

    A table that exists but lacks a column, or cannot be read, is an error.
    """
    table = read_if_present(spark, path)
    return empty_records(spark) if table is None else require_columns(table, RAW_RECORDS, "processed records")


def _rows_of_runs(spark: SparkSession, store: str, table: str, runs: DataFrame) -> DataFrame | None:
    """The rows of ``runs`` in one of the store's tables, without those of bids refreshed later."""
    rows = read_if_present(spark, f"{store}/{table}")
    if rows is None:
        return None
    if runs.filter("refreshes").isEmpty():
        return rows.join(runs.select("run_id"), "run_id", "left_semi").drop("run_id")
    dated = rows.join(runs.select("run_id", "as_of", "refreshes"), "run_id")
    order = F.struct("as_of", "run_id")
    refreshed = dated.filter("refreshes").groupBy("bid_id").agg(F.max(order).alias("_refreshed"))
    kept = dated.join(refreshed, "bid_id", "left").filter(F.col("_refreshed").isNull() | (order >= F.col("_refreshed")))
    return kept.select(*[c for c in rows.columns if c != "run_id"])


def read_processed_records(spark: SparkSession, store: str, runs: DataFrame | None = None) -> DataFrame:
    """Stored raw records, repeats kept; a store that does not exist, or has no finished run, reads as empty.

    ``runs`` limits the rows to those of some of the ``current_runs``.
    """
    rows = _rows_of_runs(spark, store, RECORDS, current_runs(spark, store) if runs is None else runs)
    return empty_records(spark) if rows is None else require_columns(rows, RAW_RECORDS, "processed records")


def stored_summary(spark: SparkSession, store: str) -> DataFrame:
    """The ten-field summary of all stored records, merged from the parts that the runs stored."""
    partials = _rows_of_runs(spark, store, SUMMARY_PARTIALS, current_runs(spark, store))
    if partials is None:
        partials = insights.summary_partials(empty_records(spark))
    return insights.summary_from_partials(partials)


def append_processed_records(
    spark: SparkSession,
    records: DataFrame,
    store: str,
    replaces: Iterable[str] = (),
    refreshes: bool = False,
    as_of: datetime | None = None,
) -> str:
    """Store ``records`` as one run, all at once, and return its id.

    ``replaces`` names the runs whose rows these stand for.  With ``refreshes`` they
    stand for all earlier rows of the bids they hold.  Rows are written with the 22 raw
    columns; numeric prices become their text.
    """
    def stored(c: str):
        kind = RAW_RECORDS[c].dataType
        value = F.col(c) if c in records.columns else F.lit(None)
        return value.cast(kind).alias(c)

    run_id, replaces = new_run_id(), list(replaces)
    path = f"{store}/{RECORDS}/run_id={run_id}"
    records.select(*[stored(c) for c in RAW_RECORD_COLUMNS]).write.parquet(path, compression=COMPRESSION)
    written = spark.read.schema(RAW_RECORDS).parquet(path)
    insights.summary_rows(written).write.parquet(
        f"{store}/{SUMMARY_PARTIALS}/run_id={run_id}", compression=COMPRESSION
    )
    if replaces:
        current = {row.run_id for row in current_runs(spark, store).select("run_id").collect()}
        if not current.issuperset(replaces):
            raise RuntimeError("another run replaced the same records in the meantime; run again")
    row = (run_id, as_of or datetime.now(), replaces, refreshes)
    finished = spark.createDataFrame([row], RUNS).drop("run_id").coalesce(1)
    finished.write.parquet(f"{store}/{FINISHED_RUNS}/run_id={run_id}")
    return run_id


def compact_processed_records(spark: SparkSession, store: str) -> str | None:
    """Rewrite the records of all current runs as one run, and return its id (None for an empty store).

    Readers then scan few large files instead of many small ones.  The new run replaces
    exactly the runs that were read, so runs that finish during the compaction stay.
    """
    runs = current_runs(spark, store).collect()
    if not runs:
        return None
    rows = read_processed_records(spark, store, spark.createDataFrame(runs, RUNS))
    return append_processed_records(
        spark, rows, store, replaces=[run.run_id for run in runs], as_of=max(run.as_of for run in runs)
    )
