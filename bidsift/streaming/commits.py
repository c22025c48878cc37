"""Atomic, idempotent per-batch commits for ``foreachBatch`` sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bidsift.sources.files import file_system as _fs
from bidsift.sources.files import path_exists

BATCH_PREFIX = "batch="
STAGING = "_staging"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_PREFIX}{batch_id:012d}"


def commit_batch(
    spark: SparkSession, table: str, batch_id: int, parts: dict[str, DataFrame]
) -> bool:
    """Write each named part of one micro-batch, then publish them together.

    Returns False when the batch was committed before (a replay after restart),
    in which case nothing is written.
    """
    target = batch_folder(table, batch_id)
    if path_exists(spark, target):
        return False
    staging = f"{table.rstrip('/')}/{STAGING}/{batch_id:012d}-{uuid.uuid4().hex}"
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staging} as {target}")
    return True


COMPACTED_PREFIX = "compacted="


def _folders(spark: SparkSession, table: str, prefix: str) -> list[tuple[int, str]]:
    fs, root = _fs(spark, table)
    found = []
    if fs.exists(root):
        for status in fs.listStatus(root):
            folder = status.getPath().getName()
            if status.isDirectory() and folder.startswith(prefix) and folder[len(prefix):].isdigit():
                found.append((int(folder[len(prefix):]), status.getPath().toString()))
    return sorted(found)


def read_part(spark: SparkSession, table: str, name: str, schema) -> DataFrame:
    """The ``name`` part of the latest compaction and of every batch after it, with ``batch_id``.

    Empty (with the schema) before the first commit.
    """
    from pyspark.sql import functions as F

    from pyspark.sql import types as T

    compactions = _folders(spark, table, COMPACTED_PREFIX)
    covered, frames = -1, []
    if compactions:
        covered, path = compactions[-1]
        with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        frames.append(spark.read.schema(with_batch).parquet(f"{path}/{name}"))
    later = [p for b, p in _folders(spark, table, BATCH_PREFIX) if b > covered]
    if later:
        batch = F.regexp_extract(F.col("_metadata.file_path"), BATCH_PREFIX + "([0-9]+)/", 1)
        df = spark.read.schema(schema).parquet(*[f"{p}/{name}" for p in later])
        frames.append(df.withColumn("batch_id", batch.cast("long")))
    if not frames:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def committed_through(spark: SparkSession, table: str) -> int:
    """The highest committed batch id, or -1."""
    batches = _folders(spark, table, BATCH_PREFIX)
    return batches[-1][0] if batches else -1


def commit_compaction(spark: SparkSession, table: str, covered: int, parts: dict[str, DataFrame]) -> str:
    """Publish the merged state of batches up to ``covered`` as one compaction folder.

    Each part must carry a ``batch_id`` column.  Readers then skip those batches;
    their folders stay on disk and nothing is deleted.
    """
    staging = f"{table.rstrip('/')}/{STAGING}/compaction-{covered:012d}-{uuid.uuid4().hex}"
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
    target = f"{table.rstrip('/')}/{COMPACTED_PREFIX}{covered:012d}"
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    if path_exists(spark, target) or not fs.rename(src, dst):
        raise RuntimeError(f"could not publish compaction {target}")
    return target


def run_to_end(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything available now with ``handle`` per micro-batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
