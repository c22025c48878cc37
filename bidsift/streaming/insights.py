"""Streaming job: the insights summary kept current as vendor records are appended.

A bid's rows may arrive over several micro-batches, so no batch can flag or count its
rows on its own.  Spark keeps the summary's partial aggregate of all rows so far in its
state store, and every micro-batch brings it up to date with the new rows only.  The
summary is then computed from that state and appended to a small table.  A restarted
stream goes on from its checkpoint.  The result equals the batch summary over the whole
table, whatever the arrival order or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.operators import insights
from bidsift.schemas import RAW_RECORDS
from bidsift.sources.files import read_if_present
from bidsift.sources.store import empty_records


def record_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Vendor record files landing in ``folder`` as a stream with the declared schema."""
    return spark.readStream.schema(RAW_RECORDS).option("pathGlobFilter", file_glob).parquet(folder)


def current_summary(spark: SparkSession, table: str) -> DataFrame:
    """The summary after the newest micro-batch; that of no records before the first one."""
    summaries = read_if_present(spark, table)
    if summaries is None:
        return insights.insights_summary_of_records(empty_records(spark))
    fields = [c for c in summaries.columns if c != "batch_id"]
    return summaries.agg(F.max_by(F.struct(*fields), "batch_id").alias("newest")).select("newest.*")


def run_insights_stream(
    spark: SparkSession, source_folder: str, table: str, checkpoint: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Process all record files available now, then return the current summary.

    A micro-batch that is repeated after a failure appends the same summary once more.
    """

    def summarize(partials: DataFrame, batch_id: int) -> None:
        summary = insights.summary_from_partials(partials.checkpoint())  # it reads them several times
        summary.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    partials = insights.summary_partials(record_stream(spark, source_folder, file_glob))
    query = (
        partials.writeStream.outputMode("complete")
        .foreachBatch(summarize)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_summary(spark, table)
