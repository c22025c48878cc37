"""Streaming job: merged vendor evaluations per result page, kept current as pages land.

Each micro-batch keeps the latest fetch of each url it holds, parses those
pages once and commits two parts: the fetches it saw (url, fetched_at) and
the evaluation rows of those fetches.  The current table takes, per url, the
latest fetch over all committed batches and that fetch's rows, so a later
fetch replaces an earlier one whatever order the pages arrive in, and a
repeated fetch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidsift.operators import merge
from bidsift.operators.extract import parse_result_pages
from bidsift.schemas import RESULT_PAGES
from bidsift.sources.pages import latest_fetches
from bidsift.streaming.commits import commit_batch, commit_compaction, committed_through, read_part, run_to_end

FETCHES = T.StructType([T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType())])
ROWS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("vendor_name", T.StringType()),
        T.StructField("vendor_rank", T.StringType()),
        T.StructField("vendor_price", T.DoubleType()),
        T.StructField("status_flag", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("num_bidders", T.IntegerType()),
        T.StructField("buyer_name", T.StringType()),
        T.StructField("ministry", T.StringType()),
    ]
)
OUTPUT_COLUMNS = [f.name for f in ROWS.fields if f.name != "fetched_at"]


def result_page_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Result page files landing in ``folder`` as a stream with the declared schema."""
    return spark.readStream.schema(RESULT_PAGES).option("pathGlobFilter", file_glob).parquet(folder)


def _batch_handler(table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = latest_fetches(parse_result_pages(batch))
        rows = merge.result_page_rows(parsed, keep=("fetched_at",))
        fetches = batch.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
        commit_batch(
            batch.sparkSession, table, batch_id, {"fetches": fetches, "rows": rows.select(*[f.name for f in ROWS.fields])}
        )

    return handle


def _current(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    fetches = read_part(spark, table, "fetches", FETCHES)
    winner = fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "batch_id")).alias("w")).select(
        "url", F.col("w.fetched_at").alias("fetched_at"), F.col("w.batch_id").alias("batch_id")
    )
    rows = read_part(spark, table, "rows", ROWS)
    return winner, rows.join(winner, ["url", "fetched_at", "batch_id"], "left_semi")


def current_rows(spark: SparkSession, table: str) -> DataFrame:
    """Per url, the rows of its latest fetch over all committed batches."""
    return _current(spark, table)[1].select(*OUTPUT_COLUMNS)


def compact_result_page_table(spark: SparkSession, table: str) -> str | None:
    """Fold every committed batch into one compaction: latest fetches and their rows only."""
    covered = committed_through(spark, table)
    if covered < 0:
        return None
    winner, rows = _current(spark, table)
    return commit_compaction(spark, table, covered, {"fetches": winner, "rows": rows})


def run_result_page_stream(
    spark: SparkSession, source_folder: str, table: str, checkpoint: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Process all result page files available now, then return the current table."""
    run_to_end(result_page_stream(spark, source_folder, file_glob), _batch_handler(table), checkpoint)
    return current_rows(spark, table)
