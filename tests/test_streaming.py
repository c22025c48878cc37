"""Streaming jobs equal their batch counterparts, whatever the batching and restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from bidsift import queries as q
from bidsift.operators import insights
from bidsift.plans.cleaning import clean_pipeline
from bidsift.streaming import insights as stream_insights
from bidsift.streaming import result_pages as stream_pages
from compare import rows_of_spark


def _land(df, folder, name, parts, key):
    """Write ``df`` as ``parts`` files in ``folder``, rows dealt by a hash of ``key``."""
    staged = os.path.join(folder, "_landing", name)
    df.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts))).write.partitionBy("_part").parquet(staged)
    files = []
    for i in range(parts):
        src = os.path.join(staged, f"_part={i}")
        if os.path.isdir(src):
            files.extend(os.path.join(src, f) for f in sorted(os.listdir(src)) if f.endswith(".parquet"))
    return files


def _publish(files, folder, prefix):
    for i, path in enumerate(files):
        os.link(path, os.path.join(folder, f"{prefix}-{i:03d}.parquet"))


def test_stream_summary_equals_batch_with_restart(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    records = q.records(spark, tables)
    expected = rows_of_spark(insights.insights_summary(clean_pipeline(records)))
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    files = _land(records, scratch, "records", 4, ["bid_id", "row_pos", "vendor_name"])
    table, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    _publish(files[:2], source, "a")
    stream_insights.run_insights_stream(spark, source, table, checkpoint)
    _publish(files[2:], source, "b")
    got = stream_insights.run_insights_stream(spark, source, table, checkpoint)
    assert rows_of_spark(got) == expected
    again = stream_insights.run_insights_stream(spark, source, table, checkpoint)
    assert rows_of_spark(again) == expected


def test_stream_result_pages_keeps_latest_fetch(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    pages = spark.read.parquet(os.path.join(tables, "result_pages.parquet"))
    batch = q.extract_result_pages(spark, tables).select(*stream_pages.OUTPUT_COLUMNS)
    expected = rows_of_spark(batch)
    source = os.path.join(scratch, "pages")
    os.makedirs(source)
    newest_first = pages.withColumn(
        "_order", F.dense_rank().over(Window.partitionBy("url").orderBy(F.desc("fetched_at")))
    )
    files = _land(newest_first, scratch, "pages", 3, ["_order"])
    table, checkpoint = os.path.join(scratch, "evals"), os.path.join(scratch, "ck")
    _publish(files[:1], source, "a")
    stream_pages.run_result_page_stream(spark, source, table, checkpoint)
    _publish(files[1:], source, "b")
    got = stream_pages.run_result_page_stream(spark, source, table, checkpoint)
    assert rows_of_spark(got) == expected


def test_compaction_keeps_stream_results(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    pages = spark.read.parquet(os.path.join(tables, "result_pages.parquet"))
    page_source = os.path.join(scratch, "pages")
    os.makedirs(page_source)
    page_files = _land(pages, scratch, "pages", 3, ["url", "fetched_at"])
    ptable, pcheck = os.path.join(scratch, "evals"), os.path.join(scratch, "pck")
    _publish(page_files[:2], page_source, "a")
    first = rows_of_spark(stream_pages.run_result_page_stream(spark, page_source, ptable, pcheck))
    stream_pages.compact_result_page_table(spark, ptable)
    assert rows_of_spark(stream_pages.current_rows(spark, ptable)) == first
    _publish(page_files[2:], page_source, "b")
    final = stream_pages.run_result_page_stream(spark, page_source, ptable, pcheck)
    batch = q.extract_result_pages(spark, tables).select(*stream_pages.OUTPUT_COLUMNS)
    assert rows_of_spark(final) == rows_of_spark(batch)
