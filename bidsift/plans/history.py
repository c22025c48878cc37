"""The history of published results: what every result page said at any past time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidsift.operators import extract, merge
from bidsift.plans.jobs import materialize

COMPARED = ("row_pos", "vendor_name", "vendor_rank", "vendor_price", "status_flag", "remarks", "num_bidders")


def _beside(rows: DataFrame, column: str, shift: Callable[[str], Column], edge: Callable[..., Column]) -> DataFrame:
    """``rows`` with ``beside``: ``column`` of the url's row just before or after, by ``fetched_at``.

    Neighbours are sought within each day, and for the row at a day's edge among the
    other days.  So a url that is polled all the time is spread over many tasks.
    """
    rows = rows.withColumn("_day", F.to_date("fetched_at"))
    days = rows.groupBy("url", "_day").agg(edge(column, "fetched_at").alias("_edge"))
    days = days.withColumn("_other_day", shift("_edge").over(Window.partitionBy("url").orderBy("_day"))).drop("_edge")
    in_day = shift(column).over(Window.partitionBy("url", "_day").orderBy("fetched_at"))
    near = rows.withColumn("_same_day", in_day).join(days, ["url", "_day"])
    return near.withColumn("beside", F.coalesce("_same_day", "_other_day")).drop("_day", "_same_day", "_other_day")


def build_result_history(spark: SparkSession, fetches: DataFrame, refetches: DataFrame, work: str) -> DataFrame:
    """Vendor rows of every version of every result page, with the time from and to which they held.

    Both tables hold stored fetches; of a fetch that both hold, the one in ``refetches``
    counts.  A version starts at a url's first fetch and wherever the vendor rows differ
    from those of the fetch before.  One without vendor rows has no rows here, but ends the
    one before.  ``valid_to`` is null for the last version.  The history is written as a
    table below ``work`` and read from there.

    Each page is parsed once.  The comparison of fetches only moves digests of their rows.
    """

    def evaluated(pages: DataFrame, priority: int) -> DataFrame:
        rows = F.transform("merged", lambda row: F.struct(*[row[c].alias(c) for c in COMPARED]))
        parsed = merge.evaluation_arrays(extract.parse_result_pages(pages))
        return parsed.select("url", "fetched_at", rows.alias("rows"), F.lit(priority).alias("priority"))

    every = evaluated(fetches, 0).union(evaluated(refetches, 1))
    single = every.groupBy("url", "fetched_at").agg(F.max_by("rows", "priority").alias("rows"))
    digest = F.sha2(F.to_json("rows", {"ignoreNullFields": "false"}), 256).alias("digest")
    single = materialize(spark, single.select("*", digest), f"{work}/evaluations")

    compared = _beside(single.select("url", "fetched_at", "digest"), "digest", F.lag, F.max_by)
    starts = compared.where("beside is null or beside <> digest").select("url", "fetched_at")
    starts = materialize(spark, starts, f"{work}/version_starts")
    versions = _beside(starts, "fetched_at", F.lead, F.min_by).select("url", "fetched_at", F.col("beside").alias("valid_to"))
    history = single.join(versions, ["url", "fetched_at"]).select(
        "url", F.col("fetched_at").alias("valid_from"), "valid_to", F.inline("rows")
    )
    return materialize(spark, history, f"{work}/result_history")
