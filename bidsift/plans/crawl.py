"""Planning the next crawl: the result pages that still have to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.operators import extract, merge
from bidsift.operators.numbering import number_rows
from bidsift.plans.jobs import materialize
from bidsift.sources.pages import pages_of_urls

NEVER_FETCHED = "never fetched"
NO_EVALUATION = "no evaluation data"


def fetch_queue(
    spark: SparkSession, pending: DataFrame, fetches: DataFrame, refetches: DataFrame, work: str, workers: int = 8
) -> DataFrame:
    """One row per result page to fetch, dealt evenly to ``workers``.

    A page linked from a ``pending`` listing is due if no stored fetch has its url, or if its
    latest fetch shows no vendor rows.  Of a fetch that both tables hold, the one in
    ``refetches`` counts.  Returns ``url``, ``bids`` (distinct bids that link to it),
    ``last_fetched_at``, ``reason`` and ``worker`` from 1.
    """
    linked = pending.where("result_page_url <> ''").select(F.col("result_page_url").alias("url"), "bid_id").distinct()
    linked = materialize(spark, linked, f"{work}/linked_pages")

    def shown(pages: DataFrame, priority: int) -> DataFrame:
        parsed = extract.parse_result_pages(pages_of_urls(pages, linked))
        return merge.evaluation_arrays(parsed).select(
            "url", F.struct("fetched_at", F.lit(priority).alias("priority"), (F.size("merged") > 0).alias("filled")).alias("fetch")
        )

    latest = shown(fetches, 0).union(shown(refetches, 1)).groupBy("url").agg(F.max("fetch").alias("latest"))
    cards = linked.groupBy("url").agg(F.count("*").alias("bids"))
    due = cards.join(latest, "url", "left").where("latest is null or not latest.filled")
    reason = F.when(F.col("latest").isNull(), NEVER_FETCHED).otherwise(NO_EVALUATION)
    due = due.select("url", "bids", F.col("latest.fetched_at").alias("last_fetched_at"), reason.alias("reason"))
    numbered = number_rows(materialize(spark, due, f"{work}/due_pages"), ["url"], "_number")
    return numbered.withColumn("worker", (F.col("_number") % workers + 1).cast("int")).drop("_number")
