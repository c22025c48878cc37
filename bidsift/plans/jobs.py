"""End-to-end jobs: listing ingestion, result-page extraction and incremental runs.

Each job writes its intermediate parse to a table in the run's work folder and
reads it back, so pages are parsed once even though several outputs use them,
and a lost executor re-runs only the stage it was in.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.functions import text
from bidsift.operators import extract, flags, insights, merge, selection
from bidsift.plans.cleaning import clean_rows, flag_stored_rows
from bidsift.schemas import LISTING_PAGES, require_columns
from bidsift.session import checkpoint_root
from bidsift.sources import published, sinks, store
from bidsift.sources.pages import latest_fetches, pages_of_urls

# Parts in which a run stores its new records.  Each one that is stored survives a stop.
SLICES = 4


def new_run_folder(spark: SparkSession, root: str | None = None) -> str:
    """A fresh folder for one run's outputs, below ``root`` or the checkpoint folder.

    Names begin with the time in UTC, so they sort from the oldest run to the newest.
    """
    base = (root or f"{checkpoint_root(spark)}/bidsift-runs").rstrip("/")
    return f"{base}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def ingest_listing_snapshots(
    listing_pages: DataFrame,
    listings_path: str | None = None,
    max_bids: int = 0,
    base_url: str = extract.DEFAULT_BASE_URL,
    work: str | None = None,
    compression: str = "none",
) -> DataFrame:
    """Extract bid cards, drop cards without a bid number, write them, then apply the cap.

    The file holds every listing (no cap); the returned frame is capped by
    ``max_bids``.  A bid listed on two pages appears twice in both.  With
    ``work`` the cards are written there once and both outputs read them, so
    each page is parsed once.  The file is packed if ``compression`` is 'gzip'.
    """
    spark = listing_pages.sparkSession
    require_columns(listing_pages, LISTING_PAGES, "listing_pages")
    cards = extract.extract_listings(listing_pages, base_url)
    if work:
        cards = materialize(spark, cards, f"{work}/listing_cards")
    listings = selection.select_listings(cards, 0)
    if listings_path:
        sinks.write_listings_json(listings, listings_path, compression)
    return selection.select_listings(cards, max_bids)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return a scan of it (cuts lineage)."""
    df.write.mode("errorifexists").parquet(path, compression=store.COMPRESSION)
    return spark.read.parquet(path)


def summarize_records(spark: SparkSession, records: DataFrame, work: str) -> DataFrame:
    """The ten-field summary of raw records, which are cleaned and written once.

    One pass of the row-level rules keeps only what the summary looks at; every part
    of the summary then reads that small table.
    """
    return insights.summary_from_partials(
        materialize(spark, insights.summary_rows(records), f"{work}/summary_partials")
    )


def clean_records(spark: SparkSession, records: DataFrame, work: str) -> DataFrame:
    """Cleaned and flagged records, written below ``work``.

    The rows are cleaned and written first, so the flags, which need facts about whole
    bids, do not run the row-level rules again.
    """
    rows = materialize(spark, clean_rows(records), f"{work}/cleaned_rows")
    return materialize(spark, flag_stored_rows(rows), f"{work}/cleaned")


def parse_pages_once(spark: SparkSession, fetches: DataFrame, work: str) -> DataFrame:
    """Parse stored fetches into a written table of buyer tokens and tables, one row per url.

    Pages are parsed where they are stored, and only the parsed rows are shuffled to
    keep each url's latest fetch.
    """
    parsed = latest_fetches(extract.parse_result_pages(fetches))
    return materialize(spark, parsed, f"{work}/parsed_result_pages")


@dataclass
class ResultPageOutputs:
    buyers: DataFrame
    evaluations: DataFrame
    rows: DataFrame


def extract_result_pages(spark: SparkSession, result_pages: DataFrame, work: str) -> ResultPageOutputs:
    """Parse every result page once into buyer details and merged vendor evaluations.

    ``result_pages`` holds the stored fetches, of which each url's latest counts.  Writes
    the buyer table and the merged evaluations table below ``work``; returns
    them and their join (one row per merged evaluation with its buyer fields).
    """
    parsed = parse_pages_once(spark, result_pages, work)
    buyers = materialize(spark, extract.extract_buyer_details(parsed), f"{work}/buyer_details")
    evaluations = materialize(spark, merge.merge_evaluations(parsed), f"{work}/merged_evaluations")
    rows = evaluations.join(buyers, "url", "inner")
    return ResultPageOutputs(buyers, evaluations, rows)


@dataclass
class RunOutputs:
    cleaned: DataFrame
    summary: DataFrame
    failed: DataFrame
    new_records: DataFrame
    store: str
    out: str


def _page_rows_of(
    result_pages: DataFrame, urls: DataFrame, parse_price: Callable[[Column], Column] = text.parse_extracted_price
) -> DataFrame:
    """Vendor rows of the latest fetches of the pages with these ``urls``, in one pass over the stored pages."""
    parsed = latest_fetches(extract.parse_result_pages(pages_of_urls(result_pages, urls)))
    return merge.result_page_rows(parsed, parse_price)


def process_bids_incremental(
    spark: SparkSession,
    listing_pages: DataFrame,
    result_pages: DataFrame,
    store_path: str,
    out: str,
    resume: bool = True,
    max_bids: int = 0,
    base_url: str = extract.DEFAULT_BASE_URL,
    parse_price: Callable[[Column], Column] = text.parse_extracted_price,
    slices: int = SLICES,
    publish_at: str | None = None,
) -> RunOutputs:
    """One run: new vendor records from stored pages, stored, then cleaned, exported, summarised.

    ``result_pages`` holds the stored fetches (repeats allowed).  Listings are
    capped by ``max_bids`` before the resume filter.  With ``resume`` bids already
    in the store are skipped and the store is appended to; without it nothing is
    skipped and the new records replace the store's contents.

    The pages of all new bids are read and parsed once.  Their vendor rows are written in
    ``slices`` of whole bids, which are then stored one by one, so a run that is
    stopped keeps the slices it finished, and resuming does the rest.

    Cleaned rows cover the stored rows (when resuming) plus the new ones.  The summary
    is merged from the parts that this run and earlier ones stored.  Outputs go below
    ``out`` under the names in ``sources.published``; with no records at all the last
    three are not written.  The listings and the two datasets are packed with gzip.
    With ``publish_at`` the outputs are moved there once all are complete.
    ``parse_price`` reads the price cells of result pages;
    ``text.parse_cleaned_price`` also keeps forms such as 'Rs. 500'.
    """
    work = f"{out}/_work"
    earlier = [] if resume else [run.run_id for run in store.current_runs(spark, store_path).collect()]
    listings = ingest_listing_snapshots(listing_pages, f"{out}/{published.LISTINGS}", max_bids, base_url, work, "gzip")
    pending = selection.pending_bids(listings, store.read_processed_records(spark, store_path)) if resume else listings
    in_slice = F.pmod(F.xxhash64("bid_id"), F.lit(slices)).cast("int")
    pending = materialize(spark, pending.withColumn("slice", in_slice), f"{work}/pending_listings")
    failed = selection.failed_bids(pending, result_pages)
    sinks.write_failed_bids(failed, f"{out}/{published.FAILED_BIDS}")

    wanted = pending.where("result_page_url <> ''").select(F.col("result_page_url").alias("url"), "slice").distinct()
    page_rows = _page_rows_of(result_pages, wanted, parse_price).join(wanted, "url")
    page_rows.write.partitionBy("slice").parquet(f"{work}/page_rows", compression=store.COMPRESSION)
    page_rows = spark.read.schema(page_rows.schema).parquet(f"{work}/page_rows")
    runs = []
    for part in range(slices):
        bids, rows = (df.where(F.col("slice") == part).drop("slice") for df in (pending, page_rows))
        new = merge.assemble_records(bids, rows)
        runs.append(store.append_processed_records(spark, new, store_path, replaces=earlier if part == 0 else ()))
    new_records = store.read_processed_records(
        spark, store_path, store.current_runs(spark, store_path).where(F.col("run_id").isin(runs))
    )

    cleaned = clean_records(spark, store.read_processed_records(spark, store_path), work)
    summary = materialize(spark, store.stored_summary(spark, store_path), f"{work}/summary")
    if not cleaned.isEmpty():
        sinks.export_csv(cleaned, f"{out}/{published.DATASET_CSV}", "gzip")
        sinks.export_json(cleaned, f"{out}/{published.DATASET_JSON}", "gzip")
        sinks.write_summary(summary, f"{out}/{published.SUMMARY}")
    if publish_at:
        published.publish(spark, publish_at, out)
    return RunOutputs(cleaned, summary, failed, new_records, store_path, out)


def refresh_stored_bids(spark: SparkSession, fetches: DataFrame, store_path: str) -> str:
    """Replace the stored records of bids whose result page was fetched again; returns the new run's id.

    Each url counts by its latest fetch in ``fetches``.  A stored bid whose page, as named by
    its first row, has vendor rows there gets one record per vendor row, with the page's
    buyer and a winner chosen anew; its listing fields stay.  All its old records go.  Other
    bids keep every row, so refreshing again changes nothing.
    """
    stored = store.read_processed_records(spark, store_path)
    first = F.min(F.struct("row_pos", *[c for c in merge.LISTING_COPY if c != "bid_id"])).alias("_first")
    bids = stored.groupBy("bid_id").agg(first).select("bid_id", "_first.*").drop("row_pos")
    bids = bids.where("result_page_url <> ''")
    rows = _page_rows_of(fetches, bids.select(F.col("result_page_url").alias("url")))
    renewed = bids.join(rows.withColumnRenamed("url", "result_page_url"), "result_page_url")
    work = f"{store_path}/_work/{store.new_run_id()}"
    renewed = flags.attach_winner(materialize(spark, renewed, work))
    return store.append_processed_records(spark, renewed, store_path, refreshes=True)
