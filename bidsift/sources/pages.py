"""Scans of stored listing snapshots and result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.schemas import LISTING_PAGES, RESULT_PAGES, require_columns

# Listing snapshot files are named page_<page_num>.html.
SNAPSHOT_FILE_GLOB = "page_*.html"
SNAPSHOT_FILE_NAME = r"^page_([0-9]+)\.html$"


def read_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stored listing pages with the declared schema; html is kept byte for byte.

    A missing or mistyped column raises ``SchemaMismatch`` at plan time.
    """
    return require_columns(spark.read.parquet(path), LISTING_PAGES, "listing_pages")


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per url: the fetch with the latest ``fetched_at``, with all its other columns.

    Rows equal in url and fetched_at are copies of one fetch, so any of them
    will do.  ``max_by`` combines map-side, so repeated fetches of a popular
    url shrink before the shuffle.  Parse pages first where that is possible:
    then their HTML is never shuffled.
    """
    rest = [c for c in pages.columns if c not in ("url", "fetched_at")]
    latest = pages.groupBy("url").agg(
        F.max("fetched_at").alias("fetched_at"), F.max_by(F.struct(*rest), "fetched_at").alias("_page")
    )
    return latest.select("url", "fetched_at", "_page.*")


URL_PLACES = 1 << 27  # 16 MB of bits, so the marks can always be broadcast


def pages_of_urls(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """The pages whose ``url`` is in ``urls``, and a few others, without moving any HTML.

    Each url marks one bit by its hash, and pages whose bit is marked stay.  Pages of
    other urls that share a bit stay too, so join the parsed rows with ``urls``.
    """
    place = F.pmod(F.xxhash64("url"), F.lit(URL_PLACES))
    marks = (
        urls.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) != 0
    near = pages.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marks), "_bucket")
    return near.where(marked).select(*pages.columns)


def read_result_page_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Every stored fetch of every result page, schema checked, repeats kept."""
    return require_columns(spark.read.parquet(path), RESULT_PAGES, "result_pages")


def read_result_pages(spark: SparkSession, path: str) -> DataFrame:
    """Stored result pages, keeping the latest fetch of each url (compared exactly)."""
    pages = require_columns(spark.read.parquet(path), RESULT_PAGES, "result_pages")
    return latest_fetches(pages)


def read_listing_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing snapshots saved as one ``page_<n>.html`` file each.

    One row per matching file: ``page_num`` from the file name and ``html`` the
    file's whole text.  Other files are ignored.
    """
    raw = (
        spark.read.option("wholetext", True)
        .option("pathGlobFilter", SNAPSHOT_FILE_GLOB)
        .text(folder)
        .select(F.col("value").alias("html"), F.col("_metadata.file_name").alias("file_name"))
    )
    named = raw.where(F.col("file_name").rlike(SNAPSHOT_FILE_NAME))
    return named.select(
        F.regexp_extract("file_name", SNAPSHOT_FILE_NAME, 1).cast("bigint").alias("page_num"),
        "html",
    )
