"""Matching technical to financial evaluations, and assembling vendor records.

Both evaluation tables of a page sit in the page's parsed row, so matching needs
no shuffle, and a technical row can never fan out.  The names of each page are looked
up in hashed indexes (``functions.names``), so a page with many thousand vendors takes
time in proportion to them.  Exact matches compare lower-cased names; the financial
row with the largest ``row_pos`` wins among equal names.  Partial matches try
the page's distinct financial names in order of first appearance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.functions import names, text
from bidsift.operators import extract, flags
from bidsift.schemas import BUYER_FIELDS

MATCH_EXACT = "exact"
MATCH_PARTIAL = "partial"
MATCH_NONE = "none"
MATCH_FINANCIAL_ONLY = "financial_only"

_EVAL_FIELDS = [
    "row_pos",
    "vendor_name",
    "vendor_rank",
    "vendor_price",
    "status_flag",
    "remarks",
    "num_bidders",
    "match_type",
]


def evaluation_arrays(
    parsed: DataFrame, parse_price: Callable[[Column], Column] = text.parse_extracted_price
) -> DataFrame:
    """Per page: technical rows with their exact and partial matches, and merged rows.

    Adds ``matched_tech`` (technical rows with ``exact`` and ``partial``
    structs) and ``merged`` (the page's vendor rows in order).  ``parse_price``
    reads the price cells, as in ``extract.financial_rows``.
    """
    pages = extract.financial_rows(extract.technical_rows(parsed), parse_price)
    lowered = [F.transform(side, lambda row: F.lower(row["vendor_name"])) for side in ("tech", "fin")]
    pages = pages.withColumn("_places", names.matched_places(*lowered))
    matched = F.zip_with(
        "tech",
        "_places",
        lambda t, m: F.struct(
            t.alias("t"), F.get("fin", m["exact"]).alias("exact"), F.get("fin", m["partial"]).alias("partial")
        ),
    )
    pages = pages.withColumn("matched_tech", matched)

    def from_tech(s: Column, c: Column, pos: Column) -> Column:
        m = F.coalesce(s["exact"], s["partial"])
        kind = (
            F.when(s["exact"].isNotNull(), F.lit(MATCH_EXACT))
            .when(s["partial"].isNotNull(), F.lit(MATCH_PARTIAL))
            .otherwise(F.lit(MATCH_NONE))
        )
        return F.struct(
            pos.alias("row_pos"),
            s["t"]["vendor_name"].alias("vendor_name"),
            m["vendor_rank"].alias("vendor_rank"),
            m["vendor_price"].alias("vendor_price"),
            s["t"]["status_flag"].alias("status_flag"),
            s["t"]["remarks"].alias("remarks"),
            c.alias("num_bidders"),
            kind.alias("match_type"),
        )

    def from_fin(f: Column, c: Column, pos: Column) -> Column:
        return F.struct(
            pos.alias("row_pos"),
            f["vendor_name"].alias("vendor_name"),
            f["vendor_rank"].alias("vendor_rank"),
            f["vendor_price"].alias("vendor_price"),
            F.lit(None).cast("string").alias("status_flag"),
            F.lit(None).cast("string").alias("remarks"),
            c.alias("num_bidders"),
            F.lit(MATCH_FINANCIAL_ONLY).alias("match_type"),
        )

    merged = F.when(
        F.size("tech") > 0,
        extract.with_page_context(F.col("matched_tech"), F.col("num_bidders"), from_tech),
    ).otherwise(
        extract.with_page_context(F.col("fin"), F.size("fin").cast("int"), from_fin)
    )
    return pages.withColumn("merged", merged).drop("_places")


def _match_rows(pages: DataFrame, which: str, only_unmatched: bool) -> DataFrame:
    picked = F.transform(
        "matched_tech",
        lambda m: F.struct(
            m["t"]["row_pos"].alias("row_pos"),
            m["t"]["vendor_name"].alias("vendor_name"),
            m[which]["vendor_price"].alias("vendor_price"),
            m[which]["vendor_rank"].alias("vendor_rank"),
            m[which].isNotNull().alias("matched"),
            m["exact"].isNotNull().alias("exact_hit"),
        ),
    )
    rows = pages.select("url", extract.explode_rows(picked)).where(F.col("row_pos").isNotNull())
    if only_unmatched:
        rows = rows.where(~F.col("exact_hit"))
    return rows.drop("exact_hit")


def match_vendors_exact(parsed: DataFrame) -> DataFrame:
    """Each technical row with the price and rank of the same-named financial row."""
    return _match_rows(evaluation_arrays(parsed), "exact", only_unmatched=False)


def match_vendors_partial(parsed: DataFrame) -> DataFrame:
    """Technical rows without an exact match, matched by name containment either way."""
    return _match_rows(evaluation_arrays(parsed), "partial", only_unmatched=True)


def merge_evaluations(parsed: DataFrame) -> DataFrame:
    """One row per vendor per page: technical rows with matched prices, else financial rows."""
    return (
        evaluation_arrays(parsed)
        .select("url", extract.explode_rows("merged"))
        .where(F.col("row_pos").isNotNull())
    )


def result_page_rows(
    parsed: DataFrame,
    parse_price: Callable[[Column], Column] = text.parse_extracted_price,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Merged evaluations with the page's buyer fields, and its columns ``keep``, from one parse of each page."""
    pages = evaluation_arrays(parsed, parse_price)
    buyer = extract.buyer_columns(F.coalesce(F.col("buyer_tokens"), F.array().cast("array<string>")))
    return (
        pages.select("url", *keep, *[buyer[f].alias(f) for f in BUYER_FIELDS], extract.explode_rows("merged"))
        .where(F.col("row_pos").isNotNull())
        .select("url", *keep, *_EVAL_FIELDS, *BUYER_FIELDS)
    )


# --- records -----------------------------------------------------------------------

LISTING_COPY = ["bid_id", "item_category", "quantity", "bid_value", "award_date", "result_page_url"]


ASSEMBLED_COLUMNS = [
    "page_num",
    "card_pos",
    "bid_id",
    "item_category",
    "buyer_name",
    "quantity",
    "bid_value",
    "award_date",
    "result_page_url",
    "address",
    "ministry",
    "department",
    "organisation",
    "office",
    "state",
    "vendor_name",
    "vendor_rank",
    "vendor_price",
    "status_flag",
    "remarks",
    "num_bidders",
    "winner_name",
    "winner_price",
    "row_pos",
]


def first_yielding_listings(listings: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Each bid's first listing (smallest page_num, card_pos) whose page gives vendor rows.

    Chosen before listings meet vendor rows, so a bid listed on many pages is
    reduced to one listing by a grouped aggregate that combines map-side; no
    listing is ever paired with vendor rows it would then lose.
    """
    yielding = page_rows.select(F.col("url").alias("result_page_url")).distinct()
    candidates = listings.join(yielding, "result_page_url", "left_semi")
    first = candidates.groupBy("bid_id").agg(
        F.min(F.struct("page_num", "card_pos", *[c for c in LISTING_COPY if c != "bid_id"])).alias("_f")
    )
    return first.select("bid_id", "_f.*")


def assemble_records(listings: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Raw vendor records: listing + buyer + vendor fields and the bid's winner.

    ``page_rows`` is ``result_page_rows`` output.  Each bid's first listing
    that yields vendors is joined to its page's vendor rows (the page's buyer
    name replaces the card's), and the winner (the smallest-row_pos row ranked
    exactly 'L1') is attached.  The result equals pairing every listing with
    its page and keeping each bid's first listing, without the pairing.
    """
    firsts = first_yielding_listings(listings, page_rows)
    rows = page_rows.withColumnRenamed("url", "result_page_url")
    kept = firsts.join(rows, "result_page_url", "inner")
    return flags.attach_winner(kept).select(*ASSEMBLED_COLUMNS)
