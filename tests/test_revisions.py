"""Revised results, run outcomes per bid, and price cells that only the cleaning rules can read."""

from __future__ import annotations

from datetime import datetime

from bidsift.functions import text
from bidsift.operators import extract, merge, reports


def _page(*vendors):
    """A result page with a financial evaluation of (seller, price, rank) rows, made up for the test."""
    rows = "".join(f"<tr><td>{seller}</td><td>{price}</td><td>{rank}</td></tr>" for seller, price, rank in vendors)
    return f"<table><tr><th>Seller Name</th><th>Total Price</th><th>Rank</th></tr>{rows}</table>"


def _parsed(spark, *fetches):
    rows = [(url, datetime(2026, 1, day), html) for url, day, html in fetches]
    return extract.parse_result_pages(spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, html string"))


def test_result_revisions(spark):
    first = _page(("Acme Ltd", "100", "L1"), ("Bolt Co", "120", "L2"))
    spaced = _page(("ACME  ltd", "100", "L1"))
    cheaper = _page(("Acme Ltd", "90", "L1"))
    fetches = _parsed(spark, ("a", 1, first), ("a", 1, first), ("a", 2, spaced), ("a", 3, first), ("b", 1, first))
    refetches = _parsed(spark, ("a", 3, cheaper), ("a", 4, "<p>withdrawn</p>"), ("a", 5, ""), ("c", 1, cheaper))
    got = [
        (r.url, r.fetched_at.day, r.previous_fetched_at.day, r.old_winner, r.old_price, r.new_winner, r.new_price)
        for r in reports.result_revisions(fetches, refetches).orderBy("url", "fetched_at").collect()
    ]
    assert got == [("a", 3, 2, "ACME LTD", 100.0, "ACME LTD", 90.0), ("a", 4, 3, "ACME LTD", 90.0, None, None)]


def test_bid_run_outcomes(spark):
    def bids(*ids):
        return spark.createDataFrame([(i,) for i in ids], "bid_id string")

    listings = bids("stored", "new", "new", "broken", "half", "half", "blank")
    got = reports.bid_run_outcomes(
        listings, bids("stored", "stored", "other"), bids("new", "new", "new"), bids("new", "broken", "half")
    )
    assert sorted(map(tuple, got.collect())) == [
        ("blank", 1, "no evaluation data", 0),
        ("broken", 1, "failed", 0),
        ("half", 2, "no evaluation data", 0),
        ("new", 2, "extracted", 3),
        ("stored", 1, "already processed", 2),
    ]


def test_page_prices_by_either_parser(spark):
    parsed = _parsed(spark, ("a", 1, _page(("A", "Rs. 500", "L2"), ("B", "2 Cr", "L1"), ("C", "1 000", "L3"), ("D", "N/A", "L4"))))

    def prices(**options):
        rows = merge.result_page_rows(parsed, **options).orderBy("row_pos").collect()
        return [r.vendor_price for r in rows]

    assert prices()[:2] == [None, None]
    assert prices(parse_price=text.parse_cleaned_price) == [500.0, 2.0, 1000.0, None]
