"""Cheaper offers that lost, prices per unit, and what result pages said at past times."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from statistics import median

from bidsift import queries
from bidsift.operators import awards, extract, merge
from bidsift.plans import history
from bidsift.schemas import RAW_RECORDS


def _records(spark, *rows):
    """Invented offers: bid, row, vendor, price, winner's price and further fields."""
    fields = ("bid_id", "row_pos", "vendor_name", "vendor_price", "winner_price")
    return spark.createDataFrame([dict(zip(fields, row)) | (row[5] if len(row) > 5 else {}) for row in rows], RAW_RECORDS)


def test_passed_over_offers(spark):
    records = _records(
        spark,
        ("B1", 2, "Cheap", "90", "100"), ("B1", 2, "Cheap", "90", "100"), ("B1", 1, "Winner", "100", "100"),
        ("B1", 3, None, "-5", "7"), ("B1", 4, "Silent", None, "100"), ("B1", 5, "Close", "99.995", "100"),
        ("B2", 1, "Alone", "10", None), ("B2", 2, "Other", "5", "9"),
    )
    cleaned = queries.clean_rows(records)
    found = sorted((r.bid_id, r.row_pos, r.vendor_name, r.winner_price, r.saving) for r in awards.passed_over_offers(cleaned).collect())
    assert found == [("B1", 2, "CHEAP", 100.0, 10.0), ("B1", 3, None, 100.0, 105.0)]


def test_unit_prices_against_exact_median(spark):
    chance = random.Random(41)
    rows, expected = [], {}
    for bid in range(600):
        item = "Pumps" if bid % 3 else chance.choice(["Lamps", "Wire, steel", ""])
        price, quantity = chance.choice([0, -1, 5, 5, 5, *range(1, 900)]), chance.choice([0, 1, 1, 2, 7])
        row = {"item_category": f" {item.upper() if bid % 2 else item} ", "quantity": str(quantity)}
        rows += [(f"B{bid}", 1, "A", "1", str(price), row), (f"B{bid}", 2, "B", "1", "77", {"quantity": "9"})]
        if price > 0 and quantity > 0:
            expected.setdefault(item.upper(), {})[f"B{bid}"] = price / quantity
    found = awards.unit_price_comparison(_records(spark, *rows)).collect()
    assert len(found) == sum(map(len, expected.values()))
    for r in found:
        same = expected[r.item]
        assert (r.unit_price, r.item_bids, r.median_unit_price) == (same[r.bid_id], len(same), median(same.values()))
        assert r.ratio == r.unit_price / r.median_unit_price


def _page(*offers):
    """A made-up result page with financial rows."""
    rows = "".join(f"<tr><td>{seller}</td><td>{price}</td><td>{rank}</td></tr>" for seller, price, rank in offers)
    return f"<table><tr><th>Seller Name</th><th>Total Price</th><th>Rank</th></tr>{rows}</table>"


def test_history_tells_what_a_page_said(spark, scratch):
    chance = random.Random(42)
    pages = [_page(("Acme", "9", "L1")), _page(("Acme", "9", "")), _page(("Acme", "9", "L1"), ("Bolt", "11", "L2")), "<p>withdrawn</p>"]
    start = datetime(2026, 1, 1)
    stored = [[("often" if i < 60 else f"u{i % 7}", start + timedelta(hours=7 * (i % 60)), chance.choice(pages)) for i in range(90)] for _ in range(2)]
    stored[1] = stored[1][40:] + [("late", start, pages[0])]
    shape = "url string, fetched_at timestamp_ntz, html string"
    tables = [spark.createDataFrame(rows + rows[:5], shape) for rows in stored]
    # Rows with one url and time are copies within a table.
    tables = [table.dropDuplicates(["url", "fetched_at"]) for table in tables]
    found = history.build_result_history(spark, *tables, os.path.join(scratch, "history")).collect()

    fetched = {}
    for table in tables:
        fetched |= {(r.url, r.fetched_at): r.html for r in table.collect()}
    said = {}
    for html in pages:
        parsed = extract.parse_result_pages(spark.createDataFrame([("x", start, html)], shape))
        said[html] = sorted((r.row_pos, r.vendor_name, r.vendor_rank, r.vendor_price) for r in merge.merge_evaluations(parsed).collect())
    for (url, at), html in fetched.items():
        held = [r for r in found if r.url == url and r.valid_from <= at and (r.valid_to is None or r.valid_to > at)]
        assert sorted((r.row_pos, r.vendor_name, r.vendor_rank, r.vendor_price) for r in held) == said[html]
    for url in {url for url, _ in fetched}:
        times = sorted(at for other, at in fetched if other == url)
        starts = [at for before, at in zip([None, *times], times) if before is None or fetched[url, before] != fetched[url, at]]
        assert {r.valid_from for r in found if r.url == url} == {at for at in starts if said[fetched[url, at]]}
