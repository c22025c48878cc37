"""Rows rendered to HTML and extracted again come back unchanged.

All bids, buyers, vendors and prices here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import html
import random

from bidsift.operators import extract, merge

BASE = "https://example.org"
WORDS = ["Acme", "Bolt", "Core", "Dyna", "Eon", "Flux", "Gamma", "Helix", "Ion", "Jet", "Kilo", "Lumen"]


def _name(rng, i):
    return f"{rng.choice(WORDS)} {rng.choice(WORDS)} {i} & Sons"


def _card(bid, items, qty, buyer_lines, end, href):
    buyer = "<br>".join(html.escape(x) for x in buyer_lines)
    return (
        f"<div class='card'><p class='bid_no'><span>BID NO:</span> <a>{html.escape(bid)}</a></p>"
        f"<div class='card-body'><div class='col-md-4'><div class='row'><strong>Items:</strong> "
        f"<a data-content=\"{html.escape(items)}\">{html.escape(items[:10])}...</a></div>"
        f"<div class='row'><strong>Quantity:</strong>  {qty} </div></div>"
        f"<div class='col-md-5'><div class='row'>Department:</div><div class='row'>{buyer}</div></div>"
        f"<div class='col-md-3'><span class='end_date'>{end}</span></div>"
        f"<a href='{href}'>View</a></div></div>"
    )


def test_listing_round_trip(spark):
    rng = random.Random(7)
    pages, expected = [], []
    for page in range(1, 6):
        cards = []
        for pos in range(1, rng.randint(1, 6) + 1):
            bid = f"TB/{page}/{pos}"
            items = ", ".join(rng.sample(WORDS, 3)) + " 'spares'"
            lines = [f"Ministry of {rng.choice(WORDS)}", f"Unit {pos}"]
            end = f"{rng.randint(1, 28):02d}-0{rng.randint(1, 9)}-2026 {rng.randint(1, 12)}:0{pos} PM"
            href = f"/bid/getBidResultView/{page}{pos}"
            cards.append(_card(bid, items, pos * 3, lines, end, href))
            expected.append((page, pos, bid, items, " ".join(lines), str(pos * 3), "", end, BASE + href))
        pages.append((page, "<html><body>" + "".join(cards) + "</body></html>"))
    df = spark.createDataFrame(pages, "page_num long, html string")
    got = sorted(tuple(r) for r in extract.extract_listings(df, BASE).collect())
    assert got == sorted(expected)


def _result_page(buyer, vendors, open_cells):
    close = "" if open_cells else "</td>"
    tech_rows = "".join(
        f"<tr><td>{i}{close}<td>{html.escape(v['tech_name'])}{close}<td>Yes{close}<td>{v['status']}{close}</tr>"
        for i, v in enumerate(vendors, start=1)
    )
    fin_rows = "".join(
        f"<tr><td>{html.escape(v['fin_name'])}</td><td>₹ {v['price']:,.2f}</td><td>L{v['rank']}</td></tr>"
        for v in vendors
    )
    labels = "".join(f"<div class='row'><b>{k}</b> <span>{html.escape(val)}</span></div>" for k, val in buyer)
    return (
        "<html><body><div class='section'><h4>Buyer Details</h4>" + labels + "</div>"
        "<table><tr><th>S.No</th><th>Seller Name</th><th>MSE Status</th><th>Status</th></tr>" + tech_rows + "</table>"
        "<table><tr><th>Seller Name</th><th>Total Price</th><th>Rank</th></tr>" + fin_rows + "</table></body></html>"
    )


def test_result_page_round_trip(spark):
    rng = random.Random(11)
    pages, want_rows, want_buyers = [], set(), {}
    for p in range(8):
        url = f"{BASE}/bid/getBidResultView/{p}"
        buyer = [("Name:", f"Officer {p}"), ("Address:", f"Block {p}, Sector 9"), ("Ministry:", "Ministry of Works"),
                 ("Department:", "Stores"), ("Organisation:", "Depot"), ("Office:", f"Office {p}"), ("State:", "Goa")]
        vendors = []
        for i in range(1, rng.randint(1, 7) + 1):
            name = _name(rng, i)
            spaced = "  " + name.upper().replace(" ", "  ") + " "
            vendors.append({"tech_name": name, "fin_name": spaced if i % 2 else name, "status": "Qualified",
                            "price": round(rng.uniform(100, 100000), 2), "rank": i})
        pages.append((url, dt.datetime(2026, 1, 1), _result_page(buyer, vendors, open_cells=p % 2 == 1)))
        want_buyers[url] = tuple(v for _, v in buyer)
        for i, v in enumerate(vendors, start=1):
            want_rows.add((url, i, v["tech_name"], f"L{v['rank']}", v["price"], "Qualified", None, len(vendors), "exact"))
    df = spark.createDataFrame(pages, "url string, fetched_at timestamp_ntz, html string")
    parsed = extract.parse_result_pages(df).cache()
    got_rows = {tuple(r) for r in merge.merge_evaluations(parsed).collect()}
    assert got_rows == want_rows
    got_buyers = {r.url: tuple(r)[1:] for r in extract.extract_buyer_details(parsed).collect()}
    assert got_buyers == want_buyers
