"""Listing cards, buyer sections, tables and vendor matching from hand-written pages.

All markup, names and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gc

from pyspark.sql import functions as F

from bidsift.functions import html as html_tree
from bidsift.functions import text
from bidsift.operators import extract, merge

BASE = "https://example.org"

CARD = (
    '<div class="card"><p class="bid_no"><a>BID/1</a></p><div class="card-body">'
    '<div class="col-md-4"><div class="row">Items: <a data-content="Cables,Clamps">Cab...</a></div>'
    '<div class="row">Quantity: 6</div></div>'
    '<div class="col-md-5"><div class="row">Department:</div><div class="row">Works<br>Roads</div></div>'
    '<div class="col-md-3"><span class="end_date">22-05-2026 9:00 PM</span></div>'
    '<a href="/getBidResultView/1">Result</a></div></div>'
)
BARE_CARD = (
    '<div class="card"><div class="card-body"><div class="col-md-4">'
    '<div class="row"><strong>Items:</strong> Tom &amp; Jerry&#39;s  Pens</div></div></div></div>'
)
RESULT_PAGE = (
    "<body><div><h4>Buyer Details</h4><b>Name:</b> Stores Officer <b>Address:</b><p>Ministry: Works</p></div>"
    "<table><tr><th>Seller Name</th><th>EMD Status</th><th>Status</th></tr>"
    "<tr><td>Acme Ltd</td><td>Paid</td><td>Qualified</td></tr><tr><td>Bolt Co</td></tr></table>"
    "<table><tr><th>Rank</th><th>Seller Name</th><th>Total Price</th></tr>"
    "<tr><td>L1</td><td>ACME LTD</td><td>₹ 1,000.00</td></tr></table></body>"
)


def pages_frame(spark, pages):
    ts = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(url, ts, html) for url, html in pages], "url string, fetched_at timestamp_ntz, html string"
    )


def test_listing_card_fields():
    cards = html_tree.listing_cards(CARD + BARE_CARD, BASE)
    assert cards[0] == (1, "BID/1", "Cables,Clamps", "Works Roads", "6", "", "22-05-2026 9:00 PM",
                        "https://example.org/getBidResultView/1")
    assert cards[1] == (2, "", "Tom & Jerry's Pens", "", "", "", "", "")


def test_buyer_and_merge(spark):
    parsed = extract.parse_result_pages(pages_frame(spark, [("u1", RESULT_PAGE)])).cache()
    buyer = extract.extract_buyer_details(parsed).first()
    assert buyer.buyer_name == "Stores Officer" and buyer.ministry == "Works"
    assert buyer.address == "" and buyer.state == ""
    tech = extract.technical_evaluation(parsed).collect()
    assert [(r.vendor_name, r.status_flag, r.num_bidders) for r in tech] == [("Acme Ltd", "Qualified", 2)]
    merged = merge.merge_evaluations(parsed).collect()
    assert len(merged) == 1
    m = merged[0]
    assert (m.vendor_name, m.vendor_rank, m.vendor_price, m.status_flag, m.remarks, m.num_bidders) == (
        "Acme Ltd", "L1", 1000.0, "Qualified", None, 2)
    assert m.match_type == "exact"


ODD_PAGES = [
    # Labels straight under body: no section.
    ("bare", "<body><b>Name:</b> X <b>Ministry:</b> Y<h4>Buyer Details</h4></body>"),
    # Repeated label: the last one wins; a value starting with a label is not taken.
    ("repeat", "<body><div><p>Buyer Details</p><p>Name:</p><p>First</p><p>Ministry:</p><p>Office: 9</p>"
               "<p>Name: Second</p></div></body>"),
    # Script and comment text is not text.
    ("script", "<body><script>var a='Buyer Details Name: Ministry:';</script><!-- Buyer Details -->"
               "<div>nothing</div></body>"),
    # Only status header is EMD Status: no technical rows; financial-only page.
    ("emd", "<table><tr><th>Seller Name</th><th>EMD Status</th></tr><tr><td>A</td><td>Paid</td></tr></table>"
            "<table><tr><th>Seller Name</th><th>Bid Value</th><th>Position</th></tr>"
            "<tr><td>A</td><td>Rs.500</td><td>L1</td><tr><td>B<td>1 000<td>L2</table>"),
    # Combined table, nested table and unclosed cells.
    ("combined", "<table><tr><th>Seller Name</th><th>Status</th><th>Rank</th></tr>"
                 "<tr><td>Acme<td>Qualified<td>L1<tr><td>Zed<td>Qualified<td>"
                 "<table><tr><td>inner</td></tr></table></table>"),
    ("empty", "<html><body><p>No evaluations yet</p></body></html>"),
]


def test_odd_pages(spark):
    parsed = extract.parse_result_pages(pages_frame(spark, ODD_PAGES)).cache()
    buyers = {r.url: r for r in extract.extract_buyer_details(parsed).collect()}
    assert buyers["bare"].buyer_name == "" and buyers["bare"].ministry == ""
    assert buyers["repeat"].buyer_name == "Second"
    assert buyers["repeat"].ministry == "" and buyers["repeat"].office == "9"
    assert buyers["script"].buyer_name == ""
    merged = {}
    for r in merge.merge_evaluations(parsed).collect():
        merged.setdefault(r.url, []).append(r)
    emd = sorted(merged["emd"], key=lambda r: r.row_pos)
    assert [(r.vendor_name, r.vendor_price, r.vendor_rank, r.num_bidders, r.match_type) for r in emd] == [
        ("A", 0.5, "L1", 2, "financial_only"), ("B", None, "L2", 2, "financial_only")]
    combined = sorted(merged["combined"], key=lambda r: r.row_pos)
    assert [(r.vendor_name, r.vendor_rank, r.match_type) for r in combined][0] == ("Acme", "L1", "exact")
    assert "empty" not in merged
    tables = extract.extract_tables(parsed).where(F.col("url") == "combined").orderBy("table_pos").collect()
    assert len(tables) == 2 and tables[1].rows == [] and tables[1].headers == ["inner"]


def _table(headers, rows):
    return {"headers": headers, "rows": rows}


def test_vendor_matching(spark):
    tech = _table(["seller name", "status"], [[n, "Qualified"] for n in
                                              ["Acme", "Bolt Co Under PMA", "Core", "Zed"]])
    fin = _table(["seller name", "rank"], [["Acme Ltd", "L1"], ["ACME", "L2"], ["Bolt Co", "L3"],
                                            ["Core East", "L4"], ["Core West", "L5"], ["core east", "L6"]])
    parsed = spark.createDataFrame(
        [("p", dt.datetime(2026, 1, 1), [], [tech, fin])], extract.PARSED_RESULT_PAGES)
    merged = sorted(merge.merge_evaluations(parsed).collect(), key=lambda r: r.row_pos)
    assert [(r.vendor_name, r.vendor_rank, r.match_type) for r in merged] == [
        ("Acme", "L2", "exact"), ("Bolt Co Under PMA", "L3", "partial"), ("Core", "L6", "partial"),
        ("Zed", None, "none")]
    assert merged[0].num_bidders == 4
    exact = {r.vendor_name: r.matched for r in merge.match_vendors_exact(parsed).collect()}
    assert exact == {"Acme": True, "Bolt Co Under PMA": False, "Core": False, "Zed": False}
    assert merge.match_vendors_partial(parsed).count() == 3
    only_fin = spark.createDataFrame(
        [("q", dt.datetime(2026, 1, 1), [], [fin])], extract.PARSED_RESULT_PAGES)
    rows = merge.merge_evaluations(only_fin).collect()
    assert len(rows) == 6 and {r.num_bidders for r in rows} == {6}


def test_first_listing_without_pairing_all(spark):
    """Assembly picks each bid's first yielding listing; the pairing-then-filter reading agrees."""
    listings = spark.createDataFrame(
        [
            (1, 1, "B1", "cat", "card buyer", "1", "", "d", "u-empty"),
            (1, 2, "B1", "cat", "card buyer", "1", "", "d", "u1"),
            (2, 1, "B1", "cat", "card buyer", "1", "", "d", "u1"),
            (2, 2, "B2", "cat", "card buyer", "1", "", "d", "u2"),
            (3, 1, "B2", "cat", "card buyer", "1", "", "d", "u1"),
        ],
        "page_num long, card_pos int, bid_id string, item_category string, buyer_name string, quantity string,"
        " bid_value string, award_date string, result_page_url string",
    )
    rows = spark.createDataFrame(
        [
            ("u1", 1, "Acme", "L1", 10.0, "Qualified", "", 2, "exact", "Page Buyer", "", "", "", "", "", ""),
            ("u1", 2, "Bolt", "L2", 12.0, "Qualified", "", 2, "exact", "Page Buyer", "", "", "", "", "", ""),
            ("u2", 1, "Core", "L2", 9.0, None, None, 1, "financial_only", "", "", "", "", "", "", ""),
        ],
        "url string, row_pos int, vendor_name string, vendor_rank string, vendor_price double, status_flag string,"
        " remarks string, num_bidders int, match_type string, buyer_name string, address string, ministry string,"
        " department string, organisation string, office string, state string",
    )
    got = merge.assemble_records(listings, rows).collect()
    found = sorted((r.bid_id, r.page_num, r.card_pos, r.row_pos) for r in got)
    assert found == [("B1", 1, 2, 1), ("B1", 1, 2, 2), ("B2", 2, 2, 1)]
    b1 = [r for r in got if r.bid_id == "B1"]
    assert {r.winner_name for r in b1} == {"Acme"} and {r.buyer_name for r in b1} == {"Page Buyer"}
    b2 = [r for r in got if r.bid_id == "B2"]
    assert b2[0].winner_name is None and b2[0].buyer_name == ""


def _shape(el):
    return [(c.tag, _shape(c)) for c in el.children if not isinstance(c, str)]


def test_tree_follows_browser_closing_rules():
    # Markup made up for the test: open cells, rows and paragraphs, stray end tags.
    root = html_tree.parse("<table><tr><td>a<td>b<tr><td>c</table><p>one<p>two<div>three</div></span>x")
    table = root.children[0]
    assert [r.tag for r in table.children] == ["tr", "tr"]
    assert [[c.text() for c in r.children] for r in table.children] == [["a", "b"], ["c"]]
    elements = [c for c in root.children if not isinstance(c, str)]
    assert [c.tag for c in elements] == ["table", "p", "p", "div"]
    assert elements[2].text() == "two" and elements[3].text() == "three"
    assert root.children[-1] == "x"
    nested = html_tree.parse("<table><tr><td><table><tr><td>in</td></tr></table>out</td></tr></table>")
    outer = nested.children[0]
    assert outer.children[0].children[0].text() == "inout"
    assert html_tree.parse("a<br>b<img src=x>c &amp; d&nbsp;e").text() == "abc & d\xa0e"
    assert html_tree.parse("<style>p{}</style><script>var t='<td>';</script><!-- c -->ok").text() == "ok"


def _nodes(el):
    return [c if isinstance(c, str) else (c.tag, c.attrs, c.classes, _nodes(c)) for c in el.children]


def test_plain_markup_gives_the_tree_of_the_full_parser():
    # Markup made up for the test.
    plain = (
        "<!DOCTYPE html><title>A &amp; B</title><script>var t = 1;</script>" + CARD + BARE_CARD
        + "<table><tr><td>a<td>b<!-- note -->c<tr><td>1 &lt 2</table><p>one<br><p title='x > y' class='n m'>two"
    )
    full = html_tree._TreeBuilder()
    full.feed(plain)
    full.close()
    assert _nodes(html_tree._parse_plain(plain)) == _nodes(full.root)
    for other in ("a < b", "<p id=x>", "<br/>", "<title><b></title>", "<script>'<td>'</script>", "<!-- a -- b -->"):
        assert html_tree._parse_plain(plain + other) is None


def test_parsed_pages_are_freed_at_once():
    gc.collect()
    gc.disable()
    try:
        html_tree.listing_cards(CARD * 20, BASE)
        assert gc.collect() < 20  # the page alone has hundreds of elements
    finally:
        gc.enable()


def test_odd_declarations_and_stray_angle_brackets():
    card = "<div class=card><p class=bid_no><a>TPB/1</a></p><![foo[x]]></div>"
    assert [c[1] for c in html_tree.listing_cards(card, BASE)] == ["TPB/1"]
    page = (
        "<body><div><h4>Buyer Details</h4><p>Name:</p><p>A < B Ltd</p><p>Ministry:<!-- x -->Steel</p></div>"
        "<![if y]><table><tr><th>Seller<tr><td>S</table></body>"
    )
    tokens, tables = html_tree.result_page(page)
    assert tokens == ["Buyer Details", "Name:", "A < B Ltd", "Ministry:", "Steel"]
    assert tables == [{"headers": ["seller"], "rows": [["S"]]}]


def test_pages_read_by_hand(spark):
    """One result page for each rule on tables, columns and vendor matching, with its rows worked out by hand."""
    def table(*rows):
        cell = "td"
        return "<table>" + "".join("<tr>" + "".join(f"<{cell}>{c}</{cell}>" for c in row) + "</tr>" for row in rows) + "</table>"

    technical = table(["Seller Name", "EMD Status", "Status", "Remarks"], ["Acme  Ltd", "paid", "Qualified", "ok"],
                      ["Bolt Works Under PMA", "paid", "Rejected"], ["", "x", "y"], ["Solo", "x", "z"])
    financial = table(["Seller Name", "Total Price", "Rank"], ["ACME LTD", "INR 99.50", "L1"], ["Bolt Works", "Rs. 500", "L2"])
    pages = spark.createDataFrame(
        [("both", technical + financial), ("money", financial), ("none", "<p>withdrawn</p>")], "url string, html string"
    ).withColumn("fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    parsed = extract.parse_result_pages(pages).cache()
    merged = merge.merge_evaluations(parsed).orderBy("url", "row_pos").collect()
    assert [(r.url, r.row_pos, r.vendor_name, r.vendor_rank, r.vendor_price, r.status_flag, r.remarks, r.num_bidders) for r in merged] == [
        ("both", 1, "Acme Ltd", "L1", 99.5, "Qualified", "ok", 4),
        ("both", 2, "Bolt Works Under PMA", "L2", None, "Rejected", None, 4),
        ("both", 3, "Solo", None, None, "z", None, 4),
        ("money", 1, "ACME LTD", "L1", 99.5, None, None, 2),
        ("money", 2, "Bolt Works", "L2", None, None, None, 2),
    ]
    wider = extract.financial_evaluation(parsed.where("url = 'money'"), text.parse_cleaned_price)
    assert [r.vendor_price for r in wider.orderBy("row_pos").collect()] == [99.5, 500.0]


def test_a_large_batch_is_parsed_a_few_pages_at_a_time(spark, monkeypatch):
    """Memory must not grow with the number of pages that arrive together."""
    page = "<div class='card'></div>"
    pages = spark.range(0, 1001, 1, 1)
    listings = pages.select(F.col("id").alias("page_num"), F.lit(page).alias("html"))
    assert [row.page_num for row in extract.extract_listings(listings, BASE).collect()] == list(range(1001))
    fetched = F.lit("2026-01-01").cast("timestamp_ntz").alias("fetched_at")
    results = pages.select(F.col("id").cast("string").alias("url"), fetched, F.lit(page).alias("html"))
    assert [row.url for row in extract.parse_result_pages(results).collect()] == [str(n) for n in range(1001)]

    def memory() -> str:
        """What the process that parses holds, in kB."""
        with open("/proc/self/status") as status:
            return next(line.split()[1] for line in status if line.startswith("VmRSS"))

    monkeypatch.setattr(html_tree, "listing_cards", lambda page, base_url: [(1, memory(), *[""] * 6)])
    monkeypatch.setattr(html_tree, "result_page", lambda page: ([memory()], []))
    large = F.repeat(F.lit("x"), 60_000).alias("html")  # 60 MB in all, of which 50 pages are 3 MB

    def held(n: int) -> list[int]:
        few = spark.range(0, n, 1, 1)
        cards = extract.extract_listings(few.select(F.col("id").alias("page_num"), large), BASE)
        parsed = extract.parse_result_pages(few.select(F.lit("u").alias("url"), fetched, large))
        return [max(int(row[0]) for row in rows.collect()) for rows in (cards.select("bid_id"), parsed.select(F.col("buyer_tokens")[0]))]

    held(100)
    assert all(most - least < 25_000 for least, most in zip(held(100), held(1001)))
