"""The next crawl's queue, and the linked tables with keys that last."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from bidsift import queries
from bidsift.operators.numbering import number_rows
from bidsift.plans import crawl, relational
from compare import rows_of_spark


def test_rows_are_numbered_without_gaps(spark):
    rows = spark.range(5000).selectExpr("id * 7 as id", "cast(id as string) as name").repartition(6)
    assert sorted(r.n for r in number_rows(rows, ["id", "name"], "n").collect()) == list(range(5000))
    assert number_rows(rows.limit(0), ["id"], "n").count() == 0


def test_queue_holds_pages_without_vendor_rows(spark, scratch):
    full = ("<table><tr><th>Seller Name</th><th>Total Price</th><th>Rank</th></tr>"  # made up for the test
            "<tr><td>Acme</td><td>9</td><td>L1</td></tr></table>")
    shape = "url string, fetched_at timestamp_ntz, html string"

    def table(*rows):
        return spark.createDataFrame([(url, datetime(2026, 1, day), html) for url, day, html in rows], shape)

    pending = [("B1", "full"), ("B2", "emptied"), ("B3", "emptied"), ("B3", "emptied"), ("B4", ""), ("B5", "filled later"), ("B6", "same fetch")]
    pending += [(f"N{i}", f"new-{i}") for i in range(30)]
    found = crawl.fetch_queue(
        spark,
        spark.createDataFrame(pending, "bid_id string, result_page_url string"),
        table(("full", 1, full), ("emptied", 1, full), ("filled later", 1, "<p>"), ("same fetch", 1, full), ("unlinked", 1, "<p>")),
        table(("emptied", 2, "<p>withdrawn</p>"), ("filled later", 2, full), ("same fetch", 1, "<p>")),
        scratch + "/queue",
        workers=5,
    ).collect()
    rows = {r.url: (r.bids, r.last_fetched_at and r.last_fetched_at.day, r.reason) for r in found}
    expected = {f"new-{i}": (1, None, "never fetched") for i in range(30)}
    expected |= {"emptied": (2, 2, "no evaluation data"), "same fetch": (1, 1, "no evaluation data")}
    assert rows == expected and len(found) == len(rows)
    assert sorted(Counter(r.worker for r in found).values()) == [6, 6, 6, 7, 7]


def test_loading_again_keeps_keys(spark, data_root, scratch):
    cleaned = queries.cleaned_records(spark, f"{data_root}/odd").cache()
    place = f"{scratch}/relational"

    def keys():
        return {name: {tuple(r)[1:]: r[0] for r in spark.read.parquet(f"{place}/{name}").drop("load").collect()} for name in ("vendors", "buyers")}

    relational.load_relational_tables(spark, cleaned.where("crc32(bid_id) % 2 = 0"), place)
    earlier = keys()
    offers = relational.load_relational_tables(spark, cleaned, place)
    later = keys()
    for name in earlier:
        assert earlier[name].items() <= later[name].items() and len(earlier[name]) < len(later[name])
        assert len(set(later[name].values())) == len(later[name])
    found = relational.offers_with_names(spark, place, offers)
    columns = [c for c in found.columns if not c.endswith("_key")]
    assert rows_of_spark(found.select(*columns)) == rows_of_spark(cleaned.select(*columns))
    assert found.where("(vendor_key is null) <> (vendor_name is null) or buyer_key is null").count() == 0
