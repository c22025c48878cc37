"""The processed-record store, resumed runs and the file sinks."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bidsift import queries
from bidsift.operators import flags, insights
from bidsift.plans import jobs
from bidsift.plans.cleaning import clean_pipeline
from bidsift.schemas import RAW_RECORD_COLUMNS, RAW_RECORDS, SchemaMismatch
from bidsift.sources import pages, store
from compare import rows_of_spark


def test_missing_store_reads_empty(spark, scratch):
    missing = os.path.join(scratch, "nothing-here")
    for df in (store.read_processed_records(spark, missing), store.read_record_table(spark, missing)):
        assert df.count() == 0 and df.columns == RAW_RECORD_COLUMNS
    assert store.stored_summary(spark, missing).first().total_bids == 0


def test_damaged_table_is_an_error(spark, scratch, data_root):
    path = os.path.join(scratch, "bad")
    queries.records(spark, os.path.join(data_root, "odd")).drop("vendor_rank").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        store.read_record_table(spark, path)


def test_runs_append_and_replace(spark, scratch, data_root):
    recs = queries.records(spark, os.path.join(data_root, "odd"))
    path = os.path.join(scratch, "store")
    first, second = (recs.where(F.col("row_pos") % 2 == rest) for rest in (0, 1))
    runs = [store.append_processed_records(spark, part, path) for part in (first, second)]
    assert rows_of_spark(store.read_processed_records(spark, path)) == rows_of_spark(recs)
    whole = insights.insights_summary(clean_pipeline(recs))
    assert rows_of_spark(store.stored_summary(spark, path)) == rows_of_spark(whole)
    store.append_processed_records(spark, second, path, replaces=runs)
    assert rows_of_spark(store.read_processed_records(spark, path)) == rows_of_spark(second)
    with pytest.raises(RuntimeError):
        store.append_processed_records(spark, first, path, replaces=runs)
    assert rows_of_spark(store.read_processed_records(spark, path)) == rows_of_spark(second)


def test_stored_records_are_well_packed(spark, scratch):
    path = f"{scratch}/packed"
    row = tuple(str(i) if f.dataType.typeName() == "string" else i for i, f in enumerate(RAW_RECORDS))
    run = store.append_processed_records(spark, spark.createDataFrame([row], RAW_RECORDS), path)
    files = [f for f in os.listdir(f"{path}/{store.RECORDS}/run_id={run}") if f.startswith("part-")]
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_unfinished_run_is_not_read(spark, scratch, data_root, monkeypatch):
    recs = queries.records(spark, os.path.join(data_root, "odd")).limit(5)
    path = os.path.join(scratch, "stopped")
    recs.write.parquet(f"{path}/{store.RECORDS}/run_id=run-stopped")
    assert store.read_processed_records(spark, path).count() == 0
    store.append_processed_records(spark, recs, path)
    assert store.read_processed_records(spark, path).count() == 5


def test_compaction_keeps_runs_that_finish_meanwhile(spark, scratch, data_root, monkeypatch):
    recs = queries.records(spark, os.path.join(data_root, "odd"))
    path = os.path.join(scratch, "many")
    for part in (0, 1):
        store.append_processed_records(spark, recs.where(F.col("row_pos") % 3 == part), path)
    append = store.append_processed_records

    def append_late(spark, rows, path, **how):
        append(spark, recs.where(F.col("row_pos") % 3 == 2), path)
        return append(spark, rows, path, **how)

    monkeypatch.setattr(store, "append_processed_records", append_late)
    store.compact_processed_records(spark, path)
    monkeypatch.undo()
    assert store.current_runs(spark, path).count() == 2
    assert rows_of_spark(store.read_processed_records(spark, path)) == rows_of_spark(recs)
    store.compact_processed_records(spark, path)
    assert store.current_runs(spark, path).count() == 1
    assert rows_of_spark(store.read_processed_records(spark, path)) == rows_of_spark(recs)


def test_compacted_store_keeps_every_row(spark, data_root):
    tables = os.path.join(data_root, "odd")
    assert rows_of_spark(queries.compact_processed_store(spark, tables)) == rows_of_spark(queries.records(spark, tables))


# Invented result pages.
PAGE = """<div><h4>Buyer Details</h4><p>Name:</p><p>{buyer}</p><p>Ministry:</p></div>
<table><tr><th>Seller Name</th><th>Status</th></tr>{technical}</table>
<table><tr><th>Seller Name</th><th>Total Price</th><th>Rank</th></tr>{financial}</table>"""


def _page(buyer, *offers):
    return PAGE.format(
        buyer=buyer,
        technical="".join(f"<tr><td>{name}</td><td>Qualified</td></tr>" for name, _, _ in offers),
        financial="".join(f"<tr><td>{name}</td><td>{price}</td><td>{rank}</td></tr>" for name, price, rank in offers),
    )


def test_refreshed_bids_are_replaced_as_a_whole(spark, scratch):
    def record(bid, pos, url, vendor):
        return {"bid_id": bid, "row_pos": pos, "result_page_url": url, "vendor_name": vendor, "quantity": f"{bid}-{pos}"}

    rows = [record("B1", 2, "other", "Old B"), record("B1", 1, "u1", "Old A"), record("B1", 3, "u1", "Old C")]
    rows += [record("B2", 1, "u2", "Kept"), record("B2", 1, "u2", "Kept"), record("B3", 1, "", "Kept too"), record("B4", 1, "u4", "Alone")]
    path = os.path.join(scratch, "store")
    store.append_processed_records(spark, spark.createDataFrame(rows, RAW_RECORDS), path)
    fetches = spark.createDataFrame(
        [
            ("u1", datetime(2026, 1, 1), _page("First", ("Acme", "900", "L1"))),
            ("u1", datetime(2026, 1, 3), _page("Newest", ("Acme", "900", "L2"), ("Bolt", "800.50", "L1"))),
            ("u2", datetime(2026, 1, 2), "<p>withdrawn</p>"),
            ("u9", datetime(2026, 1, 2), _page("Unknown", ("Nobody", "1", "L1"))),
        ],
        "url string, fetched_at timestamp_ntz, html string",
    )
    for _ in range(2):  # refreshing again changes nothing
        jobs.refresh_stored_bids(spark, fetches, path)
        found = store.read_processed_records(spark, path).collect()
        assert sorted((r.bid_id, r.row_pos, r.vendor_name, r.vendor_price, r.winner_name, r.quantity) for r in found) == [
            ("B1", 1, "Acme", "900.0", "Bolt", "B1-1"),
            ("B1", 2, "Bolt", "800.5", "Bolt", "B1-1"),
            ("B2", 1, "Kept", None, None, "B2-1"),
            ("B2", 1, "Kept", None, None, "B2-1"),
            ("B3", 1, "Kept too", None, None, "B3-1"),
            ("B4", 1, "Alone", None, None, "B4-1"),
        ]
        assert {r.buyer_name for r in found if r.bid_id == "B1"} == {"Newest"}
        summary = store.stored_summary(spark, path).first()
        assert (summary.total_bids, summary.total_vendors) == (4, 6)
    before = rows_of_spark(store.read_processed_records(spark, path))
    store.compact_processed_records(spark, path)
    assert rows_of_spark(store.read_processed_records(spark, path)) == before


def test_pages_are_chosen_by_url_without_a_shuffle_of_html(spark):
    urls = spark.range(50).selectExpr("concat('https://tenders.example.org/', id * 3) as url")
    stored = spark.range(3000).selectExpr("concat('https://tenders.example.org/', id) as url", "'<p>' as html")
    found = {row.url for row in pages.pages_of_urls(stored, urls).collect()}
    wanted = {row.url for row in urls.collect()}
    assert wanted <= found and len(found) < len(wanted) + 5
    assert pages.pages_of_urls(stored, urls.limit(0)).count() == 0


def _run(spark, tables, store_path, out, **kw):
    return jobs.process_bids_incremental(
        spark,
        pages.read_listing_pages(spark, os.path.join(tables, "listing_pages.parquet")),
        pages.read_result_page_fetches(spark, os.path.join(tables, "result_pages.parquet")),
        store_path,
        out,
        **kw,
    )


def _published(place):
    return {name for name in os.listdir(place) if not name.startswith("_")} if os.path.isdir(place) else set()


def test_resumed_runs_equal_one_run(spark, scratch, data_root):
    tables = os.path.join(data_root, "sf0.001")
    seed = queries.records(spark, tables)
    one, two = os.path.join(scratch, "one"), os.path.join(scratch, "two")
    for path in (one, two):
        store.append_processed_records(spark, seed, path)
    _run(spark, tables, one, os.path.join(scratch, "run-one"))
    _run(spark, tables, two, os.path.join(scratch, "run-a"), max_bids=5)
    _run(spark, tables, two, os.path.join(scratch, "run-b"))
    a = store.read_processed_records(spark, one)
    b = store.read_processed_records(spark, two)
    assert rows_of_spark(a) == rows_of_spark(b)
    new = a.join(seed.select("bid_id").distinct(), "bid_id", "left_anti")
    assert new.count() > 0
    assert new.groupBy("bid_id", "row_pos").count().where("count > 1").count() == 0


def test_run_without_resume_replaces_store(spark, scratch, data_root):
    tables = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "fresh")
    store.append_processed_records(spark, queries.records(spark, tables), path)
    run = _run(spark, tables, path, os.path.join(scratch, "run"), resume=False)
    stored = store.read_processed_records(spark, path)
    as_stored = run.new_records.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_RECORDS.fields]
    )
    assert rows_of_spark(stored) == rows_of_spark(as_stored)


CARD = """<div class="card"><p class="bid_no"><a href="{link}">{bid}</a></p>
<div class="card-body"><div class="col-md-4"><div class="row"><a data-content="{items}">x</a></div><div class="row">Quantity: 4</div></div></div>
<div class="col-md-3"><span class="end_date">01-02-2026 3:00 PM</span></div></div>"""


def _listing_page(num, *cards):
    return (f"page={num}", num, datetime(2026, 1, 1), "".join(CARD.format(bid=b, link=link, items=i) for b, link, i in cards))


@pytest.fixture()
def small_tables(spark, scratch):
    """Invented listing pages with every kind of card a run tells apart."""
    tables = os.path.join(scratch, "tables")
    seen, lost, fetched = "/getBidResultView/1", "/getBidResultView/2", "/getBidResultView/3"
    spark.createDataFrame(
        [
            _listing_page(2, ("B2", lost, "Steel & wire"), ("", fetched, "no number")),
            _listing_page(1, ("B1", seen, "Pumps"), ("B4", "/elsewhere", "No result link"), ("B3", fetched, "Lamps")),
        ],
        "url string, page_num long, fetched_at timestamp_ntz, html string",
    ).write.parquet(f"{tables}/listing_pages.parquet")
    base = "https://tenders.example.org"
    spark.createDataFrame(
        [(base + fetched, datetime(2026, 1, 2), "<p>no tables</p>")], "url string, fetched_at timestamp_ntz, html string"
    ).write.parquet(f"{tables}/result_pages.parquet")
    stored = [{"bid_id": "B1", "row_pos": 1, "vendor_name": "Acme"}]
    spark.createDataFrame(stored, RAW_RECORDS).write.parquet(f"{tables}/bid_records.parquet")
    return tables


def _offers(spark):
    """Invented offers: bids of 1 to 12 rows, one without an id, with repeated and missing names, ranks and prices."""
    rows = [
        {
            "bid_id": f"B{bid}" if bid else None, "row_pos": pos, "vendor_name": [f"V{pos}", "Acme", None][(bid + pos) % 3],
            "vendor_rank": f"L{pos}" if bid % 4 else None, "vendor_price": str(100 * pos - 200 * (bid % 2)) if pos % 5 else "N/A",
            "item_category": [None, "Pumps", "Lamps"][bid % 3], "winner_name": "Acme", "winner_price": str(150 * (bid % 3)),
        }
        for bid in range(13) for pos in range(1, bid + 2)
    ]
    return spark.createDataFrame(rows + rows[40:50], RAW_RECORDS).repartition(5)


def test_rows_of_a_bid_are_stored_together_unless_it_is_large(spark, scratch, monkeypatch):
    monkeypatch.setattr(flags, "LARGE_BID", 8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cleaned = jobs.clean_records(spark, _offers(spark), scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rows_of_spark(cleaned) == rows_of_spark(clean_pipeline(_offers(spark)))
    places = cleaned.select("bid_id", F.input_file_name().alias("file")).groupBy("bid_id")
    places = places.agg(F.count("*").alias("rows"), F.countDistinct("file").alias("files")).collect()
    assert all(bid.files == 1 for bid in places if bid.rows <= 8) and any(bid.files > 1 for bid in places)


def test_stored_summary_parts_need_no_shuffle(spark, scratch):
    offers = _offers(spark).where("bid_id is not null")
    rows, combined = insights.summary_rows(offers), insights.summary_partials(offers)
    assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in combined.schema]
    path = os.path.join(scratch, "store")
    store.append_processed_records(spark, offers, path)
    assert spark.read.parquet(f"{path}/{store.SUMMARY_PARTIALS}").count() == offers.count()
    expected = rows_of_spark(insights.insights_summary(clean_pipeline(offers)))
    assert rows_of_spark(store.stored_summary(spark, path)) == expected
