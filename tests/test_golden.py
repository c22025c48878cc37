"""A small hand-worked bid table through winner, cleaning, flags and the summary."""

from __future__ import annotations

import pytest

from bidsift.operators import flags, insights
from bidsift.plans.cleaning import clean_pipeline
from bidsift.schemas import RAW_RECORD_COLUMNS, RAW_RECORDS

# Made-up bids and vendors for the test:
# (bid_id, row_pos, item_category, vendor_name, vendor_rank, vendor_price)
GOLDEN = [
    ("B1", 1, "Cables", "acme  ltd", "L1", "₹1,000"),
    ("B1", 2, "Cables", "Bolt Co", "L2", "Rs. 1,200"),
    ("B1", 3, "Cables", "Core Inc", "L3", "1500"),
    ("B1", 4, "Cables", "BOLT CO ", None, "N/A"),
    ("B2", 1, "Cables", "Acme Ltd", "L1", "900"),
    ("B2", 2, "Cables", "Dyna", "L2", "800"),
    ("B3", 1, "Pumps", "Core Inc", None, "0"),
    ("B4", 1, "Safes", "Dyna", "L1", "INR 500"),
    ("B4", 2, "Safes", "none", "L2", "550.50"),
]


def golden_records(spark):
    rows = []
    for bid, pos, cat, name, rank, price in GOLDEN:
        rec = dict.fromkeys(RAW_RECORD_COLUMNS, "")
        rec.update(
            bid_id=bid, row_pos=pos, item_category=cat, vendor_name=name, vendor_rank=rank,
            vendor_price=price, status_flag=None, remarks=None, num_bidders=0,
            winner_name=None, winner_price=None,
        )
        rows.append(tuple(rec[c] for c in RAW_RECORD_COLUMNS))
    return flags.attach_winner(spark.createDataFrame(rows, RAW_RECORDS))


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean_pipeline(golden_records(spark)).cache()


def test_row_count_unchanged(cleaned):
    assert cleaned.count() == len(GOLDEN)


def test_flags(cleaned):
    got = {(r.bid_id, r.row_pos): (r.duplicate_vendor_flag, r.anomaly_reason) for r in cleaned.collect()}
    assert got[("B1", 2)] == (True, "")
    assert got[("B1", 4)] == (True, "")
    assert got[("B1", 1)] == (False, "")
    assert got[("B2", 1)] == (False, "Winner price > minimum vendor price")
    assert got[("B2", 2)] == (False, "Winner price > minimum vendor price")
    assert got[("B3", 1)] == (False, "Negative/Zero vendor_price; Missing L1 vendor in bid")
    assert got[("B4", 2)] == (False, "")


def test_names_and_defaults(cleaned):
    got = {(r.bid_id, r.row_pos): r for r in cleaned.collect()}
    assert got[("B4", 2)].vendor_name is None
    assert got[("B1", 1)].vendor_name == "ACME LTD"
    assert got[("B1", 1)].normalized_vendor_name == "ACME LTD"
    assert got[("B1", 4)].vendor_rank == "Unknown"
    assert got[("B1", 1)].remarks == ""
    assert got[("B1", 2)].winner_name == "ACME LTD"
    assert got[("B1", 2)].winner_price == 1000.0


def test_summary(cleaned):
    s = insights.insights_summary(cleaned).first()
    assert (s.total_bids, s.total_vendors) == (4, 9)
    assert s.avg_bidders_per_bid == 2.25
    assert s.bids_above_3_bidders_pct == 25.0
    assert s.avg_l1_l2_gap == 125.25
    assert [(w.name, w.wins) for w in s.top_repeat_winners] == [("ACME LTD", 2), ("DYNA", 1)]
    assert [(c.category, c.avg_bidders) for c in s.most_competitive_categories] == [
        ("Cables", 3.0), ("Safes", 2.0), ("Pumps", 1.0)]
    assert (s.duplicate_vendors, s.anomalies_detected, s.malformed_prices) == (2, 3, 1)


def test_empty_input_gives_zeros(spark):
    empty = clean_pipeline(spark.createDataFrame([], RAW_RECORDS))
    s = insights.insights_summary(empty).first()
    assert (s.total_bids, s.total_vendors, s.avg_bidders_per_bid, s.bids_above_3_bidders_pct) == (0, 0, 0.0, 0.0)
    assert s.avg_l1_l2_gap == 0.0
    assert s.top_repeat_winners == [] and s.most_competitive_categories == []


def test_results_do_not_depend_on_partitioning(spark, cleaned):
    spread = clean_pipeline(golden_records(spark).repartition(5)).collect()
    def key(r):
        return (r.bid_id, r.row_pos)

    assert sorted(spread, key=key) == sorted(cleaned.collect(), key=key)


def test_summary_from_partials_equals_cleaned_summary(spark, cleaned):
    direct = insights.insights_summary(cleaned).first()
    partial = insights.insights_summary_of_records(golden_records(spark)).first()
    assert partial == direct
