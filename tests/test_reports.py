"""Reports without reference SQL, checked against brute-force pandas versions on the odd tables."""

from __future__ import annotations

import os

import pytest

from bidsift import queries


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def cleaned_pdf(spark, odd):
    return queries.cleaned_records(spark, odd).toPandas()


def test_flagged_bids_report(spark, odd, cleaned_pdf):
    got = {r.bid_id: (r.anomalous_rows, list(r.reasons)) for r in queries.flagged_bids_report(spark, odd).collect()}
    flagged = cleaned_pdf[cleaned_pdf.anomaly_flag]
    want = {}
    for bid, group in flagged.groupby("bid_id"):
        reasons = sorted({p for text in group.anomaly_reason for p in text.split("; ")})
        want[bid] = (len(group), reasons)
    assert got == want


def test_duplicate_vendor_groups(spark, odd):
    pdf = queries.records(spark, odd).select("bid_id", "row_pos", "vendor_name").toPandas()
    clean = queries.clean_vendor_names(spark, odd).select("bid_id", "row_pos", "vendor_name").toPandas()
    assert len(pdf) == len(clean)

    def py_clean(v):
        if v is None:
            return None
        c = " ".join(v.split()).upper()
        return None if c in ("NAN", "NONE", "") else c

    pdf["clean"] = [py_clean(v) for v in pdf.vendor_name]
    got = {(r.bid_id, r.vendor_name): (r.rows, list(r.spellings), list(r.row_positions))
           for r in queries.duplicate_vendor_groups(spark, odd).collect()}
    want = {}
    for (bid, name), group in pdf.groupby(["bid_id", "clean"], dropna=False):
        if len(group) >= 2:
            key = (bid, name if isinstance(name, str) else None)
            want[key] = (len(group), sorted(set(group.vendor_name.dropna())), sorted(set(group.row_pos)))
    assert got == want


def test_vendor_participation_and_winners(spark, odd, cleaned_pdf):
    got = {r.vendor_name: (r.bids, r.offers, r.l1_offers) for r in queries.vendor_participation(spark, odd).collect()}
    named = cleaned_pdf[cleaned_pdf.vendor_name.notna()]
    want = {name: (g.bid_id.nunique(), len(g), int((g.vendor_rank == "L1").sum())) for name, g in named.groupby("vendor_name")}
    assert got == want
    first = cleaned_pdf.sort_values("row_pos").groupby("bid_id").head(1)
    counts = first[first.winner_name.notna()].winner_name.value_counts().to_dict()
    got_w = {r.name: r.wins for r in queries.winner_counts_all(spark, odd).collect()}
    assert got_w == counts


def test_approximations_stay_within_bounds(spark, odd, cleaned_pdf):
    approx = queries.approx_distinct_bids(spark, odd).first()
    exact_bids = cleaned_pdf.bid_id.nunique()
    exact_vendors = cleaned_pdf.vendor_name.dropna().nunique()
    assert abs(approx.bids - exact_bids) <= 0.05 * exact_bids
    assert abs(approx.vendors - exact_vendors) <= 0.05 * exact_vendors
    first = cleaned_pdf.sort_values("row_pos").groupby("bid_id").head(1)
    true = first[first.winner_name.notna()].winner_name.value_counts()
    total = int(true.sum())
    top = queries.approx_repeat_winners(spark, odd).collect()
    assert [r.position for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.wins - true[r.name]) <= 0.001 * total
    fifth = sorted(true.values, reverse=True)[min(4, len(true) - 1)]
    must = {n for n, w in true.items() if w > fifth + 0.002 * total}
    assert must <= {r.name for r in top}


def test_buyer_directory_counts_every_page(spark, odd):
    directory = queries.buyer_directory(spark, odd)
    pages = queries.read_result_pages(spark, odd).count()
    assert directory.agg({"pages": "sum"}).first()[0] == pages


def test_award_premium_by_category(spark, odd, cleaned_pdf):
    import numpy as np

    got = {r.category: r for r in queries.award_premium_by_category(spark, odd).collect()}
    ordered = cleaned_pdf.sort_values("row_pos")
    first = ordered.groupby("bid_id").head(1).set_index("bid_id")
    lowest = cleaned_pdf.groupby("bid_id").vendor_price.min()
    bids = first.join(lowest.rename("lowest"))
    bids = bids[bids.winner_price.notna() & (bids.lowest > 0) & bids.item_category.notna()]
    assert set(got) == set(bids.item_category)
    for category, group in bids.groupby("item_category"):
        premium = np.sort((group.winner_price / group.lowest - 1.0).to_numpy())
        row = got[category]
        assert row.bids == len(group)
        n = len(premium)
        tolerance = max(1.0, n / 10_000)
        for q, value in ((0.5, row.median_premium), (0.9, row.p90_premium)):
            below = int(np.searchsorted(premium, value, side="left"))
            upto = int(np.searchsorted(premium, value, side="right"))
            assert upto > below
            assert below - tolerance <= q * n <= upto + tolerance
        share = float((group.winner_price > group.lowest + 0.01).mean())
        assert abs(row.share_above_lowest - share) < 1e-12
