"""Vendors that keep meeting, against a count of every pair in every bid."""

import os
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from bidsift import queries
from bidsift.operators import cleaning
from bidsift.plans.cobidders import repeat_cobidders
from bidsift.schemas import RAW_RECORDS


def by_counting(records, min_bids=3):
    members, winners = {}, {}
    for row in cleaning.clean_vendor_names(records).select("bid_id", "vendor_name", "winner_name", "row_pos").collect():
        members.setdefault(row.bid_id, set()).add(row.vendor_name)
        winners[row.bid_id] = min(winners.get(row.bid_id, (row.row_pos, row.winner_name)), (row.row_pos, row.winner_name))
    often = Counter(vendor for vendors in members.values() for vendor in vendors - {None})
    shared, won = Counter(), Counter()
    for bid, vendors in members.items():
        for pair in combinations(sorted(v for v in vendors - {None} if often[v] >= min_bids), 2):
            shared[pair] += 1
            won[pair, winners[bid][1]] += 1
    return sorted((*pair, n, won[pair, pair[0]], won[pair, pair[1]]) for pair, n in shared.items() if n >= min_bids)


def test_pairs_equal_counting(spark, data_root, scratch):
    records = queries.records(spark, os.path.join(data_root, "odd"))
    found = sorted(map(tuple, repeat_cobidders(records, f"{scratch}/odd").collect()))
    assert found == by_counting(records)


def test_bids_with_ten_thousand_vendors(spark, scratch):
    chance = random.Random(31)
    rows = []

    def bid(name, vendors):
        winner = chance.choice(vendors)
        rows.extend((name, f" Vendor {v} " if pos % 2 else f"VENDOR  {v}", f"vendor {winner}", pos) for pos, v in enumerate(vendors, 1))

    for large in range(2):
        bid(f"large-{large}", chance.sample(range(12_000), 10_000))
    for small in range(900):
        bid(f"small-{small}", chance.sample(range(60), chance.randint(1, 6)))
    for pair in range(100, 3000, 2):
        bid(f"pair-{pair}", [pair, pair + 1])
    records = spark.createDataFrame(rows, "bid_id string, vendor_name string, winner_name string, row_pos int")
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_RECORDS if f.name not in records.columns]
    found = repeat_cobidders(records.select("*", *absent), f"{scratch}/large").collect()

    members = {}
    for name, vendor, winner, _ in rows:
        members.setdefault(" ".join(vendor.lower().split()), {})[name] = winner
    for row in found:
        a, b = (members[name.lower()] for name in (row.vendor_a, row.vendor_b))
        together = a.keys() & b.keys()
        wins = Counter(a[name] for name in together)
        assert (row.shared_bids, row.a_wins, row.b_wins) == (len(together), wins[row.vendor_a.lower()], wins[row.vendor_b.lower()])
        assert len(together) >= 3 and row.vendor_a < row.vendor_b
    names = {frozenset((f"vendor {p}", f"vendor {p + 1}")) for p in range(100, 3000, 2)}
    expected = {pair for pair in names | {frozenset(p) for p in combinations([f"vendor {v}" for v in range(60)], 2)}
                if len(set.intersection(*[set(members.get(v, {})) for v in pair])) >= 3}
    assert {frozenset((row.vendor_a.lower(), row.vendor_b.lower())) for row in found} == expected
    assert len(expected) > 500
