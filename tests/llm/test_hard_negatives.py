"""Hard negatives against a comparison of every anchor with every row."""

import random

import numpy as np

from bidsift.llm import hard_negatives


def by_comparison(rows, anchors, positives=5, negatives=10):
    found = []
    for anchor_id, label, vector in anchors:
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor_id and len(v) == len(vector))
        best = [(-score, i) for score, i, other in scored if other == label][:positives]
        for score, positive in best:
            hard = [(i, -s) for s, i, other in scored if other != label and 30 * score <= -100 * s <= 90 * score]
            found += [(anchor_id, positive, rank, i, score, s) for rank, (i, s) in enumerate(hard[:negatives], 1)]
    return sorted(found)


def test_search_equals_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL", 4)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    chance = random.Random(14)
    centres = [[chance.randint(-90, 90) for _ in range(8)] for _ in range(6)]
    rows = [(i, i % 4, [x + chance.randint(-40, 40) for x in centres[i % 6]]) for i in range(900)]
    rows += [(i, i % 3, [50] * 8) for i in range(900, 1200)]  # one very common vector: ties
    rows += [(1200 + i, 9, [i + 1, 2, 3]) for i in range(3)] + [(1300, 7, [1] * 8)]  # short ones, a label of its own
    anchors = [row for row in rows if row[0] % 25 == 0]
    odd = [(None, 1, [1] * 8), (1400, None, [1] * 8), (1401, 1, None), (1402, 1, []), rows[3], rows[3]]
    shape = "vec_id long, label int, vector array<long>"
    table = spark.createDataFrame(rows + odd, shape).repartition(3).selectExpr("*", "'x' as score", "1 as rank")
    found = hard_negatives.mine(table, table.filter("vec_id % 25 = 0")).collect()
    assert sorted(map(tuple, found)) == by_comparison(rows, anchors)
    assert len({row.anchor_id for row in found}) > 30
    assert hard_negatives.mine(table.limit(0), table).count() == 0
    assert hard_negatives.mine(table, table.limit(0)).count() == 0
