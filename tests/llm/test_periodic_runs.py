"""Periodic runs against a search that tries every period at every place."""

import random

import pytest

from bidsift.llm import periodic_runs, queries


def runs_by_trial(words, least_words, least_copies):
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            shorter = any(
                all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)
            )
            if at > start and length >= max(least_words, least_copies * period) and not shorter:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (4, 3)])
def test_runs_equal_trial(limits):
    chance = random.Random(11)
    for _ in range(1500):
        words = []
        while len(words) < chance.randint(0, 60):
            part = chance.choices("abcde"[: chance.randint(1, 5)], k=chance.randint(1, 7))
            words += part * chance.choice([1, 1, 2, 4, 5])
        assert [tuple(run) for run in periodic_runs.word_runs(words, *limits).tolist()] == runs_by_trial(words, *limits)


def test_documents_keep_one_period(spark):
    docs = spark.createDataFrame(
        [
            (1, "say it once " + "over and " * 5 + "over", "x"),
            (2, "no end " * 6, "x"),
            (3, None, "x"), (4, " \t ", "x"), (None, "a a a a a", None), (5, "b " * 30_000, "x"), (5, "b " * 30_000, "x"),
        ],
        "doc_id long, text string, runs string",
    )
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(docs).collect()))
    assert found == [
        (0, [], "a a a a a"),
        (1, [(3, 11, 2)], "say it once over and"),
        (2, [(0, 6, 1)], "no end"),
        (3, [], ""), (4, [], ""),
        (5, [(0, 30_000, 1)], "b"), (5, [(0, 30_000, 1)], "b"),
    ]
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
    first = queries.run_digests(docs.filter("doc_id = 1")).first()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (1, 3, 11, 2, 5500)
    assert queries.run_digests(docs.filter("doc_id = 3")).first().exponent_milli is None
