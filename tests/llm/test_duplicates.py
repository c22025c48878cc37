"""Near-duplicate groups and repeated passages on small made-up texts."""

import random

from bidsift.llm import near_duplicates, repeated_lines
from bidsift.llm.components import connected_components


def words(chance, n):
    return ["".join(chance.choices("abcdefghij", k=6)) for _ in range(n)]


def exact_components(rows):
    sets = {i: set(near_duplicates.shingles(text).tolist()) for i, text in rows}
    parent = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]) and parent[a] != parent[b]:
                low, high = sorted((parent[a], parent[b]))
                parent = {i: low if p == high else p for i, p in parent.items()}
    return parent


def test_groups_equal_all_pairs(spark):
    chance = random.Random(6)
    rows = []
    for _ in range(12):  # families of copies with more and more changes
        base = words(chance, chance.randint(30, 200))
        for _ in range(12):
            copy = list(base)
            for _ in range(chance.randint(0, 6)):
                copy[chance.randrange(len(copy))] = "changed" + str(chance.random())
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, "A b"), (1001, "a  B"), (1002, "a b c"), (1003, ""), (1004, ""), (1005, None), (1006, " \n"), (1007, "x " * 30000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id as keys", "text as component")
    got = {r.doc_id: r.component_id for r in near_duplicates.duplicate_groups(docs).collect()}
    assert got == exact_components(rows)
    assert got[1001] == 1000 and got[1004] == 1004


def test_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(2, "same words in here now"), (2, "same words in here now"), (1, "same words in here now"), (None, "x")],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.component_id, r.kept) for r in near_duplicates.duplicate_groups(docs).orderBy("doc_id").collect()] == [
        (1, 1, True), (2, 1, False)]
    assert sorted((r.doc_id or 0) for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 1]
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}}


def test_later_passages_go(spark):
    chance = random.Random(7)

    def sentences(n):
        return " ".join(" ".join(words(chance, 7)).capitalize() + "." for _ in range(n))

    passage, short = sentences(9), sentences(4)
    own = [sentences(3) for _ in range(6)]
    rows = [
        (1, own[0] + " " + passage + " and on. " + own[1]),
        (2, own[2] + " cut here " + passage + " and on we go."),
        (3, passage),
        (4, own[3] + " " + short),
        (5, own[4] + " " + short),
        (6, own[5] + "\n" + passage + "\n" + passage),
        (7, None), (8, ""), (None, passage), (9, "Aa. " * 3000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_removed", "doc_id as content", "text as runs")
    result = repeated_lines.drop_repeated_lines(docs)
    got = {r.doc_id: r for r in result.collect()}
    assert len(got) == len(rows)
    texts = dict(rows)
    assert got[2].text == own[2] + " cut here and on we go." and got[2].n_removed == 63
    assert got[3].text == "" and got[6].text == own[5] + "\n" and got[6].n_removed == 126
    for same in (1, 4, 5, 7, 8, 9, None):
        assert (got[same].text, got[same].n_removed) == (texts[same], 0), same
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def removed_words(rows, least):
    """Per document, the words in windows of ``least`` words that stand earlier too."""
    seen, removed = set(), {}
    for doc, text in sorted(rows):
        tokens, gone = text.split(), set()
        for at in range(len(tokens) - least + 1):
            window = tuple(tokens[at:at + least])
            if window in seen:
                gone.update(range(at, at + least))
            seen.add(window)
        removed[doc] = len(gone)
    return removed


def test_passages_without_capitals_or_full_stops(spark):
    # Passages start and end anywhere, and earlier documents hold parts of them in other surroundings.
    chance = random.Random(11)
    pool, rows = words(chance, 600), []
    for doc in range(80):
        text = []
        for _ in range(4):
            start, length = chance.randrange(500), chance.choice([20, 49, 50, 51, 63, 90])
            text += words(chance, chance.randint(1, 40)) + pool[start:start + length]
        rows.append((doc, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(docs).collect()}
    want = removed_words(rows, 50)
    assert {doc: r.n_removed for doc, r in got.items()} == want and sum(want.values()) > 5000
    assert all(len(got[doc].text.split()) == len(text.split()) - want[doc] for doc, text in rows)


def test_copy_of_a_passage_whose_parts_stand_earlier(spark):
    chance = random.Random(12)
    lines = [" ".join(words(chance, 7)).capitalize() + ". " for _ in range(9)]
    # Documents 0 to 8 hold one or three lines of the passage each, in other surroundings.
    rows = [(i, " ".join(words(chance, 9)) + ". " + "".join(lines[i:i + 1 + i % 3]) + " ".join(words(chance, 9)).capitalize()) for i in range(9)]
    rows += [(20, "".join(lines)), (21, "".join(lines)), (22, "Before. " + "".join(lines) + "After.")]
    got = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {doc: r.n_removed for doc, r in got.items() if r.n_removed} == {21: 63, 22: 63}
    assert got[22].text == "Before. After."


def test_one_word_over_and_over_and_loose_words(spark):
    chance = random.Random(13)
    passage = " ".join(words(chance, 60)) + "."
    rows = [(1, "same " * 80), (2, "Own start. It " + passage), (3, "Other start. It " + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def removed(**parameters):
        return {r.doc_id: r.n_removed for r in repeated_lines.drop_repeated_lines(docs, **parameters).collect()}

    assert removed() == {1: 0, 2: 0, 3: 61}  # "start." ends another sentence, so it stays
    assert removed(loose_words=0) == {1: 0, 2: 0, 3: 62}
    assert removed(single_words=True)[1] == 79
