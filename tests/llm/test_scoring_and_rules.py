"""Toxicity, quality rules, vector search, licence notices, quotations and the secret ledger."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from bidsift.llm import licence_notices, quality_rules, quotations, secret_ledger, toxicity, vector_search


def test_toxicity_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    model = toxicity.fit_model(docs, labels)
    scored = toxicity.score_documents(docs, model).join(labels, "doc_id").filter(toxicity.held_out(F.col("doc_id")))
    rows = [(r.toxic, r.score >= toxicity.THRESHOLD) for r in scored.collect()]
    toxic, clean = [p for t, p in rows if t == 1], [p for t, p in rows if t == 0]
    # About 300 toxic documents in four languages are learnt from here.
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.04 * len(clean)


def test_toxicity_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None), (2, ""), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.fit_model(docs, labels)
    assert [round(r.score, 6) for r in toxicity.score_documents(docs, model).collect()] == [0.0] * 4
    assert toxicity.drop_toxic(docs, model).count() == 4


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10, 0.2), (3, 10, 0.2), (5, 4000, 0.005), (19, 4000, 0.005)]
    for hits, trials, chance in cases:
        value = quality_rules._at_most(F.lit(hits).cast("long"), F.lit(trials).cast("long"), chance)
        want = sum(math.comb(trials, i) * chance**i * (1 - chance) ** (trials - i) for i in range(hits + 1))
        assert abs(spark.range(1).select(value).first()[0] - want) < 1e-9


def test_quality_counts_and_verdicts(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, f"{good} n{i}", "en") for i in range(3000)]
    rows += [(5000, good.replace("w", "#"), "en"), (5001, good.replace("w", "#"), None), (5002, None, "en"), (5003, "", "en"),
             (5004, "a b c d e f a b c d e f\nx\nx", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(3000)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    assert got[1].kept and not got[5000].kept and got[5001].kept
    assert got[5002].base_failed and got[5003].n_words == 0
    assert (got[5004].n_words, got[5004].n_dup_lines, got[5004].n_repeat_words) == (14, 1, 12)
    assert quality_rules.judge(docs.limit(0), labels.limit(0)).count() == 0


def test_vector_search_equals_all_products(spark):
    chance = np.random.default_rng(8)
    vectors = [(i, row) for i, row in enumerate(chance.integers(-9, 9, (2000, 6)).tolist())]
    odd = [(9000, None), (9001, []), (None, [1] * 6), (9002, [1, 2])]
    table = spark.createDataFrame(vectors + odd + vectors[:3], "vec_id long, vector array<long>")
    found = vector_search.top_k(table, table.filter("vec_id % 100 = 0"), 5).collect()
    matrix, got = np.array([v for _, v in vectors]), {}
    for r in found:
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for query in range(0, 2000, 100):
        scores = matrix @ matrix[query]
        order = [int(i) for i in np.lexsort((np.arange(2000), -scores)) if i != query][:5]
        assert sorted(got[query]) == [(n + 1, i, int(scores[i])) for n, i in enumerate(order)]
    assert vector_search.top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_copies_in_several_trees_take_one_place():
    chance = np.random.default_rng(10)
    ids, vectors = np.arange(1500), chance.integers(-9, 9, (1500, 6)).astype(float)
    other = vectors.copy()
    other[::7] = chance.integers(-9, 9, (len(other[::7]), 6))  # some ids have a second vector
    queries = vectors[:40]
    best = vector_search.Best(ids[:40], queries, 5)
    for tree in (vectors, vectors, other):
        best.search(vector_search.Leaves(ids, tree))
    scores = np.maximum(queries @ vectors.T, queries @ other.T)
    for query in range(40):
        order = [i for i in np.lexsort((ids, -scores[query])) if i != query][:5]
        assert best.ids[query].tolist() == order and best.scores[query].tolist() == scores[query, order].tolist()


def test_licence_notices(spark):
    chance = random.Random(9)
    plain = [(i, "\n".join(" ".join("".join(chance.choices("abcdef", k=5)) for _ in range(9)) for _ in range(4))) for i in range(200)]
    rows = plain + [(300, "Intro\nReleased under the MIT License."), (301, "A licence to thrill"), (302, None), (303, ""), (None, "All rights reserved.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licence_notices.find_licences(docs, licence_notices.fit_model(docs)).collect()
    assert sorted((r.doc_id or 0, r.paragraph, r.family) for r in found) == [(0, 0, "all-rights-reserved"), (300, 1, "mit")]


def test_licence_notices_in_wrapped_lines_and_by_version(spark):
    # Notices as they stand in real files, in documents made up for this test.
    chance = random.Random(9)
    plain = [(i, "\n".join(" ".join("".join(chance.choices("abcdef", k=5)) for _ in range(9)) for _ in range(4))) for i in range(200)]
    rows = [
        (300, "Copyright Ann\n\nPermission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\ndocumentation files"),
        (301, "Use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
        (302, "This work is licensed under the GNU General Public License, version 2."),
        (303, "Licensed under the Mozilla\nPublic License, version 2.0.\nMore text"),
        (304, "Released under the\n\nMIT License."),
        (305, "This work is licensed under the GNU General Public License, version 3."),
    ]
    docs = spark.createDataFrame(plain + rows, "doc_id long, text string")
    found = licence_notices.find_licences(docs, licence_notices.fit_model(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [
        (300, 2, "mit"), (301, 0, "bsd"), (302, 0, "gpl-2.0"), (303, 0, "mpl-2.0"), (305, 0, "gpl-3.0")]


def test_quotations(spark):
    # Messages made up for this test.
    rows = [
        ("t", 1, "a", "First thought.\nSecond line."),
        ("t", 2, "b", "> first  thought.\n> Second line.\nI agree."),
        ("t", 3, "a", "> > First thought.\n> > Second line.\n> I agree.\nThanks."),
        ("t", 4, "c", "> nobody wrote this\nHm."),
        ("u", 1, "a", "> I agree.\nOther thread."),
        ("t", 5, "a", None), (None, 6, "a", "> I agree.\nLost"),
    ]
    got = {(r.thread_id, r.position): r for r in quotations.link_quotations(
        spark.createDataFrame(rows, "thread_id string, position long, role string, text string")).collect()}
    assert len(got) == len(rows)
    assert [(got["t", i].parent, got["t", i].root, got["t", i].depth, got["t", i].n_linked) for i in range(1, 6)] == [
        (None, 1, 0, 0), (1, 1, 1, 1), (2, 1, 2, 2), (None, 4, 0, 0), (None, 5, 0, 0)]
    assert got["t", 3].text == "Thanks." and got["u", 1].parent is None


def test_ledger_scans_only_unseen_blobs(spark, scratch):
    # Credentials made up for this test.
    key = "AKIA" + "A1" * 8
    rows = [("a", f"x password = hunter22 {key}"), ("b", f"x password = hunter22 {key}"), ("c", "token: abc"), ("d", None), (None, "")]
    versions = spark.createDataFrame(rows, "path string, text string")
    ledger = f"{scratch}/ledger"
    got = {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_ledger.scan_versions(versions, ledger).collect()}
    assert got == {"a": [("assign", 2, 21), ("access", 22, 42)], "b": [("assign", 2, 21), ("access", 22, 42)], "c": [], "d": [], None: []}
    assert spark.read.parquet(ledger).count() == 3
    newer = versions.union(spark.createDataFrame([("a", "secret=0123456")], versions.schema))
    assert secret_ledger.scan_versions(newer, ledger).count() == 6
    assert spark.read.parquet(ledger).count() == 4
    masked = {r.path: r.text for r in secret_ledger.mask_secrets(newer, ledger).filter("path = 'b' or path = 'd'").collect()}
    assert masked == {"b": "x [secret] [secret]", "d": None}


def test_spans_follow_the_leftmost_match():
    # Credentials made up for this test.
    assert secret_ledger.find_spans("token=token = abcdefgh") == []
    assert secret_ledger.find_spans("é API_KEY: 'abcdef'") == [{"kind": "assign", "start": 2, "end": 18}]


def test_private_keys_are_masked_whole(spark, scratch):
    # Keys made up for this test.
    lines = ["MIIE" + "aB3/" * 15, "xY9+" * 16, "Qk0="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(lines)
    texts = {
        f"see\n{begin}\n{body}\n{end}\nbye": "see\n[secret]\nbye",
        f"see\n{begin}\nProc-Type: 4,ENCRYPTED\n\n{body}\nand then more": "see\n[secret]\nand then more",
        '{"key": "' + "\\n".join([begin, *lines, end]) + '\\n"}': '{"key": "[secret]\\n"}',
        f"a {begin} opens a key": "a [secret] opens a key",
        f"{begin}\n{body}\n{begin}\n{body}\n{end} x": "[secret]\n[secret] x",
    }
    docs = spark.createDataFrame([(text, masked) for text, masked in texts.items()], "text string, masked string")
    for row in secret_ledger.mask_secrets(docs, f"{scratch}/ledger").collect():
        assert row.text == row.masked


def test_reply_places_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(quotations, "BLOCK", 3)
    # Made-up messages: each quotes the message whose number is given, or none.
    answers = {0: None, 1: 0, 2: 1, 3: 2, 4: 3, 5: 1, 6: 5, 7: None, 8: 7, 9: 4}
    rows = [("t", at, "user", (f"> note {to}\n" if to is not None else "") + f"note {at}") for at, to in answers.items()]
    messages = spark.createDataFrame(rows, "thread_id string, position long, role string, text string")
    found = {row.position: (row.parent, row.root, row.depth) for row in quotations.link_quotations(messages).collect()}

    def place(at):
        to = answers[at]
        return (at, 0) if to is None else (place(to)[0], place(to)[1] + 1)

    assert found == {at: (to, *place(at)) for at, to in answers.items()}


def test_repeated_and_partial_quotes(spark, monkeypatch):
    monkeypatch.setattr(quotations, "BLOCK", 4)
    # Messages made up for this test.
    rows = [
        (1, "Thanks"), (2, "Shall we meet?\nI can do Monday.\n\nWho brings the\nslides?"), (3, "Thanks"),
        (4, "> Thanks\nWelcome."),
        (5, "> I can do Monday.\nMe too."),
        (6, "> Shall we meet?\n> I can do Monday.\nYes.\n> Who brings the\n> slides?\nI do."),
        (7, "> I do.\nGood."), (13, "> Thanks\nAgain."), (14, "Thanks"), (15, "> Thanks\nOnce more."),
    ]
    messages = spark.createDataFrame([("t", at, "user", text) for at, text in rows], "thread_id string, position long, role string, text string")
    found = {row.position: row.parent for row in quotations.link_quotations(messages).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3, 5: 2, 6: 2, 7: 6, 13: 3, 14: None, 15: 14}
