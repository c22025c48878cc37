"""Token encoders against the tokenizer libraries, and packing against its own promises."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from bidsift.llm import packing, piece_encoding

ODD_TEXTS = [
    "", " ", "  a  b ", "\n\n x\t", "aaaaaaaaaaaaaaa", "日本語テキスト x", "éèê😀 zz 😀😀", "▁▁x", "x\u0000y", "</s><s>",
    "don't we'll DON'T", "ΑΣ ΑΣ.", "İstanbul J̌ ÅK", "<|endoftext|> x", "a<|endoftext|>B <|StartOfText|>", "-----====++++....", "word " * 5000,
]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    letters = "abeinstABEINST .,!?'\néüÉ中σΣ"
    return ODD_TEXTS + ["".join(chance.choices(letters, k=chance.randint(1, 60))) for _ in range(3000)]


def test_pieces_equal_the_library(texts):
    encoder = piece_encoding.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = encoder.table.model.encode(texts, add_eos=True, num_threads=1)
    assert [encoder.encode(text) for text in texts] == expected


def test_words_equal_the_library(texts):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = packing.WordEncoder(tokenizer)
    expected = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts] == [e.ids for e in expected]


def test_documents_round_trip(spark):
    docs = spark.createDataFrame(
        [(1, "Hello  world", "x"), (1, "Hello  world", "x"), (2, None, "x"), (None, "", "x"), (3, "tail ", None)],
        "doc_id long, text string, ids string",
    )
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = piece_encoding.encode_documents(docs, model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, ""), (1, "Hello  world"), (1, "Hello  world"), (2, ""), (3, "tail ")]
    digest = piece_encoding.digest_documents(docs.filter("doc_id = 2"), model).first()
    assert (digest.n_tokens, digest.ids_sha256) == (1, hashlib.sha256(b"2").hexdigest())
    assert piece_encoding.encode_documents(docs.limit(0), model).count() == 0


def test_fill_window_comes_closest():
    chance = random.Random(4)
    for _ in range(200):
        pieces = [chance.randint(1, 30) for _ in range(chance.randint(0, 8))]
        capacity = chance.randint(1, 80)
        counts = {length: pieces.count(length) for length in pieces}
        sums = {0}
        for length in pieces:
            sums |= {total + length for total in sums}
        chosen = packing.fill_window(counts, capacity)
        assert all(taken <= counts[length] for length, taken in chosen.items())
        assert sum(length * taken for length, taken in chosen.items()) == max(s for s in sums if s <= capacity)


def test_packing_places_every_token_once(spark):
    chance = random.Random(5)
    rows = [(i, " ".join("word" for _ in range(chance.randint(0, 200)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "long " * 5000), (303, "twin"), (304, "twin")]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("length", "start").repartition(3)
    pieces = packing.pack_documents(docs, tokenizer, 2, window=256).collect()
    encoder = packing.WordEncoder(tokenizer)
    ids = {i: encoder.encode(text or "") + (2).to_bytes(4, "little") for i, text in rows}
    per_doc, per_sequence = {}, {}
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][4 * p.start:4 * (p.start + p.length)])
        assert p.doc_tokens == len(ids[p.doc_id]) // 4
        per_doc.setdefault(p.doc_id, []).append((p.start, p.length))
        per_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for groups, whole in ((per_doc, lambda i, n: n == len(ids[i]) // 4), (per_sequence, lambda _, n: n <= 256 and n & (n - 1) == 0)):
        for key, parts in groups.items():
            end = 0
            for start, length in sorted(parts):
                assert start == end
                end += length
            assert whole(key, end)
    assert set(per_doc) == set(ids)
    assert packing.pack_documents(docs.limit(0), tokenizer, 2).count() == 0
