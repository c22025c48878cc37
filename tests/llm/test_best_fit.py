"""Best-fit packing against best fit on one document after another, and against its promises."""

import bisect
import os
import random
import zlib
from collections import Counter, defaultdict

from bidsift.llm import best_fit, packing


def windows_one_by_one(lengths, window):
    gaps, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        if at == len(gaps):
            opened += 1
        size = gaps.pop(at) if at < len(gaps) else window
        bisect.insort(gaps, size - length)
    return opened


def test_bulk_steps_equal_one_by_one():
    chance = random.Random(12)
    for _ in range(1500):
        window = chance.choice([10, 16, 50, 100])
        lengths = [chance.randint(1, chance.choice([3, window])) for _ in range(chance.randint(0, 80))]
        counts, placed = Counter(lengths), defaultdict(list)
        matches = sorted(best_fit.match_lengths(counts, window))
        for match, following in zip(matches, [*matches[1:], None]):
            end = following.rank if following and following.length == match.length else counts[match.length]
            for rank in range(match.rank, end):
                further, place = divmod(rank - match.rank, match.each)
                placed[match.sequence + further].append((match.offset + place * match.length, match.length))
        assert Counter(length for parts in placed.values() for _, length in parts) == counts
        for parts in placed.values():
            assert_gapless(parts, window)
        assert len(placed) == windows_one_by_one(lengths, window)


def assert_gapless(parts, window):
    end = 0
    for offset, length in sorted(parts):
        assert offset == end
        end += length
    assert end <= window


def test_documents_stay_whole(spark):
    chance = random.Random(13)
    rows = [(i, " ".join("word" for _ in range(chance.randint(0, 200))), i) for i in range(300)]
    rows += [(300, None, 0), (301, "", 0), (302, "long " * 5000, 0), (303, "twin", 0), (303, "twin", 0), (None, "lost", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(5)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = best_fit.pack_documents(docs, tokenizer, 0, window=256).collect()
    encoder = packing.WordEncoder(tokenizer)
    ids = {i: encoder.encode(text or "") + (0).to_bytes(4, "little") for i, text, _ in rows}
    sequences, lengths = defaultdict(list), []
    for p in pieces:
        total = len(ids[p.doc_id]) // 4
        assert (p.start, p.length) == (256 * p.piece, min(256, total - 256 * p.piece))
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][4 * p.start:4 * (p.start + p.length)])
        sequences[p.sequence_id].append((p.offset, p.length))
        lengths.append(p.length)
    assert Counter(p.doc_id for p in pieces) == Counter(i for i, _, _ in rows for _ in range(-(-len(ids[i]) // 1024)))
    for parts in sequences.values():
        assert_gapless(parts, 256)
    assert len(sequences) == windows_one_by_one(lengths, 256)
    assert best_fit.pack_documents(docs.limit(0), tokenizer, 0).count() == 0
