"""SentencePiece byte-pair encoding and decoding with a merge-type prefix table.

The encoding of every prefix of a word ends in exactly one token.  The table
stores that last token for each prefix: an automaton lists the vocabulary pieces
that end at a position, and the right one is the piece that the last token of the
remaining prefix stays apart from.  Two tokens stay apart when merging their
joined text by rank never crosses the boundary between them.  The ids are then
read backwards from the end of the word, so a word costs time in proportion to
its length, however long it is.

Pieces hold the word mark only at their start, so words are encoded on their own
and each distinct word is encoded once per task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_MARK = "▁"
WORDS = re.compile(f"{WORD_MARK}*[^{WORD_MARK}]+|{WORD_MARK}+")
CACHED_WORDS = 300_000
CACHED_PAIRS = 2_000_000

ENCODED = "doc_id long, ids array<int>, text string"
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PieceTable:
    """Vocabulary of a byte-pair SentencePiece model, with the merge that makes each piece."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = self.model
        special = [model.is_control, model.is_unknown, model.is_unused, model.is_byte]
        plain = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
        self.ids = {model.id_to_piece(i): i for i in plain}
        # Merges run by falling score; equal scores do not occur between pieces.
        by_score = sorted((i for i in plain), key=lambda i: -model.get_score(i))
        self.rank = {model.id_to_piece(i): rank for rank, i in enumerate(by_score)}
        self.bytes = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.halves: dict[str, tuple[str, str]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                halves = self._last_merge(piece)
                if halves is None:
                    continue  # merging never produces this piece
                self.halves[piece] = halves
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.apart: dict[tuple[str, str], bool] = {}

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        parts = list(piece)
        while len(parts) > 2:
            pairs = [(self.rank.get(a + b, len(self.rank)), at) for at, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, at = min(pairs)
            if rank == len(self.rank):
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` keeps the boundary between the two tokens.

        Goes back in time: the later of the two tokens is undone into its halves,
        and at each stage a merge across the boundary must not have come earlier.
        Of equal merges the leftmost comes first.
        """
        key = (left, right)
        limit, answer = len(self.rank), True
        while True:
            crossing = self.rank.get(left + right)
            if crossing is not None and crossing < limit:
                answer = False
                break
            made_left = self.rank[left] if left in self.halves else -1
            made_right = self.rank[right] if right in self.halves else -1
            if made_left < 0 and made_right < 0:
                break
            if made_left > made_right:
                limit, left = made_left, self.halves[left][1]
            else:
                limit, right = made_right + 1, self.halves[right][0]
        if len(self.apart) > CACHED_PAIRS:
            self.apart.clear()
        self.apart[key] = answer
        return answer

    def encode_word(self, word: str) -> list[int]:
        last: list[str | None] = [None] * (len(word) + 1)  # None: the last character stands for itself
        apart = self.apart
        for end, piece in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                before = end - len(piece)
                if before:
                    token = last[before] or word[before - 1]
                    known = apart.get((token, piece))
                    if not (self.stay_apart(token, piece) if known is None else known):
                        continue
                last[end] = piece
        ids: list[int] = []
        end = len(word)
        while end:
            piece = last[end] or word[end - 1]
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        ids.reverse()
        return ids


class PieceEncoder:
    """Encodes whole texts, remembering the ids of the words seen.

    A full memory is set aside, and words found there again are taken over into the new one.
    """

    def __init__(self, model_file: str):
        self.table = PieceTable(model_file)
        self.known: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """The ids of ``text`` with the end id."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.earlier = {}, self.known
        model, known, ids = self.table.model, self.known, []
        for word in WORDS.findall(model.normalize(text)):
            found = known.get(word)
            if found is None:
                found = known[word] = self.earlier.get(word) or tuple(self.table.encode_word(word))
            ids += found
        ids.append(model.eos_id())
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.table.model.decode(ids)


_encoders: dict[str, PieceEncoder] = {}


def encoder_for(model_file: str) -> PieceEncoder:
    """The encoder of ``model_file``, built once per Python process."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(model_file)
    return _encoders[model_file]


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into ids and decode them again.

    Returns ``doc_id``, ``ids`` and the decoded ``text``, one row per input row:
    null texts count as empty and give the end id alone, repeated rows and null
    ``doc_id`` values are kept, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model_file)
        for batch in batches:
            ids = [encoder.encode(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
                names=["doc_id", "ids", "text"],
            )

    return _rows(docs).mapInArrow(run, ENCODED)


def digest_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """As :func:`encode_documents`, but returns counts and SHA-256 digests in place of ids and text.

    ``ids_sha256`` covers the decimal ids joined by one space, ``decoded_sha256``
    the decoded text in UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(model_file)
        names = [str(i) for i in range(encoder.table.model.get_piece_size())]
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py())
                counts.append(len(ids))
                encoded.append(hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return _rows(docs).mapInArrow(run, DIGESTS)
