"""Packing token sequences into fixed training windows by minimum bin slack.

Each task encodes its documents, cuts them into pieces of one window at most and
collects the remainders.  For every window, a subset-sum search over the multiset
of remaining lengths (a bit set of reachable sums) finds the lengths that fill it
closest to capacity; walking back through the bit sets gives the count of each
length.  Where no set of lengths fills a window, the next piece is cut to close
the gap.  The few tokens left at the end of a task become sequences whose lengths
are powers of two, so no sequence needs padding.

A task keeps only the pieces still waiting for a window (about
``WAITING_TOKENS``), and nothing is shuffled.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 4096
WAITING_TOKENS = 1 << 21
CACHED_WORDS = 800_000
PLACED_ROWS = 10_000  # rows handed to Spark at a time
ID_BYTES = 4

LATIN_WORD = re.compile("([a-zß-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")  # letters, then signs but no apostrophe
UNUSUAL = re.compile("[^\x00-įı-ɏ‐-‧€]")  # outside these, lower-casing may depend on neighbours

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
PIECE_FIELDS = [part.split()[0] for part in PIECES.split(", ")]


class LetterBytes(dict):
    """Translation table from letters to the characters that stand for their UTF-8 bytes."""

    def __init__(self) -> None:
        super().__init__()
        from tokenizers.pre_tokenizers import ByteLevel

        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = mapped = "".join(part for part, _ in self.byte_level.pre_tokenize_str(chr(code)))
        return mapped


class WordIds(dict):
    """The ids of each word as little-endian 32-bit bytes, found on first use.

    A lower-case Latin word is one unit to the tokenizer, so it goes straight to
    its merges, and punctuation after it is looked up on its own.  Any other word
    takes the tokenizer's whole path.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merges = self.tokenizer.model
        self.letters = LetterBytes()

    def __missing__(self, word: str) -> bytes:
        latin = LATIN_WORD.fullmatch(word)
        if latin and latin[2]:
            ids = self[latin[1]] + self[latin[2]]
        elif latin:
            ids = array("I", [token.id for token in self.merges.tokenize(word.translate(self.letters))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word with a lower-casing tokenizer that never joins words across a space.

    A text that holds one of the tokenizer's special marks is left to the tokenizer as a whole.
    """

    def __init__(self, tokenizer_file: str):
        self.ids = WordIds(tokenizer_file)

    def encode(self, text: str) -> bytes:
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        lowered = text.lower()
        if any(mark in lowered for mark in self.ids.marks):
            return array("I", self.ids.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if not UNUSUAL.search(text):
            text = lowered
        return b"".join(map(self.ids.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[str, WordEncoder] = {}


def encoder_for(tokenizer_file: str) -> WordEncoder:
    """The encoder of ``tokenizer_file``, kept for the tasks that share a Python process."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def fill_window(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``capacity``.

    ``lengths`` maps a length to its number of pieces.  Longer lengths are tried
    first, and the search stops as soon as the capacity itself can be reached.
    """
    reachable, mask, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted(lengths, reverse=True):
        left, copies = lengths[length], 1
        while left > 0 and length * min(copies, left) <= capacity:
            taken = min(copies, left)
            wider = (reachable | reachable << length * taken) & mask
            if wider != reachable:
                steps.append((length, taken, reachable))
                reachable = wider
            left -= taken
            copies *= 2
        if reachable >> capacity:
            break
    total, chosen = reachable.bit_length() - 1, defaultdict(int)
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += taken
            total -= length * taken
    return dict(chosen)


class Packer:
    """Places pieces in windows; ``rows`` collects the placed pieces."""

    def __init__(self, first_sequence: int, window: int = WINDOW):
        self.window = window
        self.sequence = first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        whole = total - total % self.window
        for start in range(0, whole, self.window):
            self._place([(doc_id, start, ids[start * ID_BYTES:(start + self.window) * ID_BYTES], total)])
        if whole < total:
            self._wait((doc_id, whole, ids[whole * ID_BYTES:], total))

    def fill(self) -> None:
        """Fill windows while the waiting pieces hold enough tokens for one."""
        while self.tokens >= self.window:
            counts = {length: len(pieces) for length, pieces in self.waiting.items()}
            pieces = [self._take(max(counts))]
            room = self.window - len(pieces[0][2]) // ID_BYTES
            counts[self.window - room] -= 1
            for length, taken in fill_window(counts, room).items():
                pieces += [self._take(length) for _ in range(taken)]
                room -= length * taken
            while room:
                pieces.append(self._cut(room))
                room -= len(pieces[-1][2]) // ID_BYTES
            self._place(pieces)

    def finish(self) -> None:
        """Place what is left in sequences whose lengths are powers of two."""
        self.fill()
        while self.tokens:
            room, pieces = 1 << (self.tokens.bit_length() - 1), []
            while room:
                pieces.append(self._cut(room))
                room -= len(pieces[-1][2]) // ID_BYTES
            self._place(pieces)

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // ID_BYTES
        self.waiting[length].append(piece)
        self.tokens += length

    def _take(self, length: int) -> tuple:
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        self.tokens -= length
        return piece

    def _cut(self, room: int) -> tuple:
        """A waiting piece of at most ``room`` tokens, cut from the longest one if need be."""
        doc_id, start, ids, total = self._take(max(self.waiting))
        if len(ids) > room * ID_BYTES:
            self._wait((doc_id, start + room, ids[room * ID_BYTES:], total))
            ids = ids[:room * ID_BYTES]
        return doc_id, start, ids, total

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // ID_BYTES
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.sequence, offset))
            offset += length
        self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and pack every token into sequences of ``window`` tokens.

    Each document's ids are followed by ``end_id``.  Returns one row per piece: its
    document, first token, length, CRC-32 of its ids (32-bit little-endian), the
    document's token count, the sequence and the offset there.  Null and empty
    texts give the end id alone, repeated rows are packed each, a null ``doc_id``
    stays null, an empty table gives no rows and other columns are ignored.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        packer = Packer(TaskContext.get().partitionId() << 40, window)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, encoder.encode(text.as_py()) + end)
                if packer.tokens > WAITING_TOKENS:
                    packer.fill()
                if len(packer.rows) >= PLACED_ROWS:
                    yield placed(packer)
        packer.finish()
        yield placed(packer)

    def placed(packer: Packer) -> pa.RecordBatch:
        columns = zip(*packer.rows) if packer.rows else [[] for _ in PIECE_FIELDS]
        batch = pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in columns], names=PIECE_FIELDS)
        packer.rows = []
        return batch

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(pack, PIECES)
