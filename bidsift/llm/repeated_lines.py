"""Removal of passages that repeat across or within documents, exact to the word.

A passage of ``least_words`` words goes if the same words stand at an earlier
position.  Passages start and end anywhere, whatever the line breaks, so a text is
read as lines of ``LINE_WORDS`` words of which one starts at every word.  Winnowing
selects, of the lines in each window of ``least_words`` words, the one with the least
hash.  Copies of a passage thus always select the same lines, about one in eighteen,
and these fingerprints are all that the corpus is joined on.

A fingerprint that occurs more than once is a match, which is extended both ways as
far as the windows that selected it reach.  If the extended stretches are equal, all
but the earliest are repeated as a whole.  Where the words around a fingerprint
differ, the earliest copy of each stretch is taken apart into its windows, and these
are compared one by one.  So every window is held against the earliest place that
really has all of its words, and a passage in a third of all documents costs one
comparison each.  The earliest copy always stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsift.llm.steps import save_step

LEAST_WORDS = 50
LINE_WORDS = 16
LOOSE_WORDS = 2
PLACE_BITS = 31  # an array has fewer elements than 2 to this power
BLANKS = " \t\r\n"
KEY = ["doc_id", "content"]


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once per row."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(BLANKS)), f"[{BLANKS}]+")


def _hashes(text: Column) -> Column:
    """The hash of each word."""
    return F.transform(_words(text), lambda word: F.xxhash64(word))


def _stretch(hashes: Column, first: Column, length: Column | int) -> Column:
    """The hash of ``length`` words from index ``first``."""
    return F.xxhash64(F.slice(hashes, first + 1, length))


def _over(items: Column, width: int, join: Callable[..., Column], reached: int = 1) -> Column:
    """For each place in ``items``, the ``width`` items from there on joined to one.

    Each pass joins up to four neighbouring results of the pass before; these may
    overlap.  At the last ``width - 1`` places the result covers fewer items.
    """
    if reached >= width:
        return items
    wider = min(4 * reached, width)
    offsets = sorted({min(step * reached, wider - reached) for step in (1, 2, 3)})
    joined = F.transform(items, lambda item, at: join(item, *[F.get(items, at + offset) for offset in offsets]))
    return _bound(joined, lambda joined: _over(joined, width, join, wider))


def _one_word(hashes: Column, first: Column, length: Column | int) -> Column:
    """Whether the stretch is one word over and over."""
    alike = F.get(hashes, first) == F.get(hashes, first + 1)
    return F.when(alike, F.size(F.array_distinct(F.slice(hashes, first + 1, length))) == 1).otherwise(False)


def distinct_documents(docs: DataFrame) -> DataFrame:
    rows = docs.filter("doc_id is not null and text <> ''").select("doc_id", F.xxhash64("text").alias("content"), "text")
    return rows.dropDuplicates(KEY)


def fingerprints(docs: DataFrame, least_words: int = LEAST_WORDS, single_words: bool = False) -> DataFrame:
    """The lines that winnowing selects, each with the stretch of windows that selected it.

    One row per line: ``key`` (its hash), ``span`` (the hash of all words of its
    windows), and ``first`` and ``last``, the word indexes at which the windows start.
    """
    line_words = min(LINE_WORDS, least_words)
    reach = least_words - line_words  # a line may start so far into a window

    def place(line: Column) -> Column:
        return line.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")

    def selected(lines: Column) -> Column:
        """The line with the least hash in each window: 32 bits of the hash, then the place, so the first of equals."""
        ranked = F.transform(lines, lambda line, at: F.shiftleft(line.bitwiseAND(F.lit((1 << 32) - 1)), PLACE_BITS) + at)
        least = _bound(ranked, lambda ranked: _over(ranked, reach + 1, F.least))
        return F.array_distinct(F.slice(least, F.lit(1), F.size(lines) - least_words + 1))

    def extended(hashes: Column, lines: Column, least: Column) -> Column:
        """The stretch of each selected line: from where it is the least in a window to where another one is."""

        def start(line: Column, number: Column) -> Column:
            before = F.get(least, number - 1)
            return F.when(number == 0, 0).when(line < before, place(line) - reach).otherwise(place(before) + 1)

        def row(line: Column, first: Column, following: Column) -> Column:
            last = F.coalesce(following - 1, F.size(hashes) - least_words)
            span = _stretch(hashes, first, last - first + least_words)
            return F.struct(F.get(lines, place(line)).alias("key"), span.alias("span"), first.alias("first"), last.alias("last"))

        return _bound(F.transform(least, start), lambda starts: F.transform(
            least, lambda line, number: row(line, F.get(starts, number), F.get(starts, number + 1))))

    def found(hashes: Column) -> Column:
        rows = _bound(_over(hashes, line_words, F.xxhash64), lambda lines: _bound(
            selected(lines), lambda least: extended(hashes, lines, least)))
        if not single_words:
            rows = F.filter(rows, lambda it: ~_one_word(hashes, it["first"], it["last"] - it["first"] + least_words))
        return F.when(F.size(hashes) >= least_words, rows)

    return docs.select(*KEY, F.inline(_bound(_hashes(F.col("text")), found)))


def _later(rows: DataFrame, names: list[str]) -> DataFrame:
    """The rows that are equal in ``names`` to a row at an earlier position."""
    place = F.struct(*KEY, "first")
    earliest = rows.groupBy(*names).agg(F.min(place).alias("source"), F.count("*").alias("n")).filter("n > 1").drop("n")
    earliest = save_step(earliest, "earliest-places")  # a join of two scans can split a common key over tasks
    return rows.join(earliest, names).filter(place != F.col("source")).drop("source")


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS, single_words: bool = False) -> DataFrame:
    """Runs of words that stand at an earlier position too: ``runs`` of first and last word per document."""
    texts = distinct_documents(docs)
    every = save_step(fingerprints(texts, least_words, single_words), "fingerprints")
    common = save_step(every.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "common-fingerprints")
    shared = save_step(every.join(common, "key", "left_semi"), "matches")
    whole = _later(shared, ["key", "span"]).select(*KEY, "first", (F.col("last") + least_words - 1).alias("last"))

    # The earliest copy of each stretch whose fingerprint also stands in other surroundings.
    place = F.struct(*KEY, "first", "last")
    variants = save_step(shared.groupBy("key", "span").agg(F.min(place).alias("place")), "span-variants")
    contested = save_step(variants.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"), "contested-keys")
    opened = variants.join(contested, "key", "left_semi").select("place.*")
    opened = opened.groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("opened"))

    def windows(hashes: Column) -> Column:
        starts = F.flatten(F.transform("opened", lambda it: F.sequence(it["first"], it["last"])))
        if not single_words:
            starts = F.filter(starts, lambda start: ~_one_word(hashes, start, least_words))
        return F.transform(starts, lambda start: F.struct(_stretch(hashes, start, least_words).alias("window"), start.alias("first")))

    single = texts.join(opened, KEY).select(*KEY, F.inline(_bound(_hashes(F.col("text")), windows)))
    partly = _later(save_step(single, "passage-windows"), ["window"]).select(
        *KEY, "first", (F.col("first") + least_words - 1).alias("last")
    )

    order = Window.partitionBy(*KEY).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        whole.union(partly).withColumn("fresh", F.when(F.col("first") <= reach + 1, 0).otherwise(1))
        .withColumn("island", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*KEY, "island")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return islands.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def _trimmed_to_sentences(words: Column, run: Column, least_words: int, loose_words: int) -> Column:
    """``run`` without up to ``loose_words`` words, at either end, of a neighbouring sentence that happen to agree as well."""

    def ends(at: Column) -> Column:
        """Whether a sentence or line ends with the word at this index."""
        return (at < 0) | (at >= F.size(words) - 1) | F.get(words, at).rlike(r"[.!?]\s*$|\n")

    def loose(spare: Column, ends_before: Callable[[int], Column]) -> Column:
        """The least number of words after whose removal a sentence ends there; 0 if there is none."""
        return F.coalesce(*[F.when((spare >= n) & ends_before(n), n) for n in range(loose_words + 1)], F.lit(0))

    first, last = run["first"], run["last"]
    spare = last - first + 1 - least_words
    after = loose(spare, lambda n: ends(last - n))
    before = loose(spare - after, lambda n: ends(first - 1 + n))
    return F.struct((first + before).alias("first"), (last - after).alias("last"))


def drop_repeated_lines(
    docs: DataFrame, least_words: int = LEAST_WORDS, single_words: bool = False, loose_words: int = LOOSE_WORDS
) -> DataFrame:
    """Delete later copies of passages of at least ``least_words`` words from ``text``.

    Returns ``docs`` with all its columns, the shortened ``text`` and, added,
    ``n_removed``: the number of words deleted (a column of that name is replaced).
    A document that only repeats earlier ones ends up with an empty text.  "Earlier"
    is by ``doc_id``, then by position.  Words end at white space.  One word repeated
    over and over is a passage only with ``single_words``.  Up to ``loose_words``
    words at an end of a passage stay if they belong to a neighbouring sentence
    that merely begins or ends alike; 0 removes every repeated word.  Rows that share both ``doc_id`` and text are one
    document and are treated alike; rows with a null ``doc_id`` or a null or empty
    text stay as they are and match nothing.  An empty table stays empty.
    """
    runs = repeated_runs(docs, least_words, single_words).select(
        F.col("doc_id").alias("_run_id"), F.col("content").alias("_run_content"), F.col("runs").alias("_runs")
    )
    rows = docs.drop("n_removed").withColumn("_content", F.xxhash64("text"))
    joined = rows.join(runs, (F.col("doc_id") == F.col("_run_id")) & (F.col("_content") == F.col("_run_content")), "left")
    body = F.ltrim(F.col("text"), F.lit(BLANKS))
    lead = F.regexp_extract("text", f"^[{BLANKS}]*", 0)

    def cut(words: Column, runs: Column) -> Column:
        """The stretches between the runs, joined."""
        starts = F.concat(F.array(F.lit(0)), F.transform(runs, lambda run: run["last"] + 1))
        ends = F.concat(F.transform(runs, lambda run: run["first"]), F.array(F.size(words)))
        kept = F.zip_with(starts, ends, lambda start, end: F.array_join(F.slice(words, start + 1, end - start), ""))
        return F.struct(
            F.concat(F.when(runs[0]["first"] > 0, lead).otherwise(""), F.array_join(kept, "")).alias("text"),
            F.aggregate(runs, F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1).alias("n_removed"),
        )

    # Each word with the white space after it; joined together they give the text again.
    outcome = _bound(F.split(body, f"(?<=[{BLANKS}])(?=[^{BLANKS}])"), lambda words: _bound(
        F.transform("_runs", lambda run: _trimmed_to_sentences(words, run, least_words, loose_words)), lambda runs: cut(words, runs)))
    result = joined.withColumn("_outcome", F.when(F.col("_runs").isNotNull(), outcome))
    return result.select(
        *[
            F.when(F.col("_runs").isNotNull(), F.col("_outcome.text")).otherwise(F.col("text")).alias("text")
            if name == "text"
            else F.col(f"`{name}`")
            for name in docs.drop("n_removed").columns
        ],
        F.coalesce("_outcome.n_removed", F.lit(0)).alias("n_removed"),
    )
