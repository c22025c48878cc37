"""Quality rules whose cutoffs keep false rejections below a stated risk.

Each rule rejects a document when a share (of symbols, capitals, repeated words
or repeated lines) exceeds a cutoff.  Cutoffs are chosen per stratum on labelled
documents.  A cutoff is usable if an exact binomial test shows that it rejects at
most ``RISK`` of the good documents; the tests of all strata, rules and cutoffs
share the error ``ERROR`` (Bonferroni), and the rules share the risk.  Each rule
takes its lowest usable cutoff; a stratum with too few labels has none, and then
rejects nothing beyond the fixed base rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsift.llm.steps import save_step

RISK = 0.02
ERROR = 0.05
CUTOFFS = [round(0.05 * step, 2) for step in range(1, 20)]
WINDOW = 5
SPACE = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\f\r"

# The count that each rule divides by another one.
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words that stand in a window of five words found more than once in the text.

    Each word is hashed once, and a window is hashed from the hashes of its words.
    """

    def windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(places, lambda at: F.xxhash64(*[F.get(hashes, at + step) for step in range(WINDOW)]))

    def repeated(ordered: Column) -> Column:
        def same(at: Column, step: int) -> Column:
            return F.coalesce(F.get(ordered, at)["hash"] == F.get(ordered, at + step)["hash"], F.lit(False))

        marked = F.filter(ordered, lambda window, at: same(at, -1) | same(at, 1))
        return F.sort_array(F.transform(marked, lambda window: window["at"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, at: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, at + 1) - start, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda hash_, at: F.struct(hash_.alias("hash"), at.alias("at")))
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, 0).otherwise(_bind(_bind(F.sort_array(placed), repeated), covered))

    found = _bind(_bind(F.transform(words, lambda word: F.xxhash64(word)), windows), count)
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts of every whole text: words, their characters, symbols, capitals, and repeated lines and words."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"{SPACE}+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    counted = docs.select(
        "doc_id",
        (F.col(stratum) if stratum in docs.columns else F.lit(None)).cast("string").alias("stratum"),
        (F.length(text) - without("[#*$%&|<>]")).alias("n_symbols"),
        (F.length(text) - without(r"\p{Lu}")).alias("n_capitals"),
        _bind(lines, lambda all_: F.struct(F.size(all_).alias("all"), F.size(F.array_distinct(all_)).alias("distinct"))).alias("lines"),
        _bind(words, lambda all_: F.struct(
            F.size(all_).alias("all"), F.length(F.array_join(all_, "")).alias("chars"), _repeat_words(all_).alias("repeated")
        )).alias("words"),
    )
    return counted.select(
        "doc_id",
        "stratum",
        F.col("words.all").cast("long").alias("n_words"),
        F.col("words.chars").cast("long").alias("word_chars"),
        *[F.col(name).cast("long").alias(name) for name in ("n_symbols", "n_capitals")],
        F.col("lines.all").cast("long").alias("n_lines"),
        (F.col("lines.all") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
    )


def _share(rule: str) -> Column:
    part, whole = SHARES[rule]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _at_most(hits: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most ``hits`` successes in ``trials``, summed in logarithms."""
    first = trials * math.log1p(-chance)
    odds = math.log(chance / (1 - chance))

    def add(state: Column, at: Column) -> Column:
        term = state["term"] + F.log((trials - at + 1) / at) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    summed = F.aggregate(F.sequence(F.lit(1).cast("long"), hits), F.struct(first.alias("term"), first.alias("total")), add)
    return F.exp(F.when(hits > 0, summed["total"]).otherwise(first))


def risk_controlled_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``stratum``, the lowest usable cutoff of each rule (null for none)."""
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    counts = [
        F.count_if(_share(rule) > cutoff).alias(f"{rule}_{at}") for rule in SHARES for at, cutoff in enumerate(CUTOFFS)
    ]
    held = measures.join(good, "doc_id").groupBy("stratum").agg(F.count("*").alias("n"), *counts)
    held = save_step(held, "cutoff-counts")
    chance = RISK / len(SHARES)
    tests = max(held.count(), 1) * len(SHARES) * len(CUTOFFS)
    rejected = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"{rule}_{at}").alias("hits"))
        for rule in SHARES for at, cutoff in enumerate(CUTOFFS)
    ])
    tried = held.select("stratum", "n", F.inline(rejected)).filter(F.col("hits") < F.col("n") * chance)
    usable = tried.filter(_at_most(F.col("hits"), F.col("n"), chance) <= ERROR / tests)
    lowest = [F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"{rule}_cutoff") for rule in SHARES]
    return usable.groupBy("stratum").agg(*lowest)


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measure every document of ``docs`` and decide which to keep.

    Returns one row per input row with the counts, ``base_failed`` (fewer than ten
    words, or over a fifth of the words in repeated windows) and ``kept``.  Null
    texts count as empty and fail; repeated rows are judged alike; a null
    ``doc_id`` is judged but never labelled; null strata form one stratum; an empty
    table or empty labels give no cutoffs.  ``labels`` has ``doc_id`` and
    ``quality`` (1: good).
    """
    measures = save_step(measure(docs, stratum), "quality-measures")
    cutoffs = save_step(risk_controlled_cutoffs(measures, labels), "quality-cutoffs").withColumnRenamed("stratum", "of")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = F.lit(False)
    for rule in SHARES:
        rejected = rejected | F.coalesce(_share(rule) > F.col(f"{rule}_cutoff"), F.lit(False))
    judged = measures.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
    return judged.select(*measures.columns, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))
