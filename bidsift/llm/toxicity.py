"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is a bag of character n-grams.  Each n-gram has an embedding; a word's
embedding is their average, and a linear softmax turns it into a probability.
Embeddings and softmax are trained together, so a misspelling or an unseen word
form shares the n-gram vectors of the words it resembles.

Labels belong to documents, while a few words make a document toxic.  Training
therefore alternates between fitting the model and choosing, in each toxic
document, the words that carry its label.  A document scores by its worst word,
which no amount of clean text around it can dilute, and a logistic curve fitted
on documents kept out of the training turns that into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCS = 3000  # most labelled documents taken per label
GRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 19
DIMENSIONS = 8
ROUNDS = 3
STEPS = 25
RATE = 1.0
CAUTION = 3.0  # gradient an n-gram must gather before it learns at the full rate
CALIBRATION_SHARE = 0.2
CACHED_WORDS = 500_000
LIMIT = 30.0  # logits are kept within this range
THRESHOLD = 0.3

WORD = re.compile(r"[^\W\d_]\w+")  # numbers and single characters are not words
MIX = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``<word>`` for each word, as (word index, hash bucket) pairs."""
    codes = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    room = (np.cumsum(lengths)[owner] - np.arange(len(codes))).astype(np.int32)
    owners, buckets = [], []
    rolling = np.zeros(len(codes), np.uint64)
    for size in range(1, max(GRAM_SIZES) + 1):
        ahead = np.zeros(len(codes), np.uint64)
        ahead[: len(codes) - size + 1] = codes[size - 1:]
        rolling = (rolling ^ ahead) * MIX
        rolling ^= rolling >> np.uint64(29)
        if size in GRAM_SIZES:
            fits = room >= size
            owners.append(owner[fits])
            buckets.append((rolling[fits] * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(buckets)


def word_logits(words: list[str], gram_logits: np.ndarray, bias: float) -> np.ndarray:
    """The softmax logit of each word: the mean over its n-grams, plus the bias."""
    owner, bucket = subwords(words)
    counts = np.maximum(np.bincount(owner, minlength=len(words)), 1)
    return np.bincount(owner, gram_logits[bucket], len(words)) / counts + bias


@dataclass
class ToxicityModel:
    """``gram_logits`` holds each bucket's embedding times the difference of the softmax columns."""

    gram_logits: np.ndarray
    bias: float
    slope: float
    intercept: float

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.intercept, -LIMIT, LIMIT)))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -LIMIT, LIMIT)))


def train(documents: pa.ListArray, toxic: list[int], seed: int = 7) -> ToxicityModel:
    """Fit a model to documents given as lists of distinct words.

    With no documents of one label, the model gives every text the share of toxic
    labels seen (0 with none at all).
    """
    labels = np.asarray(toxic, bool)
    if labels.all() or not labels.any():
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-9, 1 - 1e-9))
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    sizes = pc.list_value_length(documents).to_numpy()
    words = documents.flatten().dictionary_encode()  # numbers in place of words, to spare the driver's memory
    flat, vocabulary = words.indices.to_numpy(), words.dictionary.to_pylist()
    doc_of = np.repeat(np.arange(len(documents)), sizes)
    kept_out = rng.random(len(documents)) < CALIBRATION_SHARE
    owner, bucket = subwords(vocabulary)
    share = 1 / np.maximum(np.bincount(owner, minlength=len(vocabulary)), 1)

    embeddings = rng.normal(0, 0.05, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, DIMENSIONS).astype(np.float32)  # toxic column minus clean column
    bias, seen = 0.0, np.full(1 << BUCKET_BITS, CAUTION)
    softmax_seen, bias_seen = np.full(DIMENSIONS, 1e-8), 1e-8

    fit = ~kept_out[doc_of]
    in_toxic = labels[doc_of]
    in_clean = np.bincount(flat[fit & ~in_toxic], minlength=len(vocabulary)) > 0
    carries = fit & in_toxic
    for _ in range(ROUNDS):
        positive = np.bincount(flat[carries], minlength=len(vocabulary)).astype(float)
        negative = np.bincount(flat[fit & ~carries], minlength=len(vocabulary)).astype(float)
        # Frequent words count more, but not in proportion; both labels weigh the same.
        weight = np.log1p(positive + negative) / np.maximum(positive + negative, 1)
        positive, negative = positive * weight, negative * weight
        positive, negative = positive / max(positive.sum(), 1e-9), negative / max(negative.sum(), 1e-9)
        for _ in range(STEPS):
            logits = np.bincount(owner, (embeddings @ softmax)[bucket], len(vocabulary)) * share + bias
            chance = _sigmoid(logits)
            slope = (negative * chance - positive * (1 - chance)) * len(vocabulary)
            pull = np.bincount(bucket, (slope * share)[owner], 1 << BUCKET_BITS)
            softmax_pull = pull @ embeddings / len(vocabulary)
            seen += pull**2
            step = (RATE * pull / np.sqrt(seen)).astype(np.float32)
            embeddings -= np.outer(step, softmax / max(float(np.linalg.norm(softmax)), 1e-9))
            softmax_seen += softmax_pull**2
            softmax -= (0.1 * RATE * softmax_pull / np.sqrt(softmax_seen)).astype(np.float32)
            bias_pull = slope.sum() / len(vocabulary)
            bias_seen += bias_pull**2
            bias -= RATE * bias_pull / np.sqrt(bias_seen)
        logits = np.bincount(owner, (embeddings @ softmax)[bucket], len(vocabulary)) * share + bias
        worst = _worst(logits[flat], sizes)
        # A word that clean documents use as well cannot be what makes one toxic.
        suspect = np.where(in_clean[flat] & fit, -LIMIT, logits[flat])
        top = _worst(suspect, sizes)[doc_of]
        carries = fit & in_toxic & (suspect > -LIMIT) & (suspect >= np.minimum(top, np.maximum(top - 2, 2)))

    gram_logits = (embeddings @ softmax).astype(np.float32)
    slope, intercept = _calibrate(worst[kept_out], labels[kept_out]) if kept_out.any() else (1.0, 0.0)
    return ToxicityModel(gram_logits, float(bias), slope, intercept)


def _worst(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The largest value of each document; the lowest possible one for a document without words."""
    worst = np.full(len(sizes), -LIMIT)
    filled = sizes > 0
    if filled.any():
        starts = (np.cumsum(sizes) - sizes)[filled]
        worst[filled] = np.clip(np.maximum.reduceat(values, starts), -LIMIT, LIMIT)
    return worst


def _calibrate(worst: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly penalised logistic curve, by Newton's method."""
    inputs = np.stack([worst, np.ones(len(worst))], 1)
    theta, penalty = np.array([1.0, 0.0]), np.diag([1e-2, 1e-2])
    for _ in range(50):
        chance = _sigmoid(inputs @ theta)
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty
        change = np.linalg.solve(curve, inputs.T @ (chance - labels) + penalty @ (theta - [1.0, 0.0]))
        theta = theta - np.clip(change, -1, 1)
    return max(float(theta[0]), 1e-3), float(theta[1])


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> DataFrame:
    """At most ``limit`` documents per label outside the held-out quarter, in hash order."""
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", "toxic").distinct()
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [usable.filter(F.col("toxic") == label).orderBy(*order).limit(limit) for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")


def fit_model(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> ToxicityModel:
    """Train on a bounded sample of labelled documents (``limit`` per label, whole texts)."""

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(set(words_of(text.as_py()))) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(words, pa.list_(pa.string()))],
                names=["doc_id", "toxic", "words"],
            )

    sample = labelled_sample(docs, labels, limit).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text"
    )
    table = sample.mapInArrow(distinct_words, "doc_id long, toxic int, words array<string>").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    words = table.column("words").combine_chunks()
    return train(words, table.column("toxic").to_pylist())


class Scorer:
    """Scores whole texts, remembering the words seen."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, float] = {}

    def score(self, texts: pa.Array) -> np.ndarray:
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        worst = np.empty(len(texts))
        for at, text in enumerate(texts):
            words = set(words_of(text.as_py()))
            new = [word for word in words if word not in known]
            if new:
                known.update(zip(new, word_logits(new, self.model.gram_logits, self.model.bias).tolist()))
            worst[at] = max(map(known.__getitem__, words), default=-LIMIT)
        return self.model.probability(np.clip(worst, -LIMIT, LIMIT))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) between 0 and 1.

    Returns ``doc_id`` and ``score``, one row per input row.  Null, empty and
    wordless texts get the lowest score of the model; repeated rows are scored
    each, a null ``doc_id`` stays null, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = pa.array(scorer.score(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with all its columns, without the rows whose ``text`` scores ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(scorer.score(batch.column("text")) < threshold))

    return docs.mapInArrow(clean, docs.schema)
