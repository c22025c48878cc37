"""Corpus jobs over stored tables, as functions of ``(spark, tables_dir)``.

``tables_dir`` holds ``documents``, ``labels``, ``embeddings`` and
``conversations`` as Parquet.  Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.llm import (
    best_fit,
    hard_negatives,
    licence_notices,
    near_duplicates,
    packing,
    periodic_runs,
    piece_encoding,
    quality_rules,
    repeated_lines,
    secret_ledger,
    steps,
    toxicity,
    vector_search,
)

END_ID = 2
FIRST_ID = 0
BASE_KINDS = ("assign", "access", "hex")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger: counts per kind and all spans."""
    ledger = steps.new_folder(spark, "secret-ledger")
    found = secret_ledger.scan_versions(_table(spark, tables_dir, "documents"), ledger, path="doc_id")
    spans = F.col("spans")

    def listed(part: Column) -> Column:
        return F.array_join(F.transform(part, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("path").alias("doc_id"),
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, learnt from the labels outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_model(docs, _table(spark, tables_dir, "labels"))
    return toxicity.score_documents(docs, model).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the SentencePiece ids and of the decoded text of every document."""
    return piece_encoding.digest_documents(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts of every document, and whether the document stands for it."""
    return near_duplicates.duplicate_groups(_table(spark, tables_dir, "documents"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier position holds."""
    return repeated_lines.drop_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_removed")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all other vectors."""
    rows = _table(spark, tables_dir, "embeddings")
    vectors = rows.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, and whether the base and the risk-controlled rules keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def licence_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, by paragraph, with its family."""
    docs = _table(spark, tables_dir, "documents")
    return licence_notices.find_licences(docs, licence_notices.fit_model(docs))


def whole_documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, cut only where longer than 2048 tokens, in as few sequences as best fit finds."""
    return best_fit.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), FIRST_ID)


def hard_negatives_of(rows: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of ``vec_id``, ``embedding``, ``label``, and for each of its positives."""
    vectors = rows.select("vec_id", "label", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives.mine(vectors, vectors.filter("vec_id % 100 = 0"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in every text, the longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.find_runs(docs).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
