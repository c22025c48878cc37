"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` is what the stage
before it kept.  Its result is written as Parquet in the cluster's shared folder
and read again, so a lost executor never costs more than the stage it was in.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.llm import near_duplicates, packing, repeated_lines, secret_ledger, steps, toxicity

END_ID = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a model trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_model(docs, labels))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents of which nothing else remains."""
    shortened = repeated_lines.drop_repeated_lines(docs)
    rest = shortened.filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return _with_length(rest.select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return _with_length(secret_ledger.mask_secrets(docs, steps.new_folder(spark, "secret-ledger")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts and pack their tokens into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, where the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = steps.save_step(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
