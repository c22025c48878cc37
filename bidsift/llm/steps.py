"""Intermediate tables of the text-corpus jobs, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bidsift.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{checkpoint_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


def save_step(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return a scan of it, so that later steps survive lost executors."""
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
