"""Loading the cleaned dataset into linked vendor, buyer and offer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.operators.numbering import number_rows
from bidsift.schemas import BUYER_FIELDS
from bidsift.sources.files import read_if_present
from bidsift.sources.store import new_run_id

VENDOR_COLUMNS = ["vendor_name"]


def _same(left: str, right: str, columns: list[str]) -> list:
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]


def extend_keys(spark: SparkSession, rows: DataFrame, columns: list[str], table: str, key: str, load: str) -> DataFrame:
    """Give every distinct combination of ``columns`` a key, and return the whole table of keys.

    Combinations that ``table`` already holds keep theirs; new ones are numbered after them.
    """
    values, known = rows.select(*columns).distinct(), read_if_present(spark, table)
    last = 0
    if known is not None:
        values = values.alias("v").join(known.alias("k"), _same("v", "k", columns), "left_anti")
        last = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new = number_rows(values, columns, "_number").select((F.col("_number") + last + 1).alias(key), *columns)
    new.write.parquet(f"{table}/load={load}")
    return spark.read.parquet(table).select(key, *columns)


def load_relational_tables(spark: SparkSession, cleaned: DataFrame, place: str) -> str:
    """Write ``vendors``, ``buyers`` and ``offers`` below ``place`` and return the path of the new offers.

    Offers hold one row per row of ``cleaned``, with ``vendor_key`` and ``buyer_key`` in place of
    the vendor's and the buyer's columns.  A row without a vendor name has no vendor key.
    Loading again adds new vendors and buyers and leaves earlier keys as they were; each
    load has its own offers.
    """
    load = new_run_id()
    named = cleaned.where("vendor_name is not null")
    vendors = extend_keys(spark, named, VENDOR_COLUMNS, f"{place}/vendors", "vendor_key", load)
    buyers = extend_keys(spark, cleaned, BUYER_FIELDS, f"{place}/buyers", "buyer_key", load)
    others = [c for c in cleaned.columns if c not in (*VENDOR_COLUMNS, *BUYER_FIELDS, "normalized_vendor_name")]
    offers = (
        cleaned.join(vendors, "vendor_name", "left").alias("o")
        .join(buyers.alias("b"), _same("o", "b", BUYER_FIELDS))
        .select("o.vendor_key", "b.buyer_key", *[f"o.{c}" for c in others])
    )
    path = f"{place}/offers/load={load}"
    offers.write.parquet(path)
    return path


def offers_with_names(spark: SparkSession, place: str, offers: str) -> DataFrame:
    """The offers at ``offers`` with their vendor's and buyer's columns looked up by key."""
    vendors = spark.read.parquet(f"{place}/vendors").drop("load")
    buyers = spark.read.parquet(f"{place}/buyers").drop("load")
    return spark.read.parquet(offers).join(vendors, "vendor_key", "left").join(buyers, "buyer_key").select(
        "bid_id", "row_pos", "vendor_key", "vendor_name", "vendor_rank", "vendor_price", "buyer_key", *BUYER_FIELDS
    )
