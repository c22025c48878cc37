"""Screening for vendors that keep meeting in the same bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidsift.operators import cleaning

MIN_BIDS = 3
PART_VENDORS = 1000  # vendors of one bid that a task pairs with the bid's others


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bid_members(records: DataFrame, work: str, min_bids: int = MIN_BIDS) -> DataFrame:
    """Who took part in which bid: ``bid_id``, ``vendor``, ``size`` of the bid and whether the vendor ``won`` it.

    Only vendors with at least ``min_bids`` bids, and bids with at least two such vendors.
    """
    rows = cleaning.clean_vendor_names(records)
    first = F.min(F.struct("row_pos", "winner_name")).alias("first")
    entries = _written(rows.groupBy("bid_id", F.col("vendor_name").alias("vendor")).agg(first), f"{work}/entries")
    winners = entries.groupBy("bid_id").agg(F.min("first").alias("_first"))
    named = entries.where("vendor is not null").select("bid_id", "vendor")
    often = named.groupBy("vendor").count().where(F.col("count") >= min_bids).select("vendor")
    kept = _written(named.join(often, "vendor", "left_semi"), f"{work}/frequent_vendors")
    sizes = kept.groupBy("bid_id").agg(F.count("*").alias("size")).where("size > 1").join(winners, "bid_id")
    won = F.coalesce(F.col("_first.winner_name") == F.col("vendor"), F.lit(False)).cast("long")
    return kept.join(sizes, "bid_id").select("bid_id", "vendor", "size", won.alias("won"))


def repeat_cobidders(records: DataFrame, work: str, min_bids: int = MIN_BIDS) -> DataFrame:
    """Pairs of vendors that take part together in at least ``min_bids`` bids, and how many of these each won.

    Two vendors that share so many bids share one that is not among the ``min_bids - 1``
    largest bids of either.  So pairs are only formed within the smaller bids of each
    vendor, and the few largest are looked up for the pairs found there.  A bid with very
    many vendors is therefore counted in full, but not taken apart into all its pairs.

    Names are cleaned first; rows without a name drop out; repeated rows change nothing.
    Returns ``vendor_a`` (before ``vendor_b`` in binary order), ``vendor_b``,
    ``shared_bids``, ``a_wins``, ``b_wins``.  Intermediate tables go below ``work``.
    """
    members = _written(bid_members(records, work, min_bids), f"{work}/members")
    by_size = Window.partitionBy("vendor").orderBy(F.desc("size"), F.desc("bid_id"))
    largest = members.withColumn("place", F.row_number().over(by_size)).where(F.col("place") < min_bids)
    largest = _written(largest.select("bid_id", "vendor", "won"), f"{work}/largest_bids")
    smaller = members.join(largest, ["bid_id", "vendor"], "left_anti")

    # Each vendor of a large bid stands in one part of it, and meets the others there.
    parts = F.ceil(F.col("size") / PART_VENDORS)
    left = smaller.select(
        "bid_id", F.col("vendor").alias("vendor_a"), F.col("won").alias("a_won"),
        F.pmod(F.xxhash64("vendor"), parts).alias("part"),
    )
    right = smaller.select(
        "bid_id", F.col("vendor").alias("vendor_b"), F.col("won").alias("b_won"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
    )
    met = left.join(right, ["bid_id", "part"]).where("vendor_a < vendor_b")

    def counted(shared: DataFrame) -> DataFrame:
        return shared.groupBy("vendor_a", "vendor_b").agg(
            F.count("*").alias("shared_bids"), F.sum("a_won").alias("a_wins"), F.sum("b_won").alias("b_wins")
        )

    found = _written(counted(met), f"{work}/pairs_in_smaller_bids")
    pairs = found.select("vendor_a", "vendor_b")

    def of(rows: DataFrame, side: str) -> DataFrame:
        return rows.select("bid_id", F.col("vendor").alias(f"vendor_{side}"), F.col("won").alias(f"{side}_won"))

    in_largest_of_a = pairs.join(of(largest, "a"), "vendor_a").join(of(members, "b"), ["bid_id", "vendor_b"])
    in_largest_of_b = pairs.join(of(largest, "b"), "vendor_b").join(of(smaller, "a"), ["bid_id", "vendor_a"])
    total = found.unionByName(counted(in_largest_of_a.unionByName(in_largest_of_b)))
    summed = total.groupBy("vendor_a", "vendor_b").agg(*[F.sum(c).alias(c) for c in ("shared_bids", "a_wins", "b_wins")])
    return summed.where(F.col("shared_bids") >= min_bids)
