"""Screens of single awards: cheaper offers that lost, and prices per unit far from the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidsift.functions import text
from bidsift.operators.flags import PRICE_TOLERANCE

BUCKETS_PER_DOUBLING = 64  # steps into which prices are dealt to find their median


def passed_over_offers(rows: DataFrame) -> DataFrame:
    """Every offer cheaper than its bid's winner by more than 0.01, with what may say why it lost.

    ``rows`` are cleaned records.  The winner is the one named on the bid's first row.
    Repeated rows count once, and offers without a price drop out.
    """
    first = F.min(F.struct("row_pos", "winner_name", "winner_price")).alias("_first")
    winners = rows.groupBy("bid_id").agg(first).select("bid_id", "_first.winner_name", "_first.winner_price")
    offers = rows.select("bid_id", "row_pos", "vendor_name", "vendor_rank", "vendor_price", "status_flag", "remarks")
    cheaper = offers.join(winners, "bid_id").where(F.col("winner_price") > F.col("vendor_price") + PRICE_TOLERANCE)
    return cheaper.dropDuplicates(["bid_id", "row_pos"]).withColumn("saving", F.col("winner_price") - F.col("vendor_price"))


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``rows`` and the exact ``median`` of the positive ``value`` of each key.

    Values are first counted, then counted again in buckets on a scale of ratios.  The
    bucket counts tell where the middle lies, and only the values in that bucket are
    sorted.  So a key with a large share of all rows is not sorted in one task.
    """
    bucket = F.floor(F.log2(value) * BUCKETS_PER_DOUBLING).alias("bucket")
    values = rows.groupBy(key, bucket, value).agg(F.count("*").alias("n"))
    before = (Window.unboundedPreceding, -1)
    by_bucket = Window.partitionBy(key).orderBy("bucket").rowsBetween(*before)
    buckets = values.groupBy(key, "bucket").agg(F.sum("n").alias("in_bucket")).withColumns({
        "rows": F.sum("in_bucket").over(Window.partitionBy(key)),
        "earlier": F.coalesce(F.sum("in_bucket").over(by_bucket), F.lit(0)),
    })
    low, high = F.floor((F.col("rows") - 1) / 2), F.floor(F.col("rows") / 2)  # ranks of the middle one or two
    middle = buckets.where((F.col("earlier") <= high) & (F.col("earlier") + F.col("in_bucket") > low))
    by_value = Window.partitionBy(key, "bucket").orderBy(value).rowsBetween(*before)
    placed = values.join(middle, [key, "bucket"]).withColumn(
        "first", F.col("earlier") + F.coalesce(F.sum("n").over(by_value), F.lit(0))
    )

    def at(rank):
        return F.max(F.when((F.col("first") <= rank) & (F.col("first") + F.col("n") > rank), F.col(value)))

    return placed.groupBy(key, "rows").agg(((at(low) + at(high)) / 2).alias("median"))


def unit_price_comparison(records: DataFrame) -> DataFrame:
    """The price per unit of each award against the median of all awards of the same item.

    Item, quantity and winning price are those of the bid's first raw row.  Bids without a
    positive price and quantity count nowhere.  Items are compared whole, without regard
    to case and spacing.
    """
    first = F.min(F.struct("row_pos", "item_category", "quantity", "winner_price")).alias("_first")
    bids = records.groupBy("bid_id").agg(first).select(
        "bid_id",
        F.upper(text.normalize_text("_first.item_category")).alias("item"),
        text.parse_cleaned_price("_first.quantity").alias("quantity"),
        text.parse_cleaned_price("_first.winner_price").alias("price"),
    )
    priced = bids.where("price > 0 and quantity > 0").select("bid_id", "item", (F.col("price") / F.col("quantity")).alias("unit_price"))
    usual = exact_medians(priced, "item", "unit_price")
    return priced.join(usual, "item").select(
        "bid_id", "item", "unit_price", F.col("rows").alias("item_bids"), F.col("median").alias("median_unit_price"),
        (F.col("unit_price") / F.col("median")).alias("ratio"),
    )
