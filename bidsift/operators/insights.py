"""Competition statistics over vendor records.

All statistics first collapse rows to one row per bid (or per bid and
category) with partial aggregation, so the shuffles carry per-bid partial
states rather than rows, and a hot bid costs no more than any other.  The
final aggregates are single rows; the top-k lists are ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsift.operators import cleaning, flags

TOP_K = 5
_TWO_PLACES = 2


def _round2(c: Column) -> Column:
    """Round half to even at two decimals."""
    return F.bround(c, _TWO_PLACES)


def _rank_is(rank: str) -> Column:
    return F.coalesce(F.col("vendor_rank") == F.lit(rank), F.lit(False))


def per_bid_facts(df: DataFrame) -> DataFrame:
    """One row per bid: rows, lowest L1 and L2 prices, and the first row's winner."""
    aggs = [F.count(F.lit(1)).alias("bidders")]
    if {"vendor_rank", "vendor_price"} <= set(df.columns):
        aggs += [
            F.min(F.when(_rank_is("L1"), F.col("vendor_price"))).alias("l1_price"),
            F.min(F.when(_rank_is("L2"), F.col("vendor_price"))).alias("l2_price"),
        ]
    if {"winner_name", "row_pos"} <= set(df.columns):
        aggs.append(F.min_by("winner_name", "row_pos").alias("first_winner"))
    return df.groupBy("bid_id").agg(*aggs)


def bid_statistics(df: DataFrame) -> DataFrame:
    """Bids, vendor rows, average rows per bid and the share of bids with more than three.

    Counts every row, repeats included; averages are rounded half to even at two
    decimals; empty input gives zeros.
    """
    per_bid = df.groupBy("bid_id").agg(F.count(F.lit(1)).alias("bidders"))
    bids = F.count(F.lit(1))
    rows = F.coalesce(F.sum("bidders"), F.lit(0)).cast("bigint")
    return per_bid.agg(
        bids.alias("total_bids"),
        rows.alias("total_vendors"),
        F.coalesce(_round2(F.try_divide(rows, bids)), F.lit(0.0)).cast("double").alias("avg_bidders_per_bid"),
        F.coalesce(
            _round2(F.try_divide(F.count_if(F.col("bidders") > 3) * F.lit(100.0), bids)),
            F.lit(0.0),
        ).alias("bids_above_3_bidders_pct"),
    )


def l1_l2_gap(df: DataFrame) -> DataFrame:
    """Mean runner-up minus top price over bids that have both, with l2 >= l1.

    Prices are the lowest ones ranked exactly 'L1' and 'L2'.  0.0 when no bid counts.
    """
    per_bid = per_bid_facts(df.select("bid_id", "vendor_rank", "vendor_price"))
    gaps = per_bid.where(F.col("l2_price") >= F.col("l1_price")).select(
        (F.col("l2_price") - F.col("l1_price")).alias("gap")
    )
    return gaps.agg(
        F.coalesce(_round2(F.avg("gap")), F.lit(0.0)).alias("avg_l1_l2_gap"),
        F.count(F.lit(1)).alias("bids_counted"),
    )


def winner_counts(df: DataFrame) -> DataFrame:
    """Wins per (cleaned) winner name: each bid's smallest-row_pos row names its winner."""
    per_bid = df.groupBy("bid_id").agg(F.min_by("winner_name", "row_pos").alias("name"))
    return (
        per_bid.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("wins"))
    )


def top_k(df: DataFrame, order: list[Column], k: int = TOP_K) -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based ``position``.

    The limit runs as a per-partition top-k and a merge of at most ``k`` rows per
    partition, so the window that numbers them sees only ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def repeat_winners(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` vendors that won the most bids; ties go to the name in binary order."""
    ranked = top_k(winner_counts(df), [F.desc("wins"), F.asc("name")], k)
    return ranked.select("position", "name", "wins")


def category_competition(df: DataFrame, category: str | None = None) -> DataFrame:
    """Bids, rows and mean rows per bid for every item category (null categories drop out).

    Uses ``item_category``, else ``category``.  Values are compared exactly.
    """
    cat = category or ("item_category" if "item_category" in df.columns else "category")
    per_pair = (
        df.where(F.col(cat).isNotNull())
        .groupBy("bid_id", cat)
        .agg(F.count(F.lit(1)).alias("bidders"))
    )
    return per_pair.groupBy(F.col(cat).alias("category")).agg(
        F.count(F.lit(1)).alias("bids"),
        F.sum("bidders").cast("bigint").alias("rows"),
        F.avg("bidders").alias("avg_bidders"),
    )


def competitive_categories(df: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` categories with most rows per bid, ranked unrounded, then rounded."""
    ranked = top_k(category_competition(df), [F.desc("avg_bidders"), F.asc("category")], k)
    return ranked.select("position", "category", _round2(F.col("avg_bidders")).alias("avg_bidders"))


def anomaly_summary(df: DataFrame) -> DataFrame:
    """Rows flagged duplicate, rows flagged anomalous and rows without a usable price.

    A count whose column is absent is 0.
    """
    cols = set(df.columns)

    def count_if(present: bool, cond: Column) -> Column:
        return F.count_if(cond) if present else F.lit(0)

    return df.agg(
        count_if("duplicate_vendor_flag" in cols, F.col("duplicate_vendor_flag")).cast("bigint").alias("duplicate_vendors"),
        count_if("anomaly_flag" in cols, F.col("anomaly_flag")).cast("bigint").alias("anomalies_detected"),
        count_if("vendor_price" in cols, F.col("vendor_price").isNull()).cast("bigint").alias("malformed_prices"),
    )


def cleaning_report(df: DataFrame) -> DataFrame:
    """Rows, duplicate rows, anomalous rows and the null count of each price column."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("duplicate_vendor_flag")).alias("duplicate_rows"),
        F.count_if(F.col("anomaly_flag")).alias("anomalous_rows"),
        F.count_if(F.col("bid_value").isNull()).alias("null_bid_value"),
        F.count_if(F.col("winner_price").isNull()).alias("null_winner_price"),
        F.count_if(F.col("vendor_price").isNull()).alias("null_vendor_price"),
    )


def ranked_list(ranked: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Fold a top-k frame (with ``position``) into one ordered array of structs."""
    entries = F.array_sort(F.collect_list(F.struct("position", *fields)))
    return ranked.agg(
        F.transform(entries, lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name)
    )


def insights_summary(cleaned: DataFrame) -> DataFrame:
    """The ten-field summary of cleaned records, as one row.

    The two top-5 lists are arrays of structs in rank order (a map would not
    keep the order).
    """
    stats = bid_statistics(cleaned)
    gap = l1_l2_gap(cleaned).select("avg_l1_l2_gap")
    winners = ranked_list(repeat_winners(cleaned), ["name", "wins"], "top_repeat_winners")
    cats = ranked_list(
        competitive_categories(cleaned), ["category", "avg_bidders"], "most_competitive_categories"
    )
    quality = anomaly_summary(cleaned)
    return (
        stats.crossJoin(gap)
        .crossJoin(winners)
        .crossJoin(cats)
        .crossJoin(quality)
        .select(
            "total_bids",
            "total_vendors",
            "avg_bidders_per_bid",
            "bids_above_3_bidders_pct",
            "avg_l1_l2_gap",
            F.coalesce("top_repeat_winners", F.array().cast("array<struct<name:string,wins:bigint>>")).alias("top_repeat_winners"),
            F.coalesce(
                "most_competitive_categories",
                F.array().cast("array<struct<category:string,avg_bidders:double>>"),
            ).alias("most_competitive_categories"),
            "duplicate_vendors",
            "anomalies_detected",
            "malformed_prices",
        )
    )


# --- the summary from mergeable partial aggregates ------------------------------------
# One partial aggregate, combined within each part of the input, holds everything the
# summary needs, and parts merge by sums, minimums and maximums.  So runs and streams
# aggregate only their new records.  The summary computed this way equals
# insights_summary(clean_pipeline(records)) without joining bid facts back to the rows.

def summary_inputs(records: DataFrame) -> DataFrame:
    """Raw records reduced to the cleaned columns the summary needs, one row per record."""
    rows = (
        records.transform(cleaning.clean_vendor_names)
        .transform(cleaning.clean_prices)
        .transform(cleaning.fill_missing)
    )
    nonpositive = F.lit(False)
    for c in ("bid_value", "winner_price", "vendor_price"):
        nonpositive = nonpositive | F.coalesce(F.col(c) <= 0, F.lit(False))
    return rows.select(
        "bid_id",
        "item_category",
        "vendor_name",
        "vendor_rank",
        "vendor_price",
        "winner_name",
        "winner_price",
        "row_pos",
        nonpositive.alias("nonpositive"),
    )


def summary_partials(records: DataFrame) -> DataFrame:
    """Raw records, combined per bid, category, vendor name and winner price."""
    return summary_inputs(records).groupBy("bid_id", "item_category", "vendor_name", "winner_price", "nonpositive").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("vendor_price").alias("min_price"),
        F.max(_rank_is(flags.TOP_RANK)).alias("has_l1"),
        F.min(F.when(_rank_is("L1"), F.col("vendor_price"))).alias("l1_price"),
        F.min(F.when(_rank_is("L2"), F.col("vendor_price"))).alias("l2_price"),
        F.min(F.struct("row_pos", "winner_name")).alias("first_winner"),
        F.count_if(F.col("vendor_price").isNull()).alias("malformed"),
    )


def summary_rows(records: DataFrame) -> DataFrame:
    """Raw records as ``summary_partials`` that are not combined yet, one row per record.

    A bid seldom holds the same vendor twice, so combining would shuffle all records and
    leave nearly as many.  Tables of partials are written in this form.
    """
    price = F.col("vendor_price")
    return summary_inputs(records).select(
        "bid_id",
        "item_category",
        "vendor_name",
        "winner_price",
        "nonpositive",
        F.lit(1).cast("bigint").alias("rows"),
        price.alias("min_price"),
        _rank_is(flags.TOP_RANK).alias("has_l1"),
        F.when(_rank_is("L1"), price).alias("l1_price"),
        F.when(_rank_is("L2"), price).alias("l2_price"),
        F.struct("row_pos", "winner_name").alias("first_winner"),
        price.isNull().cast("bigint").alias("malformed"),
    )


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """The ten-field insights summary from the ``summary_partials`` of all parts, put together."""
    bids = partials.groupBy("bid_id").agg(
        F.sum("rows").alias("bidders"),
        F.min("min_price").alias("min_price"),
        F.max("has_l1").alias("has_l1"),
        F.min("l1_price").alias("l1_price"),
        F.min("l2_price").alias("l2_price"),
        F.min("first_winner").alias("first_winner"),
        F.sum("malformed").alias("malformed"),
    )
    n_bids, n_rows = F.count(F.lit(1)), F.coalesce(F.sum("bidders"), F.lit(0)).cast("bigint")
    gap = F.when(F.col("l2_price") >= F.col("l1_price"), F.col("l2_price") - F.col("l1_price"))
    totals = bids.agg(
        n_bids.alias("total_bids"),
        n_rows.alias("total_vendors"),
        F.coalesce(_round2(F.try_divide(n_rows, n_bids)), F.lit(0.0)).cast("double").alias("avg_bidders_per_bid"),
        F.coalesce(
            _round2(F.try_divide(F.count_if(F.col("bidders") > 3) * F.lit(100.0), n_bids)), F.lit(0.0)
        ).alias("bids_above_3_bidders_pct"),
        F.coalesce(_round2(F.avg(gap)), F.lit(0.0)).alias("avg_l1_l2_gap"),
        F.coalesce(F.sum("malformed"), F.lit(0)).cast("bigint").alias("malformed_prices"),
    )
    wins = (
        bids.select(F.col("first_winner.winner_name").alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    winners = ranked_list(
        top_k(wins, [F.desc("wins"), F.asc("name")]), ["name", "wins"], "top_repeat_winners"
    )
    per_pair = (
        partials.where(F.col("item_category").isNotNull())
        .groupBy("bid_id", "item_category")
        .agg(F.sum("rows").alias("bidders"))
    )
    cats = per_pair.groupBy(F.col("item_category").alias("category")).agg(F.avg("bidders").alias("avg_bidders"))
    top_cats = top_k(cats, [F.desc("avg_bidders"), F.asc("category")]).select(
        "position", "category", _round2(F.col("avg_bidders")).alias("avg_bidders")
    )
    categories = ranked_list(top_cats, ["category", "avg_bidders"], "most_competitive_categories")
    names = partials.groupBy("bid_id", "vendor_name").agg(F.sum("rows").alias("rows"))
    duplicates = names.agg(
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), F.lit(0)).cast("bigint").alias("duplicate_vendors")
    )
    # Rows alike in what the anomaly rules look at are judged together.
    priced = partials.groupBy("bid_id", "winner_price", "nonpositive").agg(F.sum("rows").alias("rows"))
    judged = priced.join(bids.select("bid_id", "min_price", "has_l1"), "bid_id")
    anomalous = (
        ~F.coalesce(F.col("has_l1"), F.lit(False))
        | F.col("nonpositive")
        | F.coalesce(F.col("winner_price") > F.col("min_price") + F.lit(flags.PRICE_TOLERANCE), F.lit(False))
    )
    anomalies = judged.agg(
        F.coalesce(F.sum(F.when(anomalous, F.col("rows"))), F.lit(0)).cast("bigint").alias("anomalies_detected")
    )
    return (
        totals.crossJoin(winners)
        .crossJoin(categories)
        .crossJoin(duplicates)
        .crossJoin(anomalies)
        .select(
            "total_bids",
            "total_vendors",
            "avg_bidders_per_bid",
            "bids_above_3_bidders_pct",
            "avg_l1_l2_gap",
            F.coalesce("top_repeat_winners", F.array().cast("array<struct<name:string,wins:bigint>>")).alias(
                "top_repeat_winners"
            ),
            F.coalesce(
                "most_competitive_categories", F.array().cast("array<struct<category:string,avg_bidders:double>>")
            ).alias("most_competitive_categories"),
            "duplicate_vendors",
            "anomalies_detected",
            "malformed_prices",
        )
    )


def insights_summary_of_records(records: DataFrame) -> DataFrame:
    """The ten-field summary straight from raw records, through the partial aggregate."""
    return summary_from_partials(summary_partials(records))
