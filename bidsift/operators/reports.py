"""Reports over vendor records, listings and buyers.

Every report aggregates in two levels where a key can be hot (a bid, a
vendor, a ministry): the inner level combines map-side, so the shuffle
carries per-key partial states rather than rows.  No report collects an
unbounded group: arrays hold only distinct values that are the report's own
output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidsift.functions import text
from bidsift.operators import flags, insights, merge

TOP_RANK = flags.TOP_RANK


def _rank_is(rank: str) -> Column:
    return F.coalesce(F.col("vendor_rank") == F.lit(rank), F.lit(False))


def bid_level_summary(cleaned: DataFrame) -> DataFrame:
    """One row per bid: bidders, lowest L1 and L2 prices, their gap, first row's winner and flag counts."""
    first = F.min_by(
        F.struct("item_category", "winner_name", "winner_price"), F.col("row_pos")
    )
    per_bid = cleaned.groupBy("bid_id").agg(
        F.count(F.lit(1)).alias("bidders"),
        F.min(F.when(_rank_is("L1"), F.col("vendor_price"))).alias("l1_price"),
        F.min(F.when(_rank_is("L2"), F.col("vendor_price"))).alias("l2_price"),
        first.alias("_first"),
        F.count_if(F.col("duplicate_vendor_flag")).alias("duplicate_rows"),
        F.count_if(F.col("anomaly_flag")).alias("anomalous_rows"),
        (~F.max(_rank_is(TOP_RANK))).alias("missing_l1"),
    )
    gap = F.when(
        F.col("l2_price") >= F.col("l1_price"), F.col("l2_price") - F.col("l1_price")
    )
    return per_bid.select(
        "bid_id",
        F.col("_first.item_category").alias("item_category"),
        "bidders",
        "l1_price",
        "l2_price",
        gap.alias("gap"),
        F.col("_first.winner_name").alias("winner_name"),
        F.col("_first.winner_price").alias("winner_price"),
        "duplicate_rows",
        "anomalous_rows",
        "missing_l1",
    )


def flagged_bids_report(cleaned: DataFrame) -> DataFrame:
    """Bids with an anomalous row: how many, and the distinct reasons that fired."""
    flagged = cleaned.where(F.col("anomaly_flag"))
    per_reason_set = flagged.groupBy("bid_id", "anomaly_reason").agg(F.count(F.lit(1)).alias("n"))
    per_bid = per_reason_set.groupBy("bid_id").agg(
        F.sum("n").cast("bigint").alias("anomalous_rows"),
        F.collect_set("anomaly_reason").alias("_reason_sets"),
    )
    reasons = F.array_sort(
        F.array_distinct(
            F.flatten(
                F.transform("_reason_sets", lambda r: F.split(r, flags.REASON_SEPARATOR, -1))
            )
        )
    )
    return per_bid.select("bid_id", "anomalous_rows", reasons.alias("reasons"))


def vendor_participation(cleaned: DataFrame) -> DataFrame:
    """Per cleaned vendor name: bids entered, offers made and offers ranked exactly L1."""
    per_pair = (
        cleaned.where(F.col("vendor_name").isNotNull())
        .groupBy("vendor_name", "bid_id")
        .agg(F.count(F.lit(1)).alias("offers"), F.count_if(_rank_is(TOP_RANK)).alias("l1"))
    )
    return per_pair.groupBy("vendor_name").agg(
        F.count(F.lit(1)).alias("bids"),
        F.sum("offers").cast("bigint").alias("offers"),
        F.sum("l1").cast("bigint").alias("l1_offers"),
    )


def ministry_competition(records: DataFrame) -> DataFrame:
    """Per ministry as stored: bids, vendor rows and rows per bid (unrounded)."""
    per_pair = records.groupBy("ministry", "bid_id").agg(F.count(F.lit(1)).alias("rows"))
    out = per_pair.groupBy("ministry").agg(
        F.count(F.lit(1)).alias("bids"), F.sum("rows").cast("bigint").alias("rows")
    )
    return out.withColumn("avg_bidders", F.col("rows") / F.col("bids"))


def duplicate_vendor_groups(records: DataFrame) -> DataFrame:
    """Each (bid, cleaned vendor name) with two or more rows, its raw spellings and positions.

    A null cleaned name forms its own group.  Groups of one row are dropped by their
    counts first, so arrays are only gathered for the repeated names.
    """
    named = records.select(
        "bid_id",
        text.clean_name("vendor_name").alias("clean"),
        F.col("vendor_name").alias("raw"),
        "row_pos",
    )
    repeated = named.groupBy("bid_id", "clean").agg(F.count(F.lit(1)).alias("n")).where("n > 1").alias("r")
    same = [F.col(f"n.{key}").eqNullSafe(F.col(f"r.{key}")) for key in ("bid_id", "clean")]
    groups = named.alias("n").join(repeated, same, "left_semi").groupBy("bid_id", "clean").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("raw")).alias("spellings"),
        F.array_sort(F.collect_set("row_pos")).alias("row_positions"),
    )
    return groups.select("bid_id", F.col("clean").alias("vendor_name"), "rows", "spellings", "row_positions")


def price_parse_differences(records: DataFrame) -> DataFrame:
    """Rows whose price text the extraction and cleaning parsers read differently."""
    both = records.select(
        "bid_id",
        "row_pos",
        "vendor_price",
        text.parse_extracted_price("vendor_price").alias("extraction_price"),
        text.parse_cleaned_price("vendor_price").alias("cleaning_price"),
    )
    return both.where(~F.col("extraction_price").eqNullSafe(F.col("cleaning_price")))


def validate_stored_winners(records: DataFrame) -> DataFrame:
    """Bids whose stored winner columns disagree with the recomputed winner.

    The expected winner is the smallest-row_pos row ranked exactly L1 (raw
    text).  Rows are compared null-safely; rows_checked counts the bid's rows
    and mismatched_rows those that differ.
    """
    top = F.when(
        _rank_is(TOP_RANK),
        F.struct(F.col("row_pos").alias("pos"), F.col("vendor_name").alias("name"), F.col("vendor_price").alias("price")),
    )
    expected = records.groupBy("bid_id").agg(F.min(top).alias("_w"))
    stored = records.groupBy("bid_id", "winner_name", "winner_price").agg(F.count(F.lit(1)).alias("n"))
    joined = stored.join(expected, "bid_id")
    differs = ~(
        F.col("winner_name").eqNullSafe(F.col("_w.name"))
        & F.col("winner_price").eqNullSafe(F.col("_w.price"))
    )
    per_bid = joined.groupBy("bid_id").agg(
        F.sum("n").cast("bigint").alias("rows_checked"),
        F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("bigint").alias("mismatched_rows"),
        F.min("_w.name").alias("expected_name"),
        F.min("_w.price").alias("expected_price"),
    )
    return per_bid.where(F.col("mismatched_rows") > 0)


def date_parse_failures(records: DataFrame) -> DataFrame:
    """End-date texts present but unreadable, grouped by their digit pattern."""
    trimmed = text.strip_ws("award_date")
    bad = records.select("bid_id", trimmed.alias("t")).where(
        (F.col("t") != "") & text.parse_end_date(F.col("t")).isNull()
    )
    return bad.groupBy(text.digit_pattern("t").alias("pattern")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("bid_id").alias("bids"),
        F.min("t").alias("example"),
    )


def listing_card_quality(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Per listing page: cards, and cards missing a bid number, link, items or end date."""
    counts = cards.groupBy("page_num").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("bid_id") == "").alias("no_bid_id"),
        F.count_if(F.col("result_page_url") == "").alias("no_result_url"),
        F.count_if(F.col("item_category") == "").alias("no_items"),
        F.count_if(F.col("award_date") == "").alias("no_end_date"),
    )
    out = pages.select("page_num").join(counts, "page_num", "left")
    zeros = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ["cards", "no_bid_id", "no_result_url", "no_items", "no_end_date"]}
    return out.withColumns(zeros)


def relisted_bids(listings: DataFrame) -> DataFrame:
    """Bids with two or more cards: how many, the first card and distinct result links."""
    per_bid = listings.groupBy("bid_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min(F.struct("page_num", "card_pos")).alias("_first"),
        F.countDistinct("result_page_url").alias("distinct_urls"),
    )
    return per_bid.where(F.col("listings") >= 2).select(
        "bid_id",
        "listings",
        F.col("_first.page_num").alias("first_page_num"),
        F.col("_first.card_pos").alias("first_card_pos"),
        "distinct_urls",
    )


def buyer_directory(buyers: DataFrame) -> DataFrame:
    """Distinct buyer field combinations with the number of result pages naming each."""
    fields = ["buyer_name", "address", "ministry", "department", "organisation", "office", "state"]
    return buyers.groupBy(*fields).agg(F.count(F.lit(1)).alias("pages"))


# --- approximate ----------------------------------------------------------------

# HyperLogLog++ relative standard deviation: 1% keeps estimates within 5% of
# the exact count with far more than 99% probability (5% is about 5 sigma).
DISTINCT_RSD = 0.01


def approx_distinct_bids(records: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct bids and distinct cleaned vendor names (HyperLogLog++)."""
    return records.agg(
        F.approx_count_distinct("bid_id", rsd).alias("bids"),
        F.approx_count_distinct(text.clean_name("vendor_name"), rsd).alias("vendors"),
    )


# Names that ``approx_top_k`` follows, and how many it is asked for before ranking.
TRACKED_WINNERS = 10_000
CANDIDATE_WINNERS = 1000


def approx_repeat_winners(cleaned: DataFrame, k: int = insights.TOP_K) -> DataFrame:
    """Approximate top winners by estimated wins, ties by name."""
    winners = cleaned.groupBy("bid_id").agg(F.min_by("winner_name", "row_pos").alias("name")).where("name is not null")
    counted = winners.agg(F.expr(f"approx_top_k(name, {CANDIDATE_WINNERS}, {TRACKED_WINNERS})").alias("top"))
    wins = counted.select(F.inline("top")).select(F.col("item").alias("name"), F.col("count").alias("wins"))
    return insights.top_k(wins, [F.desc("wins"), F.asc("name")], k).select("position", "name", "wins")


def buyer_winner_concentration(cleaned: DataFrame) -> DataFrame:
    """Per buyer (ministry, organisation): bids with a winner, distinct winners, the leading winner and its share.

    Each bid's buyer and winner come from its smallest-row_pos row.  The leading
    winner has the most wins at that buyer, ties going to the name in binary
    order; ``top_share`` is its wins over the buyer's bids with a winner.
    """
    first = cleaned.groupBy("bid_id").agg(
        F.min_by(F.struct("ministry", "organisation", "winner_name"), F.col("row_pos")).alias("f")
    )
    wins = (
        first.select("f.*")
        .where(F.col("winner_name").isNotNull())
        .groupBy("ministry", "organisation", "winner_name")
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    per_buyer = wins.groupBy("ministry", "organisation").agg(
        F.sum("wins").cast("bigint").alias("bids"),
        F.count(F.lit(1)).alias("winners"),
        F.min(F.struct((-F.col("wins")).alias("neg_wins"), F.col("winner_name").alias("name"))).alias("top"),
    )
    return per_buyer.select(
        "ministry",
        "organisation",
        "bids",
        "winners",
        F.col("top.name").alias("top_winner"),
        (-F.col("top.neg_wins")).alias("top_wins"),
        ((-F.col("top.neg_wins")) / F.col("bids")).alias("top_share"),
    )


# Rank accuracy of the premium quantiles: at most 1/10000 of a category's bids off.
PREMIUM_ACCURACY = 10_000


def award_premium_by_category(cleaned: DataFrame, accuracy: int = PREMIUM_ACCURACY) -> DataFrame:
    """Per item category: how far winning prices sit above the bid's lowest offer.

    Per bid (its smallest-row_pos row gives category and winner price; the lowest
    cleaned vendor price is over all rows), the premium is winner price over the
    lowest price minus one, for bids where both exist and the lowest is
    positive.  Reports bids, the median and 90th-percentile premium
    (``percentile_approx``, bounded memory per category) and the share of bids
    whose winner exceeds the lowest offer by more than the 0.01 tolerance.
    """
    per_bid = cleaned.groupBy("bid_id").agg(
        F.min_by(F.struct("item_category", "winner_price"), F.col("row_pos")).alias("f"),
        F.min("vendor_price").alias("lowest"),
    )
    bids = per_bid.select(
        F.col("f.item_category").alias("category"), F.col("f.winner_price").alias("winner_price"), "lowest"
    ).where(F.col("winner_price").isNotNull() & (F.col("lowest") > 0) & F.col("category").isNotNull())
    premium = F.col("winner_price") / F.col("lowest") - F.lit(1.0)
    above = F.col("winner_price") > F.col("lowest") + F.lit(flags.PRICE_TOLERANCE)
    return bids.groupBy("category").agg(
        F.count(F.lit(1)).alias("bids"),
        F.percentile_approx(premium, 0.5, accuracy).alias("median_premium"),
        F.percentile_approx(premium, 0.9, accuracy).alias("p90_premium"),
        (F.count_if(above) / F.count(F.lit(1))).alias("share_above_lowest"),
    )


def anomaly_trends(cleaned: DataFrame) -> DataFrame:
    """Competition and anomalies per month and ministry, per month, and overall.

    Rows are first reduced to one per month, ministry and bid, which combines
    map-side, so a large bid or month sends few rows on.  A bid counts once in
    every group it has rows in, and once in each total.
    """

    def has(*reasons: str) -> Column:
        return F.exists(F.split("anomaly_reason", flags.REASON_SEPARATOR), lambda reason: reason.isin(*reasons))

    nonpositive = [flags.REASON_NONPOSITIVE.format(col=c) for c in ("bid_value", "winner_price", "vendor_price")]
    rules = {
        "anomalous_bids": F.col("anomaly_flag"),
        "nonpositive_bids": has(*nonpositive),
        "winner_not_lowest_bids": has(flags.REASON_WINNER_NOT_LOWEST),
        "missing_l1_bids": has(flags.REASON_MISSING_L1),
    }
    month = F.trunc("award_date", "month").alias("month")
    per_bid = cleaned.groupBy(month, "ministry", "bid_id").agg(
        F.count("*").alias("rows"), *[F.max(rule).alias(name) for name, rule in rules.items()]
    )
    keys = [F.col(c) for c in ("month", "ministry", "bid_id")]
    levels = per_bid.groupingSets([keys, [keys[0], keys[2]], [keys[2]]], *keys).agg(
        F.grouping_id().alias("absent"), F.sum("rows").alias("rows"), *[F.max(name).alias(name) for name in rules]
    )
    # One bit per absent key: ministry is the second of three, month the first.
    level = F.when(F.col("absent") == 0, "ministry").when(F.col("absent") == 0b010, "month").otherwise("all")
    counted = levels.groupBy(level.alias("level"), "month", "ministry").agg(
        F.count("bid_id").alias("bids"),
        F.sum("rows").alias("rows"),
        *[F.count(F.when(F.col(name), F.col("bid_id"))).alias(name) for name in rules],
    )
    average = F.try_divide(F.col("rows"), F.col("bids")).alias("avg_bidders")
    return counted.select("level", "month", "ministry", "bids", "rows", average, *rules)


def result_revisions(fetches: DataFrame, refetches: DataFrame) -> DataFrame:
    """Fetches of a result page that show another winner or winning price than the fetch before.

    Both tables hold parsed pages (``extract.parse_result_pages``); of a fetch
    that both hold, the one in ``refetches`` counts.  Pages are reduced to their
    winner before anything is shuffled.
    """

    def winners(parsed: DataFrame, priority: int) -> DataFrame:
        top = F.filter("merged", lambda row: F.coalesce(row["vendor_rank"] == TOP_RANK, F.lit(False)))
        first = F.array_min(F.transform(top, lambda row: F.struct(row["row_pos"], row["vendor_name"], row["vendor_price"])))
        return merge.evaluation_arrays(parsed).select("url", "fetched_at", first.alias("first")).select(
            "url",
            "fetched_at",
            F.struct(
                F.lit(priority).alias("priority"),
                text.clean_name("first.vendor_name").alias("name"),
                F.col("first.vendor_price").alias("price"),
            ).alias("winner"),
        )

    every = winners(fetches, 0).union(winners(refetches, 1))
    single = every.groupBy("url", "fetched_at").agg(F.max("winner").alias("winner"))
    order = Window.partitionBy("url").orderBy("fetched_at")
    paired = single.withColumns(
        {"previous_fetched_at": F.lag("fetched_at").over(order), "previous": F.lag("winner").over(order)}
    )
    same = F.col("previous.name").eqNullSafe(F.col("winner.name")) & F.col("previous.price").eqNullSafe(F.col("winner.price"))
    return paired.where(F.col("previous_fetched_at").isNotNull() & ~same).select(
        "url",
        "fetched_at",
        "previous_fetched_at",
        F.col("previous.name").alias("old_winner"),
        F.col("previous.price").alias("old_price"),
        F.col("winner.name").alias("new_winner"),
        F.col("winner.price").alias("new_price"),
    )


def bid_run_outcomes(listings: DataFrame, stored: DataFrame, assembled: DataFrame, failed: DataFrame) -> DataFrame:
    """Per listed bid, what a resumed run does with it, and the vendor rows it has.

    ``assembled`` and ``failed`` are the new vendor records and the failures of
    the pending listings.  Each table is reduced to one row per bid first.
    """

    def per_bid(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bid_id").agg(F.count("*").alias(name))

    bids = per_bid(listings, "listings")
    for rows, name in ((stored, "stored"), (assembled, "assembled"), (failed, "failures")):
        bids = bids.join(per_bid(rows, name), "bid_id", "left")
    outcome = (
        F.when(F.col("stored").isNotNull(), "already processed")
        .when(F.col("assembled").isNotNull(), "extracted")
        .when(F.col("failures") == F.col("listings"), "failed")
        .otherwise("no evaluation data")
    )
    vendor_rows = F.coalesce("stored", "assembled", F.lit(0)).cast("long")
    return bids.select("bid_id", "listings", outcome.alias("outcome"), vendor_rows.alias("vendor_rows"))
