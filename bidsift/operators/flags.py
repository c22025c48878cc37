"""Per-bid rules: the winner, duplicate vendors and the anomaly rules.

Every rule needs a fact about the whole bid (its lowest price, whether it has
an L1 row, how often a name occurs).  One bid may hold a large share of all
rows, so the facts are computed with grouped aggregates, which combine
map-side before the shuffle, and joined back to the rows.  A window
partitioned by bid would instead send a hot bid's rows to a single task.  The
join-back is a shuffled join whose skewed partitions AQE splits at runtime, or
a broadcast when AQE measures the fact side to be small.  Tables that can be read
several times use windows for all but their large bids (``attach_stored_bid_context``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Anomaly reasons, in the order they are joined.
REASON_NONPOSITIVE = "Negative/Zero {col}"
REASON_WINNER_NOT_LOWEST = "Winner price > minimum vendor price"
REASON_MISSING_L1 = "Missing L1 vendor in bid"
REASON_SEPARATOR = "; "
# Tolerance for "winner price above the lowest offer".
PRICE_TOLERANCE = 0.01
# The one rank that marks a winner; compared exactly.
TOP_RANK = "L1"

# Rows from which on a bid is too large to be gathered in one task.
LARGE_BID = 10_000

_ROWS = "_group_rows"
_FLOOR = "_bid_min_price"
_HAS_L1 = "_bid_has_l1"


def _is_top(rank: Column) -> Column:
    return F.coalesce(rank == F.lit(TOP_RANK), F.lit(False))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    """Left join on ``keys`` treating nulls as equal, keeping ``extra`` from ``right``."""
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    return lhs.join(rhs, cond, "left").select("_l.*", *[F.col(f"_r.{c}") for c in extra])


def attach_bid_context(
    df: DataFrame,
    duplicates: bool = True,
    price_floor: bool = True,
    l1: bool = True,
) -> DataFrame:
    """Add private columns with the bid facts the rules need.

    ``_group_rows``: rows sharing the bid and vendor name (nulls equal);
    ``_bid_min_price``: the bid's lowest vendor_price; ``_bid_has_l1``: whether
    any row of the bid is ranked exactly L1.  Facts are aggregated per
    (bid, name) with map-side combining, rolled up per bid from that small
    result, and joined back to the rows once, on (bid, name).
    """
    facts: dict[str, tuple[Column, Column]] = {}
    if price_floor:
        facts[_FLOOR] = (F.min("vendor_price"), F.min(_FLOOR))
    if l1:
        facts[_HAS_L1] = (F.max(_is_top(F.col("vendor_rank"))), F.max(_HAS_L1))
    first = [agg.alias(name) for name, (agg, _) in facts.items()]
    if not duplicates:
        if not facts:
            return df
        per_bid = df.groupBy("bid_id").agg(*first)
        return _null_safe_join(df, per_bid, ["bid_id"], list(facts))
    per_name = df.groupBy("bid_id", "vendor_name").agg(F.count(F.lit(1)).alias(_ROWS), *first)
    if facts:
        rolled = [agg.alias(name) for name, (_, agg) in facts.items()]
        per_bid = per_name.groupBy("bid_id").agg(*rolled)
        per_name = _null_safe_join(
            per_name.select("bid_id", "vendor_name", _ROWS), per_bid, ["bid_id"], list(facts)
        )
    return _null_safe_join(df, per_name, ["bid_id", "vendor_name"], [_ROWS, *facts])


def attach_stored_bid_context(df: DataFrame) -> DataFrame:
    """``attach_bid_context`` with all facts, for a stored table, which is read several times.

    Rows of a bid go to one task together and take its facts from windows there.  They
    repeat most of their text, so they pack far better than rows dealt by bid and name, in
    the shuffle and in what is written afterwards.  Bids of more than ``LARGE_BID`` rows are
    few, and get their facts joined back.
    """
    large = df.groupBy("bid_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LARGE_BID)
    large = F.broadcast(large.select(F.col("bid_id").alias("_large")))
    is_large = F.col("bid_id").eqNullSafe(F.col("_large"))
    bid = Window.partitionBy("bid_id")
    usual = df.join(large, is_large, "left_anti").repartition("bid_id").sortWithinPartitions("bid_id", "vendor_name")
    usual = usual.withColumns(
        {_FLOOR: F.min("vendor_price").over(bid), _HAS_L1: F.max(_is_top(F.col("vendor_rank"))).over(bid)}
    ).withColumn(_ROWS, F.count(F.lit(1)).over(Window.partitionBy("bid_id", "vendor_name")))
    return usual.unionByName(attach_bid_context(df.join(large, is_large, "left_semi")))


def drop_bid_context(df: DataFrame) -> DataFrame:
    return df.drop(_ROWS, _FLOOR, _HAS_L1)


def attach_winner(records: DataFrame) -> DataFrame:
    """Copy each bid's winner onto every row of the bid.

    The winner is the row with the smallest ``row_pos`` ranked exactly 'L1'
    ('l1', 'L-1' and ' L1' are not L1).  ``winner_name`` and ``winner_price``
    are that row's vendor name and price, even when null; both are null when
    the bid has no such row.  Existing winner columns are replaced.
    """
    top = F.when(
        _is_top(F.col("vendor_rank")),
        F.struct(
            F.col("row_pos").alias("pos"),
            F.col("vendor_name").alias("name"),
            F.col("vendor_price").alias("price"),
        ),
    )
    winners = records.groupBy("bid_id").agg(F.min(top).alias("_winner"))
    base = records.drop("winner_name", "winner_price")
    joined = _null_safe_join(base, winners, ["bid_id"], ["_winner"])
    return joined.withColumns(
        {"winner_name": F.col("_winner.name"), "winner_price": F.col("_winner.price")}
    ).drop("_winner")


def _nonpositive_reasons(df: DataFrame) -> list[Column]:
    return [
        F.when(F.col(c) <= 0, F.lit(REASON_NONPOSITIVE.format(col=c)))
        for c in ("bid_value", "winner_price", "vendor_price")
        if c in df.columns
    ]


def _winner_reason() -> Column:
    over = F.col("winner_price") > F.col(_FLOOR) + F.lit(PRICE_TOLERANCE)
    return F.when(F.coalesce(over, F.lit(False)), F.lit(REASON_WINNER_NOT_LOWEST))


def _missing_l1_reason() -> Column:
    return F.when(~F.coalesce(F.col(_HAS_L1), F.lit(False)), F.lit(REASON_MISSING_L1))


def _flag_from(reasons: list[Column], flag: str, reason: str) -> dict[str, Column]:
    joined = F.concat_ws(REASON_SEPARATOR, *reasons) if reasons else F.lit("")
    return {reason: joined, flag: joined != F.lit("")}


def flag_duplicates(df: DataFrame) -> DataFrame:
    """Flag every row whose bid holds the same (cleaned) vendor name more than once.

    Null names count as equal.  All rows of such a group are flagged and none is
    removed.  Without ``bid_id`` or ``vendor_name`` the flag is false everywhere.
    """
    if not {"bid_id", "vendor_name"} <= set(df.columns):
        return df.withColumn("duplicate_vendor_flag", F.lit(False))
    ctx = attach_bid_context(df, duplicates=True, price_floor=False, l1=False)
    return drop_bid_context(
        ctx.withColumn("duplicate_vendor_flag", F.coalesce(F.col(_ROWS) > 1, F.lit(False)))
    )


def flag_nonpositive_prices(df: DataFrame, flag: str = "flag", reason: str = "reason") -> DataFrame:
    """Flag rows whose bid value, winner price or vendor price is zero or negative."""
    return df.withColumns(_flag_from(_nonpositive_reasons(df), flag, reason))


def flag_winner_not_lowest(df: DataFrame, flag: str = "flag", reason: str = "reason") -> DataFrame:
    """Flag bids whose winner price exceeds the bid's lowest vendor price by more than 0.01."""
    ctx = attach_bid_context(df, duplicates=False, price_floor=True, l1=False)
    return drop_bid_context(ctx.withColumns(_flag_from([_winner_reason()], flag, reason)))


def flag_missing_l1(df: DataFrame, flag: str = "flag", reason: str = "reason") -> DataFrame:
    """Flag every row of a bid in which no row is ranked exactly 'L1'."""
    ctx = attach_bid_context(df, duplicates=False, price_floor=False, l1=True)
    return drop_bid_context(ctx.withColumns(_flag_from([_missing_l1_reason()], flag, reason)))


def anomaly_columns(df: DataFrame) -> dict[str, Column]:
    """``anomaly_flag`` and ``anomaly_reason`` over a frame that carries the bid context.

    Reasons are joined in rule order; a rule whose columns are absent is skipped.
    """
    cols = set(df.columns)
    reasons = _nonpositive_reasons(df)
    if {"bid_id", "winner_price", "vendor_price"} <= cols:
        reasons.append(_winner_reason())
    if {"bid_id", "vendor_rank"} <= cols:
        reasons.append(_missing_l1_reason())
    return _flag_from(reasons, "anomaly_flag", "anomaly_reason")


def detect_anomalies(df: DataFrame) -> DataFrame:
    """Combine the price, winner and missing-L1 rules into one flag and reason per row."""
    cols = set(df.columns)
    ctx = attach_bid_context(
        df,
        duplicates=False,
        price_floor={"bid_id", "winner_price", "vendor_price"} <= cols,
        l1={"bid_id", "vendor_rank"} <= cols,
    )
    return drop_bid_context(ctx.withColumns(anomaly_columns(ctx)))
