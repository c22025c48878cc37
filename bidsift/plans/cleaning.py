"""The record-cleaning pipeline: names, statuses, prices, dates, defaults, then flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsift.operators import cleaning, flags
from bidsift.schemas import CLEANED_COLUMNS


def clean_rows(records: DataFrame) -> DataFrame:
    """The rules that need one row only: names, statuses, prices, dates and defaults."""
    return (
        records.transform(cleaning.clean_vendor_names)
        .transform(cleaning.normalize_status)
        .transform(cleaning.clean_prices)
        .transform(cleaning.standardize_dates)
        .transform(cleaning.fill_missing)
    )


def clean_pipeline(records: DataFrame) -> DataFrame:
    """Clean vendor records and flag duplicate vendors and anomalous bids: row rules, then flags."""
    return flag_rows(clean_rows(records))


def flag_stored_rows(df: DataFrame) -> DataFrame:
    """``flag_rows`` for a stored table with all columns that the flags look at; shuffles far less."""
    return _with_flags(df, flags.attach_stored_bid_context(df))


def flag_rows(df: DataFrame) -> DataFrame:
    """Flag duplicate vendors and anomalous bids in row-cleaned records.

    One output row per input row, repeats kept.  The row-level rewrites run in
    one projection; the bid-level facts come from pre-aggregated per-(bid, name)
    and per-bid results (see ``flags.attach_bid_context``), joined back to the
    rows in one shuffled join.
    Columns are returned in export order; extra input columns follow.
    """
    cols = set(df.columns)
    has_names = {"bid_id", "vendor_name"} <= cols
    ctx = flags.attach_bid_context(
        df,
        duplicates=has_names,
        price_floor={"bid_id", "winner_price", "vendor_price"} <= cols,
        l1={"bid_id", "vendor_rank"} <= cols,
    )
    return _with_flags(df, ctx)


def _with_flags(df: DataFrame, ctx: DataFrame) -> DataFrame:
    """The flags of ``df``, whose bid facts ``ctx`` carries."""
    has_names = {"bid_id", "vendor_name"} <= set(df.columns)
    dup = F.coalesce(F.col("_group_rows") > 1, F.lit(False)) if has_names else F.lit(False)
    out = ctx.withColumn("duplicate_vendor_flag", dup).withColumns(flags.anomaly_columns(ctx))
    out = flags.drop_bid_context(out)
    ordered = [c for c in CLEANED_COLUMNS if c in out.columns]
    rest = [c for c in out.columns if c not in set(ordered)]
    return out.select(*ordered, *rest)
