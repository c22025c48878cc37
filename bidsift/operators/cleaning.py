"""Row-level cleaning projections.

Each operator rewrites whole columns and skips columns the frame does not
have, so that partial record sets can be cleaned too.  None of them shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidsift.functions import text

NAME_COLUMNS = ("vendor_name", "winner_name")
PRICE_COLUMNS = ("bid_value", "winner_price", "vendor_price")
DATE_COLUMNS = ("award_date", "bid_end_date")
TEXT_COLUMNS = (
    "bid_id",
    "item_category",
    "buyer_name",
    "quantity",
    "address",
    "ministry",
    "department",
    "organisation",
    "office",
    "state",
)


def _present(df: DataFrame, cols: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def normalize_text(df: DataFrame, cols: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Collapse white-space runs to one space and trim; null becomes ''."""
    return df.withColumns({c: text.normalize_text(c) for c in _present(df, cols)})


def clean_vendor_names(df: DataFrame, cols: Iterable[str] = NAME_COLUMNS) -> DataFrame:
    """Collapse, trim and upper-case names; 'NAN', 'NONE' and '' become null.

    Adds ``normalized_vendor_name`` as a copy of the cleaned ``vendor_name``.
    Suffixes such as 'UNDER PMA' are kept: they are part of the printed name.
    """
    out = df.withColumns({c: text.clean_name(c) for c in _present(df, cols)})
    if "vendor_name" in out.columns:
        out = out.withColumn("normalized_vendor_name", F.col("vendor_name"))
    return out


def normalize_status(df: DataFrame, col: str = "status_flag") -> DataFrame:
    """Trim and title-case qualification statuses ('not-qualified' -> 'Not-Qualified')."""
    if col not in df.columns:
        return df
    return df.withColumn(col, text.title_status(col))


def parse_price_cells(df: DataFrame, col: str = "vendor_price", out: str = "price") -> DataFrame:
    """Parse price cell text the way evaluation-table extraction does, into ``out``."""
    return df.withColumn(out, text.parse_extracted_price(col))


def clean_prices(df: DataFrame, cols: Iterable[str] = PRICE_COLUMNS) -> DataFrame:
    """Turn price text into doubles; columns that are already numeric stay as they are."""
    types = dict(df.dtypes)
    rewrites = {}
    for c in _present(df, cols):
        if types[c] == "string":
            rewrites[c] = text.parse_cleaned_price(c)
        else:
            rewrites[c] = F.col(c).cast(T.DoubleType())
    return df.withColumns(rewrites)


def standardize_dates(df: DataFrame, cols: Iterable[str] = DATE_COLUMNS) -> DataFrame:
    """Parse end-date text day first into ``timestamp_ntz``; other forms become null."""
    types = dict(df.dtypes)
    rewrites = {}
    for c in _present(df, cols):
        if types[c] == "string":
            rewrites[c] = text.parse_end_date(c)
        else:
            rewrites[c] = F.col(c).cast(T.TimestampNTZType())
    return df.withColumns(rewrites)


def fill_missing(df: DataFrame) -> DataFrame:
    """Null remarks become '' and null ranks 'Unknown'; other values stay exactly as they are."""
    fills = {}
    if "remarks" in df.columns:
        fills["remarks"] = ""
    if "vendor_rank" in df.columns:
        fills["vendor_rank"] = "Unknown"
    return df.fillna(fills) if fills else df
