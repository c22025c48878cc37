"""Declared schemas of the stored tables and of the operators' outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S = T.StringType()

LISTING_PAGES = T.StructType(
    [
        T.StructField("url", S),
        T.StructField("page_num", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", S),
    ]
)

RESULT_PAGES = T.StructType(
    [
        T.StructField("url", S),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", S),
    ]
)

# The seven listing fields, in the order of the listings file.
LISTING_FIELDS = [
    "bid_id",
    "item_category",
    "buyer_name",
    "quantity",
    "bid_value",
    "award_date",
    "result_page_url",
]

LISTINGS = T.StructType(
    [T.StructField("page_num", T.LongType()), T.StructField("card_pos", T.IntegerType())]
    + [T.StructField(c, S) for c in LISTING_FIELDS]
)

BUYER_FIELDS = [
    "buyer_name",
    "address",
    "ministry",
    "department",
    "organisation",
    "office",
    "state",
]

# Columns 1-21 of a vendor record as stored, then the vendor's position in its bid.
RAW_RECORD_COLUMNS = [
    "bid_id",
    "item_category",
    "buyer_name",
    "quantity",
    "bid_value",
    "award_date",
    "result_page_url",
    "address",
    "ministry",
    "department",
    "organisation",
    "office",
    "state",
    "vendor_name",
    "vendor_rank",
    "vendor_price",
    "status_flag",
    "remarks",
    "num_bidders",
    "winner_name",
    "winner_price",
    "row_pos",
]

RAW_RECORDS = T.StructType(
    [
        T.StructField(
            c, T.IntegerType() if c in ("num_bidders", "row_pos") else S
        )
        for c in RAW_RECORD_COLUMNS
    ]
)

PRICE_COLUMNS = ["bid_value", "winner_price", "vendor_price"]

# Export order of a cleaned record: the 21 raw columns, then the four added ones.
CLEANED_EXPORT_COLUMNS = RAW_RECORD_COLUMNS[:-1] + [
    "normalized_vendor_name",
    "duplicate_vendor_flag",
    "anomaly_flag",
    "anomaly_reason",
]
CLEANED_COLUMNS = CLEANED_EXPORT_COLUMNS + ["row_pos"]


def _cleaned_type(name: str) -> T.DataType:
    if name in PRICE_COLUMNS:
        return T.DoubleType()
    if name == "award_date":
        return T.TimestampNTZType()
    if name in ("num_bidders", "row_pos"):
        return T.IntegerType()
    if name in ("duplicate_vendor_flag", "anomaly_flag"):
        return T.BooleanType()
    return S


CLEANED_RECORDS = T.StructType([T.StructField(c, _cleaned_type(c)) for c in CLEANED_COLUMNS])
CLEANED_EXPORT = T.StructType(
    [T.StructField(c, _cleaned_type(c)) for c in CLEANED_EXPORT_COLUMNS]
)

SUMMARY = T.StructType(
    [
        T.StructField("total_bids", T.LongType()),
        T.StructField("total_vendors", T.LongType()),
        T.StructField("avg_bidders_per_bid", T.DoubleType()),
        T.StructField("bids_above_3_bidders_pct", T.DoubleType()),
        T.StructField("avg_l1_l2_gap", T.DoubleType()),
        T.StructField(
            "top_repeat_winners",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", S), T.StructField("wins", T.LongType())]
                )
            ),
        ),
        T.StructField(
            "most_competitive_categories",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("category", S),
                        T.StructField("avg_bidders", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("duplicate_vendors", T.LongType()),
        T.StructField("anomalies_detected", T.LongType()),
        T.StructField("malformed_prices", T.LongType()),
    ]
)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def require_columns(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema`` at plan time and return it in declared order.

    Integer widths may differ (stored ``int`` for a declared ``bigint``) and are
    cast; anything else missing or mistyped raises ``SchemaMismatch``.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{table}: missing columns {missing}")
    integral = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    timestamps = (T.TimestampType, T.TimestampNTZType)
    cols = []
    for f in schema.fields:
        got = have[f.name]
        if got == f.dataType:
            cols.append(df[f.name])
        elif isinstance(got, integral) and isinstance(f.dataType, integral):
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
        elif isinstance(got, timestamps) and isinstance(f.dataType, timestamps):
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
        else:
            raise SchemaMismatch(
                f"{table}: column {f.name} is {got.simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    return df.select(*cols)
