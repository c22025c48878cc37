"""The cleaning and parsing rules on single values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bidsift.functions import text


def apply(spark, expr, values):
    """``expr`` over each value, evaluated in one Spark job."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", expr(F.col("v")).alias("r")).collect()
    return [r.r for r in sorted(rows, key=lambda r: r.i)]


PRICE_CASES = [
        ("₹1,25,000", 125000.0, 125000.0),
        ("INR 99.50", 99.5, 99.5),
        ("Rs 500", 500.0, 500.0),
        ("Rs.500", 0.5, 500.0),
        ("Rs. 500", None, 500.0),
        ("2 Cr.", 2.0, 2.0),
        ("2 Cr", None, 2.0),
        ("1 000", None, 1000.0),
        ("-5", -5.0, -5.0),
        ("N/A", None, None),
        ("1d", None, None),
        ("nan", None, None),
        ("inf", None, None),
        ("0x1p3", None, None),
        ("", None, None),
        (None, None, None),
        ("₹ 1,000.00", 1000.0, 1000.0),
        ("0.25 Cr", None, 0.25),
]


def test_price_parsers(spark):
    raws = [c[0] for c in PRICE_CASES]
    assert apply(spark, text.parse_extracted_price, raws) == [c[1] for c in PRICE_CASES]
    assert apply(spark, text.parse_cleaned_price, raws) == [c[2] for c in PRICE_CASES]


TEXT_CASES = [(" a \n b ", "a b"), (None, ""), ("x 　y\x1c", "x y"), ("\t", "")]


def test_normalize_text(spark):
    assert apply(spark, text.normalize_text, [c[0] for c in TEXT_CASES]) == [c[1] for c in TEXT_CASES]


def test_normalize_text_is_idempotent(spark):
    values = [" a  b ", "  ", "x y", None, "Ünïcode  text"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(text.normalize_text("v").alias("v"))
    twice = once.select(text.normalize_text("v").alias("v"))
    assert once.collect() == twice.collect()


NAME_CASES = [
        ("max  secure ", "MAX SECURE"),
        ("nan", None),
        ("None", None),
        ("none", None),
        ("   ", None),
        ("", None),
        (None, None),
        ("acme ltd under pma", "ACME LTD UNDER PMA"),
    ]


def test_clean_name(spark):
    assert apply(spark, text.clean_name, [c[0] for c in NAME_CASES]) == [c[1] for c in NAME_CASES]


STATUS_CASES = [
        (" QUALIFIED ", "Qualified"),
        ("not-qualified", "Not-Qualified"),
        ("qualified  (provisional)", "Qualified  (Provisional)"),
        ("none", None),
        ("NAN", None),
        ("", ""),
        (None, None),
        ("2nd round", "2Nd Round"),
    ]


def test_title_status(spark):
    assert apply(spark, text.title_status, [c[0] for c in STATUS_CASES]) == [c[1] for c in STATUS_CASES]


DATE_CASES = [
        ("22-05-2026 9:00 PM", dt.datetime(2026, 5, 22, 21, 0)),
        ("05-06-2026 12:12 PM", dt.datetime(2026, 6, 5, 12, 12)),
        ("31-02-2026 1:00 PM", None),
        ("2026-05-22 21:00:00", dt.datetime(2026, 5, 22, 21, 0)),
        ("2026-05-22", dt.datetime(2026, 5, 22)),
        ("22/05/2026", dt.datetime(2026, 5, 22)),
        ("5/6/2026", dt.datetime(2026, 6, 5)),
        (" 22-05-2026 9:00 PM ", dt.datetime(2026, 5, 22, 21, 0)),
        ("tomorrow", None),
        ("", None),
        (None, None),
    ]


def test_end_dates_are_day_first(spark):
    assert apply(spark, text.parse_end_date, [c[0] for c in DATE_CASES]) == [c[1] for c in DATE_CASES]


def test_dates_do_not_depend_on_the_session_zone(spark):
    values = ["31-03-2024 1:30 AM", "005-06-2026 1:00 PM", "05-06-2026 12:12 PM", "5-6-2026 12:05 am", "31-02-2026 1:00 PM",
              "2026-06-05", "2026-06-05 23:59:01", "5/6/2026", "05-06-2026 13:00 PM", "", None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    want = ["2024-03-31 01:30:00", None, "2026-06-05 12:12:00", "2026-06-05 00:05:00", None,
            "2026-06-05 00:00:00", "2026-06-05 23:59:01", "2026-06-05 00:00:00", None, None, None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    for name in ("UTC", "Europe/London", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", name)
        got = rows.orderBy("i").select(text.parse_end_date("v").cast("string").alias("d")).collect()
        assert [r.d for r in got] == want, name
    spark.conf.set("spark.sql.session.timeZone", zone)
