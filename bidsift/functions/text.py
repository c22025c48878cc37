"""Cleaning rules as native column expressions.

All of these compile into whole-stage codegen; none needs a Python worker.
The regular expressions are written so that both Java (Spark) and RE2 (DuckDB)
accept them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: Unicode White_Space plus the separators U+001C-U+001F.
# Java's \s alone misses the no-break and ideographic spaces.
WS_CHAR = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WS_RUN = WS_CHAR + "+"
WS_ENDS = "^" + WS_RUN + "|" + WS_RUN + "$"

# A plain decimal: optional sign, digits with an optional point, optional exponent.
# Guards try_cast, which would also accept '1d', hex floats, 'nan' and 'inf'.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Currency and unit tokens removed from evaluation price cells, in this order.
EXTRACTION_PRICE_TOKENS = ["₹", ",", "INR", "Rs", "Rs.", "Cr."]
# Currency and unit tokens removed by record cleaning, in this order.
CLEANING_PRICE_TOKENS = ["₹", ",", "Rs.", "Rs", "Cr.", "Cr", "INR"]

# Bid end-date forms, tried in this order, and the group that holds each part:
# day-first 12-hour clock, ISO date with or without time, day-first slashed date.
DATE_FORMS = [
    (r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2}) ([AaPp][Mm])$", {"day": 1, "month": 2, "year": 3, "hour": 4, "minute": 5, "half": 6}),
    (r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{2}):(\d{2}):(\d{2}))?$", {"year": 1, "month": 2, "day": 3, "hour": 4, "minute": 5, "second": 6}),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", {"day": 1, "month": 2, "year": 3}),
]

# Cleaned names that mean "no name".
MISSING_NAMES = ["NAN", "NONE", ""]
# Title-cased statuses that mean "no status".
MISSING_STATUSES = ["Nan", "None"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_col(c), WS_ENDS, "")


def collapse_ws(c: str | Column) -> Column:
    """Turn every white-space run into one ASCII space and trim the ends; null stays null."""
    return F.trim(F.regexp_replace(_col(c), WS_RUN, " "))


def normalize_text(c: str | Column) -> Column:
    """``collapse_ws`` with null read as ''."""
    return F.coalesce(collapse_ws(c), F.lit(""))


def clean_name(c: str | Column) -> Column:
    """Collapse, trim and upper-case a vendor name; 'NAN', 'NONE' and '' become null."""
    name = F.upper(collapse_ws(c))
    return F.when(~name.isin(*MISSING_NAMES), name)


def title_status(c: str | Column) -> Column:
    """Trim, then capitalise every maximal run of letters; 'Nan' and 'None' become null.

    ``initcap`` only splits on spaces ('not-qualified' would stay
    'Not-qualified'), so the text is split into letter and non-letter runs.
    """
    trimmed = strip_ws(c)
    runs = F.regexp_extract_all(trimmed, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.array_join(
        F.transform(
            runs,
            lambda r: F.when(
                r.rlike(r"^\p{L}"),
                F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
            ).otherwise(r),
        ),
        "",
    )
    return F.when(~titled.isin(*MISSING_STATUSES), titled)


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_extracted_price(c: str | Column) -> Column:
    """Read an evaluation table's price cell the way extraction does.

    Tokens go in ``EXTRACTION_PRICE_TOKENS`` order, so 'Rs' is removed before
    'Rs.' can match: 'Rs.500' reads as 0.5 and 'Rs. 500' as null.  Crore is not
    scaled.
    """
    text = _col(c)
    for token in EXTRACTION_PRICE_TOKENS:
        text = F.replace(text, F.lit(token), F.lit(""))
    return _parse_decimal(strip_ws(text))


def parse_cleaned_price(c: str | Column) -> Column:
    """Read price text the way record cleaning does: tokens, then all white space, go."""
    text = _col(c)
    for token in CLEANING_PRICE_TOKENS:
        text = F.replace(text, F.lit(token), F.lit(""))
    return _parse_decimal(F.regexp_replace(text, WS_RUN, ""))


def parse_end_date(c: str | Column) -> Column:
    """Parse end-date text by the first of ``DATE_FORMS`` that fits the whole text.

    Impossible dates and other forms give null.  The result is a wall-clock
    ``timestamp_ntz`` built from its parts, so no time zone applies.
    """
    text = strip_ws(c)
    return F.coalesce(*[F.when(text.rlike(form), _wall_clock(text, form, groups)) for form, groups in DATE_FORMS])


def _wall_clock(text: Column, form: str, groups: dict[str, int]) -> Column:
    def part(name: str) -> Column:
        found = F.regexp_extract(text, form, groups[name]) if name in groups else F.lit("")
        return F.coalesce(found.try_cast("int"), F.lit(0))

    hour = part("hour")
    if "half" in groups:
        afternoon = F.upper(F.regexp_extract(text, form, groups["half"])) == "PM"
        hour = F.when(hour.between(1, 12), hour % 12 + F.when(afternoon, 12).otherwise(0))
    return F.try_make_timestamp_ntz(part("year"), part("month"), part("day"), hour, part("minute"), part("second").cast("decimal(16,6)"))


def digit_pattern(c: str | Column) -> Column:
    """The text with every run of digits replaced by '9', e.g. '31-02-2026' -> '9-9-9'."""
    return F.regexp_replace(_col(c), "[0-9]+", "9")


# --- the same rules as SQL text, for checking results in another engine -------------
# DuckDB's regex dialect (RE2) accepts WS_CHAR and PLAIN_DECIMAL unchanged.


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def sql_strip_ws(c: str) -> str:
    return f"regexp_replace({c}, {_sql_str(WS_ENDS)}, '', 'g')"


def sql_collapse_ws(c: str) -> str:
    return f"trim(regexp_replace({c}, {_sql_str(WS_RUN)}, ' ', 'g'))"


def sql_normalize_text(c: str) -> str:
    return f"coalesce({sql_collapse_ws(c)}, '')"


def sql_clean_name(c: str) -> str:
    name = f"upper({sql_collapse_ws(c)})"
    missing = ", ".join(_sql_str(m) for m in MISSING_NAMES)
    return f"(CASE WHEN {name} IN ({missing}) THEN NULL ELSE {name} END)"


def sql_title_status(c: str) -> str:
    runs = f"regexp_extract_all({sql_strip_ws(c)}, '(\\p{{L}}+|\\P{{L}}+)')"
    titled = (
        f"array_to_string(list_transform({runs}, lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') "
        f"THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')"
    )
    missing = ", ".join(_sql_str(m) for m in MISSING_STATUSES)
    return f"(CASE WHEN {titled} IN ({missing}) THEN NULL ELSE {titled} END)"


def _sql_decimal(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, {_sql_str(PLAIN_DECIMAL)}) THEN TRY_CAST({t} AS DOUBLE) END)"


def sql_extracted_price(c: str) -> str:
    t = c
    for token in EXTRACTION_PRICE_TOKENS:
        t = f"replace({t}, {_sql_str(token)}, '')"
    return _sql_decimal(sql_strip_ws(t))


def sql_cleaned_price(c: str) -> str:
    t = c
    for token in CLEANING_PRICE_TOKENS:
        t = f"replace({t}, {_sql_str(token)}, '')"
    return _sql_decimal(f"regexp_replace({t}, {_sql_str(WS_RUN)}, '', 'g')")


# strptime forms for the same forms as DATE_FORMS, in the same order.
SQL_DATE_FORMATS = ["%d-%m-%Y %I:%M %p", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%d/%m/%Y"]


def sql_end_date(c: str) -> str:
    t = sql_strip_ws(c)
    tries = ", ".join(f"try_strptime({t}, {_sql_str(f)})" for f in SQL_DATE_FORMATS)
    return f"coalesce({tries})"
