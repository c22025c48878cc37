"""Extraction jobs over stored pages.

Each page is parsed exactly once, by a Python function that gives plain arrays:
listing cards for listing pages, and for result pages the buyer section's text
tokens plus every table's headers and rows.  Choosing the evaluation tables and
their columns, and pairing buyer labels with values, are native array expressions
over that output, so the Python stage stays a thin tree walk and the rest runs in
the JVM.

A page is the unit of work: it already lives in one row, so none of these
steps shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import bidsift
from bidsift.functions import html as html_tree
from bidsift.functions import text

try:
    from pyspark import cloudpickle

    # Ship this package's code with the task closures, so executors can run the
    # parse stage without the package installed.
    cloudpickle.register_pickle_by_value(bidsift)
except (ImportError, AttributeError, ValueError):
    pass

# Base URL that card links are relative to.
DEFAULT_BASE_URL = "https://tenders.example.org"

TABLE_TYPE = T.StructType(
    [
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

PARSED_RESULT_PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("buyer_tokens", T.ArrayType(T.StringType())),
        T.StructField("tables", T.ArrayType(TABLE_TYPE)),
    ]
)

_LISTING_FIELDS = [
    "bid_id",
    "item_category",
    "buyer_name",
    "quantity",
    "bid_value",
    "award_date",
    "result_page_url",
]
LISTINGS_OUT = T.StructType(
    [T.StructField("page_num", T.LongType()), T.StructField("card_pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in _LISTING_FIELDS]
)

CARDS = T.ArrayType(T.StructType([field for field in LISTINGS_OUT if field.name != "page_num"]))
PARSED_PAGE = T.StructType([field for field in PARSED_RESULT_PAGES if field.name in ("buyer_tokens", "tables")])


def _per_page(parse: Callable, result: T.DataType) -> Column:
    """``parse`` of each page's ``html``.

    Spark hands a plain Python function a hundred rows at a time, so the memory of a task does
    not depend on how many pages the table has.  Arrow batches hold up to 10,000 pages.  The
    function counts as nondeterministic because Spark may run any other one twice per page.
    """
    return F.udf(lambda page: parse(page or ""), result, useArrow=False).asNondeterministic()("html")


def extract_listings(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per ``.card`` of each listing page: its 1-based ``card_pos`` and 7 fields.

    Cards without a bid number are kept here; ``select_listings`` drops them.
    """
    cards = _per_page(lambda page: html_tree.listing_cards(page, base_url), CARDS)
    rows = pages.select("page_num", cards.alias("_cards")).select("page_num", explode_rows(F.col("_cards")))
    return rows.where(F.col("card_pos").isNotNull())


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """Parse each result page once into buyer tokens and tables (one row per page).

    Pages are parsed where they are stored.  Where only the latest fetch of each
    url counts, pass the result to ``sources.pages.latest_fetches``.
    """
    fetched_at = F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at")
    parsed = pages.select("url", fetched_at, _per_page(html_tree.result_page, PARSED_PAGE).alias("_parsed"))
    return parsed.select("url", "fetched_at", "_parsed.*")


# --- tables -------------------------------------------------------------------


def extract_tables(parsed: DataFrame) -> DataFrame:
    """One row per table of each page, ``table_pos`` its 1-based document order."""
    numbered = F.transform(
        "tables",
        lambda t, i: F.struct(
            (i + 1).cast("int").alias("table_pos"), t["headers"].alias("headers"), t["rows"].alias("rows")
        ),
    )
    return parsed.select("url", explode_rows(numbered)).where(F.col("table_pos").isNotNull())


def _any_header(headers: Column, *needles: str) -> Column:
    return F.exists(headers, lambda h: _contains_any(h, needles))


def _contains_any(h: Column, needles) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | h.contains(n)
    return cond


def _first_index(arr: Column, pred) -> Column:
    """0-based index of the first element satisfying ``pred``, or -1."""
    return F.array_position(F.transform(arr, pred), True).cast("int") - 1


def _first_table(tables: Column, pred) -> Column:
    """The first table satisfying ``pred``, or null."""
    return F.get(tables, _first_index(tables, pred))


def _is_technical(t: Column) -> Column:
    h = t["headers"]
    return _any_header(h, "seller") & _any_header(h, "status") & ~_any_header(h, "price", "value")


def _is_financial(t: Column) -> Column:
    h = t["headers"]
    return _any_header(h, "seller") & (_any_header(h, "price", "value", "amount") | _any_header(h, "rank"))


def _cell(cells: Column, idx: Column) -> Column:
    """Cell ``idx`` (0-based) if the row is long enough, else null."""
    return F.when((idx >= 0) & (F.size(cells) > idx), F.get(cells, idx))


def with_page_context(arr: Column, ctx: Column, fn) -> Column:
    """``transform`` over ``arr`` where ``fn(element, ctx, pos)`` also sees page-level ``ctx``.

    Page-level values are paired with every element by ``zip_with`` instead of
    being referenced inside the lambda, so each is computed once per page
    rather than once per element.
    """
    numbered = F.transform(arr, lambda x, i: F.struct(x.alias("v"), (i + 1).cast("int").alias("pos")))
    return F.zip_with(numbered, F.array_repeat(ctx, F.size(arr)), lambda e, c: fn(e["v"], c, e["pos"]))


def explode_rows(structs: Column) -> Column:
    """One output row per struct of the array, its fields as columns.

    ``inline_outer`` is used, and the all-null row it gives for an empty array
    is filtered out by the caller: a plain ``inline`` makes the optimizer add
    a ``size(array) > 0`` filter below the projections, which would compute
    the whole per-page expression twice.
    """
    return F.inline_outer(structs)


def _no_rows() -> Column:
    return F.array().cast("array<array<string>>")


def technical_rows(parsed: DataFrame) -> DataFrame:
    """Add ``tech`` (array of technical rows) and ``num_bidders`` per page.

    The first table with a seller and a status header and no price or value
    header is the technical one.  Its status column is the first header
    starting with 'status' without 'emd' or 'mii'; with none, or without data
    rows, the page has no technical rows and later tables are not tried.
    """
    pages = parsed.withColumn("_tech_table", _first_table(F.col("tables"), _is_technical))
    headers = F.col("_tech_table.headers")
    pages = pages.withColumn(
        "_tech_cols",
        F.struct(
            _first_index(headers, lambda h: h.contains("seller")).alias("seller"),
            _first_index(
                headers, lambda h: h.startswith("status") & ~h.contains("emd") & ~h.contains("mii")
            ).alias("status"),
            _first_index(headers, lambda h: h.contains("remark") | h.contains("reason")).alias("remark"),
        ),
    )
    rows = F.coalesce(F.col("_tech_table.rows"), _no_rows())

    def entry(cells: Column, c: Column, pos: Column) -> Column:
        return F.struct(
            pos.alias("row_pos"),
            text.collapse_ws(_cell(cells, c["seller"])).alias("vendor_name"),
            text.collapse_ws(_cell(cells, c["status"])).alias("status_flag"),
            text.collapse_ws(_cell(cells, c["remark"])).alias("remarks"),
            ((c["status"] >= 0) & (F.size(cells) > F.greatest(c["seller"], c["status"]))).alias("usable"),
        )

    entries = with_page_context(rows, F.col("_tech_cols"), entry)
    kept = F.filter(
        entries, lambda e: e["usable"] & (F.coalesce(e["vendor_name"], F.lit("")) != "")
    )
    tech = F.transform(
        kept,
        lambda e: F.struct(
            e["row_pos"].alias("row_pos"),
            e["vendor_name"].alias("vendor_name"),
            e["status_flag"].alias("status_flag"),
            e["remarks"].alias("remarks"),
        ),
    )
    return pages.withColumns(
        {"tech": tech, "num_bidders": F.size(rows).cast("int")}
    ).drop("_tech_table", "_tech_cols")


def financial_rows(
    parsed: DataFrame, parse_price: Callable[[Column], Column] = text.parse_extracted_price
) -> DataFrame:
    """Add ``fin`` (array of financial rows) per page.

    The first table with a seller header and a price, value, amount or rank
    header is the financial one.  ``parse_price`` reads the price cells; pass
    ``text.parse_cleaned_price`` to read forms such as 'Rs. 500' too.
    """
    pages = parsed.withColumn("_fin_table", _first_table(F.col("tables"), _is_financial))
    headers = F.col("_fin_table.headers")
    pages = pages.withColumn(
        "_fin_cols",
        F.struct(
            _first_index(headers, lambda h: h.contains("seller")).alias("seller"),
            _first_index(headers, lambda h: _contains_any(h, ("price", "value", "amount"))).alias("price"),
            _first_index(headers, lambda h: h.contains("rank") | h.contains("position")).alias("rank"),
        ),
    )
    rows = F.coalesce(F.col("_fin_table.rows"), _no_rows())

    def entry(cells: Column, c: Column, pos: Column) -> Column:
        return F.struct(
            pos.alias("row_pos"),
            text.collapse_ws(_cell(cells, c["seller"])).alias("vendor_name"),
            parse_price(_cell(cells, c["price"])).alias("vendor_price"),
            text.collapse_ws(_cell(cells, c["rank"])).alias("vendor_rank"),
        )

    fin = F.filter(
        with_page_context(rows, F.col("_fin_cols"), entry),
        lambda e: F.coalesce(e["vendor_name"], F.lit("")) != "",
    )
    return pages.withColumn("fin", fin).drop("_fin_table", "_fin_cols")


def technical_evaluation(parsed: DataFrame) -> DataFrame:
    """One row per technical evaluation row: seller, status, remarks, bidder count."""
    tech = technical_rows(parsed)
    return (
        tech.select("url", "num_bidders", explode_rows("tech"))
        .where(F.col("row_pos").isNotNull())
        .select("url", "row_pos", "vendor_name", "status_flag", "remarks", "num_bidders")
    )


def financial_evaluation(
    parsed: DataFrame, parse_price: Callable[[Column], Column] = text.parse_extracted_price
) -> DataFrame:
    """One row per financial evaluation row: seller, parsed price and rank text."""
    return financial_rows(parsed, parse_price).select("url", explode_rows("fin")).where(F.col("row_pos").isNotNull())


# --- buyer section ---------------------------------------------------------------

# Buyer labels (case-sensitive) and the fields they fill, in page order.
BUYER_LABELS = [
    ("Name:", "buyer_name"),
    ("Address:", "address"),
    ("Ministry:", "ministry"),
    ("Department:", "department"),
    ("Organisation:", "organisation"),
    ("Office:", "office"),
    ("State:", "state"),
]


def _starts_with_label(token: Column) -> Column:
    cond = F.lit(False)
    for label, _ in BUYER_LABELS:
        cond = cond | token.startswith(label)
    return cond


def buyer_columns(tokens: Column) -> dict[str, Column]:
    """Pair labels with values over the buyer section's tokens.

    A token equal to a label takes the next token unless that starts with a
    label; a longer token starting with a label takes its trimmed remainder.
    The last assignment wins; a field never assigned is ''.
    """
    n = F.size(tokens)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    out = {}
    for label, field in BUYER_LABELS:
        assigned = F.filter(F.transform(idx, _label_value(tokens, label)), lambda v: v.isNotNull())
        out[field] = F.coalesce(F.try_element_at(assigned, F.lit(-1)), F.lit(""))
    return out


def _label_value(tokens: Column, label: str):
    def value(i: Column) -> Column:
        tok = F.get(tokens, i)
        nxt = F.get(tokens, i + 1)
        return F.when(
            tok == label,
            F.when(nxt.isNotNull() & ~_starts_with_label(nxt), nxt),
        ).when(
            tok.startswith(label) & (F.length(tok) > len(label)),
            text.strip_ws(F.substring(tok, len(label) + 1, 1 << 30)),
        )

    return value


def extract_buyer_details(parsed: DataFrame) -> DataFrame:
    """Seven buyer fields per result page; a page without the section gives all ''."""
    tokens = F.coalesce(F.col("buyer_tokens"), F.array().cast("array<string>"))
    fields = buyer_columns(tokens)
    return parsed.select("url", *[fields[f].alias(f) for _, f in BUYER_LABELS])
