"""Named jobs over a folder of stored tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``listing_pages.parquet``, ``result_pages.parquet`` and ``bid_records.parquet``
(the store of processed vendor records), and returns a DataFrame.  Jobs that
write files write them below a fresh run folder inside the session's
checkpoint folder (``spark.checkpoint.dir``), which a cluster shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsift.functions import text as _t
from bidsift.operators import aliases, awards, cleaning, extract, flags, insights, merge, reports
from bidsift.plans import cobidders, crawl, history, jobs, relational
from bidsift.plans.cleaning import clean_pipeline, clean_rows, flag_stored_rows
from bidsift.schemas import CLEANED_EXPORT, LISTING_FIELDS, RAW_RECORDS, require_columns
from bidsift.sources import pages as page_sources
from bidsift.session import checkpoint_root
from bidsift.sources import  store


def _path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored raw vendor records, schema checked."""
    return require_columns(spark.read.parquet(_path(tables_dir, "bid_records")), RAW_RECORDS, "bid_records")


def cleaned_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_pipeline(records(spark, tables_dir))


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_sources.read_listing_pages(spark, _path(tables_dir, "listing_pages"))


def result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_sources.read_result_pages(spark, _path(tables_dir, "result_pages"))


def result_page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_sources.read_result_page_fetches(spark, _path(tables_dir, "result_pages"))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each url's latest fetch, parsed; the HTML itself is never shuffled."""
    return page_sources.latest_fetches(extract.parse_result_pages(result_page_fetches(spark, tables_dir)))


def _cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_listings(listing_pages(spark, tables_dir))


def _keyed(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("bid_id", "row_pos", *cols)


# --- cleaning ------------------------------------------------------------------


def clean_bid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and flag the stored records; the cleaned table is written and read back."""
    return jobs.clean_records(spark, records(spark, tables_dir), jobs.new_run_folder(spark))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = list(cleaning.TEXT_COLUMNS)
    return cleaning.normalize_text(records(spark, tables_dir), cols).select(
        "bid_id", "row_pos", *[c for c in cols if c != "bid_id"]
    )


def clean_vendor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(
        cleaning.clean_vendor_names(records(spark, tables_dir)),
        "vendor_name",
        "winner_name",
        "normalized_vendor_name",
    )


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(cleaning.normalize_status(records(spark, tables_dir)), "status_flag")


def parse_price_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(cleaning.parse_price_cells(records(spark, tables_dir)), "vendor_price", "price")


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(cleaning.clean_prices(records(spark, tables_dir)), "bid_value", "winner_price", "vendor_price")


def standardize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = records(spark, tables_dir).withColumn("award_date_text", F.col("award_date"))
    return _keyed(cleaning.standardize_dates(raw, ["award_date"]), "award_date_text", "award_date")


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(cleaning.fill_missing(records(spark, tables_dir)), "vendor_rank", "remarks")


# --- flags ------------------------------------------------------------------------


def attach_winner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(
        flags.attach_winner(records(spark, tables_dir)),
        "vendor_name",
        "vendor_rank",
        "winner_name",
        "winner_price",
    )


def _pre_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records cleaned up to (not including) the flag rules."""
    return clean_rows(records(spark, tables_dir))


FLAG_INPUTS = ("bid_id", "vendor_name", "vendor_rank", "vendor_price", "winner_price", "bid_value")


def _flagged(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Flagged records with ``columns`` and those the flags need.

    The cleaned rows are written first, so the flags, which need facts about whole bids,
    do not run the row-level rules again.
    """
    rows = _pre_flags(spark, tables_dir).select(*FLAG_INPUTS, *columns)
    return flag_stored_rows(jobs.materialize(spark, rows, f"{jobs.new_run_folder(spark)}/cleaned_rows"))


def flag_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(flags.flag_duplicates(_pre_flags(spark, tables_dir)), "vendor_name", "duplicate_vendor_flag")


def flag_nonpositive_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(flags.flag_nonpositive_prices(_pre_flags(spark, tables_dir)), "flag", "reason")


def flag_winner_not_lowest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(flags.flag_winner_not_lowest(_pre_flags(spark, tables_dir)), "flag", "reason")


def flag_missing_l1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(flags.flag_missing_l1(records(spark, tables_dir)), "flag", "reason")


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _keyed(flags.detect_anomalies(_pre_flags(spark, tables_dir)), "anomaly_flag", "anomaly_reason")


# --- statistics ----------------------------------------------------------------------


def bid_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.bid_statistics(records(spark, tables_dir))


def l1_l2_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.l1_l2_gap(_pre_flags(spark, tables_dir))


def repeat_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.repeat_winners(_pre_flags(spark, tables_dir))


def competitive_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.competitive_categories(records(spark, tables_dir))


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.anomaly_summary(_flagged(spark, tables_dir))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.cleaning_report(_flagged(spark, tables_dir))


def bid_level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bid_level_summary(_flagged(spark, tables_dir, "item_category", "winner_name", "row_pos"))


def category_competition_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.category_competition(records(spark, tables_dir))


def winner_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.winner_counts(_pre_flags(spark, tables_dir))


def flagged_bids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flagged_bids_report(_flagged(spark, tables_dir))


def vendor_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_participation(_pre_flags(spark, tables_dir))


def award_premium_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.award_premium_by_category(_pre_flags(spark, tables_dir))


def buyer_winner_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.buyer_winner_concentration(_pre_flags(spark, tables_dir))


def anomaly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.anomaly_trends(_flagged(spark, tables_dir, "award_date", "ministry"))


def ministry_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ministry_competition(records(spark, tables_dir))


def passed_over_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers cheaper than their bid's winner, with the status and remarks that may say why they lost."""
    columns = ("bid_id", "row_pos", "vendor_name", "vendor_rank", "vendor_price", "status_flag", "remarks", "winner_name", "winner_price")
    rows = _pre_flags(spark, tables_dir).select(*columns)
    return awards.passed_over_offers(jobs.materialize(spark, rows, f"{jobs.new_run_folder(spark)}/cleaned_rows"))


def unit_price_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each award's price per unit against the usual one of the same item."""
    return awards.unit_price_comparison(records(spark, tables_dir))


def repeat_cobidders(spark: SparkSession, tables_dir: str, min_bids: int = 3) -> DataFrame:
    """Pairs of vendors that keep meeting in the same bids, with the wins of each there."""
    return cobidders.repeat_cobidders(records(spark, tables_dir), jobs.new_run_folder(spark), min_bids)


def vendor_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names that mean one vendor, so that its bids and wins can be counted together."""
    return aliases.vendor_aliases(records(spark, tables_dir))


def duplicate_vendor_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_vendor_groups(records(spark, tables_dir))


def price_parse_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_parse_differences(records(spark, tables_dir))


def validate_stored_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids with wrong stored winners; their rows are written to a quarantine table."""
    raw = records(spark, tables_dir)
    bad = reports.validate_stored_winners(raw)
    out = jobs.new_run_folder(spark)
    path = f"{out}/mismatched_winners"
    bad.write.parquet(path)
    bad = spark.read.parquet(path)
    raw.join(bad.select("bid_id"), "bid_id", "left_semi").write.parquet(f"{out}/quarantined_records")
    return bad


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.date_parse_failures(records(spark, tables_dir))


def approx_distinct_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_bids(records(spark, tables_dir))


def approx_repeat_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_repeat_winners(_pre_flags(spark, tables_dir))


# --- pages ---------------------------------------------------------------------------


def read_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_pages(spark, tables_dir)


def read_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return result_pages(spark, tables_dir).select("url", "fetched_at", "html")


def extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cards(spark, tables_dir)


def extract_buyer_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_buyer_details(_parsed(spark, tables_dir))


def extract_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extract_tables(_parsed(spark, tables_dir))


def technical_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.technical_evaluation(_parsed(spark, tables_dir))


def financial_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.financial_evaluation(_parsed(spark, tables_dir))


def match_vendors_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.match_vendors_exact(_parsed(spark, tables_dir))


def match_vendors_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.match_vendors_partial(_parsed(spark, tables_dir))


def merge_evaluations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge.merge_evaluations(_parsed(spark, tables_dir))


def listing_card_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_card_quality(listing_pages(spark, tables_dir), _cards(spark, tables_dir))


def buyer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.buyer_directory(extract.extract_buyer_details(_parsed(spark, tables_dir)))


def result_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed winners over the first fetches (``result_pages``) and later ones (``page_refetches``)."""
    fetches = result_page_fetches(spark, tables_dir)
    refetches = page_sources.read_result_page_fetches(spark, _path(tables_dir, "page_refetches"))
    return reports.result_revisions(extract.parse_result_pages(fetches), extract.parse_result_pages(refetches))


def result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every result page said and when, over its first fetches and later ones; written as a table."""
    refetches = page_sources.read_result_page_fetches(spark, _path(tables_dir, "page_refetches"))
    return history.build_result_history(spark, result_page_fetches(spark, tables_dir), refetches, jobs.new_run_folder(spark))


# --- jobs and sinks ----------------------------------------------------------------------


def ingest_listing_snapshots(spark: SparkSession, tables_dir: str, max_bids: int = 0) -> DataFrame:
    out = jobs.new_run_folder(spark)
    return jobs.ingest_listing_snapshots(
        listing_pages(spark, tables_dir), f"{out}/listings_json", max_bids, work=f"{out}/_work"
    )


def extract_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.new_run_folder(spark)
    return jobs.extract_result_pages(spark, result_page_fetches(spark, tables_dir), out).rows


def read_processed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_record_table(spark, _path(tables_dir, "bid_records"))


def _seeded_store(spark: SparkSession, tables_dir: str, out: str) -> str:
    """A new store below ``out`` that begins with the stored records."""
    path = f"{out}/store"
    store.append_processed_records(spark, records(spark, tables_dir), path)
    return path


def compact_processed_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A store grown by appends, each with part of the stored bids, rewritten as one run that keeps every row once."""
    path = f"{jobs.new_run_folder(spark)}/store"
    rows, appends = records(spark, tables_dir), 3
    for part in range(appends):
        of_part = F.pmod(F.xxhash64("bid_id"), F.lit(appends)) == part
        store.append_processed_records(spark, rows.where(of_part), path)
    store.compact_processed_records(spark, path)
    return store.read_processed_records(spark, path)


def load_relational_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned records, loaded into linked vendor, buyer and offer tables and looked up again by key."""
    place = f"{jobs.new_run_folder(spark)}/relational"
    offers = relational.load_relational_tables(spark, clean_bid_records(spark, tables_dir), place)
    return relational.offers_with_names(spark, place, offers)


def process_bids_incremental(
    spark: SparkSession, tables_dir: str, resume: bool = True, max_bids: int = 0
) -> DataFrame:
    """One incremental run over the stored pages, starting from the stored records."""
    out = jobs.new_run_folder(spark)
    path = _seeded_store(spark, tables_dir, out)
    run = jobs.process_bids_incremental(
        spark,
        listing_pages(spark, tables_dir),
        result_page_fetches(spark, tables_dir),
        path,
        f"{out}/run-1",
        resume=resume,
        max_bids=max_bids,
    )
    return run.cleaned


def refresh_stored_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored records, cleaned, after those of bids with a new fetch in ``page_refetches`` were replaced."""
    out = jobs.new_run_folder(spark)
    path = _seeded_store(spark, tables_dir, out)
    fetches = page_sources.read_result_page_fetches(spark, _path(tables_dir, "page_refetches"))
    jobs.refresh_stored_bids(spark, fetches, path)
    return jobs.clean_records(spark, store.read_processed_records(spark, path), f"{out}/_work")


def rebuild_with_usable_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full run that replaces the stored records and keeps page prices such as 'Rs. 500' and '2 Cr'."""
    out = jobs.new_run_folder(spark)
    run = jobs.process_bids_incremental(
        spark,
        listing_pages(spark, tables_dir),
        result_page_fetches(spark, tables_dir),
        _seeded_store(spark, tables_dir, out),
        f"{out}/run-1",
        resume=False,
        parse_price=_t.parse_cleaned_price,
    )
    return run.cleaned


def append_processed_records(spark: SparkSession, tables_dir: str, resume: bool = True) -> DataFrame:
    """The store after one run: old rows plus each new bid's rows once."""
    out = jobs.new_run_folder(spark)
    path = _seeded_store(spark, tables_dir, out)
    jobs.process_bids_incremental(
        spark, listing_pages(spark, tables_dir), result_page_fetches(spark, tables_dir), path, f"{out}/run-1",
        resume=resume,
    )
    return store.read_processed_records(spark, path)


# --- reference SQL -------------------------------------------------------------------------
# Each constant states in DuckDB SQL what the query of the same name returns,
# over the stored tables registered as views under their own names.  Tests
# compare the Spark results with them.

_RAW_TEXT_COLUMNS = ["bid_id", "item_category", "buyer_name", "quantity", "address", "ministry",
                     "department", "organisation", "office", "state"]

NORMALIZE_TEXT_SQL = (
    "SELECT " + _t.sql_normalize_text("bid_id") + " AS bid_id, row_pos, "
    + ", ".join(f"{_t.sql_normalize_text(c)} AS {c}" for c in _RAW_TEXT_COLUMNS[1:])
    + " FROM bid_records"
)

CLEAN_VENDOR_NAMES_SQL = (
    f"SELECT bid_id, row_pos, {_t.sql_clean_name('vendor_name')} AS vendor_name, "
    f"{_t.sql_clean_name('winner_name')} AS winner_name, "
    f"{_t.sql_clean_name('vendor_name')} AS normalized_vendor_name FROM bid_records"
)

NORMALIZE_STATUS_SQL = f"SELECT bid_id, row_pos, {_t.sql_title_status('status_flag')} AS status_flag FROM bid_records"

PARSE_PRICE_CELLS_SQL = (
    f"SELECT bid_id, row_pos, vendor_price, {_t.sql_extracted_price('vendor_price')} AS price FROM bid_records"
)

CLEAN_PRICES_SQL = (
    f"SELECT bid_id, row_pos, {_t.sql_cleaned_price('bid_value')} AS bid_value, "
    f"{_t.sql_cleaned_price('winner_price')} AS winner_price, "
    f"{_t.sql_cleaned_price('vendor_price')} AS vendor_price FROM bid_records"
)

STANDARDIZE_DATES_SQL = (
    f"SELECT bid_id, row_pos, award_date AS award_date_text, {_t.sql_end_date('award_date')} AS award_date "
    "FROM bid_records"
)

FILL_MISSING_SQL = (
    "SELECT bid_id, row_pos, coalesce(vendor_rank, 'Unknown') AS vendor_rank, "
    "coalesce(remarks, '') AS remarks FROM bid_records"
)

ATTACH_WINNER_SQL = """
WITH w AS (
  SELECT bid_id, first(vendor_name ORDER BY row_pos) AS winner_name,
         first(vendor_price ORDER BY row_pos) AS winner_price
  FROM bid_records WHERE vendor_rank = 'L1' GROUP BY bid_id)
SELECT r.bid_id, r.row_pos, r.vendor_name, r.vendor_rank, w.winner_name, w.winner_price
FROM bid_records r LEFT JOIN w ON r.bid_id = w.bid_id
"""

# Stored records cleaned and flagged: the rows of clean_bid_records.
CLEANED_RECORDS_SQL = f"""
WITH c0 AS (
  SELECT bid_id, item_category, buyer_name, quantity,
    {_t.sql_cleaned_price('bid_value')} AS bid_value,
    {_t.sql_end_date('award_date')} AS award_date,
    result_page_url, address, ministry, department, organisation, office, state,
    {_t.sql_clean_name('vendor_name')} AS vendor_name,
    coalesce(vendor_rank, 'Unknown') AS vendor_rank,
    {_t.sql_cleaned_price('vendor_price')} AS vendor_price,
    {_t.sql_title_status('status_flag')} AS status_flag,
    coalesce(remarks, '') AS remarks,
    num_bidders,
    {_t.sql_clean_name('winner_name')} AS winner_name,
    {_t.sql_cleaned_price('winner_price')} AS winner_price,
    row_pos
  FROM bid_records),
c1 AS (
  SELECT *,
    count(*) OVER (PARTITION BY bid_id, vendor_name) AS group_rows,
    min(vendor_price) OVER (PARTITION BY bid_id) AS bid_min_price,
    bool_or(vendor_rank = 'L1') OVER (PARTITION BY bid_id) AS bid_has_l1
  FROM c0),
c2 AS (
  SELECT *, concat_ws('; ',
    CASE WHEN bid_value <= 0 THEN 'Negative/Zero bid_value' END,
    CASE WHEN winner_price <= 0 THEN 'Negative/Zero winner_price' END,
    CASE WHEN vendor_price <= 0 THEN 'Negative/Zero vendor_price' END,
    CASE WHEN winner_price > bid_min_price + 0.01 THEN 'Winner price > minimum vendor price' END,
    CASE WHEN NOT coalesce(bid_has_l1, false) THEN 'Missing L1 vendor in bid' END) AS anomaly_reason
  FROM c1)
SELECT bid_id, item_category, buyer_name, quantity, bid_value, award_date, result_page_url,
  address, ministry, department, organisation, office, state, vendor_name, vendor_rank,
  vendor_price, status_flag, remarks, num_bidders, winner_name, winner_price,
  vendor_name AS normalized_vendor_name, group_rows > 1 AS duplicate_vendor_flag,
  anomaly_reason <> '' AS anomaly_flag, anomaly_reason, row_pos
FROM c2
"""

CLEAN_BID_RECORDS_SQL = CLEANED_RECORDS_SQL

_WITH_CLEANED = f"WITH cleaned AS ({CLEANED_RECORDS_SQL})\n"

ANOMALY_TRENDS_SQL = _WITH_CLEANED + """
SELECT CASE GROUPING(month, ministry) WHEN 0 THEN 'ministry' WHEN 1 THEN 'month' ELSE 'all' END AS level,
  month, ministry, COUNT(DISTINCT bid_id) AS bids, COUNT(*) AS rows, COUNT(*) / COUNT(DISTINCT bid_id) AS avg_bidders,
  COUNT(DISTINCT bid_id) FILTER (anomaly_flag) AS anomalous_bids,
  COUNT(DISTINCT bid_id) FILTER (bid_value <= 0 OR winner_price <= 0 OR vendor_price <= 0) AS nonpositive_bids,
  COUNT(DISTINCT bid_id) FILTER (anomaly_reason LIKE '%Winner price >%') AS winner_not_lowest_bids,
  COUNT(DISTINCT bid_id) FILTER (anomaly_reason LIKE '%Missing L1%') AS missing_l1_bids
FROM (SELECT *, CAST(date_trunc('month', award_date) AS DATE) AS month FROM cleaned)
GROUP BY GROUPING SETS ((month, ministry), (month), ())
"""

FLAG_DUPLICATES_SQL = _WITH_CLEANED + "SELECT bid_id, row_pos, vendor_name, duplicate_vendor_flag FROM cleaned"

FLAG_NONPOSITIVE_PRICES_SQL = _WITH_CLEANED + """,
r AS (SELECT bid_id, row_pos, concat_ws('; ',
    CASE WHEN bid_value <= 0 THEN 'Negative/Zero bid_value' END,
    CASE WHEN winner_price <= 0 THEN 'Negative/Zero winner_price' END,
    CASE WHEN vendor_price <= 0 THEN 'Negative/Zero vendor_price' END) AS reason FROM cleaned)
SELECT bid_id, row_pos, reason <> '' AS flag, reason FROM r
"""

FLAG_WINNER_NOT_LOWEST_SQL = _WITH_CLEANED + """,
r AS (SELECT bid_id, row_pos, coalesce(winner_price > min(vendor_price) OVER (PARTITION BY bid_id) + 0.01, false) AS flag
      FROM cleaned)
SELECT bid_id, row_pos, flag, CASE WHEN flag THEN 'Winner price > minimum vendor price' ELSE '' END AS reason FROM r
"""

FLAG_MISSING_L1_SQL = """
WITH r AS (SELECT bid_id, row_pos,
  NOT coalesce(bool_or(vendor_rank = 'L1') OVER (PARTITION BY bid_id), false) AS flag FROM bid_records)
SELECT bid_id, row_pos, flag, CASE WHEN flag THEN 'Missing L1 vendor in bid' ELSE '' END AS reason FROM r
"""

DETECT_ANOMALIES_SQL = _WITH_CLEANED + "SELECT bid_id, row_pos, anomaly_flag, anomaly_reason FROM cleaned"

BID_STATISTICS_SQL = """
WITH per_bid AS (SELECT bid_id, count(*) AS n FROM bid_records GROUP BY bid_id)
SELECT count(*)::BIGINT AS total_bids,
  coalesce(sum(n), 0)::BIGINT AS total_vendors,
  coalesce(round_even(sum(n)::DOUBLE / nullif(count(*), 0), 2), 0.0) AS avg_bidders_per_bid,
  coalesce(round_even(100.0 * count(*) FILTER (WHERE n > 3) / nullif(count(*), 0), 2), 0.0)::DOUBLE
    AS bids_above_3_bidders_pct
FROM per_bid
"""

L1_L2_GAP_SQL = _WITH_CLEANED + """,
per_bid AS (SELECT bid_id,
    min(vendor_price) FILTER (WHERE vendor_rank = 'L1') AS l1,
    min(vendor_price) FILTER (WHERE vendor_rank = 'L2') AS l2
  FROM cleaned GROUP BY bid_id)
SELECT coalesce(round_even(avg(l2 - l1), 2), 0.0) AS avg_l1_l2_gap, count(*)::BIGINT AS bids_counted
FROM per_bid WHERE l2 >= l1
"""

WINNER_COUNTS_ALL_SQL = _WITH_CLEANED + """,
w AS (SELECT bid_id, first(winner_name ORDER BY row_pos) AS name FROM cleaned GROUP BY bid_id)
SELECT name, count(*)::BIGINT AS wins FROM w WHERE name IS NOT NULL GROUP BY name
"""

REPEAT_WINNERS_SQL = _WITH_CLEANED + """,
w AS (SELECT bid_id, first(winner_name ORDER BY row_pos) AS name FROM cleaned GROUP BY bid_id),
c AS (SELECT name, count(*)::BIGINT AS wins FROM w WHERE name IS NOT NULL GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY wins DESC, name) AS INTEGER) AS position, name, wins
FROM c ORDER BY wins DESC, name LIMIT 5
"""

CATEGORY_COMPETITION_ALL_SQL = """
WITH p AS (SELECT bid_id, item_category AS category, count(*) AS n
           FROM bid_records WHERE item_category IS NOT NULL GROUP BY bid_id, item_category)
SELECT category, count(*)::BIGINT AS bids, sum(n)::BIGINT AS rows, avg(n) AS avg_bidders
FROM p GROUP BY category
"""

COMPETITIVE_CATEGORIES_SQL = f"""
WITH c AS ({CATEGORY_COMPETITION_ALL_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_bidders DESC, category) AS INTEGER) AS position,
  category, round_even(avg_bidders, 2) AS avg_bidders
FROM c ORDER BY avg_bidders DESC, category LIMIT 5
"""

ANOMALY_SUMMARY_SQL = _WITH_CLEANED + """
SELECT count(*) FILTER (WHERE duplicate_vendor_flag)::BIGINT AS duplicate_vendors,
  count(*) FILTER (WHERE anomaly_flag)::BIGINT AS anomalies_detected,
  count(*) FILTER (WHERE vendor_price IS NULL)::BIGINT AS malformed_prices
FROM cleaned
"""

CLEANING_REPORT_SQL = _WITH_CLEANED + """
SELECT count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE duplicate_vendor_flag)::BIGINT AS duplicate_rows,
  count(*) FILTER (WHERE anomaly_flag)::BIGINT AS anomalous_rows,
  count(*) FILTER (WHERE bid_value IS NULL)::BIGINT AS null_bid_value,
  count(*) FILTER (WHERE winner_price IS NULL)::BIGINT AS null_winner_price,
  count(*) FILTER (WHERE vendor_price IS NULL)::BIGINT AS null_vendor_price
FROM cleaned
"""

BID_LEVEL_SUMMARY_SQL = _WITH_CLEANED + """,
b AS (SELECT bid_id,
    first(item_category ORDER BY row_pos) AS item_category,
    count(*)::BIGINT AS bidders,
    min(vendor_price) FILTER (WHERE vendor_rank = 'L1') AS l1_price,
    min(vendor_price) FILTER (WHERE vendor_rank = 'L2') AS l2_price,
    first(winner_name ORDER BY row_pos) AS winner_name,
    first(winner_price ORDER BY row_pos) AS winner_price,
    count(*) FILTER (WHERE duplicate_vendor_flag)::BIGINT AS duplicate_rows,
    count(*) FILTER (WHERE anomaly_flag)::BIGINT AS anomalous_rows,
    NOT bool_or(vendor_rank = 'L1') AS missing_l1
  FROM cleaned GROUP BY bid_id)
SELECT bid_id, item_category, bidders, l1_price, l2_price,
  CASE WHEN l2_price >= l1_price THEN l2_price - l1_price END AS gap,
  winner_name, winner_price, duplicate_rows, anomalous_rows, missing_l1
FROM b
"""

VENDOR_PARTICIPATION_SQL = _WITH_CLEANED + """
SELECT vendor_name, count(DISTINCT bid_id)::BIGINT AS bids, count(*)::BIGINT AS offers,
  count(*) FILTER (WHERE vendor_rank = 'L1')::BIGINT AS l1_offers
FROM cleaned WHERE vendor_name IS NOT NULL GROUP BY vendor_name
"""

VENDOR_ALIASES_SQL = f"""
WITH entries AS (
  SELECT {_t.sql_clean_name('vendor_name')} AS name, 1 AS offer FROM bid_records
  UNION ALL SELECT {_t.sql_clean_name('winner_name')}, 0 FROM bid_records),
names AS (SELECT name, sum(offer)::BIGINT AS offers FROM entries WHERE name IS NOT NULL GROUP BY name),
plain AS (SELECT *, ' ' || trim(regexp_replace(regexp_replace(name, '\\([^)]*\\)', ' ', 'g'),
    '[^\\p{{L}}\\p{{M}}\\p{{Nd}}]+', '  ', 'g')) || ' ' AS words FROM names),
cores AS (SELECT name, offers, trim(regexp_replace(replace(replace(words, ' PRIVATE ', ' PVT '), ' LIMITED ', ' LTD '),
    ' UNDER  PMA $', '')) AS core FROM plain)
SELECT name, first_value(name) OVER (vendor ORDER BY offers DESC, name) AS vendor,
  count(*) OVER vendor AS names, offers
FROM cores WINDOW vendor AS (PARTITION BY core, CASE WHEN core = '' THEN name END)
"""

MINISTRY_COMPETITION_SQL = """
SELECT ministry, count(DISTINCT bid_id)::BIGINT AS bids, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / count(DISTINCT bid_id) AS avg_bidders
FROM bid_records GROUP BY ministry
"""

PRICE_PARSE_DIFFERENCES_SQL = f"""
WITH p AS (SELECT bid_id, row_pos, vendor_price,
    {_t.sql_extracted_price('vendor_price')} AS extraction_price,
    {_t.sql_cleaned_price('vendor_price')} AS cleaning_price FROM bid_records)
SELECT * FROM p WHERE extraction_price IS DISTINCT FROM cleaning_price
"""

VALIDATE_STORED_WINNERS_SQL = """
WITH w AS (
  SELECT bid_id, first(vendor_name ORDER BY row_pos) AS name, first(vendor_price ORDER BY row_pos) AS price
  FROM bid_records WHERE vendor_rank = 'L1' GROUP BY bid_id),
r AS (
  SELECT r.bid_id, w.name, w.price,
    (r.winner_name IS DISTINCT FROM w.name) OR (r.winner_price IS DISTINCT FROM w.price) AS differs
  FROM bid_records r LEFT JOIN w ON r.bid_id = w.bid_id)
SELECT bid_id, count(*)::BIGINT AS rows_checked, count(*) FILTER (WHERE differs)::BIGINT AS mismatched_rows,
  first(name) AS expected_name, first(price) AS expected_price
FROM r GROUP BY bid_id HAVING count(*) FILTER (WHERE differs) > 0
"""

DATE_PARSE_FAILURES_SQL = f"""
WITH t AS (SELECT bid_id, {_t.sql_strip_ws('award_date')} AS t FROM bid_records)
SELECT regexp_replace(t, '[0-9]+', '9', 'g') AS pattern, count(*)::BIGINT AS rows,
  count(DISTINCT bid_id)::BIGINT AS bids, min(t) AS example
FROM t WHERE t <> '' AND {_t.sql_end_date('t')} IS NULL GROUP BY 1
"""

BUYER_WINNER_CONCENTRATION_SQL = _WITH_CLEANED + """,
f AS (SELECT bid_id, first(ministry ORDER BY row_pos) AS ministry,
        first(organisation ORDER BY row_pos) AS organisation,
        first(winner_name ORDER BY row_pos) AS winner_name
      FROM cleaned GROUP BY bid_id),
w AS (SELECT ministry, organisation, winner_name, count(*) AS wins
      FROM f WHERE winner_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ministry, organisation ORDER BY wins DESC, winner_name) AS rk,
        sum(wins) OVER (PARTITION BY ministry, organisation) AS bids,
        count(*) OVER (PARTITION BY ministry, organisation) AS winners
      FROM w)
SELECT ministry, organisation, bids::BIGINT AS bids, winners::BIGINT AS winners, winner_name AS top_winner,
  wins::BIGINT AS top_wins, wins::DOUBLE / bids AS top_share
FROM r WHERE rk = 1
"""

READ_LISTING_PAGES_SQL = "SELECT url, page_num, fetched_at, html FROM listing_pages"

READ_RESULT_PAGES_SQL = """
SELECT url, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM result_pages)
WHERE rn = 1
"""

READ_PROCESSED_RECORDS_SQL = "SELECT * FROM bid_records"


# --- streams -----------------------------------------------------------------------------


def stream_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored result page files into the per-page evaluation table."""
    from bidsift.streaming.result_pages import run_result_page_stream

    out = jobs.new_run_folder(spark)
    return run_result_page_stream(
        spark, tables_dir, f"{out}/evaluations", f"{out}/_checkpoint", "result_pages*.parquet"
    )


def stream_insights_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored record files into the continuously updated summary."""
    from bidsift.streaming.insights import run_insights_stream

    out = jobs.new_run_folder(spark)
    return run_insights_stream(
        spark, tables_dir, f"{out}/summary_state", f"{out}/_checkpoint", "bid_records*.parquet"
    )
