"""DuckDB reference SQL for ``queries.cleaning``."""

from forecourt.queries.pages_sql import PARSED_LISTINGS
from forecourt.queries.shared_sql import (
    NORMALISED_LISTINGS,
    WHITESPACE_PATTERN,
    expand_template,
    nullify_missing_sql,
    strip_whitespace_sql,
    parse_date_sql,
)
from forecourt.schemas import PAGE_FIELDS


def _parse_number_sql(expr: str, pattern: str = "[+-]?[0-9]+") -> str:
    return f"CASE WHEN regexp_full_match({strip_whitespace_sql(expr)}, '{pattern}') THEN try_cast({strip_whitespace_sql(expr)} AS DOUBLE) END"


def _capitalise_sql(expr: str) -> str:
    return f"upper(left({expr}, 1)) || lower(substr({expr}, 2))"


def _normalise_raw_sql(raw_table: str) -> str:
    return f"(SELECT DISTINCT * REPLACE ({expand_template(nullify_missing_sql('@') + ' AS @', PAGE_FIELDS)}) FROM {raw_table})"


def _listed(columns: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


_PARSED_DOWNLOAD_DATE = parse_date_sql("download_date")
_VEHICLE_TOKENS = (
    f"regexp_split_to_array({strip_whitespace_sql('vehicle')}, '{WHITESPACE_PATTERN}+')"
)
_OWNER_COUNT = _parse_number_sql("left(owners, -6)")

_TEXT_EXPRESSIONS = {
    **{
        name: _capitalise_sql(name)
        for name in ("dealer", "county", "transmission", "body", "fuel", "color")
    },
    "make": f"nullif({_capitalise_sql(f'{_VEHICLE_TOKENS}[1]')}, '')",
    "model": f"nullif(array_to_string({_VEHICLE_TOKENS}[2:], ' '), '')",
    "last_updated": "nullif(substr(last_updated, 9), '')",
    "nct_month": f"nullif({strip_whitespace_sql('substr(left(nct, -5), 4)')}, '')",
}
_NUMBER_EXPRESSIONS = {
    "download_date": _PARSED_DOWNLOAD_DATE,
    "vehicle_year": _parse_number_sql("vehicle_year"),
    "mileage": _parse_number_sql("replace(replace(mileage, ',', ''), 'km', '')"),
    "price": _parse_number_sql("replace(price, ',', '')"),
    "engine": _parse_number_sql(
        "if(engine = 'under 1.0L', '0', replace(engine, 'L', ''))",
        "[+-]?[0-9]*[.]?[0-9]*",
    ),
    "doors": _parse_number_sql("left(doors, 1)"),
    "mpg": _parse_number_sql("replace(mpg, 'mpg', '')"),
    "owners": f"if({_OWNER_COUNT} = -1, 1, {_OWNER_COUNT})",
    "tax": _parse_number_sql("replace(tax, ',', '')"),
    "nct_year": _parse_number_sql("right(nct, 4)"),
}


def _clean_listings_sql(date_predicate: str, raw_table: str = "raw_listings") -> str:
    """Build SQL that cleans and deduplicates raw rows whose parsed download date satisfies ``date_predicate``."""
    return f"""
    SELECT page_id, {_listed(_NUMBER_EXPRESSIONS | _TEXT_EXPRESSIONS)}
    FROM (FROM {_normalise_raw_sql(raw_table)} WHERE {_PARSED_DOWNLOAD_DATE} {date_predicate}
          QUALIFY row_number() OVER (PARTITION BY page_id, download_date ORDER BY ingested_at DESC) = 1)"""


_LATEST_CLEAN_DATE = "(SELECT max(download_date) FROM listings)"
_FIRST_PENDING_DATE = f"coalesce({_LATEST_CLEAN_DATE}, DATE '2022-02-01') + 1"
_IS_PENDING = f"BETWEEN {_FIRST_PENDING_DATE} AND DATE '2022-10-06'"

CLEAN_TEXT_FIELDS = f"SELECT page_id, ingested_at, {_listed(_TEXT_EXPRESSIONS)} FROM {_normalise_raw_sql('raw_listings')}"

CLEAN_NUMBER_FIELDS = f"SELECT page_id, ingested_at, {_listed(_NUMBER_EXPRESSIONS)} FROM {_normalise_raw_sql('raw_listings')}"

DEDUPE_DAILY = """
SELECT *, count(*) OVER page_day AS n_versions FROM (SELECT DISTINCT * FROM raw_listings)
WINDOW page_day AS (PARTITION BY page_id, download_date)
QUALIFY ingested_at = max(ingested_at) OVER page_day
"""

CLEAN_LISTINGS = _clean_listings_sql("IS NOT NULL")

CLEAN_INCREMENTAL = _clean_listings_sql(_IS_PENDING)

CLEAN_ONE_DAY = _clean_listings_sql("= DATE '2022-09-13'")

WEEKLY_REFRESH = f"""
WITH fresh AS MATERIALIZED ({PARSED_LISTINGS}),
enlarged AS (FROM raw_listings UNION ALL BY NAME FROM fresh ANTI JOIN raw_listings USING (page_id, ingested_at))
{_clean_listings_sql(_IS_PENDING, "enlarged")}
"""

MERGE_LATE_ROWS = f"""
WITH late AS ({_clean_listings_sql(f"<= {_LATEST_CLEAN_DATE}")})
SELECT *, 'kept' AS outcome FROM {NORMALISED_LISTINGS} stored ANTI JOIN late USING (page_id, download_date)
UNION ALL BY NAME
SELECT *, 'replaced' AS outcome FROM late SEMI JOIN listings USING (page_id, download_date)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome FROM late ANTI JOIN listings USING (page_id, download_date)
"""

_UNPARSED_VALUES = " UNION ".join(
    f"""SELECT page_id, ingested_at, '{name}' AS column_name, {name.replace("nct_year", "nct")} AS raw_value
    FROM raw_listings WHERE {expr} IS NULL"""
    for name, expr in _NUMBER_EXPRESSIONS.items()
)

MALFORMED_VALUES = f"""
FROM ({_UNPARSED_VALUES}) WHERE {nullify_missing_sql("raw_value")} IS NOT NULL AND (column_name, raw_value) != ('price', 'P.O.A')
"""

HIGH_WATER_MARKS = f"SELECT {_LATEST_CLEAN_DATE} AS latest_clean_date, max({_PARSED_DOWNLOAD_DATE}) AS latest_raw_date FROM raw_listings"

PENDING_DATES = f"""
WITH days AS (
    SELECT unnest(generate_series({_FIRST_PENDING_DATE}, DATE '2022-10-06', INTERVAL 1 DAY))::DATE AS pending_date)
SELECT pending_date, {_LATEST_CLEAN_DATE} AS latest_clean_date,
       (SELECT max({_PARSED_DOWNLOAD_DATE}) FROM raw_listings) AS latest_raw_date,
       count(page_id) AS n_raw_rows, count(DISTINCT page_id) AS n_pages
FROM days LEFT JOIN raw_listings ON download_date = pending_date::VARCHAR GROUP BY pending_date
"""

RECONCILE_FETCHES = f"""
WITH fetched AS (
    SELECT DISTINCT page_id, request_end_ts::DATE AS day FROM fetch_log WHERE page_exists AND NOT hit_firewall),
raw AS (SELECT DISTINCT page_id, {_PARSED_DOWNLOAD_DATE} AS day FROM raw_listings WHERE day IS NOT NULL),
clean AS (SELECT page_id, download_date AS day FROM listings),
unstored AS (FROM fetched EXCEPT FROM raw EXCEPT FROM clean),
unlogged AS ((FROM raw UNION FROM clean) EXCEPT FROM fetched),
uncleaned AS (FROM raw EXCEPT FROM clean)
SELECT download_date,
       {expand_template("(SELECT count(*) FROM @ WHERE day = download_date) AS n_@", ["fetched", "raw", "clean"])},
       {expand_template("(SELECT count(*) FROM un@ WHERE day = download_date) AS n_un@", ["stored", "logged", "cleaned"])}
FROM (SELECT day AS download_date FROM fetched UNION SELECT day FROM raw UNION SELECT day FROM clean)
"""
