"""DuckDB reference SQL for ``queries.pages``."""

from forecourt.queries.shared_sql import (
    WHITESPACE_PATTERN,
    expand_template,
    strip_whitespace_sql,
)
from forecourt.schemas import ATTRIBUTE_SLOTS, LABELLED_FIELDS, PAGE_FIELDS

CLASSIFIED_RESPONSES = """(
    SELECT DISTINCT *,
           CASE WHEN contains(html, 'You are being rate limited') THEN 'rate_limited'
                WHEN contains(html, 'Access denied') THEN 'blocked'
                WHEN contains(html, 'Page not found') THEN 'not_found'
                ELSE 'ok' END AS status
    FROM page_responses)"""


def _extract_fields_sql(pages_table: str, key_columns: str, rules_table: str) -> str:
    """Build a recursive query that applies the rules in order by string offset, giving one row per page and named rule."""
    return rf"""(
    WITH RECURSIVE rules AS (SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM {rules_table}),
    walk AS (
        SELECT {key_columns}, 0::BIGINT AS done, regexp_replace(html, '>{WHITESPACE_PATTERN}+<', '><', 'g') AS text,
               '' AS field, NULL::VARCHAR AS found
        FROM {pages_table}
        UNION ALL
        SELECT {key_columns}, step, CASE WHEN field_name = '' THEN result ELSE text END, field_name, result
        FROM (
            SELECT *,
                   nullif(strpos(text, start_marker), 0) + length(start_marker) AS after_start,
                   after_start + nullif(strpos(text[after_start:], end_marker), 0) - 1 AS at_end,
                   after_start - include_start::INT * length(start_marker) AS span_from,
                   at_end + include_end::INT * length(end_marker) AS span_to,
                   CASE WHEN rule_action = 'keep' THEN substr(text, span_from, span_to - span_from)
                        ELSE coalesce(left(text, span_from - 1) || substr(text, span_to), text) END AS result
            FROM walk JOIN rules ON step = done + 1))
    SELECT {key_columns}, field, nullif(regexp_replace({strip_whitespace_sql("found")}, '[^\x00-\x7F]', '', 'g'), '') AS value
    FROM walk WHERE field != '')"""


_FETCH_KEY_COLUMNS = "page_id, request_end_ts"
_PIVOTED_FIELDS = expand_template("max(value) FILTER (field = '@') AS @", PAGE_FIELDS)

_PARSING_CTES = f"""
WITH extracted AS MATERIALIZED {_extract_fields_sql(CLASSIFIED_RESPONSES, f"{_FETCH_KEY_COLUMNS}, status", "extraction_rules")},
adverts AS (FROM extracted QUALIFY count(value) FILTER (field = 'dealer') OVER (PARTITION BY {_FETCH_KEY_COLUMNS}) > 0),
slots AS (FROM adverts WHERE field IN {ATTRIBUTE_SLOTS}),
accepts AS (
    SELECT slot, allowed_value AS value FROM attribute_values
    UNION SELECT 'engine', value FROM slots WHERE value LIKE '%L' OR value = 'Unknown'
    UNION SELECT 'doors', value FROM slots WHERE length(value) > 5 AND regexp_matches(value, 'Doors?$')
    UNION SELECT 'mpg', value FROM slots WHERE length(value) > 3 AND value LIKE '%mpg'
    UNION SELECT 'owners', value FROM slots WHERE length(value) > 6 AND regexp_matches(value, 'Owners?$')
    UNION SELECT 'tax', value FROM slots WHERE regexp_full_match(value, '[0-9]+')
    UNION SELECT 'nct', value FROM slots WHERE length(value) > 3 AND value LIKE 'NCT%'),
claims AS (
    SELECT {_FETCH_KEY_COLUMNS}, slot AS field,
           arg_max(value, if(slot = field, 0, list_position({list(ATTRIBUTE_SLOTS)}, field))) AS winner
    FROM slots JOIN accepts USING (value)
    WHERE slot = field OR NOT EXISTS (FROM accepts own WHERE own.slot = field AND own.value = slots.value)
    GROUP BY {_FETCH_KEY_COLUMNS}, slot),
realigned AS (
    SELECT {_FETCH_KEY_COLUMNS}, status, field, adverts.value AS original,
           if(field IN {LABELLED_FIELDS}, adverts.value, winner) AS value
    FROM adverts LEFT JOIN claims USING ({_FETCH_KEY_COLUMNS}, field))
"""

CLASSIFY_PAGES = f"SELECT {_FETCH_KEY_COLUMNS}, status FROM {CLASSIFIED_RESPONSES}"

APPEND_FETCH_LOG = f"""
FROM fetch_log
UNION ALL BY NAME
SELECT * EXCLUDE (html, status), status = 'blocked' AS hit_firewall, status != 'not_found' AS page_exists
FROM {CLASSIFIED_RESPONSES} responses ANTI JOIN fetch_log USING ({_FETCH_KEY_COLUMNS}) WHERE status != 'rate_limited'
"""

EXTRACT_FIELDS = f"{_PARSING_CTES} SELECT {_FETCH_KEY_COLUMNS}, {_PIVOTED_FIELDS} FROM extracted GROUP BY {_FETCH_KEY_COLUMNS}"

REALIGN_ATTRIBUTES = f"{_PARSING_CTES} SELECT {_FETCH_KEY_COLUMNS}, {_PIVOTED_FIELDS} FROM realigned GROUP BY {_FETCH_KEY_COLUMNS}"

_ARTICLE_RULES = """(
    SELECT rule_no, '<' || tag || '>' AS start_marker, '</' || tag || '>' AS end_marker, field_name,
           if(field_name = '', 'remove', 'keep') AS rule_action,
           field_name = '' AS include_start, field_name = '' AS include_end
    FROM (VALUES (1, 'script', ''), (2, 'nav', ''), (3, 'footer', ''),
                 (4, 'title', 'title'), (5, 'h1', 'heading'), (6, 'article', 'article')
    ) tags(rule_no, tag, field_name))"""

EXTRACT_GENERIC_PAGES = f"""
SELECT page_id, {expand_template("max(value) FILTER (field = '@') AS @", ["title", "heading", "article"])}
FROM {_extract_fields_sql("pages", "page_id", _ARTICLE_RULES)} GROUP BY page_id
"""

EXTRACTION_YIELD = f"""{_PARSING_CTES}
SELECT request_end_ts::DATE AS fetch_date, field AS field_name, count(*) AS n_pages,
       count(realigned.status) AS n_kept, count(original) AS n_extracted, count(realigned.value) AS n_final,
       count(*) FILTER (original IS DISTINCT FROM realigned.value) AS n_changed
FROM extracted LEFT JOIN realigned USING ({_FETCH_KEY_COLUMNS}, field)
WHERE extracted.status = 'ok' GROUP BY ALL
"""

_ATTRIBUTE_COUNTS = """(
    SELECT value AS raw_value, count(*) AS n_occurrences, count(DISTINCT page_id) AS n_pages
    FROM slots WHERE status = 'ok' AND value IS NOT NULL GROUP BY value)"""

CLASSIFY_ATTRIBUTES = f"""{_PARSING_CTES}
SELECT *, coalesce((
    SELECT list(slot ORDER BY list_position({list(ATTRIBUTE_SLOTS)}, slot)) FROM accepts WHERE value = raw_value
), []) AS recognised_by
FROM {_ATTRIBUTE_COUNTS}
"""

UNRECOGNISED_ATTRIBUTES = f"{_PARSING_CTES} FROM {_ATTRIBUTE_COUNTS} WHERE raw_value NOT IN (SELECT value FROM accepts)"

PARSED_LISTINGS = f"""{_PARSING_CTES}
SELECT page_id, strftime(request_end_ts, '%Y-%m-%d') AS download_date, request_end_ts AS ingested_at,
       {_PIVOTED_FIELDS}
FROM realigned WHERE status = 'ok' GROUP BY {_FETCH_KEY_COLUMNS}
"""

INGEST_PAGES = f"FROM ({PARSED_LISTINGS}) parsed ANTI JOIN raw_listings USING (page_id, ingested_at)"
