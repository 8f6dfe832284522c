"""DuckDB SQL for the expected results of ``queries.streams``, computed as a single batch over all rows."""

from forecourt.queries.cleaning_sql import CLEAN_LISTINGS
from forecourt.queries.fetching_sql import FETCH_REQUESTS
from forecourt.queries.pages_sql import PARSED_LISTINGS
from forecourt.queries.segments_sql import OBSERVED_CURVES

INGEST_STREAM = PARSED_LISTINGS

CLEAN_STREAM = CLEAN_LISTINGS

GROUP_FIT_STREAM = OBSERVED_CURVES

FETCH_MONITOR_STREAM = f"""
SELECT date_trunc('hour', request_end_ts) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (hit_firewall) AS n_blocked, count(*) FILTER (NOT page_exists) AS n_not_found,
       avg(elapsed) AS mean_seconds, max(elapsed) AS max_seconds
FROM (SELECT *, (epoch_us(request_end_ts) - epoch_us(request_start_ts)) / 1e6 AS elapsed FROM {FETCH_REQUESTS})
GROUP BY hour_start
"""

PAGE_STATE_STREAM = f"""
SELECT page_id, max(request_end_ts) AS last_ts, arg_max(status, request_end_ts) AS last_status,
       min(script_start_ts) FILTER (page_exists) AS first_live_ts,
       max(script_start_ts) FILTER (page_exists) AS last_live_ts
FROM {FETCH_REQUESTS} GROUP BY page_id
"""
