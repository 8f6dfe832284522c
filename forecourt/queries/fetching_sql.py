"""DuckDB reference SQL for ``queries.fetching``."""

FETCH_REQUESTS = """(
    SELECT DISTINCT *,
           CASE WHEN hit_firewall THEN 'blocked' WHEN page_exists THEN 'ok' ELSE 'not_found' END AS status
    FROM fetch_log)"""

IN_PERIOD = "script_start_ts BETWEEN TIMESTAMP '2022-09-01' AND TIMESTAMP '2022-10-03'"

LIVE_PAGES = f"SELECT DISTINCT page_id FROM fetch_log WHERE page_exists AND {IN_PERIOD}"

BLOCKED_PAGES = f"""
WITH blocks AS (
    SELECT page_id, count(*) AS n_blocked, max(request_end_ts) AS last_blocked_ts
    FROM {FETCH_REQUESTS} WHERE hit_firewall AND page_exists AND {IN_PERIOD} GROUP BY page_id)
SELECT *, EXISTS (
    FROM {FETCH_REQUESTS} later
    WHERE later.page_id = blocks.page_id AND status = 'ok' AND request_end_ts > last_blocked_ts) AS recovered
FROM blocks
"""

PAGE_FETCH_HISTORY = f"""
SELECT page_id, count(*) AS n_requests, count(*) FILTER (status = 'ok') AS n_ok,
       min(request_end_ts) AS first_ts, max(request_end_ts) AS last_ts,
       arg_max(status, request_end_ts) AS last_status
FROM {FETCH_REQUESTS} GROUP BY page_id
"""

WEEKLY_FETCH_SUMMARY = f"""
WITH requests AS (SELECT *, date_trunc('week', script_start_ts)::DATE AS week_start FROM {FETCH_REQUESTS}),
live AS (SELECT DISTINCT page_id, week_start AS week FROM requests WHERE page_exists),
added AS (FROM live EXCEPT SELECT page_id, week + 7 FROM live),
gone AS (SELECT page_id, week + 7 AS week FROM live EXCEPT FROM live)
SELECT week_start, week_start + 6 AS week_end, count(*) AS n_requests,
       count(*) FILTER (hit_firewall) AS n_blocked, count(*) FILTER (NOT page_exists) AS n_not_found,
       (SELECT count(*) FROM live WHERE week = week_start) AS n_live,
       (SELECT count(*) FROM added WHERE week = week_start) AS n_added,
       (SELECT count(*) FROM gone WHERE week = week_start) AS n_gone
FROM requests GROUP BY week_start
"""
