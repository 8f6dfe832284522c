"""DuckDB reference SQL for ``queries.matrix``."""

from forecourt.queries.preparation_sql import ONE_HOT_INDICATORS
from forecourt.queries.segments_sql import DEPRECIATION_CURVES, REPAIRED_LISTINGS
from forecourt.queries.shared_sql import expand_template
from forecourt.schemas import NUMERIC_FEATURES

BUILD_FEATURE_MATRIX = f"""
WITH vectors AS (
    SELECT page_id, download_date, log_price,
           [{expand_template("@", NUMERIC_FEATURES)}, slope, intercept] || {ONE_HOT_INDICATORS} AS raw
    FROM {REPAIRED_LISTINGS} JOIN ({DEPRECIATION_CURVES}) USING (make, model)),
cells AS (SELECT * EXCLUDE (raw), unnest(raw) AS x, generate_subscripts(raw, 1) AS place FROM vectors),
scaling AS (
    SELECT place, avg(x) AS mean, stddev_pop(x) AS deviation, count(DISTINCT x) > 1 AS varies
    FROM cells GROUP BY place)
SELECT page_id, download_date, log_price, list(if(varies, (x - mean) / deviation, 0) ORDER BY place) AS features
FROM cells JOIN scaling USING (place) GROUP BY ALL
"""
