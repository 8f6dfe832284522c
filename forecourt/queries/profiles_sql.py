"""DuckDB SQL equivalents of the queries in ``queries.profiles``."""

from forecourt.operators.profiling import NUMERIC_COLUMNS
from forecourt.queries.shared_sql import (
    NORMALISED_LISTINGS,
    PRICED_LISTINGS,
    expand_template,
)
from forecourt.schemas import LISTINGS

_HAS_SEGMENT_KEY = "make IS NOT NULL AND model IS NOT NULL"

MISSINGNESS_PROFILE = f"WITH normalised AS {NORMALISED_LISTINGS}" + expand_template(
    """
    SELECT '@' AS column_name, count(*) AS n_rows, (SELECT count(*) FROM listings WHERE @ IS NULL) AS n_null,
           count(*) - count(@) AS n_missing, n_missing / nullif(n_rows, 0) AS missing_share
    FROM normalised""",
    LISTINGS.names,
    " UNION ALL ",
)

_CORRELATION_COLUMNS = [*NUMERIC_COLUMNS, "log_price"]
_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{x}' AS column_x, '{y}' AS column_y, count(*) AS n_rows,
           CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({x}, {y}) END AS correlation
    FROM variables WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""
    for x in _CORRELATION_COLUMNS
    for y in _CORRELATION_COLUMNS
)

CORRELATION_MATRIX = f"""
WITH variables AS MATERIALIZED (SELECT *, CASE WHEN price > 0 THEN ln(price) END AS log_price FROM {NORMALISED_LISTINGS})
{_CORRELATIONS}
"""

PRICE_HISTOGRAM = f"""
WITH stacked AS ({expand_template(f"SELECT '@' AS variable, @ AS x FROM {PRICED_LISTINGS}", ["price", "log_price"], " UNION ALL ")}),
bounds AS (SELECT variable, min(x) AS lo, max(x) AS hi FROM stacked GROUP BY variable),
binned AS (
    SELECT variable, x, if(hi = lo, 0, least(floor(50 * (x - lo) / (hi - lo)), 49)) AS bin_no
    FROM stacked JOIN bounds USING (variable))
SELECT variable, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, count(x) AS n_rows
FROM (SELECT *, unnest(range(50)) AS bin_no FROM bounds) LEFT JOIN binned USING (variable, bin_no)
GROUP BY ALL
"""

FEATURE_PRICE_GRID = f"WITH priced AS {PRICED_LISTINGS}" + " UNION ALL ".join(
    f"""
    SELECT '{x}' AS feature, '{y}' AS target, floor({x} / {x_width}) * {x_width} AS x_low,
           floor({y} / {y_width}) * {y_width} AS y_low, count(*) AS n_rows, avg({y}) AS mean_target
    FROM priced WHERE {x} IS NOT NULL GROUP BY ALL"""
    for x, x_width in (("vehicle_year", 1), ("mileage", 10000), ("engine", 0.5))
    for y, y_width in (("price", 2500), ("log_price", 0.25))
)

SEGMENT_PRICE_GRID = f"WITH priced AS {PRICED_LISTINGS}" + " UNION ALL ".join(
    f"""
    SELECT make, model, '{x}' AS feature, floor({x} / {width}) * {width} AS x_low, count(*) AS n_rows,
           avg(log_price) AS mean_log_price, min(log_price) AS min_log_price, max(log_price) AS max_log_price
    FROM priced WHERE {_HAS_SEGMENT_KEY} AND {x} IS NOT NULL GROUP BY ALL"""
    for x, width in (("vehicle_year", 1), ("mileage", 10000))
)

SEGMENT_SLICE = f"""
WITH priced AS {PRICED_LISTINGS},
largest AS (
    SELECT make, model FROM priced WHERE {_HAS_SEGMENT_KEY}
    GROUP BY make, model ORDER BY count(*) DESC, make, model LIMIT 1)
SELECT page_id, download_date, make, model, vehicle_year, mileage, log_price
FROM priced JOIN largest USING (make, model)
"""

ZERO_MILEAGE_BY_OWNERS = f"""
SELECT owners, count(model) AS n_listings FROM {NORMALISED_LISTINGS}
WHERE mileage = 0 AND owners IS NOT NULL AND 2022 - vehicle_year < 25 GROUP BY owners
"""

MILEAGE_OUTLIERS_BY_AGE = f"""
SELECT make, model, age, count(*) AS n_rows, count(*) FILTER (mileage / age < 1000) AS n_outliers,
       avg(mileage / age) FILTER (mileage / age >= 1000) AS mean_km_per_year
FROM (SELECT *, 2022 - vehicle_year AS age FROM {NORMALISED_LISTINGS})
WHERE {_HAS_SEGMENT_KEY} AND mileage IS NOT NULL AND age >= 1 AND age < 25 GROUP BY ALL
"""

LATEST_LISTINGS = f"""
WITH snapshots AS {NORMALISED_LISTINGS},
history AS (
    SELECT page_id, arg_min(price, download_date) AS first_price, count(*) FILTER (price != previous) AS changes
    FROM (SELECT *, lag(price) OVER (PARTITION BY page_id ORDER BY download_date) AS previous
          FROM snapshots WHERE price > 0)
    GROUP BY page_id)
SELECT page_id, download_date, dealer, make, model, mileage, price, min(download_date) OVER page AS first_date,
       count(*) OVER page AS n_snapshots, first_price, coalesce(changes, 0) AS n_price_changes
FROM snapshots LEFT JOIN history USING (page_id)
WINDOW page AS (PARTITION BY page_id) QUALIFY download_date = max(download_date) OVER page
"""

RELISTED_CARS = f"""
WITH adverts AS (
    SELECT *, download_date AS first_date, max(download_date) OVER page AS last_date,
           CASE WHEN price > 0 THEN price END AS asked
    FROM {NORMALISED_LISTINGS} WHERE {_HAS_SEGMENT_KEY} AND dealer IS NOT NULL AND vehicle_year IS NOT NULL AND mileage > 0
    WINDOW page AS (PARTITION BY page_id) QUALIFY download_date = min(download_date) OVER page)
SELECT later.page_id, earlier.page_id AS previous_page_id, make, model, later.first_date,
       (later.first_date - earlier.last_date)::INT AS days_since_previous, later.asked / earlier.asked AS price_ratio
FROM adverts later JOIN adverts earlier USING (dealer, make, model, vehicle_year, mileage)
WHERE earlier.color IS NOT DISTINCT FROM later.color AND earlier.last_date < later.first_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY later.page_id ORDER BY earlier.last_date DESC, earlier.first_date, earlier.page_id DESC)
"""

ADVERT_SURVIVAL = f"""
WITH adverts AS (
    SELECT *, outlasted + ended::INT AS followed FROM (
        SELECT make, (max(download_date) - min(download_date)) // 7 AS outlasted,
               max(download_date) + 7 <= (SELECT max(download_date) FROM listings) AS ended
        FROM {NORMALISED_LISTINGS} WHERE make IS NOT NULL GROUP BY make, page_id
        HAVING min(download_date) - 7 >= (SELECT min(download_date) FROM listings)))
SELECT make, weeks, count(*) FILTER (followed >= weeks) AS n_at_risk,
       count(*) FILTER (followed = weeks AND ended) AS n_ended,
       product(1 - n_ended / n_at_risk) OVER (PARTITION BY make ORDER BY weeks) AS share_still_listed
FROM (SELECT DISTINCT make, followed::INT AS weeks FROM adverts WHERE followed > 0) JOIN adverts USING (make)
GROUP BY make, weeks
"""

SEGMENT_SUMMARY = f"""
SELECT make, model, count(*) AS n_rows, count(DISTINCT page_id) AS n_pages, count(DISTINCT dealer) AS n_dealers,
       count(*) FILTER (price > 0) AS n_priced, median(price) FILTER (price > 0) AS median_price
FROM {NORMALISED_LISTINGS} GROUP BY make, model
"""

WEEKLY_SEGMENT_PRICES = f"""
WITH pages AS (
    SELECT *, date_trunc('week', download_date)::DATE AS week_start FROM {PRICED_LISTINGS} WHERE {_HAS_SEGMENT_KEY}
    QUALIFY download_date = max(download_date) OVER (PARTITION BY page_id, week_start)),
weeks AS (
    SELECT week_start, make, model, count(*) AS n_pages, median(price) AS median_price FROM pages GROUP BY ALL)
SELECT weeks.*, weeks.median_price / earlier.median_price AS price_ratio
FROM weeks LEFT JOIN weeks earlier
  ON earlier.make = weeks.make AND earlier.model = weeks.model AND earlier.week_start = weeks.week_start - 7
"""
