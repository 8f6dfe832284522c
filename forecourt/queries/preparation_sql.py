"""DuckDB SQL equivalents of the queries in ``queries.preparation``."""

from forecourt.functions.dates import MONTHS
from forecourt.operators.requests import NUMBER_FIELDS
from forecourt.queries.shared_sql import (
    IMPUTED_LISTINGS,
    IS_LOW_MILEAGE,
    NCT_REMAINING,
    NORMALISED_LISTINGS,
    PRICED_LISTINGS,
    expand_template,
    nullify_missing_sql,
    strip_whitespace_sql,
)
from forecourt.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, REQUEST_FIELDS

_FEATURE_COLUMNS = expand_template("@", NUMERIC_FEATURES)
_MEDIAN_AGGREGATES = "count(*) AS n_rows, " + expand_template(
    "median(@) AS @", NUMERIC_FEATURES
)

DERIVE_FEATURES = f"""
SELECT page_id, download_date, make, model, make || ' ' || model AS stratum, log_price, {_FEATURE_COLUMNS} FROM {PRICED_LISTINGS}
"""

MEDIAN_ROLLUP = f"""
WITH priced AS {PRICED_LISTINGS}
SELECT 'model' AS fill_level, make, model, {_MEDIAN_AGGREGATES} FROM priced
WHERE make IS NOT NULL AND model IS NOT NULL GROUP BY make, model
UNION ALL SELECT 'make', make, NULL, {_MEDIAN_AGGREGATES} FROM priced WHERE make IS NOT NULL GROUP BY make
UNION ALL SELECT 'global', NULL, NULL, {_MEDIAN_AGGREGATES} FROM priced
"""

IMPUTE_HIERARCHICAL = f"SELECT page_id, download_date, make, model, log_price, {_FEATURE_COLUMNS}, n_filled FROM {IMPUTED_LISTINGS}"

REPAIR_MILEAGE_FIXED = f"""
SELECT page_id, download_date, age, mileage, {IS_LOW_MILEAGE} AS is_outlier,
       if(is_outlier, (age - 1) * 17000, mileage) AS repaired_mileage
FROM {PRICED_LISTINGS}
"""

CATEGORY_VOCABULARY = f"WITH normalised AS {NORMALISED_LISTINGS}" + expand_template(
    """
    SELECT '@' AS column_name, (row_number() OVER (ORDER BY @ NULLS FIRST) - 1)::INT AS level_no,
           @ AS category, count(*) AS n_rows
    FROM normalised GROUP BY @""",
    CATEGORICAL_FEATURES,
    " UNION ALL ",
)

ONE_HOT_INDICATORS = expand_template(
    f"""list_transform(
        (SELECT coalesce(list(category ORDER BY level_no), []) FROM ({CATEGORY_VOCABULARY})
         WHERE column_name = '@' AND level_no > 0),
        lambda level: (level IS NOT DISTINCT FROM @)::DOUBLE)""",
    CATEGORICAL_FEATURES,
    " || ",
)

_NORMALISED_REQUESTS = f"(SELECT DISTINCT request_id, {expand_template(nullify_missing_sql('@') + ' AS @', REQUEST_FIELDS.names)} FROM price_requests)"

ONE_HOT_ENCODE = (
    f"SELECT request_id, {ONE_HOT_INDICATORS} AS encoded FROM {_NORMALISED_REQUESTS}"
)

_PARSE_NUMBER_TEMPLATE = f"""CASE WHEN regexp_full_match({strip_whitespace_sql("@")}, '[+-]?[0-9]*[.]?[0-9]*([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast({strip_whitespace_sql("@")} AS DOUBLE)) THEN try_cast({strip_whitespace_sql("@")} AS DOUBLE) END"""

VALIDATE_REQUESTS = f"""
SELECT * REPLACE ({expand_template(_PARSE_NUMBER_TEMPLATE + " AS @", NUMBER_FIELDS)}),
       CASE WHEN len(errors) > 0 THEN 'invalid' WHEN make IS NULL OR model IS NULL THEN 'dropped'
            ELSE 'ok' END AS status
FROM (
    SELECT *, list_sort(list_distinct([
        {expand_template(f"CASE WHEN @ IS NOT NULL AND {_PARSE_NUMBER_TEMPLATE} IS NULL THEN '@' END", NUMBER_FIELDS)},
        CASE WHEN nct_month NOT IN {MONTHS} THEN 'nct_month' END])) AS errors
    FROM {_NORMALISED_REQUESTS})
"""

_FILL_LOOKUP_TEMPLATE = """coalesce(cars.@,
    (SELECT f.@ FROM fill_values f WHERE f.make = cars.make AND f.model = cars.model),
    (SELECT f.@ FROM fill_values f WHERE f.make = cars.make AND f.model IS NULL),
    (SELECT f.@ FROM fill_values f WHERE f.make IS NULL AND f.model IS NULL)) AS @"""

APPLY_FILL_VALUES = f"""
WITH derived AS (
    SELECT *, 2022 - year AS age, {NCT_REMAINING} AS nct_remaining, {IS_LOW_MILEAGE} AS was_repaired
    FROM ({VALIDATE_REQUESTS}) WHERE status = 'ok'),
cars AS (SELECT * REPLACE (if(was_repaired, (age - 1) * 17000, mileage) AS mileage) FROM derived)
SELECT request_id, make, model, {expand_template(_FILL_LOOKUP_TEMPLATE, NUMERIC_FEATURES)}, was_repaired FROM cars
"""

_COEFFICIENT_LOOKUP_TEMPLATE = """coalesce(
    (SELECT g.@ FROM group_coefficients g WHERE g.make = cars.make AND g.model = cars.model),
    (SELECT avg(g.@) FROM group_coefficients g WHERE g.make = cars.make),
    (SELECT avg(g.@) FROM group_coefficients g)) AS @"""

ATTACH_COEFFICIENTS_FALLBACK = f"""
SELECT request_id, make, model,
       CASE WHEN (make, model) IN (SELECT (make, model) FROM group_coefficients) THEN 'model'
            WHEN make IN (SELECT make FROM group_coefficients) THEN 'make' ELSE 'global' END AS matched_level,
       {expand_template(_COEFFICIENT_LOOKUP_TEMPLATE, ["slope", "intercept"])}
FROM {_NORMALISED_REQUESTS} cars WHERE make IS NOT NULL AND model IS NOT NULL
"""

REQUEST_COVERAGE = f"""
SELECT request_date, count(*) AS n_requests,
       {expand_template("count(*) FILTER (matched_level = '@') AS n_@", ["model", "make", "global"])},
       n_model / n_requests AS model_share
FROM (SELECT DISTINCT request_id, requested_at::DATE AS request_date FROM price_requests)
JOIN ({VALIDATE_REQUESTS}) USING (request_id) JOIN ({ATTACH_COEFFICIENTS_FALLBACK}) USING (request_id)
WHERE status = 'ok' GROUP BY request_date
"""
