"""DuckDB SQL equivalents of the queries in ``queries.segments``, using per-row scores rather than moments."""

from forecourt.queries.shared_sql import (
    IMPUTED_LISTINGS,
    IS_LOW_MILEAGE,
    PRICED_LISTINGS,
    expand_template,
)

_HAS_REQUIRED_FIELDS = expand_template(
    "@ IS NOT NULL", ["make", "model", "age", "mileage"], " AND "
)
_STANDARDISE_TEMPLATE = """
    count(DISTINCT @) OVER segment > 1 AS @_varies,
    if(@_varies, (@ - avg(@) OVER segment) / stddev_pop(@) OVER segment, 0) AS z_@"""


def _pca_scores_sql(table: str) -> str:
    return f"""(
    SELECT *, if(avg(z_age * z_mileage) OVER (PARTITION BY make, model) < -1e-9, -1, 1) AS s,
           if(age_varies AND mileage_varies, (z_age + s * z_mileage) / sqrt(2), z_age + z_mileage) AS t,
           if(age_varies AND mileage_varies, (z_age - s * z_mileage) / sqrt(2), 0) AS u
    FROM (SELECT *, {expand_template(_STANDARDISE_TEMPLATE, ["age", "mileage"])} FROM {table} WHERE {_HAS_REQUIRED_FIELDS}
          WINDOW segment AS (PARTITION BY make, model)))"""


def _slope_sql(score: str, l1: str, l2: str = "0") -> str:
    covariance = f"covar_pop({score}, log_price)"
    soft_thresholded = f"{covariance} - sign({covariance}) * {l1}"
    return f"if(abs({covariance}) > {l1}, ({soft_thresholded}) / (var_pop({score}) + {l2}), 0)"


def _penalised_fit_sql(l1: str, l2: str) -> str:
    return f"""
    SELECT make, model, alpha, count(*) AS n_rows, {_slope_sql("t", l1, l2)} AS slope, avg(log_price) AS intercept
    FROM (SELECT *, unnest([1e0, 1e-2]) AS alpha FROM {_pca_scores_sql(PRICED_LISTINGS)}) GROUP BY make, model, alpha"""


GROUP_PCA = f"SELECT page_id, download_date, make, model, z_age, z_mileage, t FROM {_pca_scores_sql(PRICED_LISTINGS)}"

GROUP_LASSO = _penalised_fit_sql("alpha", "0")

GROUP_RIDGE = _penalised_fit_sql("0", "alpha / count(*)")

GROUP_ELASTIC_NET = _penalised_fit_sql("alpha / 2", "alpha / 2")

GROUP_TWO_COMPONENTS = f"""
SELECT make, model, count(*) AS n_rows, {_slope_sql("t", "0.01")} AS slope_1, {_slope_sql("u", "0.01")} AS slope_2,
       avg(log_price) AS intercept
FROM {_pca_scores_sql(PRICED_LISTINGS)} GROUP BY make, model
"""

OBSERVED_CURVES = f"""
SELECT make, model, count(*) AS n_rows, {_slope_sql("t", "0.01")} AS slope, avg(log_price) AS intercept,
       max(download_date) AS last_date
FROM {_pca_scores_sql(PRICED_LISTINGS)} GROUP BY make, model
"""

REPAIRED_LISTINGS = f"""(
    SELECT * REPLACE (if({IS_LOW_MILEAGE}, (age - 1) * 17000, mileage) AS mileage), {IS_LOW_MILEAGE} AS repaired
    FROM {IMPUTED_LISTINGS} WHERE {_HAS_REQUIRED_FIELDS})"""

DEPRECIATION_CURVES = f"""
SELECT make, model, count(*) AS n_rows, count(*) FILTER (repaired) AS n_repaired,
       {_slope_sql("t", "0.01")} AS slope, avg(log_price) AS intercept, exp(intercept) AS typical_price
FROM {_pca_scores_sql(REPAIRED_LISTINGS)} GROUP BY make, model
"""

COEFFICIENT_ROLLUP = f"""
SELECT if(grouping(make) = 1, 'global', 'make') AS rollup_level, make, count(*) AS n_models,
       avg(slope) AS slope, avg(intercept) AS intercept
FROM ({DEPRECIATION_CURVES}) GROUP BY ROLLUP (make)
"""

PRICE_OUTLIERS = f"""
SELECT page_id, download_date, make, model, price, slope, intercept,
       exp(intercept + slope * t) AS expected_price, price / expected_price AS price_ratio
FROM {_pca_scores_sql(PRICED_LISTINGS)} JOIN ({OBSERVED_CURVES}) USING (make, model)
WHERE abs(log_price - intercept - slope * t) > 0.7
"""
