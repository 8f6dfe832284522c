"""DuckDB SQL equivalents of the queries in ``queries.runs``."""

from forecourt.queries.shared_sql import expand_template, parse_date_sql
from forecourt.schemas import NUMERIC_FEATURES, PARAMETER_COLUMNS, TREE_PARAMETERS

_IS_RUN_FOLDER = "len(string_split(folder, '_')) = 3"
_RUN_TIMESTAMP = "split_part(folder, '_', 3) AS ts"
_MODEL_FAMILIES = "split_part(folder, '_', 1) AS linear_regressor, split_part(folder, '_', 2) AS ensemble"
_ARCHITECTURE = (
    "split_part(folder, '_', 1) || split_part(folder, '_', 2) AS architecture"
)
_IS_JSON_OBJECT = "CASE WHEN json_valid(file_text) THEN json_type(file_text) = 'OBJECT' ELSE false END"


def _split_csv_line_sql(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || rtrim({line}, chr(13)), ',((?:"[^"]*"?|[^,"])*)', 1),
        lambda cell: nullif(
            if(cell LIKE '"%', replace(regexp_replace(cell, '^"|"$', '', 'g'), '""', '"'), cell), ''))"""


def _parse_finite_double_sql(cell: str) -> str:
    return f"CASE WHEN isfinite(try_cast({cell} AS DOUBLE)) THEN try_cast({cell} AS DOUBLE) END"


_HEADER = _split_csv_line_sql("split_part(file_text, chr(10), 1)")
_TEXT_CELL = "cells[list_position(header, '@')]"
_DOUBLE_CELL = _parse_finite_double_sql(_TEXT_CELL)
_INTEGER_CELL = f"CASE WHEN regexp_full_match(trim({_TEXT_CELL}), '[+-]?[0-9]+([.]0*)?') THEN try_cast({_TEXT_CELL} AS BIGINT) END"
_SEGMENT_COLUMNS = expand_template(f"{_TEXT_CELL} AS @", ["make", "model"])


def _csv_records_sql(file_name: str) -> str:
    return f"""(
    SELECT folder, {_RUN_TIMESTAMP}, {_ARCHITECTURE}, header, {_split_csv_line_sql("line")} AS cells
    FROM (SELECT folder, {_HEADER} AS header, unnest(string_split(file_text, chr(10))[2:]) AS line
          FROM run_files WHERE file_name = '{file_name}' AND {_IS_RUN_FOLDER})
    WHERE line != '' AND len(cells) = len(header))"""


def _has_columns_sql(file_name: str, *columns: str) -> str:
    return f"bool_or(file_name = '{file_name}' AND list_has_all({_HEADER}, {list(columns)}))"


def _aggregate_folds_sql(statistic: str, folds: str) -> str:
    all_folds_valid = (
        f"len(list_filter({folds}, lambda x: NOT isnan(x))) = len({folds})"
    )
    return f"CASE WHEN {all_folds_valid} THEN list_{statistic}({folds}) END"


SCAN_RUN_CONFIGS = f"""
SELECT folder, config IS NOT NULL AS is_valid, config ->> 'notes' AS notes,
       config ->> 'linearRegressor' AS linear_regressor, config ->> 'estimator' AS estimator,
       {parse_date_sql("(config ->> 'valuationDate')")} AS valuation_date,
       (config -> 'numFeatures')::VARCHAR[] AS num_features, (config -> 'alpha')::DOUBLE[] AS alphas,
       (config ->> 'test_size')::DOUBLE AS test_size,
       coalesce(config ->> 'n_components_Model', config ->> 'n_components')::DOUBLE AS n_components,
       (config ->> 'linearRegressorFitIntercept')::BOOLEAN AS fit_intercept,
       (config ->> 'cv')::BIGINT AS cv, (config ->> 'seed')::BIGINT AS seed,
       CASE WHEN json_type(config, '$.param_grid') = 'OBJECT'
            THEN list_product([1] || json_array_length(config, '$.param_grid.*'))::BIGINT END AS grid_points
FROM (SELECT folder, CASE WHEN {_IS_JSON_OBJECT} THEN file_text END AS config
      FROM run_files WHERE file_name = 'CFG.txt' AND {_IS_RUN_FOLDER})
"""

_CV_METRICS = [
    "mean_fit_time",
    "mean_score_time",
    "mean_test_score",
    "std_test_score",
    "mean_train_score",
]

UNION_RUN_CV = f"""
SELECT folder, ts, architecture, {expand_template(_TEXT_CELL, ["params"])} AS params,
       {expand_template(f"{_DOUBLE_CELL} AS @", [*PARAMETER_COLUMNS, *_CV_METRICS])},
       try_cast({expand_template(_INTEGER_CELL, ["rank_test_score"])} AS INT) AS rank_test_score
FROM {_csv_records_sql("CV.csv")}
"""

UNION_RUN_COEFFICIENTS = f"""
SELECT folder, ts, architecture, {_SEGMENT_COLUMNS}, numbers[:-2] AS slopes, numbers[-1] AS intercept
FROM (
    SELECT *, list_transform(
        range(len(list_filter(header, lambda name: name LIKE 'regessorFeature%'))),
        lambda i: {_parse_finite_double_sql("cells[list_position(header, 'regessorFeature' || i)]")}) AS numbers
    FROM {_csv_records_sql("regressorCoeff.csv")})
"""

UNION_RUN_PREDICTIONS = f"""
SELECT folder, ts, architecture, {expand_template(_INTEGER_CELL, ["id"])} AS page_id, {_SEGMENT_COLUMNS},
       {expand_template(_DOUBLE_CELL, ["alpha_value"])} AS alpha_value, {expand_template(_DOUBLE_CELL, ["true"])} AS true_log_price,
       {expand_template(_DOUBLE_CELL, ["predict"])} AS predicted_log_price, {expand_template(_DOUBLE_CELL, ["trainScore"])} AS train_score
FROM {_csv_records_sql("testResults.csv")}
WHERE alpha_value + true_log_price + predicted_log_price IS NOT NULL
"""

UNION_RUN_FILL_VALUES = f"""
SELECT folder, ts, architecture, {_SEGMENT_COLUMNS}, {expand_template(f"{_DOUBLE_CELL} AS @", NUMERIC_FEATURES)}
FROM {_csv_records_sql("fillValues.csv")} WHERE list_has_all(header, ['make', 'model', 'age', 'mileage'])
"""

AUDIT_RUN_FOLDERS = f"""
SELECT folder, {_IS_RUN_FOLDER} AS is_run, count(*) AS n_files,
       bool_or(file_name = 'CFG.txt' AND {_IS_JSON_OBJECT}) AS has_config,
       {_has_columns_sql("CV.csv", "params", "mean_test_score")} AS has_cv,
       {_has_columns_sql("testResults.csv", "true", "predict", "alpha_value")} AS has_test_results,
       {_has_columns_sql("regressorCoeff.csv", "regessorFeature0", "make", "model")} AS has_coefficients,
       {_has_columns_sql("fillValues.csv", "make", "model", "age", "mileage")} AS has_fill_values
FROM run_files GROUP BY folder
"""


def _run_errors_sql(results_table: str) -> str:
    return f"""(
    SELECT folder, alpha_value, count(*) AS n_rows, avg((true_log_price - predicted_log_price) ^ 2) AS test_mse,
           max(train_score) AS train_mse
    FROM {results_table} WHERE predicted_log_price IS NOT NULL GROUP BY folder, alpha_value)"""


COMPARE_RUNS = f"""
SELECT * RENAME (alpha_value AS alpha), {_RUN_TIMESTAMP}, {_MODEL_FAMILIES}, {_ARCHITECTURE}
FROM {_run_errors_sql(f"({UNION_RUN_PREDICTIONS})")}
"""

RUN_SUMMARY = f"SELECT *, {_RUN_TIMESTAMP}, {_MODEL_FAMILIES} FROM {_run_errors_sql('test_results')} WHERE {_IS_RUN_FOLDER}"

COMPARE_ALL_RUNS = f"""
WITH errors AS (
    SELECT 'archived' AS layout, * EXCLUDE (architecture) FROM ({COMPARE_RUNS})
    UNION ALL BY NAME
    SELECT 'saved' AS layout, * RENAME (alpha_value AS alpha) FROM ({RUN_SUMMARY})),
searches AS (
    SELECT 'archived' AS layout, folder, -max(mean_test_score) AS cv_mse FROM ({UNION_RUN_CV}) GROUP BY folder
    UNION ALL
    SELECT 'saved', folder, -max({_aggregate_folds_sql("avg", "test_scores")}) FROM cv_results GROUP BY folder)
SELECT *, rank() OVER (ORDER BY round(test_mse, 9)) AS test_rank FROM errors LEFT JOIN searches USING (layout, folder)
"""

_TREE_TRIAL_TEMPLATE = "SELECT folder, '@', param_@, -mean_test_score FROM searches"

SELECT_MODEL_SETTINGS = f"""
WITH errors AS ({COMPARE_RUNS}), searches AS ({UNION_RUN_CV}),
pairings AS (
    SELECT linear_regressor, ensemble, min(test_mse) AS pairing_mse,
           row_number() OVER (ORDER BY min(test_mse), linear_regressor, ensemble) = 1 AS is_winner
    FROM errors WHERE alpha = 1 GROUP BY linear_regressor, ensemble),
trials AS (
    SELECT *, {_MODEL_FAMILIES}
    FROM (SELECT folder, 'alpha' AS setting, alpha AS value, test_mse AS mse FROM errors
          UNION ALL {expand_template(_TREE_TRIAL_TEMPLATE, TREE_PARAMETERS, " UNION ALL ")})
    WHERE value + mse IS NOT NULL
    QUALIFY count(DISTINCT value) OVER (PARTITION BY folder, setting) >= 2),
counts AS (
    SELECT linear_regressor, ensemble, setting, count(DISTINCT folder) AS n_runs, count(*) AS n_trials
    FROM trials GROUP BY ALL),
best AS (
    SELECT linear_regressor, ensemble, setting, min(value) AS best_value, arg_min(mse, value) AS best_mse
    FROM (FROM (SELECT linear_regressor, ensemble, setting, value, avg(mse) AS mse FROM trials GROUP BY ALL)
          QUALIFY mse <= min(mse) OVER (PARTITION BY linear_regressor, ensemble, setting) + 1e-9)
    GROUP BY ALL)
SELECT * REPLACE (coalesce(n_runs, 0) AS n_runs, coalesce(n_trials, 0) AS n_trials)
FROM (SELECT *, unnest({["alpha", *TREE_PARAMETERS]}) AS setting FROM pairings)
LEFT JOIN counts USING (linear_regressor, ensemble, setting)
LEFT JOIN best USING (linear_regressor, ensemble, setting)
"""

SELECT_RUNS = f"""
SELECT * EXCLUDE (alpha_value), row_number() OVER (ORDER BY ts, folder) AS run_no
FROM ({RUN_SUMMARY}) WHERE alpha_value = 1 AND ts > '202209100000' AND ts < '202210010000'
"""

ALPHA_CURVE = f"""
WITH errors AS {_run_errors_sql("test_results")},
swept AS (FROM errors WHERE folder IN (SELECT folder FROM errors GROUP BY folder HAVING count(*) >= 2))
{expand_template("SELECT folder, alpha_value, '@' AS variable, @_mse AS mse FROM swept", ["test", "train"], " UNION ALL ")}
"""

SEGMENT_ERRORS = f"""
SELECT folder, alpha_value, make, model, count(*) AS n_rows,
       avg(predicted_log_price - true_log_price) AS mean_error,
       avg((predicted_log_price - true_log_price) ^ 2) AS mse, any_value(test_mse) AS run_mse
FROM test_results JOIN {_run_errors_sql("test_results")} USING (folder, alpha_value)
WHERE predicted_log_price IS NOT NULL GROUP BY folder, alpha_value, make, model
"""


def _tuning_curves_sql(grid_points_sql: str, group_column: str) -> str:
    parameter_template = "SELECT *, '@' AS parameter, param_@ AS parameter_value FROM points WHERE param_@ IS NOT NULL"
    score_template = f"SELECT *, '@' AS variable, {_aggregate_folds_sql('avg', '@_scores')} AS score FROM tuned"
    return f"""
    WITH points AS ({grid_points_sql}),
    tuned AS (
        FROM ({expand_template(parameter_template, TREE_PARAMETERS, " UNION ALL ")})
        QUALIFY count(DISTINCT parameter_value) OVER (PARTITION BY folder, parameter) >= 2)
    SELECT {group_column}, parameter, parameter_value, variable, count(*) AS n_points, avg(score) AS mean_score,
           stddev_samp(score) AS std_score
    FROM ({expand_template(score_template, ["train", "test"], " UNION ALL ")}) WHERE score IS NOT NULL GROUP BY ALL"""


TUNING_CURVES = _tuning_curves_sql("FROM cv_results", "folder")

POOLED_TUNING_CURVES = _tuning_curves_sql(
    f"SELECT *, {_ARCHITECTURE} FROM cv_results WHERE {_IS_RUN_FOLDER}", "architecture"
)

_FOLD_SUMMARY_TEMPLATE = f"{_aggregate_folds_sql('avg', '@s')} AS mean_@, {_aggregate_folds_sql('stddev_pop', '@s')} AS std_@"

CV_SUMMARY = f"""
SELECT folder, candidate, len(test_scores)::INT AS n_folds,
       {expand_template(_FOLD_SUMMARY_TEMPLATE, ["fit_time", "score_time", "train_score", "test_score"])},
       (rank() OVER (PARTITION BY folder ORDER BY round(mean_test_score, 9) DESC NULLS LAST))::INT
           AS rank_test_score
FROM cv_results
"""

BEST_PARAMETERS = f"""
WITH best AS (
    SELECT folder, candidate, -{_aggregate_folds_sql("avg", "test_scores")} AS cv_mse, {expand_template("@", PARAMETER_COLUMNS)}
    FROM cv_results WHERE cv_mse IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY round(cv_mse, 9), candidate) = 1)
SELECT * EXCLUDE (make, model, train_score) FROM test_results LEFT JOIN best USING (folder)
"""
