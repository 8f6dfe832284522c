"""DuckDB SQL for the expected results of ``queries.storage``."""

from pyspark.sql.types import StructField

from forecourt.queries.shared_sql import NORMALISED_LISTINGS, nullify_missing_sql
from forecourt.schemas import DOUBLE_TYPE, STRING_TYPE
from forecourt.sources.database import TABLE_SCHEMAS


def _profile_column_sql(table: str, column: StructField) -> str:
    value_expr, length_expr = column.name, "0"
    if column.dataType == STRING_TYPE:
        value_expr = nullify_missing_sql(value_expr)
        length_expr = "length(value)"
    elif column.dataType == DOUBLE_TYPE:
        value_expr = f"CASE WHEN NOT isnan({value_expr}) THEN {value_expr} END"
    return f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS n_rows,
           count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
           coalesce(sum({length_expr}), 0)::BIGINT AS n_chars
    FROM (SELECT {value_expr} AS value FROM {table})"""


RAW_ROWS_OF_DAY = "FROM raw_listings WHERE download_date = '2022-09-13'"

LISTINGS_OF_DAY = f"FROM {NORMALISED_LISTINGS} WHERE download_date = DATE '2022-09-07'"

EXPORT_LISTINGS_CSV = f"FROM {NORMALISED_LISTINGS}"

DATABASE_ROUNDTRIP = " UNION ALL ".join(
    _profile_column_sql(table, column)
    for table, schema in TABLE_SCHEMAS.items()
    for column in schema
)
