"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable, Sequence

from forecourt.functions.dates import MONTHS
from forecourt.schemas import LISTINGS, DOUBLE_TYPE, NUMERIC_FEATURES, STRING_TYPE

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def nullify_missing_sql(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ('', 'None', 'nan') THEN {expr} END"


def strip_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_date_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({expr} AS DATE) END"


def impute_medians_sql(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that imputes nulls with the model, make or global median, in that order, and adds ``n_filled``."""
    impute_template = """coalesce(@,
        CASE WHEN make IS NOT NULL AND model IS NOT NULL THEN median(@) OVER (PARTITION BY make, model) END,
        CASE WHEN make IS NOT NULL THEN median(@) OVER (PARTITION BY make) END,
        median(@) OVER ())"""
    return f"""(
        SELECT * REPLACE ({expand_template(f"{impute_template} AS @", columns)}),
               {expand_template(f"(@ IS NULL AND {impute_template} IS NOT NULL)::INT", columns, " + ")} AS n_filled
        FROM {table})"""


_TEXT_COLUMNS = [field.name for field in LISTINGS if field.dataType == STRING_TYPE]
_NUMBER_COLUMNS = [field.name for field in LISTINGS if field.dataType == DOUBLE_TYPE]

NORMALISED_LISTINGS = f"""(
    SELECT * REPLACE (
        {expand_template(nullify_missing_sql("@") + " AS @", _TEXT_COLUMNS)},
        {expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", _NUMBER_COLUMNS)})
    FROM listings)"""

NCT_REMAINING = f"coalesce(nct_year - 2022 + (list_position({list(MONTHS)}, nct_month) - 9) / 12, -1)"

PRICED_LISTINGS = f"""(
    SELECT *, ln(price) AS log_price, 2022 - vehicle_year AS age, {NCT_REMAINING} AS nct_remaining
    FROM {NORMALISED_LISTINGS} WHERE price > 0)"""

IMPUTED_LISTINGS = impute_medians_sql(PRICED_LISTINGS, NUMERIC_FEATURES)

IS_LOW_MILEAGE = "coalesce(age >= 1 AND mileage / age < 1000, false)"
