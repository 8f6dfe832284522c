"""Normalization of missing values to null."""

# Sentinel strings that legacy tools stored in place of a missing value.
NULL_SENTINELS = ("", "None", "nan")


def missing_as_null(name: str, dtype: str) -> str:
    """Build a SQL expression that converts NaN and sentinel strings to null in column ``name`` of type ``dtype``."""
    column = quoted(name)
    if dtype == "string":
        return f"if({column} IN {NULL_SENTINELS}, NULL, {column})"
    if dtype in ("double", "float"):
        return f"nanvl({column}, NULL)"
    return column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
