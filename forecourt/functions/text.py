"""String transformations. Whitespace always means Unicode whitespace, not just spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    substr,
    upper,
)

# The lookbehind keeps matching linear-time on long runs of inner whitespace.
OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, OUTER_WHITESPACE_PATTERN, "")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def capitalize(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest: ``MD Motors`` becomes ``Md motors``."""
    return concat(upper(F.substring(text, 1, 1)), lower(drop_first_chars(text, 1)))


def drop_first_chars(text: Column, count: int) -> Column:
    """Remove the first ``count`` characters."""
    return substr(text, lit(count + 1))


def drop_last_chars(text: Column, count: int) -> Column:
    """Remove the last ``count`` characters."""
    return left(text, length(text) - count)


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of each of ``substrings``, in the order given."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def first_word(text: Column) -> Column:
    """Return the first word, or null if there is none."""
    return regexp_substr(text, lit(r"(?U)\S+"))


def drop_first_word(text: Column) -> Column:
    """Return the words after the first, joined by single spaces, or null if there are none."""
    rest = regexp_extract(text, r"(?sU)\A\s*+\S++\s++(.*\S)", 1)
    return empty_as_null(regexp_replace(rest, r"(?U)\s+", " "))
