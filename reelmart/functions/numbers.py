"""Parse numbers from string columns.

`try_cast` returns null for invalid input by throwing and catching an exception, which costs as much as casting
a hundred valid rows. To avoid this, strings are cast only after matching a numeric regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, when

_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
_DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def as_integer(text: Column) -> Column:
    """Parse `text` as a 64-bit integer; null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def as_decimal_number(text: Column) -> Column:
    """Parse `text` in decimal or scientific notation as a double; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def extract_integer(
    text: Column, pattern: str, data_type: str = "int", group: int = 1
) -> Column:
    """Extract a capture group of `pattern` as an integer; null if there is no match or the value overflows."""
    return nullif(regexp_extract(text, pattern, group), lit("")).try_cast(data_type)
