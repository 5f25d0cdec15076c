"""Numeric string parsing. Invalid input returns null and never raises, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Avoids ``$``, which allows a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def as_integer(column: str) -> Column:
    """Parse an optionally signed 32-bit integer, ignoring surrounding spaces. Null if invalid."""
    return _safe_cast(column, INTEGER_PATTERN, "int")


def as_decimal(column: str) -> Column:
    """Parse a plain decimal as a double. A direct cast would also accept ``NaN`` and ``1d``."""
    return _safe_cast(column, DECIMAL_PATTERN, "double")


def add_numeric_strings(left_column: str, right_column: str) -> Column:
    """Sum two string columns. Return null if either is not numeric."""
    return as_decimal(left_column) + as_decimal(right_column)


def _safe_cast(column: str, pattern: str, data_type: str) -> Column:
    text = F.col(column)
    # Nearly all counts are 0 or 1, and an equality check is much cheaper than a regex and cast.
    fast_path = F.when(text == "0", 0).when(text == "1", 1)
    return fast_path.when(
        is_full_match(text, f" *{pattern} *"), text.try_cast(data_type)
    )
