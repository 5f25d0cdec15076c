"""Hash digests that replace wide values to reduce shuffle and streaming state size."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# These bytes never occur in valid UTF-8, so neither can be mistaken for part of a value.
_SEPARATOR = "string(X'FF')"
_NULL_MARKER = "string(X'FE')"

_HEX_DIGEST_LENGTH = 64


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def row_digest(columns: Iterable[str]) -> Column:
    """Hash a row of string columns. Nulls are equal to each other and distinct from any string."""
    values = ", ".join(
        f"coalesce({quoted(column)}, {_NULL_MARKER})" for column in columns
    )
    return _digest(f"concat_ws({_SEPARATOR}, {values})")


def array_digest(column: str) -> Column:
    """Compute `row_digest` for a row stored as an array of strings."""
    return _digest(f"array_join({quoted(column)}, {_SEPARATOR}, {_NULL_MARKER})")


def short_key(value: Column) -> Column:
    """Return the string if it is shorter than its SHA-256 hex digest, otherwise the digest."""
    return F.when(F.length(value) < _HEX_DIGEST_LENGTH, value).otherwise(
        F.sha2(value, 256)
    )


def _digest(sql_expr: str) -> Column:
    """Return SHA-256 truncated to 128 bits (collision probability about 10^-15 for 10^12 rows)."""
    return F.expr(f"unhex(left(sha2({sql_expr}, 256), 32))")
