"""Column expressions shared by all operators for reading and normalizing input."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckon.functions.digests import quoted


def named(column: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or quotes."""
    return F.col(quoted(column))


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(column).cast("string"), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lower-case only A-Z. Unicode lower-casing would also map the Kelvin sign to ``k``."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
