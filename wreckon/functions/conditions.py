"""SQL predicates for tables in which every column is a string."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckon.functions.numbers import INTEGER_PATTERN

_STRING_LITERAL = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_NUMERIC_LITERAL = r"[+-]?\s*\.?[0-9][0-9.]*"
_COMPARISON = r"\s*[<>=!]+\s*"
_RANGE_OR_LIST = r"\s+(?:NOT\s+)?(?:BETWEEN\s+|IN\s*\(\s*)"


def lenient_condition(condition: str, columns: Iterable[str]) -> Column:
    """Parse a Spark SQL predicate, safely casting columns to INT when compared with a number.

    Spark's implicit cast in ``death_cnt = 1`` would fail the job on the first ``NA``. Here,
    non-integer strings become null, so the comparison evaluates to null. This applies to comparison
    operators, ``BETWEEN`` and ``IN``. For decimals and arithmetic, use
    ``try_cast(column AS DOUBLE)``.
    """
    escaped_names = "|".join(map(re.escape, columns))
    column_pattern = rf"(?:`(?:{escaped_names})`|\b(?:{escaped_names})\b)"
    pattern = (
        rf"{_STRING_LITERAL}"
        rf"|(?P<number_first>(?<!\w){_NUMERIC_LITERAL}{_COMPARISON})?(?P<column>{column_pattern})"
        rf"(?(number_first)|(?=(?:{_COMPARISON}|{_RANGE_OR_LIST}){_NUMERIC_LITERAL}))"
    )

    def add_integer_cast(match: re.Match) -> str:
        if (name := match["column"]) is None:
            return match[0]
        is_integer = rf"{name} RLIKE r'\A *{INTEGER_PATTERN} *\z'"
        return f"{match['number_first'] or ''}if({is_integer}, try_cast({name} AS INT), NULL)"

    return F.expr(
        re.sub(pattern, add_integer_cast, condition, flags=re.IGNORECASE | re.DOTALL)
    )
