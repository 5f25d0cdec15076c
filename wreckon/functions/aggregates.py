"""Aggregate expressions whose results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_true(condition: Column | str) -> Column:
    """Return whether any row in the group satisfies the condition. Never returns null."""
    return F.coalesce(F.bool_or(condition), F.lit(False))


def total(value: Column | str) -> Column:
    """Return the group's sum, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def collect_ordered(value: Column, *order_by: Column) -> Column:
    """Collect the group's values into an array, sorted ascending by the `order_by` keys.

    The whole array is held in a single row, so reduce the group to the required values first.
    """
    sort_keys = [key.alias(f"key{index}") for index, key in enumerate(order_by)]
    return F.sort_array(F.collect_list(F.struct(*sort_keys, value.alias("value"))))[
        "value"
    ]


def concat_ordered(value: Column, separator: str, *order_by: Column) -> Column:
    """Concatenate the non-null values from `collect_ordered`. Return ``''`` if there are none."""
    return F.array_join(collect_ordered(value, *order_by), separator)


def concat_sorted_distinct(value: Column | str, separator: str) -> Column:
    """Concatenate the group's distinct non-null values in ascending order."""
    return F.array_join(F.sort_array(F.collect_set(value)), separator)
