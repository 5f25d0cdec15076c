"""Unit-level operators. A unit is keyed by crash ID and unit number, both non-null."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wreckon.operators.frames import union_by_name
from wreckon.schema import UNIT_KEY


def has_unit_key() -> Column:
    return F.col("crash_id").isNotNull() & F.col("unit_nbr").isNotNull()


def select_unit_keys(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct combinations of non-null unit key and `extra_columns`."""
    return df.filter(has_unit_key()).select(*UNIT_KEY, *extra_columns).distinct()


def group_by_unit(*dfs: DataFrame) -> GroupedData:
    """Union the DataFrames and group by non-null unit key in a single shuffle."""
    return union_by_name(*dfs).filter(has_unit_key()).groupBy(*UNIT_KEY)
