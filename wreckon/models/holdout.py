"""Define the holdout set that is excluded from model training."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Flag about 20% of crashes by the last digit of their ID, so no crash leaks across splits."""
    return F.coalesce(F.substring("crash_id", -1, 1).isin("0", "1"), F.lit(False))
