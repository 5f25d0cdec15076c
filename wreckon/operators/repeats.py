"""Deduplication of stored tables without a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.functions.digests import quoted
from wreckon.operators.frames import select_with_digest
from wreckon.operators.joins import split_by_bloom_filter


def distinct_records(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate an all-string table on the full row, returning `columns` (all by default)."""
    return (
        select_with_digest(df, columns).distinct().select(*columns)
        if columns
        else df.distinct()
    )


def deduplicate_stored(
    stored_df: DataFrame, columns: Sequence[str] = (), ids: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like `distinct_records`, for a table that is cheap to scan three times.

    Only a hash of each row's `ids` (all columns by default) is grouped. Rows with a unique hash
    have no duplicates and can skip the shuffle; the rest are compared. Low-cardinality `ids`
    therefore affect performance but not correctness.
    """
    id_hash = F.xxhash64(*map(quoted, ids or stored_df.columns))
    duplicate_hashes = (
        stored_df.groupBy(id_hash.alias("hash")).count().filter(F.col("count") > 1)
    )
    candidates, unique_rows = split_by_bloom_filter(
        stored_df, id_hash, duplicate_hashes.select("hash")
    )
    return unique_rows.select(*columns or "*").union(
        distinct_records(candidates, columns)
    )
