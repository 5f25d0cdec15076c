"""Ranking operators. All sort by a measure descending, then a key ascending, both nulls last."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.functions.aggregates import collect_ordered
from wreckon.operators.frames import create_literal_df
from wreckon.workspace import checkpoint

# Rows per window partition when computing a lag over a sequence that may not fit in one task.
ROWS_PER_BLOCK = 10_000


def ranking_order(measure: str, key: str) -> list[Column]:
    return [F.desc_nulls_last(measure), F.asc_nulls_last(key)]


def top_k(df: DataFrame, k: int, measure: str, key: str) -> DataFrame:
    """Return the top k rows with a leading ``place`` column. Tasks emit only their local top k."""
    top_rows = df.orderBy(*ranking_order(measure, key)).limit(k)
    sort_keys = [F.isnull(measure), -F.col(measure), F.isnull(key), F.col(key)]
    collected = top_rows.agg(collect_ordered(F.struct("*"), *sort_keys).alias("rows"))
    return collected.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("place"), "col.*"
    )


def rank_slice(
    df: DataFrame, first: int, last: int, measure: str, key: str
) -> DataFrame:
    """Return ranks `first` to `last` from a single ranking, so boundary ties break consistently."""
    return top_k(df, last, measure, key).filter(F.col("place") >= first)


def top_per_group(
    df: DataFrame, group_column: str, k: int, measure: str, key: str
) -> DataFrame:
    """Return the top k rows of each group, with their rank in ``place``.

    Spark also applies the limit before the shuffle, so large groups are pruned map-side.
    """
    window = Window.partitionBy(group_column).orderBy(*ranking_order(measure, key))
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key; nulls sort earliest. Tasks emit only their local latest."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_top_values(
    df: DataFrame, column: str, k: int, among: DataFrame, weight: str | None = None
) -> DataFrame:
    """Keep rows whose value is in the top k of `among`, by row count or total `weight`.

    Null can rank in the top k but matches no row. Values with only null weights are not ranked.
    """
    totals = among.groupBy(column).agg(F.sum(weight or F.lit(1)).alias("_total"))
    non_null_totals = totals.dropna(subset=["_total"])
    top_values = (
        non_null_totals.orderBy(*ranking_order("_total", column))
        .limit(k)
        .select(column)
    )
    return df.join(F.broadcast(top_values), column, "left_semi")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based row number over a total ordering, without moving all rows to one partition.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. They are checkpointed because Spark resamples range bounds on every run.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(partitioned.withColumns(id_columns))
    # One row per partition, which bounds the size of both the collect and the broadcast.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.max("_id")).collect()
    )
    cumulative_counts = accumulate(row_count for _, row_count, _ in partition_stats)
    offsets = [
        (partition_id, end - max_id)
        for (partition_id, _, max_id), end in zip(partition_stats, cumulative_counts)
    ]
    lookup = F.broadcast(
        create_literal_df(df.sparkSession, offsets, "_range int, _shift long")
    )
    return partitioned.join(lookup, "_range").select(
        F.expr("_id + _shift").alias(output_column), *df.columns
    )


def rank_all(
    df: DataFrame, measure: str, key: str, place_type: str = "int"
) -> DataFrame:
    """Return all rows in rank order, with a leading ``place`` column."""
    numbered = with_global_row_number(df, ranking_order(measure, key), "place")
    return numbered.withColumn("place", F.col("place").cast(place_type))


def with_lag(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``, the preceding row's value within each key; null for a key's first row.

    A plain window would send every row of a hot key to one task. Instead, the sorted rows are
    split into fixed-size blocks, and the last row of each block is replicated into the next.
    """
    numbered = with_global_row_number(df, [*keys, *order_by], "_number")
    current_block = F.floor(F.col("_number") / ROWS_PER_BLOCK)
    next_row_block = F.floor((F.col("_number") + 1) / ROWS_PER_BLOCK)
    window = Window.partitionBy("_block", *keys).orderBy("_number")
    return (
        numbered.withColumn(
            "_block", F.explode(F.sequence(current_block, next_row_block))
        )
        .withColumn("previous", F.lag(value).over(window))
        .filter(F.col("_block") == current_block)
        .drop("_number", "_block")
    )
