"""Skew-aware joins for keys that may hold a large share of the rows, such as a default crash ID."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.digests import quoted
from wreckon.operators.frames import (
    estimate_size_bytes,
    create_literal_df,
    union_by_name,
    make_temp_column_name,
)
from wreckon.workspace import materialize

# A key is salted across several tasks once it produces more rows than this.
ROWS_PER_SPLIT = 100_000
# Approximate rows sampled per split to estimate key sizes. Estimates only affect performance.
PROBES_PER_SPLIT = 1_000
# Caps the broadcast list of hot keys. Any key past the cap holds under 1/10,000 of the rows and
# is joined without salting.
MAX_SPLIT_KEYS = 10_000
# Up to this many matches per row, a task's output stays proportional to its input.
MAX_PLAIN_PARTNERS = 16
# Maximum size of the broadcast Bloom filter bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 19


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def count_join_combinations(key: str, *dfs: DataFrame) -> DataFrame:
    """Count an inner join's rows, grouped by the non-key columns, without computing the full join.

    Each input is pre-aggregated and the counts are multiplied (Yan and Larson, "Eager Aggregation
    and Lazy Aggregation", 1995), so cost scales with distinct labels per crash, not row pairs.

    If the first input has only the key column, it is assumed to be selective, and a Bloom filter
    of its keys prunes the other inputs before the shuffle.
    """
    first_df, *other_dfs = dfs
    if first_df.columns == [key]:
        dfs = (first_df, *(bloom_filter_join(df, first_df, key) for df in other_dfs))
    count_columns = [f"_rows{index}" for index in range(len(dfs))]
    count_dfs = [
        df.groupBy(*df.columns).agg(F.count("*").alias(count_column))
        for df, count_column in zip(dfs, count_columns)
    ]
    joined = reduce(lambda a, b: a.join(b, key), count_dfs)
    group_columns = [
        column for column in joined.columns if column not in (key, *count_columns)
    ]
    combinations = reduce(operator.mul, map(F.col, count_columns))
    return joined.groupBy(*group_columns).agg(F.sum(combinations).alias("count"))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join with hot keys salted, assuming few right rows per key; see also `many_to_many_join`.

    Equivalent to ``left.join(right, keys, how)``. A right side under the session's broadcast
    threshold needs no shuffle and is joined directly. Otherwise, left rows with a hot key are
    salted and the matching right rows are replicated for each salt value. Adaptive query execution
    (AQE) alone does not handle skew on a side that was just grouped by the join key.

    `sized_by` lists the DataFrames used to estimate key sizes and defaults to the left side. If
    that is expensive to compute, pass its stored source tables; only their key columns are read.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be split by key.")
    keys = list(keys)
    if _is_broadcastable(right):
        return left.join(right, keys, how)

    fraction = min(1.0, PROBES_PER_SPLIT / ROWS_PER_SPLIT)
    sampled_keys = union_by_name(
        *(df.select(*keys) for df in sized_by or [left])
    ).sample(fraction, seed=0)
    key_sizes = sampled_keys.groupBy(*keys).agg(
        (F.count("*") / fraction).alias("_rows")
    )
    if (hot_keys := _find_hot_keys(key_sizes, keys)) is None:
        return left.join(right, keys, how)

    def with_split_count(df: DataFrame) -> DataFrame:
        split_counts = F.broadcast(
            hot_keys.select(F.struct(*keys).alias("_key"), "_splits")
        )
        joined = df.withColumn("_key", F.struct(*keys)).join(
            split_counts, "_key", "left"
        )
        return joined.drop("_key").withColumn(
            "_splits", F.coalesce("_splits", F.lit(1))
        )

    # Salt by partition ID, which is stable across task retries regardless of row order.
    # A row hash would also be stable, but would give duplicate rows the same salt.
    salted = with_split_count(left).withColumn(
        "_splits", F.spark_partition_id() % F.col("_splits") + 1
    )
    replicated = with_split_count(right).withColumn(
        "_splits", F.explode(F.sequence(F.lit(1), "_splits"))
    )
    return salted.join(replicated, [*keys, "_splits"], how).drop("_splits")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Perform an inner or left join where a key may have many rows on both sides.

    Such a key has a small input but a large fan-out, so neither broadcasting nor AQE distributes
    the work. Keys are sized by output row count, and each hot key is salted into a two-dimensional
    grid whose cells are spread over a fixed number of tasks. `sized_by` supplies cheaper
    DataFrames for counting the left and right keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A {how} join cannot be cut into a grid.")
    keys, (left_keys, right_keys) = list(keys), sized_by or (left, right)
    right_counts = right_keys.groupBy(*keys).agg(F.count("*").alias("_partners"))
    key_sizes = (
        left_keys.groupBy(*keys)
        .count()
        .join(right_counts.filter(F.col("_partners") > MAX_PLAIN_PARTNERS), keys)
        .withColumn("_rows", F.col("count").cast("double") * F.col("_partners"))
    )
    if (hot_keys := _find_hot_keys(key_sizes, keys)) is None:
        return skew_join(left, right, keys, how, [left_keys])

    # Roughly square cells minimize row replication.
    height = F.ceil(F.sqrt(F.col("_splits") * F.col("count") / F.col("_partners")))
    grids = hot_keys.withColumn("_height", F.least(height, "_splits", "count")).select(
        *keys, "_height", F.ceil(F.col("_splits") / F.col("_height")).alias("_width")
    )
    hot_right = materialize(right.join(F.broadcast(grids), keys))
    matched_grids = F.broadcast(hot_right.select(*grids.columns).distinct())
    hot_joined = _salt_and_replicate(
        materialize(left.join(matched_grids, keys)), keys, "_height", "_width"
    ).join(
        _salt_and_replicate(hot_right, keys, "_width", "_height").hint("merge"),
        grids.columns,
    )
    cold_left, cold_right, cold_keys = (
        df.join(matched_grids, keys, "left_anti") for df in (left, right, left_keys)
    )
    cold_joined = skew_join(cold_left, cold_right, keys, how, [cold_keys])
    return cold_joined.unionByName(hot_joined.drop("_height", "_width"))


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`, tolerating skew on either side."""
    return skew_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def bloom_filter_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key may exist in `other`, or the remaining rows with ``left_anti``.

    The keys of `other` are hashed into a fixed-size bitmap that can be broadcast regardless of
    cardinality, so most rows avoid the shuffle of an exact join. A saturated bitmap is still
    correct but prunes nothing.
    """
    # Cast so that equal numbers of different types produce the same hash.
    key_hash = F.xxhash64(F.col(quoted(key)).cast(rows.schema[key].dataType))
    return _probe_bitmap(rows, key_hash, _build_bitmap(other, key_hash), how)


def split_by_bloom_filter(
    rows: DataFrame, hash_expr: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and non-matches against the single column of `hashes`.

    `rows` is not shuffled, and equal hashes go to the same output; see `bloom_filter_join`.
    """
    bitmap = materialize(_build_bitmap(hashes.toDF("hash"), F.col("hash")))
    return _probe_bitmap(rows, hash_expr, bitmap, "left_semi"), _probe_bitmap(
        rows, hash_expr, bitmap, "left_anti"
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an anti join, shuffling only the rows whose first key may exist in `other`."""
    if _is_broadcastable(other):
        return rows.join(other, list(keys), "left_anti")
    candidates = bloom_filter_join(rows, other, keys[0])
    unmatched = skew_join(candidates, other.select(*keys), keys, "left_anti")
    return unmatched.unionByName(bloom_filter_join(rows, other, keys[0], "left_anti"))


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `incoming` that are not in `existing`, using null-safe equality.

    Only existing rows whose hash matches an incoming row are compared exactly. If there are few
    incoming hashes, Spark broadcasts them and the existing table is not shuffled.
    """
    columns = [quoted(column) for column in incoming.columns]
    row_hash = F.expr(f"xxhash64({', '.join(columns)})").alias("_hash")
    hashed = existing.select(*columns, row_hash)
    candidates = semi_join(hashed, incoming.select(row_hash), ["_hash"])
    match_counts = (
        union_by_name(incoming, candidates)
        .groupBy(*columns)
        .agg(F.count("_hash").alias("_held"))
    )
    return match_counts.filter(F.col("_held") == 0).drop("_held")


def _word_and_bit(hash_expr: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_expr.bitwiseAND(63).cast("int")
    )
    return F.pmod(F.shiftright(hash_expr, 6), F.lit(BITMAP_WORDS)), bit_mask


def _build_bitmap(rows: DataFrame, hash_expr: Column) -> DataFrame:
    word_index, bit_mask = _word_and_bit(hash_expr)
    return rows.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))


def _probe_bitmap(
    rows: DataFrame, hash_expr: Column, bitmap: DataFrame, how: str
) -> DataFrame:
    bits_column, (word_index, bit_mask) = make_temp_column_name(
        rows, "bits"
    ), _word_and_bit(hash_expr)
    is_set = (word_index == F.col(f"{bits_column}_word")) & (
        F.col(bits_column).bitwiseAND(bit_mask) != 0
    )
    return rows.join(
        F.broadcast(bitmap.toDF(f"{bits_column}_word", bits_column)), is_set, how
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _max_splits(spark: SparkSession) -> int:
    return 4 * shuffle_partitions(spark)


def _find_hot_keys(key_sizes: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the keys, including null, whose ``_rows`` require multiple ``_splits``, or None."""
    spark = key_sizes.sparkSession
    row_count = F.col("_rows")
    split_count = F.least(F.ceil(row_count / ROWS_PER_SPLIT), F.lit(_max_splits(spark)))
    hot_keys = key_sizes.filter(row_count > ROWS_PER_SPLIT).withColumn(
        "_splits", split_count.cast("int")
    )
    top_keys = hot_keys.orderBy(row_count.desc(), *keys).take(MAX_SPLIT_KEYS)
    return (
        create_literal_df(spark, top_keys, hot_keys.schema.toDDL())
        if top_keys
        else None
    )


def _salt_and_replicate(
    stored: DataFrame, keys: list[str], salt_axis: str, replica_axis: str
) -> DataFrame:
    """Salt rows along one axis of their key's grid and replicate them along the other.

    Salts are assigned round-robin, which also spreads duplicate rows. A stored table has a fixed
    row order, so the assignment is deterministic across task retries.
    """
    return (
        stored.withColumn(
            salt_axis, F.monotonically_increasing_id() % F.col(salt_axis) + 1
        )
        .withColumn(replica_axis, F.explode(F.sequence(F.lit(1), replica_axis)))
        .repartition(_max_splits(stored.sparkSession), *keys, "_height", "_width")
    )
