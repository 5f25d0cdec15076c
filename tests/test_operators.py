import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import as_if_huge, to_multiset, collect_tuples, settings
from wreckon.operators import baskets, frames, joins, ranking
from wreckon.operators.frames import create_literal_df


@pytest.fixture(autouse=True)
def large_table_paths(spark):
    with as_if_huge(spark):
        yield


def make_keyed_df(spark, value_col: str, key_counts: dict):
    rows = [(*key, n % 3) for key, count in key_counts.items() for n in range(count)]
    random.Random(0).shuffle(rows)
    return create_literal_df(spark, rows, f"crash string, unit string, {value_col} int")


def max_partition_share(df) -> float:
    sizes = Counter(row[0] for row in df.select(F.spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_split_keys", [1, 100])
def test_skew_join_matches_regular_join(spark, monkeypatch, how, max_split_keys):
    monkeypatch.setattr(joins, "MAX_SPLIT_KEYS", max_split_keys)
    null_keys = {(None, "1"): 20, ("a", None): 9}
    left = make_keyed_df(
        spark,
        "x",
        {("a", "1"): 30, ("b", "1"): 1, ("c", "1"): 12, ("d", "1"): 1} | null_keys,
    )
    right = make_keyed_df(
        spark, "y", {("a", "1"): 11, ("b", "1"): 90, ("e", "1"): 30} | null_keys
    )
    join_keys = ["crash", "unit"]
    joined_df = joins.skew_join(left, right, join_keys, how, sized_by=[left, right])
    expected_df = left.join(right, join_keys, how)
    assert joined_df.columns == expected_df.columns
    assert to_multiset(joined_df) == to_multiset(expected_df)


@pytest.mark.parametrize("hot_key", ["0", None])
def test_skew_join_distributes_hot_key_across_partitions(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(
        F.col("id").cast("string")
    )
    df = spark.range(0, 6000, numPartitions=40).select(key.alias("key"))
    counts_df = df.groupBy("key").count()
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        assert max_partition_share(df.join(counts_df, "key", "left")) > 1 / 3
        assert (
            max_partition_share(joins.skew_join(df, counts_df, ["key"], "left")) < 0.12
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_regular_join(spark, how):
    shared_keys = {(None, "1"): 20, ("d", "1"): 1}
    left = make_keyed_df(
        spark, "x", {("a", "1"): 30, ("b", "1"): 1, ("c", "1"): 12} | shared_keys
    )
    right = make_keyed_df(
        spark, "y", {("a", "1"): 11, ("b", "1"): 90, ("e", "1"): 9} | shared_keys
    )
    # The size estimate includes rows for key c, which is missing from the actual right side.
    sizing_df = right.union(make_keyed_df(spark, "y", {("c", "1"): 50}))
    join_keys = ["crash", "unit"]
    joined_df = joins.many_to_many_join(
        left, right, join_keys, how, sized_by=(left, sizing_df)
    )
    expected_df = left.join(right, join_keys, how)
    assert joined_df.columns == expected_df.columns
    assert to_multiset(joined_df) == to_multiset(expected_df)


def test_bloom_filter_has_no_false_negatives_with_mixed_key_types(spark):
    df = create_literal_df(spark, zip([*range(500), None]), "key int")
    keys_df = create_literal_df(spark, zip(range(0, 500, 25)), "key long")
    candidate_keys = {
        key for (key,) in joins.bloom_filter_join(df, keys_df, "key").collect()
    }
    assert set(range(0, 500, 25)) < candidate_keys and len(candidate_keys) < 150
    unmatched_df = joins.anti_join(df, keys_df, ["key"])
    assert to_multiset(unmatched_df) == to_multiset(
        df.join(keys_df, "key", "left_anti")
    )


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        joins.skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_counts_join_combinations_without_materializing_them(spark):
    df = spark.range(1_000_000).select(F.lit("hot").alias("crash"))
    labelled_df = df.withColumn("make", F.lit("A"))
    assert collect_tuples(
        joins.count_join_combinations("crash", df, df, labelled_df)
    ) == [("A", 10**18)]


def test_rank_all_handles_ties_and_nulls_across_range_partitions(spark):
    rows = [(str(n), [0, 0, 0, None, n % 7][n % 5]) for n in range(500)] + [(None, 0)]
    ranked_df = ranking.rank_all(
        create_literal_df(spark, rows, "key string, score int"), "score", "key"
    )
    rows.sort(key=lambda row: (row[1] is None, -(row[1] or 0), row[0] is None, row[0]))
    assert to_multiset(ranked_df) == to_multiset(
        (rank, *row) for rank, row in enumerate(rows, 1)
    )


def test_lag_crosses_block_boundaries_for_hot_key(spark):
    rows = [
        (key, n)
        for key, count in {"a": 1, "b": 200, "c": 4}.items()
        for n in range(count)
    ]
    df = create_literal_df(spark, rows[::-1], "key string, n int")
    lagged_df = ranking.with_lag(df, ["key"], ["n"], F.col("n"))
    assert to_multiset(lagged_df) == to_multiset(
        (key, n, n - 1 if n else None) for key, n in rows
    )
    assert max_partition_share(lagged_df.filter("previous >= 0")) < 0.6


def test_null_counts_towards_top_n_but_matches_no_rows(spark):
    df = create_literal_df(
        spark, zip([None, None, None, "a", "a", "b"]), "state string"
    )
    assert collect_tuples(ranking.filter_top_values(df, "state", 2, df)) == [
        ("a",),
        ("a",),
    ]


def test_count_pairs_handles_baskets_spanning_multiple_chunks(spark):
    groups = {1: "abcdefg", 2: "abcdefg", 3: "gga", 4: "z"}
    df = create_literal_df(
        spark, [(g, i) for g, items in groups.items() for i in items], "g int, i string"
    )
    expected = Counter(
        pair
        for items in groups.values()
        for pair in combinations(sorted(set(items)), 2)
    )
    pairs_df = baskets.count_pairs(baskets.build_baskets(df, ["g"], "i"))
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, count) for pair, count in expected.items()
    )


def test_frequent_itemsets_with_basket_containing_all_items(spark):
    items = [f"{n:03}" for n in range(400)]
    windows = [items[start : start + 3] for start in range(len(items))]
    rows = [(items, 1), *((window, 1) for window in windows)]
    df = create_literal_df(spark, rows, "items array<string>, groups long")
    window_support = Counter(
        itemset
        for window in windows
        for n in (1, 2, 3)
        for itemset in combinations(window, n)
    )
    actual = {
        tuple(itemset): count
        for itemset, count in collect_tuples(baskets.find_frequent_itemsets(df, 2))
    }
    assert actual == {itemset: count + 1 for itemset, count in window_support.items()}


def test_find_new_rows_handles_hash_collisions(spark):
    # Spark's hash skips nulls, so ("a", None) and (None, "a") collide.
    existing_df = create_literal_df(spark, [("a", None)], "x string, y string")
    incoming_df = create_literal_df(
        spark, [("a", None), (None, "a"), (None, "a")], "x string, y string"
    )
    assert collect_tuples(joins.find_new_rows(incoming_df, existing_df)) == [
        (None, "a")
    ]


def test_take_distinct_rows_scans_past_leading_duplicates(spark):
    df = create_literal_df(spark, zip(["a"] * 500 + ["b", None]), "x string")
    assert to_multiset(frames.take_distinct_rows(df, 5)) == to_multiset(
        [("a",), ("b",), (None,)]
    )
