"""Single-pass summary statistics based on fixed-size sketches and histograms."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.aggregates import total
from wreckon.operators.frames import create_literal_df, union_by_name
from wreckon.sources.catalog import Source, open_catalog

# A Theta sketch of 2^14 hashes is exact up to that cardinality, with about 0.8% error above it.
THETA_LOG_SIZE = 14
# The frequent-items sketch's count error is at most 3.5 / MAX_TRACKED_ITEMS of the total rows.
MAX_TRACKED_ITEMS = 10_000
# Number of intermediate sketch merge tasks, regardless of the number of input splits.
MERGE_TASKS = 256


def approx_distinct_by_make(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct crash and vehicle counts per make and overall from the raw records.

    Theta sketches retain the smallest hashes, so duplicates and row order do not affect estimates.
    """
    units = open_catalog(spark, source).raw("units")
    # Prefix crash IDs because sketches ignore empty strings, which are valid IDs here.
    inputs = {
        "crashes": F.concat(F.lit("#"), "crash_id"),
        "vehicles": labels.normalize_vin(),
    }
    sketches = [F.theta_sketch_agg(name, THETA_LOG_SIZE).alias(name) for name in inputs]
    by_make = (
        units.withColumns(inputs)
        .groupBy("veh_make_id")
        .agg(F.lit(False).alias("is_total"), F.count("*").alias("raw_rows"), *sketches)
    )
    unions = [F.theta_union_agg(name, THETA_LOG_SIZE).alias(name) for name in inputs]
    overall = by_make.agg(
        F.lit(True).alias("is_total"), total("raw_rows").alias("raw_rows"), *unions
    )
    estimates = [F.theta_sketch_estimate(name).alias(name) for name in inputs]
    return union_by_name(by_make, overall).select(
        "is_total", "veh_make_id", "raw_rows", *estimates
    )


def approx_frequent_driver_zips(
    spark: SparkSession, source: Source, min_share: float = 0.005
) -> DataFrame:
    """Estimate counts for driver ZIP codes in at least `min_share` of raw person rows with a ZIP.

    There are no false negatives, but ZIP codes just below the threshold may be included because
    of sketch error.
    """
    error_bound = 3.5 / MAX_TRACKED_ITEMS
    if min_share < 4 * error_bound:
        raise ValueError(f"The sketch cannot resolve a share below {4 * error_bound}.")
    zip_codes = open_catalog(spark, source).raw("persons").select("drvr_zip").dropna()
    # Spark's sketch merge fails on empty partitions. Add a null row, which does not affect the
    # counts, and repartition the few partial sketches into one partition before the final merge.
    partial_sketches = (
        zip_codes.union(create_literal_df(spark, [(None,)], "drvr_zip string"))
        .withColumn("task", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("task")
        .agg(
            F.expr(f"approx_top_k_accumulate(drvr_zip, {MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
            F.count("drvr_zip").alias("rows"),
        )
    )
    merged = partial_sketches.repartition(1).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    max_candidates = math.ceil(1 / (min_share - 2 * error_bound))
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_rows"
        )
        .toDF("drvr_zip", "estimated_rows", "total_rows")
        .dropna()
        .filter(
            F.col("estimated_rows") >= (min_share - error_bound) * F.col("total_rows")
        )
    )


def age_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute age percentiles of persons in crashes for each injury severity.

    With only 121 valid ages, a histogram is exact and smaller than a sketch.
    """
    severity_col = "prsn_injry_sev_id"
    persons = open_catalog(spark, source).rows("persons", severity_col, "prsn_age")
    histogram = persons.groupBy(severity_col, labels.parse_age().alias("age")).count()
    window = Window.partitionBy(severity_col)
    person_count = F.sum("count")
    cumulative_counts = histogram.dropna(subset=["age"]).withColumns(
        {
            "people": person_count.over(window),
            "up_to_age": person_count.over(window.orderBy("age")),
        }
    )
    return (
        cumulative_counts.withColumn("percent", F.explode(F.lit(list(percentiles))))
        .filter(F.col("up_to_age") * 100 >= F.col("people") * F.col("percent"))
        .groupBy(severity_col, "percent", "people")
        .agg(F.min("age").alias("age"))
    )
