"""Rankings, cross-tabulations and co-occurrence counts over the crash records."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.aggregates import any_true
from wreckon.functions.numbers import as_decimal, as_integer
from wreckon.operators import ranking
from wreckon.operators.baskets import (
    build_baskets,
    find_frequent_itemsets,
    count_items,
    count_pairs,
)
from wreckon.operators.frames import union_by_name
from wreckon.operators.joins import semi_join, skew_join
from wreckon.operators.units import group_by_unit, select_unit_keys
from wreckon.plans.analyses import casualty_totals
from wreckon.schema import FACTOR_COLUMNS, UNIT_KEY
from wreckon.sources.catalog import Source, open_catalog
from wreckon.workspace import materialize


def top_makes_per_owner_zip(
    spark: SparkSession, source: Source, k: int = 3
) -> DataFrame:
    """Return the `k` most frequent vehicle makes in each owner ZIP code."""
    units = open_catalog(spark, source).rows("units", "ownr_zip", "veh_make_id")
    valid_units = units.filter(
        F.col("ownr_zip").isNotNull() & labels.is_known("veh_make_id")
    )
    make_counts = valid_units.groupBy("ownr_zip", "veh_make_id").count()
    top_makes = ranking.top_per_group(
        make_counts, "ownr_zip", k, "count", "veh_make_id"
    )
    return top_makes.select("ownr_zip", "place", "veh_make_id", "count")


def crashes_ranked_by_casualties(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all crashes by injuries plus deaths, so callers can select any range of ranks."""
    crashes = casualty_totals(open_catalog(spark, source), "crash_id").dropna(
        subset=["crash_id"]
    )
    return ranking.rank_all(crashes, "tot_casualties", "crash_id", place_type="long")


def casualty_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count units, crashes and casualties by make, body style and plate state, with all subtotals.

    ``rolled_up`` is the grouping ID (bits 4, 2, 1), which distinguishes subtotals from null values.
    """
    dimensions = ["veh_make_id", "veh_body_styl_id", "veh_lic_state_id"]
    units = open_catalog(spark, source).rows(
        "units", "crash_id", *dimensions, "tot_injry_cnt", "death_cnt"
    )
    cube = (
        units.withColumn("casualties", labels.casualties())
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count("*").alias("unit_rows"),
            F.count_distinct("crash_id").alias("crashes"),
            F.sum("casualties").alias("tot_casualties"),
        )
    )
    return cube.select(
        "rolled_up", *dimensions, "unit_rows", "crashes", "tot_casualties"
    )


def contributing_factor_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank contributing factors by crash count, with the share of those crashes that were fatal."""
    units = open_catalog(spark, source).raw("units")
    fatal = units.filter(as_integer("death_cnt") > 0).select(
        "crash_id", F.lit(True).alias("fatal")
    )
    factors = (
        skew_join(
            _get_crash_factors(units),
            fatal.distinct(),
            ["crash_id"],
            "left",
            sized_by=[units],
        )
        .groupBy("factor")
        .agg(F.count("*").alias("crashes"), F.count("fatal").alias("fatal_crashes"))
        .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))
    )
    return ranking.rank_all(factors, "crashes", "factor")


def frequent_factor_sets(
    spark: SparkSession, source: Source, min_crashes: int = 5, one_in: int = 10_000
) -> DataFrame:
    """Find frequent itemsets of any size among the contributing factors of each crash.

    An itemset must occur in at least `min_crashes` crashes and 1/`one_in` of those with any factor.
    """
    crash_factors = materialize(
        _get_crash_factors(open_catalog(spark, source).raw("units"))
    )
    crash_count = crash_factors.select("crash_id").distinct().count()
    min_count = max(min_crashes, math.ceil(crash_count / one_in))

    # Infrequent factors cannot be in a frequent itemset, so prune them to limit basket size.
    frequent_factors = (
        crash_factors.groupBy("factor").count().filter(F.col("count") >= min_count)
    )
    pruned = semi_join(crash_factors, frequent_factors, ["factor"])
    return find_frequent_itemsets(
        build_baskets(pruned, ["crash_id"], "factor"), min_count
    ).select(
        F.array_join("items", "|").alias("factors"),
        F.size("items").alias("set_size"),
        F.col("groups").alias("crashes"),
        (F.col("groups") / crash_count).alias("support"),
    )


def _get_crash_factors(units: DataFrame) -> DataFrame:
    factors = units.select(
        "crash_id", F.explode(labels.contributing_factors()).alias("factor")
    )
    return factors.filter(F.col("crash_id").isNotNull()).distinct()


def make_pairs_in_crashes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the crashes in which each pair of vehicle makes co-occurs, and compute its ``lift``."""
    units = open_catalog(spark, source).raw("units")
    valid_units = units.filter(
        F.col("crash_id").isNotNull() & labels.is_known("veh_make_id")
    )
    baskets = materialize(build_baskets(valid_units, ["crash_id"], "veh_make_id"))
    pairs = count_pairs(baskets).toDF("make_a", "make_b", "crashes")
    for side in "ab":
        pairs = pairs.join(
            count_items(baskets).toDF(f"make_{side}", f"own_{side}"), f"make_{side}"
        )
    total_crashes = baskets.agg(F.sum("groups").cast("double")).scalar()
    lift = (
        F.col("crashes")
        * total_crashes
        / (F.col("own_a").cast("double") * F.col("own_b"))
    )
    return pairs.select("make_a", "make_b", "crashes", lift.alias("lift"))


def charge_terms(
    spark: SparkSession, source: Source, max_words: int = 3, min_rows: int = 2
) -> DataFrame:
    """Count the n-grams in the charge text and how often the standard filters miss them.

    ``unfiltered_rows`` counts charges that match neither the speeding nor the hit-and-run filter.
    """
    charges = open_catalog(spark, source).rows("charges", "crash_id", "charge")
    normalized = charges.select(
        "crash_id",
        F.upper(F.regexp_replace("charge", "[^A-Za-z0-9]+", " ")).alias("text"),
        (~labels.is_speeding_charge() & ~labels.is_hit_and_run_charge()).alias(
            "unfiltered"
        ),
    )
    ngrams = [_extract_ngrams("text", n) for n in range(1, max_words + 1)]
    terms = (
        normalized.withColumn("term", F.explode(F.array_distinct(F.concat(*ngrams))))
        .groupBy("term")
        .agg(
            F.count("*").alias("charge_rows"),
            F.count_distinct("crash_id").alias("crashes"),
            F.count_if("unfiltered").alias("unfiltered_rows"),
        )
        .filter(F.col("charge_rows") >= min_rows)
    )
    return terms.select(
        "term", F.size(F.split("term", " ")).alias("words"), *terms.columns[1:]
    )


def _extract_ngrams(column: str, n: int) -> Column:
    """Extract all word n-grams of length `n`. The lookahead allows overlapping matches."""
    return F.regexp_extract_all(column, F.lit(rf"(?=(\w++(?: \w++){{{n - 1}}}))\w++"))


def licence_condition_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, charged and killed drivers for each licence endorsement and restriction."""
    catalog = open_catalog(spark, source)

    def read_conditions(table: str, kind: str, column: str) -> DataFrame:
        df = catalog.raw(table).withColumns(
            {"kind": F.lit(kind), "entry": F.col(column)}
        )
        return df.filter(F.col("entry").isNotNull())

    conditions = union_by_name(
        read_conditions("endorsements", "endorsement", "drvr_lic_endors_id"),
        read_conditions("restrictions", "restriction", "drvr_lic_restric_id"),
    )
    deaths = catalog.raw("persons").filter(labels.was_killed())
    outcomes = group_by_unit(
        catalog.raw("charges").select(*UNIT_KEY, F.lit(True).alias("charged")),
        deaths.select(*UNIT_KEY, F.lit(True).alias("killed")),
    ).agg(any_true("charged").alias("charged"), any_true("killed").alias("killed"))
    return (
        select_unit_keys(conditions, "kind", "entry")
        .join(outcomes, UNIT_KEY, "left")
        .groupBy("kind", "entry")
        .agg(
            F.count("*").alias("drivers"),
            F.count_if("charged").alias("charged"),
            F.count_if("killed").alias("killed"),
        )
    )


def airbag_fatality_by_damage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute driver death rates with and without a deployed airbag, by vehicle damage level."""
    catalog = open_catalog(spark, source)
    levels = group_by_unit(catalog.raw("units")).agg(
        F.max(labels.damage_level()).alias("damage_level")
    )
    persons = catalog.rows(
        "persons", *UNIT_KEY, "prsn_type_id", "prsn_airbag_id", "death_cnt"
    )
    airbag = F.col("prsn_airbag_id")
    airbag_status = F.when(airbag.startswith("DEPLOYED"), "deployed").when(
        airbag == "NOT DEPLOYED", "undeployed"
    )
    drivers = (
        persons.filter(labels.is_car_driver() & airbag_status.isNotNull())
        .groupBy(*UNIT_KEY, airbag_status.alias("airbag"))
        .agg(
            F.count("*").alias("drivers"),
            F.count_if(labels.was_killed()).alias("deaths"),
        )
    )

    measures = []
    for status in ("deployed", "undeployed"):
        indicator = (F.col("airbag") == status).cast("long")
        count = F.sum(indicator * F.col("drivers"))
        deaths = F.sum(indicator * F.col("deaths"))
        rate = F.try_divide(deaths, count)
        measures += [
            count.alias(f"{status}_drivers"),
            rate.alias(f"{status}_death_rate"),
        ]
    return (
        drivers.join(levels.dropna(), UNIT_KEY).groupBy("damage_level").agg(*measures)
    )


def unrecorded_alcohol_by_state(
    spark: SparkSession, source: Source, legal_limit: float = 0.08
) -> DataFrame:
    """Count drivers at or over the BAC limit by licence state, and those with no alcohol factor.

    The alcohol analyses rely only on the factor, so ``unrecorded`` counts the drivers they miss.
    """
    catalog = open_catalog(spark, source)
    is_over_limit = as_decimal("prsn_bac_test_rslt") >= legal_limit
    drivers = catalog.raw("persons").filter(labels.is_any_driver() & is_over_limit)
    vehicles = group_by_unit(catalog.raw("units")).agg(
        any_true(labels.has_factor("ALCOHOL")).alias("recorded")
    )
    return (
        select_unit_keys(drivers, "drvr_lic_state_id")
        .join(vehicles, UNIT_KEY)
        .groupBy("drvr_lic_state_id")
        .agg(
            F.count("*").alias("over_limit"),
            F.count_if(~F.col("recorded")).alias("unrecorded"),
        )
        .withColumn("unrecorded_share", F.col("unrecorded") / F.col("over_limit"))
    )


def fault_ratio_by_age(
    spark: SparkSession, source: Source, band_years: int = 10
) -> DataFrame:
    """Compute the ratio of at-fault to not-at-fault drivers in two-unit crashes, by age band.

    The records have no mileage data. When only one of two units has a contributing factor, the
    other approximates a random sample of traffic, so the ratio controls for mileage
    (quasi-induced exposure). ``NONE`` and ``NA`` mean no fault, ignoring case and padding.
    """
    catalog = open_catalog(spark, source)
    normalized_factors = {column: F.upper(F.trim(column)) for column in FACTOR_COLUMNS}
    has_factor = F.size(labels.contributing_factors(FACTOR_COLUMNS)) > 0
    roles = (
        group_by_unit(catalog.raw("units").withColumns(normalized_factors))
        .agg(any_true(has_factor).alias("at_fault"))
        .groupBy("crash_id")
        .agg(
            ((F.count("*") == 2) & (F.count_if("at_fault") == 1)).alias("is_clear"),
            F.max_by("unit_nbr", "at_fault").alias("causer"),
            F.min_by("unit_nbr", "at_fault").alias("other"),
        )
        .filter("is_clear")
        .selectExpr(
            "crash_id", "stack(2, causer, true, other, false) AS (unit_nbr, caused)"
        )
    )
    age = labels.parse_age()
    is_at_fault = F.col("caused")
    drivers = catalog.raw("persons").filter(labels.is_any_driver() & age.isNotNull())
    return (
        select_unit_keys(
            drivers.withColumn("age_from", age - age % band_years), "age_from"
        )
        .join(roles, UNIT_KEY)
        .groupBy("age_from")
        .agg(
            F.count_if(is_at_fault).alias("at_fault"),
            F.count_if(~is_at_fault).alias("blameless"),
        )
        .withColumn("fault_ratio", F.try_divide("at_fault", "blameless"))
    )
