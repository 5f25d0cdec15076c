"""The thirteen standard analyses. `wreckon.plans.report` writes and summarizes their results.

Tables are joined on ``crash_id`` only, so a person or charge matches every unit in its crash,
not just its own. `wreckon.plans.own_vehicle` runs the same analyses at the unit level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.numbers import as_integer
from wreckon.operators import ranking
from wreckon.operators.frames import union_by_name
from wreckon.operators.joins import (
    count_join_combinations,
    many_to_many_join,
    semi_join,
    skew_join,
)
from wreckon.schema import FACTOR_COLUMNS
from wreckon.sources.catalog import Catalog, Source, open_catalog


def male_fatality_crashes(
    spark: SparkSession, source: Source, more_than: int = 2
) -> DataFrame:
    """Return crashes whose male fatality count exceeds `more_than`, highest count first.

    Records with a null crash ID are grouped as a single crash.
    """
    persons = open_catalog(spark, source).rows(
        "persons", "crash_id", "prsn_gndr_id", "death_cnt"
    )
    fatality_counts = (
        persons.filter(labels.is_killed_male()).groupBy("crash_id").count()
    )
    above_threshold = fatality_counts.filter(F.col("count") > more_than)
    return above_threshold.orderBy(*ranking.ranking_order("count", "crash_id"))


def two_wheelers(spark: SparkSession, source: Source) -> DataFrame:
    """Return motorcycle records, including police motorcycles, with or without a charge."""
    return open_catalog(spark, source).rows("units").filter(labels.is_two_wheeler())


def makes_in_fatal_no_airbag_crashes(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct (crash, make) pairs where a driver died and the airbag did not deploy."""
    catalog = open_catalog(spark, source)
    deaths = catalog.raw("persons").filter(labels.is_driver_killed_without_airbag())
    crash_makes = catalog.raw("units").select("crash_id", "veh_make_id")
    return semi_join(crash_makes, deaths, ["crash_id"]).distinct()


def fatal_no_airbag_makes(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top makes by number of crashes where a driver died and the airbag did not deploy.

    Every unit in the crash counts, and ``NA`` and null are ranked like real makes.
    """
    crash_counts = (
        makes_in_fatal_no_airbag_crashes(spark, source).groupBy("veh_make_id").count()
    )
    return ranking.top_k(crash_counts, k, "count", "veh_make_id")


def licence_types_by_crash(persons: DataFrame) -> DataFrame:
    """Return the driver licence types in each crash. An ID card counts as a licence."""
    is_licensed = labels.is_car_driver() & labels.is_known(
        "drvr_lic_type_id", labels.NO_LICENCE
    )
    return persons.filter(is_licensed).select("crash_id", "drvr_lic_type_id").dropna()


def hit_and_run_wordings_by_crash(charges: DataFrame) -> DataFrame:
    """Return the raw text of each crash's hit-and-run charges."""
    hit_and_run_charges = charges.filter(labels.is_hit_and_run_charge())
    return hit_and_run_charges.select("crash_id", "charge").dropna()


def licensed_hit_and_run(spark: SparkSession, source: Source) -> DataFrame:
    """Join each hit-and-run charge to each driver licence type in the same crash."""
    catalog = open_catalog(spark, source)
    charges = catalog.raw("charges")
    licences = licence_types_by_crash(catalog.raw("persons"))
    charge_texts = hit_and_run_wordings_by_crash(charges)
    matches = skew_join(
        charge_texts.distinct(), licences.distinct(), ["crash_id"], sized_by=[charges]
    )
    return matches.select("crash_id", "drvr_lic_type_id", "charge")


def top_state_non_female(spark: SparkSession, source: Source) -> DataFrame:
    """Return the licence state with the most people whose recorded gender is not ``FEMALE``.

    People are counted individually, regardless of who else was in the crash.
    """
    persons = open_catalog(spark, source).rows(
        "persons", "drvr_lic_state_id", "prsn_gndr_id"
    )
    state_counts = (
        persons.filter(F.col("prsn_gndr_id") != "FEMALE")
        .groupBy("drvr_lic_state_id")
        .count()
    )
    return state_counts.orderBy(
        *ranking.ranking_order("count", "drvr_lic_state_id")
    ).limit(1)


def casualties_by_make(units: DataFrame) -> DataFrame:
    """Aggregate row counts and injuries plus deaths per known make, in batch or streaming."""
    return (
        units.filter(labels.is_known("veh_make_id"))
        .groupBy("veh_make_id")
        .agg(
            F.count("*").alias("unit_rows"),
            F.sum(labels.casualties()).alias("tot_casualties"),
        )
    )


def casualty_totals(catalog: Catalog, key: str) -> DataFrame:
    """Sum injuries plus deaths by a units column; null for groups with no parseable counts."""
    has_casualties = F.coalesce(labels.casualties() != 0, F.lit(False))
    columns = [key, "tot_injry_cnt", "death_cnt"]
    # Most units have no casualties. Duplicate zeros don't affect a sum, so they skip deduplication.
    units = union_by_name(
        catalog.rows("units", *columns).filter(has_casualties),
        catalog.raw("units").select(*columns).filter(~has_casualties),
    )
    return units.groupBy(key).agg(F.sum(labels.casualties()).alias("tot_casualties"))


def casualty_makes(
    spark: SparkSession, source: Source, first: int = 3, last: int = 5
) -> DataFrame:
    """Return the makes ranked `first` to `last` by injuries plus deaths."""
    make_totals = casualty_totals(open_catalog(spark, source), "veh_make_id")
    known_makes = make_totals.filter(labels.is_known("veh_make_id"))
    return ranking.rank_slice(known_makes, first, last, "tot_casualties", "veh_make_id")


def ethnicities_by_body_style(spark: SparkSession, source: Source) -> DataFrame:
    """Count (unit, person) pairs in the same crash by known body style and ethnic group."""
    catalog = open_catalog(spark, source)
    units = catalog.rows("units", "crash_id", "veh_body_styl_id")
    persons = catalog.rows("persons", "crash_id", "prsn_ethnicity_id")
    return count_join_combinations(
        "crash_id",
        units.filter(labels.is_known("veh_body_styl_id", labels.SENTINELS)),
        persons.filter(labels.is_known("prsn_ethnicity_id", labels.UNKNOWN_VALUES)),
    )


def top_ethnicity_by_body_style(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most frequent ethnic group in crashes involving each body style.

    Body styles are ranked by ``count``, the number of matching (unit, person) pairs.
    """
    pair_counts = ethnicities_by_body_style(spark, source)
    top_ethnicities = ranking.top_per_group(
        pair_counts, "veh_body_styl_id", 1, "count", "prsn_ethnicity_id"
    )
    return ranking.rank_all(top_ethnicities.drop("place"), "count", "veh_body_styl_id")


def alcohol_zip_codes(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top driver ZIP codes in crashes with alcohol as a contributing factor.

    Factors recorded only as possible are ignored. ZIP codes are used as is, including ``UNKNOWN``.
    """
    catalog = open_catalog(spark, source)
    units = catalog.rows("units", "crash_id", *FACTOR_COLUMNS)
    pair_counts = count_join_combinations(
        "crash_id",
        units.filter(labels.has_factor("ALCOHOL")).select("crash_id"),
        catalog.rows("persons", "crash_id", "drvr_zip").dropna(),
    )
    return ranking.top_k(pair_counts, k, "count", "drvr_zip")


def is_severe_and_insured(insurance: Sequence[str], above_level: int = 4) -> Column:
    return labels.is_damaged_above(above_level) & F.col("fin_resp_type_id").isin(
        *insurance
    )


def insured_severe_no_property(
    spark: SparkSession,
    source: Source,
    insurance: Sequence[str] = labels.PROVEN_INSURANCE,
    above_level: int = 4,
) -> DataFrame:
    """Return severely damaged vehicles with proof of insurance and a no-property-damage note."""
    condition = is_severe_and_insured(insurance, above_level)
    return _join_units_to_no_damage_notes(open_catalog(spark, source), condition)


def speeding_makes(
    spark: SparkSession, source: Source, k: int = 5, states: int = 25, colours: int = 10
) -> DataFrame:
    """Return the top makes in crashes with speeding charges and licensed drivers.

    ``count`` is the number of (charge, person, unit) triples that share a crash. Only units with
    one of the most common colours and plate states are included; numeric state codes are excluded.
    """
    catalog = open_catalog(spark, source)
    state, colour = "veh_lic_state_id", "veh_color_id"
    units = catalog.stored_rows("units", "crash_id", "veh_make_id", state, colour)
    # Give ineligible labels a null weight. A filter would stop Spark from reusing the aggregation.
    counts = units.groupBy(state, colour).count()
    state_weights = counts.withColumn(
        "count", F.when(as_integer(state).isNull(), F.col("count"))
    )
    colour_weights = counts.withColumn(
        "count", F.when(labels.is_known(colour), F.col("count"))
    )
    eligible_units = ranking.filter_top_values(
        units, state, states, state_weights, weight="count"
    )
    eligible_units = ranking.filter_top_values(
        eligible_units, colour, colours, colour_weights, weight="count"
    )
    charges = catalog.rows("charges", "crash_id", "charge")
    persons = catalog.rows("persons", "crash_id", "drvr_lic_type_id")
    triple_counts = count_join_combinations(
        "crash_id",
        charges.filter(labels.is_speeding_charge()).select("crash_id"),
        persons.filter(labels.has_full_licence()).select("crash_id"),
        eligible_units.select("crash_id", "veh_make_id"),
    )
    return ranking.top_k(triple_counts, k, "count", "veh_make_id")


def body_style_breakdown(
    spark: SparkSession, source: Source, body_style: str = "POLICE MOTORCYCLE"
) -> DataFrame:
    """Count (unit, person) pairs in the same crash by ethnic group, for one body style."""
    catalog = open_catalog(spark, source)
    units = catalog.rows("units", "crash_id", "veh_body_styl_id")
    return count_join_combinations(
        "crash_id",
        units.filter(F.col("veh_body_styl_id") == body_style).select("crash_id"),
        catalog.rows("persons", "crash_id", "prsn_ethnicity_id"),
    )


def any_insurance_severe_no_property(
    spark: SparkSession, source: Source, above_level: int = 4
) -> DataFrame:
    """Return severely damaged vehicles with any insurance and a no-property-damage note."""
    return insured_severe_no_property(spark, source, labels.ANY_INSURANCE, above_level)


def no_property_damage_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return all units in crashes with a no-property-damage note, one row per unit and note.

    Other notes on the crash are ignored, even if they report damage.
    """
    return _join_units_to_no_damage_notes(open_catalog(spark, source), F.lit(True))


def no_damage_notes(catalog: Catalog) -> DataFrame:
    return catalog.rows("damages").filter(
        labels.mentions_no_damage(F.col("damaged_property"))
    )


def _join_units_to_no_damage_notes(catalog: Catalog, condition: Column) -> DataFrame:
    notes = no_damage_notes(catalog)
    # Few crashes have such a note, so filter the wide table before deduplicating it.
    units = catalog.raw("units").filter(condition)
    matched_units = semi_join(units, notes, ["crash_id"])
    return many_to_many_join(
        matched_units.distinct(), notes, ["crash_id"], sized_by=(units, notes)
    )
