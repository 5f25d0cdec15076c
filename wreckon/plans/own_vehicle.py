"""Unit-level variants of the standard analyses.

The standard analyses join persons and charges to every unit in a crash. These jobs join them on
the unit key instead, and count vehicles or crashes where the question asks for that grain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.aggregates import any_true
from wreckon.functions.numbers import is_full_match
from wreckon.operators import ranking
from wreckon.operators.frames import union_by_name
from wreckon.operators.joins import many_to_many_join, bloom_filter_join
from wreckon.operators.units import has_unit_key, group_by_unit, select_unit_keys
from wreckon.plans.analyses import is_severe_and_insured
from wreckon.schema import ALL_FACTOR_COLUMNS, UNIT_KEY
from wreckon.sources.catalog import Source, open_catalog
from wreckon.workspace import materialize


def booked_two_wheelers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the charge count for each two-wheeler with charges against its own unit."""
    catalog = open_catalog(spark, source)
    two_wheelers = select_unit_keys(
        catalog.raw("units").filter(labels.is_two_wheeler())
    )
    charge_counts = group_by_unit(catalog.rows("charges", *UNIT_KEY)).agg(
        F.count("*").alias("charge_rows")
    )
    return charge_counts.join(two_wheelers, UNIT_KEY, "left_semi")


def fatal_no_airbag_own_makes(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Return the top k makes by vehicles whose own driver died with the airbag not deployed."""
    catalog = open_catalog(spark, source)
    fatal_unit_keys = select_unit_keys(
        catalog.raw("persons").filter(labels.is_driver_killed_without_airbag())
    )
    return _top_makes_among(catalog.raw("units"), fatal_unit_keys, k)


def licensed_hit_and_run_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Return vehicles with a hit-and-run flag or charge whose own driver held a full licence."""
    catalog = open_catalog(spark, source)
    drivers = catalog.raw("persons").filter(
        labels.is_any_driver() & labels.has_full_licence()
    )
    charges = catalog.raw("charges").filter(labels.is_hit_and_run_charge())
    is_flagged = F.col("veh_hnr_fl").eqNullSafe("Y")
    vehicles = group_by_unit(
        catalog.raw("units").select(*UNIT_KEY, is_flagged.alias("flagged")),
        drivers.select(*UNIT_KEY, F.lit(True).alias("licensed")),
        charges.select(*UNIT_KEY, F.lit(True).alias("charged")),
    ).agg(
        F.bool_or("flagged").alias("flagged"),
        any_true("charged").alias("charged"),
        any_true("licensed").alias("licensed"),
    )
    has_unit_record = F.col("flagged").isNotNull()
    is_hit_and_run = F.col("flagged") | F.col("charged")
    return vehicles.filter(has_unit_record & F.col("licensed") & is_hit_and_run).drop(
        "licensed"
    )


def states_by_crashes_without_females(spark: SparkSession, source: Source) -> DataFrame:
    """Rank licence states by the number of crashes with no person recorded as female."""
    persons = (
        open_catalog(spark, source).raw("persons").filter(F.col("crash_id").isNotNull())
    )
    state_col = "drvr_lic_state_id"
    crashes = persons.groupBy("crash_id").agg(
        any_true(F.col("prsn_gndr_id") == "FEMALE").alias("has_female")
    )
    crash_states = persons.filter(
        labels.is_known(state_col, labels.UNKNOWN_VALUES)
    ).select("crash_id", state_col)
    state_counts = (
        crash_states.distinct()
        .join(crashes.filter(~F.col("has_female")), "crash_id")
        .groupBy(state_col)
        .agg(F.count("*").alias("crashes"))
    )
    return ranking.rank_all(state_counts, "crashes", state_col)


def own_vehicle_ethnicity_by_body_style(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the most common ethnic group among each body style's occupants, with its share."""
    catalog = open_catalog(spark, source)
    style_col = "veh_body_styl_id"
    ethnicity_col = "prsn_ethnicity_id"
    units = catalog.raw("units").filter(labels.is_known(style_col, labels.SENTINELS))
    persons = catalog.raw("persons").filter(
        labels.is_known(ethnicity_col, labels.UNKNOWN_VALUES)
    )
    unit_ethnicities = select_unit_keys(units, style_col).join(
        select_unit_keys(persons, ethnicity_col), UNIT_KEY
    )
    sort_key = F.struct(-F.col("count"), ethnicity_col)
    return (
        unit_ethnicities.groupBy(style_col, ethnicity_col)
        .count()
        .groupBy(style_col)
        .agg(
            F.min_by(ethnicity_col, sort_key).alias(ethnicity_col),
            F.max("count").alias("uses"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
    )


def alcohol_crashes_by_driver_zip(spark: SparkSession, source: Source) -> DataFrame:
    """Rank five-digit driver ZIP codes by crashes with an alcohol factor on the driver's unit.

    Possible contributing factors are included.
    """
    catalog = open_catalog(spark, source)
    has_valid_zip = is_full_match("drvr_zip", "[0-9]{5}(?:-[0-9]{4})?")
    drivers = catalog.raw("persons").filter(labels.is_any_driver() & has_valid_zip)
    driver_zips = select_unit_keys(
        drivers.withColumn("zip5", F.substring("drvr_zip", 1, 5)), "zip5"
    )
    vehicles = group_by_unit(catalog.raw("units")).agg(
        any_true(labels.has_factor("ALCOHOL", ALL_FACTOR_COLUMNS)).alias("alcohol")
    )
    zip_counts = (
        driver_zips.join(vehicles, UNIT_KEY)
        .groupBy("zip5", "crash_id")
        .agg(any_true("alcohol").alias("alcohol"))
        .groupBy("zip5")
        .agg(
            F.count("*").alias("crashes"),
            F.count_if("alcohol").alias("alcohol_crashes"),
        )
    )
    return ranking.rank_all(zip_counts, "alcohol_crashes", "zip5")


def insured_severe_crashes_without_damage(
    spark: SparkSession, source: Source, above_level: int = 4
) -> DataFrame:
    """Return crashes with a severely damaged insured vehicle and no reported property damage.

    Crashes with no damage notes are included.
    """
    catalog = open_catalog(spark, source)
    units = catalog.rows(
        "units",
        "crash_id",
        "veh_dmag_scl_1_id",
        "veh_dmag_scl_2_id",
        "fin_resp_type_id",
    ).filter(is_severe_and_insured(labels.ANY_INSURANCE, above_level))
    damage_notes = catalog.rows("damages", "crash_id", "damaged_property")
    combined = union_by_name(
        units.select("crash_id", F.lit(True).alias("is_unit")),
        damage_notes.withColumn("is_unit", F.lit(False)),
    ).dropna(subset=["crash_id"])
    crashes = combined.groupBy("crash_id").agg(
        F.count_if("is_unit").alias("severe_units"),
        F.count_if(~F.col("is_unit")).alias("damage_notes"),
        any_true(~labels.mentions_no_damage(F.upper("damaged_property"))).alias(
            "damaged"
        ),
    )
    return crashes.filter((F.col("severe_units") > 0) & ~F.col("damaged")).drop(
        "damaged"
    )


def speeding_makes_by_offence_states(
    spark: SparkSession, source: Source, k: int = 5, states: int = 25, colours: int = 10
) -> DataFrame:
    """Return the top k makes by vehicles whose own licensed driver was charged with speeding.

    Only counts vehicles in the most common colours and from the plate states with most charges.
    """
    catalog = open_catalog(spark, source)
    state_col = "veh_lic_state_id"
    colour_col = "veh_color_id"
    units = catalog.raw("units")
    licensed_persons = catalog.raw("persons").filter(labels.has_full_licence())
    charged_units = materialize(
        group_by_unit(
            catalog.rows("charges", *UNIT_KEY, "charge").withColumn(
                "is_charge", F.lit(True)
            ),
            licensed_persons.select(*UNIT_KEY, F.lit(True).alias("licensed")),
        )
        .agg(
            F.count("is_charge").alias("charges"),
            (
                any_true(F.upper("charge").contains("SPEED")) & any_true("licensed")
            ).alias("sped"),
        )
        .filter(F.col("charges") > 0)
    )

    known_state_units = units.filter(
        is_full_match(state_col, "[A-Z]{2}") & labels.is_known(state_col)
    )
    offences = select_unit_keys(known_state_units, state_col).join(
        charged_units, UNIT_KEY
    )
    known_colours = catalog.rows("units", colour_col).filter(
        labels.is_known(colour_col)
    )
    filtered_units = ranking.filter_top_values(
        units, state_col, states, offences, weight="charges"
    )
    filtered_units = ranking.filter_top_values(
        filtered_units, colour_col, colours, known_colours
    )
    return _top_makes_among(
        filtered_units, charged_units.filter("sped").select(*UNIT_KEY), k
    )


def casualty_counterparts(spark: SparkSession, source: Source) -> DataFrame:
    """Join each killed or seriously injured person to the records of other units in the crash.

    Both tables have key columns and a death count, so these are prefixed ``person_`` or ``other_``.
    """
    catalog = open_catalog(spark, source)
    person_cols = ["prsn_type_id", "prsn_injry_sev_id"]
    vehicle_cols = ["veh_make_id", "veh_body_styl_id"]
    is_casualty = F.col("prsn_injry_sev_id").isin(*labels.SEVERE_INJURIES)
    raw_casualties = catalog.raw("persons").filter(is_casualty)

    def prepare_join_side(
        df: DataFrame, prefix: str, attribute_cols: list[str]
    ) -> DataFrame:
        *key_cols, death_count = (
            F.col(name).alias(f"{prefix}_{name}") for name in (*UNIT_KEY, "death_cnt")
        )
        return df.filter(has_unit_key()).select(
            "crash_id", *key_cols, *attribute_cols, death_count
        )

    persons = catalog.rows("persons", *UNIT_KEY, *person_cols, "death_cnt").filter(
        is_casualty
    )
    units = catalog.rows("units", *UNIT_KEY, *vehicle_cols, "death_cnt")
    casualties = prepare_join_side(persons, "person", person_cols)
    other_units = prepare_join_side(
        bloom_filter_join(units, raw_casualties, "crash_id"), "other", vehicle_cols
    )
    pairs = many_to_many_join(
        other_units,
        casualties,
        ["crash_id"],
        sized_by=(catalog.raw("units"), raw_casualties),
    )
    cross_unit_pairs = pairs.filter("person_unit_nbr != other_unit_nbr")
    return cross_unit_pairs.select(*casualties.columns[1:], *other_units.columns[1:])


def _top_makes_among(units: DataFrame, unit_keys: DataFrame, k: int) -> DataFrame:
    """Return the top k known makes among ``unit_keys``. A unit with two makes counts for both."""
    makes = select_unit_keys(
        units.filter(labels.is_known("veh_make_id")), "veh_make_id"
    )
    counts = makes.join(unit_keys, UNIT_KEY, "left_semi").groupBy("veh_make_id").count()
    return ranking.top_k(counts, k, "count", "veh_make_id").withColumnRenamed(
        "count", "vehicles"
    )
