"""Drill-down queries for tracing analysis results to their underlying records and subtotals.

They apply the same rules and row deduplication as the analyses, over entire tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.aggregates import collect_ordered, concat_ordered
from wreckon.functions.conditions import lenient_condition
from wreckon.functions.numbers import as_integer
from wreckon.operators import ranking
from wreckon.operators.joins import count_join_combinations, many_to_many_join
from wreckon.plans import analyses
from wreckon.schema import FACTOR_COLUMNS, UNIT_KEY
from wreckon.sources.catalog import Source, open_catalog

_COUNTS = ["tot_injry_cnt", "death_cnt"]
_DAMAGE_SCALES = ["veh_dmag_scl_1_id", "veh_dmag_scl_2_id"]


def _load_units(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    return open_catalog(spark, source).rows("units", *UNIT_KEY, *columns)


def _load_persons(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    return open_catalog(spark, source).rows("persons", *UNIT_KEY, *columns)


def filter_records(
    spark: SparkSession,
    source: Source,
    table: str = "persons",
    condition: str = "prsn_gndr_id = 'MALE' AND death_cnt = 1",
) -> DataFrame:
    """Filter a table by a Spark SQL condition, keeping all columns.

    Columns compared with a number are cast to integers, and unparseable values become null.
    """
    df = open_catalog(spark, source).rows(table)
    return df.filter(lenient_condition(condition, df.columns))


def killed_persons(spark: SparkSession, source: Source) -> DataFrame:
    """Return persons classified as killed, with their raw death count."""
    return _load_persons(spark, source, "prsn_gndr_id", "death_cnt").filter(
        labels.was_killed()
    )


def drivers_killed_without_airbag(spark: SparkSession, source: Source) -> DataFrame:
    """Return drivers who were killed and whose airbag did not deploy."""
    persons = open_catalog(spark, source).rows("persons")
    return persons.filter(labels.is_driver_killed_without_airbag())


def person_casualties(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's injury and death counts and their sum (null if either is unparseable)."""
    return _load_persons(spark, source, *_COUNTS).withColumn(
        "casualties", labels.casualties()
    )


def driver_licences(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's licence type, state and class."""
    return _load_persons(
        spark, source, "drvr_lic_type_id", "drvr_lic_state_id", "drvr_lic_cls_id"
    )


def car_drivers_licence_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's licence type, excluding drivers of two-wheelers."""
    persons = _load_persons(spark, source, "prsn_type_id", "drvr_lic_type_id")
    return persons.filter(labels.is_car_driver()).drop("prsn_type_id")


def fully_licensed_persons(spark: SparkSession, source: Source) -> DataFrame:
    """Return persons with a full private or commercial licence."""
    return _load_persons(spark, source, "drvr_lic_type_id").filter(
        labels.has_full_licence()
    )


def persons_with_zip(spark: SparkSession, source: Source) -> DataFrame:
    """Return persons with a non-null ZIP code, including sentinel values."""
    return _load_persons(spark, source, "drvr_zip").dropna(subset=["drvr_zip"])


def speeding_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return charges classified as speeding."""
    return (
        open_catalog(spark, source).rows("charges").filter(labels.is_speeding_charge())
    )


def hit_and_run_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return hit-and-run charges, matched case-insensitively."""
    return (
        open_catalog(spark, source)
        .rows("charges")
        .filter(labels.is_hit_and_run_charge())
    )


def units_without_identifiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return units with the VIN, owner ZIP code and tow destination columns dropped."""
    return (
        open_catalog(spark, source)
        .rows("units")
        .drop("vin", "ownr_zip", "veh_transp_dest")
    )


def units_with_damage_level(spark: SparkSession, source: Source) -> DataFrame:
    """Return each unit's first damage label and the level parsed from it."""
    units = _load_units(spark, source, "veh_dmag_scl_1_id")
    return units.withColumn("damage_level", labels.damage_level())


def badly_damaged_units(
    spark: SparkSession, source: Source, above_level: int = 4
) -> DataFrame:
    """Return units where either damage level exceeds `above_level`."""
    return _load_units(spark, source, *_DAMAGE_SCALES).filter(
        labels.is_damaged_above(above_level)
    )


def alcohol_related_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return units with alcohol as their first or second contributing factor."""
    return _load_units(spark, source, *FACTOR_COLUMNS).filter(
        labels.has_factor("ALCOHOL")
    )


def units_of_body_style(
    spark: SparkSession, source: Source, body_style: str = "POLICE MOTORCYCLE"
) -> DataFrame:
    """Return units whose body style exactly matches `body_style`."""
    return _load_units(spark, source, "veh_body_styl_id").filter(
        F.col("veh_body_styl_id") == body_style
    )


def units_with_known_body_style(spark: SparkSession, source: Source) -> DataFrame:
    """Return units whose body style is neither null nor a sentinel value."""
    units = _load_units(spark, source, "veh_body_styl_id")
    return units.filter(labels.is_known("veh_body_styl_id", labels.SENTINELS))


def units_with_known_colour(spark: SparkSession, source: Source) -> DataFrame:
    """Return units whose colour is neither null nor ``NA``."""
    return _load_units(spark, source, "veh_color_id").filter(
        labels.is_known("veh_color_id")
    )


def units_in_common_colours(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return units whose colour is among the `k` most frequent."""
    units = units_with_known_colour(spark, source)
    top_colour_units = ranking.filter_top_values(units, "veh_color_id", k, among=units)
    return top_colour_units.select(*units.columns)


def units_with_coded_plate_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return units whose plate state is a numeric code, with that code cast to an integer."""
    units = _load_units(spark, source, "veh_lic_state_id")
    return units.withColumn("code", as_integer("veh_lic_state_id")).dropna(
        subset=["code"]
    )


def units_without_coded_plate_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return units with a non-numeric plate state, including null and ``NA``."""
    return _load_units(spark, source, "veh_lic_state_id").filter(
        as_integer("veh_lic_state_id").isNull()
    )


def units_per_plate_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count units per plate state, excluding numeric codes."""
    return (
        units_without_coded_plate_state(spark, source)
        .groupBy("veh_lic_state_id")
        .count()
    )


def common_plate_states(spark: SparkSession, source: Source, k: int = 25) -> DataFrame:
    """Return the `k` most frequent plate states, which the speeding analysis filters on."""
    return ranking.top_k(
        units_per_plate_state(spark, source), k, "count", "veh_lic_state_id"
    )


def most_common_plate_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the plate state with the most units."""
    return common_plate_states(spark, source, 1).select("veh_lic_state_id")


def common_plate_state_list(
    spark: SparkSession, source: Source, k: int = 25
) -> DataFrame:
    """Return the top `k` plate states as a JSON array, so a null entry stays visible."""
    states = collect_ordered(F.col("veh_lic_state_id"), F.col("place"))
    return common_plate_states(spark, source, k).agg(F.to_json(states).alias("states"))


def alcohol_zip_code_list(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """Return the top `k` driver ZIP codes in alcohol-related crashes as a comma-separated string."""
    zip_codes = concat_ordered(F.col("drvr_zip"), ",", F.col("place"))
    return analyses.alcohol_zip_codes(spark, source, k).agg(
        zip_codes.alias("zip_codes")
    )


def two_wheeler_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count two-wheeler records."""
    return analyses.two_wheelers(spark, source).agg(F.count("*").alias("two_wheelers"))


def no_damage_crash_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count crashes with a note reporting no property damage.

    Notes with a null crash ID are counted together as one additional crash.
    """
    notes = analyses.no_damage_notes(open_catalog(spark, source))
    return notes.select("crash_id").distinct().agg(F.count("*").alias("crashes"))


def makes_by_crash(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct (crash ID, vehicle make) pairs."""
    return (
        open_catalog(spark, source)
        .raw("units")
        .select("crash_id", "veh_make_id")
        .distinct()
    )


def damage_notes_by_make(spark: SparkSession, source: Source) -> DataFrame:
    """Join each property damage note to every vehicle make in the same crash."""
    notes = open_catalog(spark, source).rows("damages")
    return many_to_many_join(notes, makes_by_crash(spark, source), ["crash_id"])


def multi_vehicle_crashes(
    spark: SparkSession, source: Source, more_than: int = 5
) -> DataFrame:
    """Return crashes above a unit count threshold, which contribute most to pair counts."""
    unit_counts = (
        open_catalog(spark, source)
        .rows("units", "crash_id")
        .groupBy("crash_id")
        .count()
    )
    return unit_counts.filter(F.col("count") > more_than)


def unit_person_pairs_by_crash(spark: SparkSession, source: Source) -> DataFrame:
    """Count unit records, person records and unit-person pairs per crash."""
    catalog = open_catalog(spark, source)
    units = catalog.rows("units", "crash_id").groupBy("crash_id").count().alias("units")
    persons = (
        catalog.rows("persons", "crash_id").groupBy("crash_id").count().alias("persons")
    )
    return units.join(
        persons, F.col("units.crash_id") == F.col("persons.crash_id")
    ).selectExpr(
        "units.crash_id AS unit_crash_id",
        "persons.crash_id AS person_crash_id",
        "units.count AS unit_rows",
        "persons.count AS person_rows",
        "units.count * persons.count AS pairs",
    )


def speeding_triples_by_licence_and_make(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Count (speeding charge, person, unit) triples sharing a crash, by licence type and make."""
    catalog = open_catalog(spark, source)
    return count_join_combinations(
        "crash_id",
        speeding_charges(spark, catalog).select("crash_id"),
        catalog.rows("persons", "crash_id", "drvr_lic_type_id"),
        catalog.rows("units", "crash_id", "veh_make_id"),
    )


def top_k_ethnicities_by_body_style(
    spark: SparkSession, source: Source, k: int = 3
) -> DataFrame:
    """Return the top `k` ethnic groups per body style, to show the leading group's margin."""
    pair_counts = analyses.ethnicities_by_body_style(spark, source)
    return ranking.top_per_group(
        pair_counts, "veh_body_styl_id", k, "count", "prsn_ethnicity_id"
    )


def casualties_per_make(spark: SparkSession, source: Source) -> DataFrame:
    """Return the unit record count and total casualties (injuries plus deaths) per known make."""
    units = open_catalog(spark, source).rows("units", "veh_make_id", *_COUNTS)
    return analyses.casualties_by_make(units)


def casualty_rates_per_make(spark: SparkSession, source: Source) -> DataFrame:
    """Return casualties per vehicle for each make, with business-friendly column names."""
    makes = casualties_per_make(spark, source).withColumnsRenamed(
        {"veh_make_id": "make", "unit_rows": "vehicles", "tot_casualties": "casualties"}
    )
    return makes.withColumn(
        "casualties_per_vehicle", F.col("casualties") / F.col("vehicles")
    )


def makes_by_casualties(spark: SparkSession, source: Source) -> DataFrame:
    """Return all known makes in descending order of casualties (injuries plus deaths)."""
    sort_order = ranking.ranking_order("tot_casualties", "veh_make_id")
    return casualties_per_make(spark, source).drop("unit_rows").orderBy(*sort_order)


def plate_states_near_cutoff(
    spark: SparkSession, source: Source, first: int = 21, last: int = 30
) -> DataFrame:
    """Return plate states ranked `first` to `last`, to inspect the speeding analysis cutoff."""
    state_counts = units_per_plate_state(spark, source)
    return ranking.rank_slice(state_counts, first, last, "count", "veh_lic_state_id")
