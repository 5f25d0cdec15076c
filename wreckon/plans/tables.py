"""Tables derived from the raw records for further analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.aggregates import (
    any_true,
    concat_ordered,
    concat_sorted_distinct,
    total,
)
from wreckon.functions.numbers import add_numeric_strings, as_integer
from wreckon.operators.frames import unpivot_columns, union_by_name
from wreckon.operators.joins import many_to_many_join, skew_join
from wreckon.operators.units import group_by_unit
from wreckon.schema import ALL_FACTOR_COLUMNS, FACTOR_COLUMNS, TABLES, UNIT_KEY
from wreckon.sources.catalog import Catalog, Source, open_catalog
from wreckon.sources.sinks import store
from wreckon.workspace import run_concurrently, new_folder

_SAMPLING_BUCKETS = 1 << 32


def typed_units(spark: SparkSession, source: Source) -> DataFrame:
    """Cast unit numbers and flags and derive the max damage level. Invalid values become null."""
    string_cols = [*UNIT_KEY, "ownr_zip"]
    int_cols = ["veh_mod_year", "tot_injry_cnt", "death_cnt"]
    flag_cols = ["veh_parked_fl", "veh_hnr_fl"]
    damage_cols = ["veh_dmag_scl_1_id", "veh_dmag_scl_2_id"]
    units = open_catalog(spark, source).rows(
        "units", *string_cols, *int_cols, *flag_cols, *damage_cols
    )
    return units.select(
        *string_cols,
        *(as_integer(column).alias(column) for column in int_cols),
        *(labels.as_boolean(column).alias(column) for column in flag_cols),
        F.greatest(*map(labels.damage_level, damage_cols)).alias("damage_level"),
    )


def casualties_by_position(
    spark: SparkSession,
    source: Source,
    select_indices: tuple[int, ...] = (0, 1, 9),
    sum_indices: tuple[int, int] = (35, 36),
) -> DataFrame:
    """Select unit columns by zero-based index and sum two more as the unit's casualty count.

    The defaults select the unit key and make, and sum injuries and deaths.
    """
    catalog = open_catalog(spark, source)
    columns = catalog.raw("units").columns
    select_cols = [columns[i] for i in select_indices]
    sum_cols = [columns[i] for i in sum_indices]
    units = catalog.rows("units", *dict.fromkeys(select_cols + sum_cols))
    return units.select(
        *select_cols, add_numeric_strings(*sum_cols).alias("tot_casualties_cnt")
    )


def flatten_factor_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each unit record's three contributing-factor columns into rows, including nulls."""
    units = open_catalog(spark, source).rows("units", *UNIT_KEY, *ALL_FACTOR_COLUMNS)
    return unpivot_columns(units, UNIT_KEY).withColumnRenamed("value", "field_value")


def charge_lists_per_crash(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each crash's distinct charges into one string, most frequent first."""
    charges = open_catalog(spark, source).rows("charges", "crash_id", "charge")
    counts = (
        charges.filter(F.col("crash_id").isNotNull())
        .groupBy("crash_id", "charge")
        .count()
    )
    charge = F.col("charge")
    return counts.groupBy("crash_id").agg(
        F.count(charge).alias("wordings"),
        concat_ordered(charge, ", ", -F.col("count")).alias("charge_list"),
    )


def crash_summary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a crash-level table, which the source lacks: row counts, casualties and cause flags."""
    catalog = open_catalog(spark, source)
    measure_cols = {
        "charges": ["charge"],
        "units": ["tot_injry_cnt", "death_cnt", *FACTOR_COLUMNS],
    }

    def read_table(name: str) -> DataFrame:
        return catalog.all_rows(name, "crash_id", *measure_cols.get(name, ()))

    crashes = _aggregate_by_crash(
        run_concurrently(spark, read_table, TABLES),
        total(as_integer("tot_injry_cnt")).alias("injuries"),
        total(as_integer("death_cnt")).alias("deaths"),
        any_true(labels.has_factor("ALCOHOL")).alias("alcohol"),
        any_true(labels.is_speeding_charge()).alias("speeding"),
        any_true(labels.is_hit_and_run_charge()).alias("hit_and_run"),
    )
    return store(crashes, output_dir or new_folder(spark, "crashes"))


def sample_whole_crashes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a sample of crashes with all their rows in all six tables, and return the row counts.

    Sampling on a hash of ``crash_id`` is deterministic and consistent across tables without a join.
    """
    catalog = open_catalog(spark, source)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "crash_id"), F.lit(_SAMPLING_BUCKETS))
    is_sampled = F.col("crash_id").isNotNull() & (bucket < fraction * _SAMPLING_BUCKETS)
    sample = Catalog(lambda name: catalog.raw(name).filter(is_sampled)).deduplicate(
        spark, output_dir
    )
    return _aggregate_by_crash({name: sample.rows(name, "crash_id") for name in TABLES})


def _aggregate_by_crash(tables: dict[str, DataFrame], *measures: Column) -> DataFrame:
    """Return each crash's row count per table (``unit_rows`` etc.), followed by `measures`."""
    combined = union_by_name(
        *(df.withColumn("table", F.lit(name)) for name, df in tables.items())
    )
    row_counts = [
        F.count_if(F.col("table") == name).alias(f"{name[:-1]}_rows") for name in tables
    ]
    return (
        combined.filter(F.col("crash_id").isNotNull())
        .groupBy("crash_id")
        .agg(*row_counts, *measures)
    )


def unit_driver_table(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each unit record joined with its person, charge count and licence conditions."""
    catalog = open_catalog(spark, source)
    vehicle_cols = ["vin", "veh_make_id", "veh_body_styl_id"]
    person_cols = [
        "prsn_type_id",
        "prsn_age",
        "prsn_gndr_id",
        "drvr_lic_type_id",
        "drvr_zip",
    ]
    units = catalog.rows("units", *UNIT_KEY, *vehicle_cols, "death_cnt")
    persons = catalog.rows("persons", *UNIT_KEY, *person_cols, "death_cnt")
    details = group_by_unit(
        catalog.rows("charges", *UNIT_KEY).withColumn("is_charge", F.lit(True)),
        catalog.raw("endorsements"),
        catalog.raw("restrictions"),
    ).agg(
        F.count("is_charge").alias("charge_rows"),
        concat_sorted_distinct("drvr_lic_endors_id", "|").alias("endorsement_list"),
        concat_sorted_distinct("drvr_lic_restric_id", "|").alias("restriction_list"),
    )

    enriched = skew_join(
        units, details, UNIT_KEY, "left", sized_by=[catalog.raw("units")]
    ).fillna({"charge_rows": 0, "endorsement_list": "", "restriction_list": ""})
    # Run the fan-out join last to avoid shuffling its output.
    joined = many_to_many_join(
        enriched.withColumnRenamed("death_cnt", "unit_death_cnt"),
        persons.withColumnRenamed("death_cnt", "person_death_cnt"),
        UNIT_KEY,
        "left",
        sized_by=(catalog.raw("units"), catalog.raw("persons")),
    )
    value_cols = [
        *vehicle_cols,
        "unit_death_cnt",
        *person_cols,
        "person_death_cnt",
        *details.columns[2:],
    ]
    folder = output_dir or new_folder(spark, "unit-drivers")
    return store(joined.select(*UNIT_KEY, *value_cols), folder)
