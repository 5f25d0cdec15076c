"""Record linkage across crashes using shared VINs and fuzzy string matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import labels
from wreckon.functions.digests import short_key
from wreckon.operators import graph, similarity
from wreckon.operators.components import with_component
from wreckon.operators.joins import skew_join
from wreckon.operators.units import select_unit_keys
from wreckon.schema import UNIT_KEY
from wreckon.sources.catalog import Source, open_catalog
from wreckon.workspace import materialize


def filter_multi_crash_vehicles(units: DataFrame) -> DataFrame:
    """Keep rows for vehicles in multiple crashes, adding each VIN's min and max crash ID."""
    vin_records = units.withColumn("vin", labels.normalize_vin()).dropna(
        subset=["vin", "crash_id"]
    )
    crash_id_ranges = vin_records.groupBy("vin").agg(
        F.min("crash_id").alias("first_crash_id"),
        F.max("crash_id").alias("last_crash_id"),
    )
    multi_crash_vins = crash_id_ranges.filter(
        F.col("first_crash_id") != F.col("last_crash_id")
    )
    return skew_join(vin_records, multi_crash_vins, ["vin"])


def repeat_crash_vehicles(spark: SparkSession, source: Source) -> DataFrame:
    """Count crashes, crashes with charges and known makes for each vehicle in multiple crashes."""
    catalog = open_catalog(spark, source)
    units = catalog.raw("units")
    charged_units = select_unit_keys(catalog.raw("charges")).withColumn(
        "charged_crash", F.col("crash_id")
    )
    known_make = F.when(labels.is_known("veh_make_id"), F.col("veh_make_id"))
    range_cols = ["first_crash_id", "last_crash_id"]
    vehicles = (
        skew_join(
            filter_multi_crash_vehicles(units),
            charged_units,
            UNIT_KEY,
            "left",
            sized_by=[units],
        )
        .groupBy("vin", *range_cols)
        .agg(
            F.count_distinct("crash_id").alias("crashes"),
            F.count_distinct("charged_crash").alias("charged_crashes"),
            F.count_distinct(known_make).alias("makes"),
        )
    )
    return vehicles.select("vin", "crashes", "charged_crashes", "makes", *range_cols)


def linked_crash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each crash to its connected component, using shared vehicles as edges."""
    units = open_catalog(spark, source).raw("units")
    # Linking each crash to the vehicle's first crash gives the same components as linking all pairs.
    edges = (
        filter_multi_crash_vehicles(units)
        .select("crash_id", "first_crash_id")
        .toDF("a", "b")
    )
    crashes = units.select("crash_id").dropna().distinct()
    members = with_component(crashes, "crash_id", edges.filter("a != b").distinct())
    components = members.groupBy("component").agg(
        F.min("crash_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, components, ["component"]).drop("component")


def hops_from_hit_and_run(spark: SparkSession, source: Source) -> DataFrame:
    """Find the nearest hit-and-run and hop count for each crash reachable via shared vehicles.

    A bipartite crash-vehicle graph keeps each vehicle's edge count linear rather than quadratic.
    """
    catalog = open_catalog(spark, source)
    crash_prefix, vehicle_prefix = "c", "v"

    def to_node_id(prefix: str, column: str) -> Column:
        return F.concat(F.lit(prefix), column)

    def to_crash_id(column: str) -> Column:
        return F.substr(column, F.lit(len(crash_prefix) + 1))

    edges = filter_multi_crash_vehicles(catalog.raw("units")).select(
        to_node_id(crash_prefix, "crash_id").alias("a"),
        to_node_id(vehicle_prefix, "vin").alias("b"),
    )
    charges = catalog.raw("charges").filter(labels.is_hit_and_run_charge())
    origins = charges.select(
        to_node_id(crash_prefix, "crash_id").alias("node")
    ).dropna()
    reachable_nodes = graph.find_nearest_origins(edges.distinct(), origins)
    return reachable_nodes.filter(F.col("node").startswith(crash_prefix)).select(
        to_crash_id("node").alias("crash_id"),
        (F.col("distance") / 2).cast("int").alias("hops"),
        to_crash_id("origin").alias("origin_crash_id"),
    )


def vin_near_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find VIN pairs that differ in exactly one position, which likely indicates a typo."""
    units = open_catalog(spark, source).raw("units")
    vin_records = units.select(labels.normalize_vin().alias("vin"), "crash_id").dropna(
        subset=["vin"]
    )
    vehicles = vin_records.groupBy("vin").agg(
        F.count_distinct("crash_id").alias("crashes")
    )
    return similarity.find_one_substitution_pairs(vehicles, "vin").selectExpr(
        "a.vin AS vin_a",
        "b.vin AS vin_b",
        "position AS differs_at",
        "a.crashes AS crashes_a",
        "b.crashes AS crashes_b",
    )


def tow_operator_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster tow operator names transitively at edit distance 1; the most frequent is canonical."""
    units = open_catalog(spark, source).rows("units", "veh_transp_name")
    normalized_names = units.select(
        F.upper(F.trim("veh_transp_name")).alias("spelling")
    )
    spellings = materialize(
        normalized_names.filter(labels.is_known("spelling", ("", "NA")))
        .groupBy("spelling")
        .agg(F.count("*").alias("unit_rows"))
        .withColumn("node", short_key(F.col("spelling")))
    )
    edges = similarity.build_one_edit_edges(spellings, "spelling", "node")
    members = with_component(spellings, "node", edges)
    components = members.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("unit_rows"), "spelling")).alias(
            "canonical"
        ),
        F.sum("unit_rows").alias("group_rows"),
    )
    clustered_spellings = skew_join(members, components, ["component"])
    return clustered_spellings.select(
        "spelling", "canonical", "unit_rows", "group_rows"
    )
