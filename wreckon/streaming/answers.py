"""Streaming analyses whose results are updated incrementally as records arrive.

Each job writes its checkpoint and result ``table`` to its output directory. When restarted with the
same directory, it resumes from the checkpoint and counts each record exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wreckon.filesystem import join_path
from wreckon.functions import labels
from wreckon.operators.frames import select_with_digest
from wreckon.operators.ranking import rank_all
from wreckon.plans import analyses
from wreckon.sources.batches import BatchTable
from wreckon.sources.catalog import open_catalog
from wreckon.streaming.lookup import CrashLookup
from wreckon.streaming.repeats import deduplicate_stream
from wreckon.streaming.runner import run_stream, stream_table
from wreckon.streaming.upserts import UpsertTable
from wreckon.workspace import materialized, new_folder


def stream_male_fatality_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch: str | None = None,
    more_than: int = 2,
) -> DataFrame:
    """Publish a crash once its male fatalities exceed `more_than`, and keep its count updated."""
    deaths = stream_table(spark, data_dir, "persons").filter(labels.is_killed_male())
    counts = (
        deduplicate_stream(select_with_digest(deaths, ["crash_id"]))
        .groupBy("crash_id")
        .count()
    )
    return _upsert_aggregates(
        counts.filter(F.col("count") > more_than), ["crash_id"], output_dir, watch
    )


def stream_casualty_makes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch: str | None = None,
) -> DataFrame:
    """Maintain total injuries plus deaths per vehicle make, and return the ranking."""
    units = stream_table(spark, data_dir, "units").filter(
        labels.is_known("veh_make_id")
    )
    records = deduplicate_stream(
        select_with_digest(units, ["veh_make_id", "tot_injry_cnt", "death_cnt"])
    )
    totals = _upsert_aggregates(
        analyses.casualties_by_make(records), ["veh_make_id"], output_dir, watch
    )
    return rank_all(totals, "tot_casualties", "veh_make_id")


def stream_daily_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch: str | None = None,
    late_after_hours: float = 24,
) -> DataFrame:
    """Count total and late revisions per filing day. Late-arriving rows update their filing day."""
    delay = (F.col("received_at") - F.col("filed_at")).cast("decimal(20, 6)")
    revisions = stream_table(spark, data_dir, "unit_revisions").select(
        "revision_id",
        F.col("filed_at").cast("date").alias("filed_day"),
        delay.alias("seconds"),
    )
    daily_stats = (
        deduplicate_stream(revisions, "revision_id")
        .groupBy("filed_day")
        .agg(
            F.count("*").alias("revisions"),
            F.count_if(F.col("seconds") > late_after_hours * 3600).alias(
                "late_revisions"
            ),
            F.max(F.floor("seconds").cast("long")).alias("max_delay_seconds"),
        )
    )
    return _upsert_aggregates(daily_stats, ["filed_day"], output_dir, watch)


def stream_alcohol_zip_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch: str | None = None,
) -> DataFrame:
    """Maintain the alcohol-related count per driver ZIP code as unit records arrive.

    Joining within the stream would fan out each unit to every person in its crash. Instead, each
    micro-batch is counted per crash, multiplied by the precomputed person counts, and added to the
    previous totals.
    """
    stream_dir = output_dir or new_folder(spark, "stream")
    schema = StructType.fromDDL("drvr_zip string, count long")
    totals = UpsertTable(
        BatchTable(spark, join_path(stream_dir, "table"), schema), ["drvr_zip"]
    )
    persons = (
        open_catalog(spark, data_dir).rows("persons", "crash_id", "drvr_zip").dropna()
    )
    zip_lookup = CrashLookup(
        persons.groupBy("crash_id", "drvr_zip").agg(F.count("*").alias("people"))
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            batch_df.groupBy("crash_id").agg(F.count("*").alias("units"))
        ) as unit_counts:
            updates = (
                zip_lookup.join(unit_counts)
                .groupBy("drvr_zip")
                .agg(F.sum(F.col("units") * F.col("people")).alias("added"))
                .join(totals.read(as_of=batch_id - 1), "drvr_zip", "left")
                .withColumn("count", F.zeroifnull("count") + F.col("added"))
            )
            totals.upsert(updates, batch_id)

    units = stream_table(spark, data_dir, "units").filter(labels.has_factor("ALCOHOL"))
    records = deduplicate_stream(select_with_digest(units, ["crash_id"]))
    run_stream(
        spark, records.writeStream.foreachBatch(update_totals), stream_dir, watch
    )
    return totals.read()


def stream_hit_and_run_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch: str | None = None,
    salts: int = 8,
) -> DataFrame:
    """Join hit-and-run charges to licence types by crash, appending each pair once both arrive.

    Both streams are deduplicated to distinct labels per crash before entering the join state.
    A crash can have any number of free-text charges, so they are salted across `salts` state keys,
    and its few licence types are replicated to each salt. `salts` must not change across restarts.
    """
    stream_dir = output_dir or new_folder(spark, "stream")
    licences = analyses.licence_types_by_crash(stream_table(spark, data_dir, "persons"))
    charges = analyses.hit_and_run_wordings_by_crash(
        stream_table(spark, data_dir, "charges")
    )
    replicated = deduplicate_stream(licences).withColumn(
        "salt", F.explode(F.lit(list(range(salts))))
    )
    salted = deduplicate_stream(charges).withColumn(
        "salt", F.pmod(F.hash("charge"), F.lit(salts))
    )
    matches = replicated.join(salted, ["crash_id", "salt"]).drop("salt")
    path = join_path(stream_dir, "table")
    run_stream(
        spark,
        matches.writeStream.format("parquet").option("path", path),
        stream_dir,
        watch,
    )
    return spark.read.schema(matches.schema).parquet(path)


def _upsert_aggregates(
    totals: DataFrame, keys: Sequence[str], output_dir: str | None, watch: str | None
) -> DataFrame:
    """Run a streaming aggregation, upsert each micro-batch's updated rows and return the table."""
    spark = totals.sparkSession
    stream_dir = output_dir or new_folder(spark, "stream")
    table = UpsertTable(
        BatchTable(spark, join_path(stream_dir, "table"), totals.schema), keys
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(table.upsert)
    run_stream(spark, writer, stream_dir, watch)
    return table.read()
