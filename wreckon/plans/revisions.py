"""Jobs that process the feed of corrected and newly filed unit records.

Each unit takes the revision with the latest filing time, regardless of arrival order. A null
filing time sorts first, and ties are broken by the higher ``revision_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.filesystem import join_path
from wreckon.operators.frames import union_by_name
from wreckon.operators.joins import find_new_rows, anti_join
from wreckon.operators.ranking import with_lag
from wreckon.operators.units import has_unit_key
from wreckon.schema import COLUMNS, UNIT_KEY
from wreckon.sources.batches import BatchTable
from wreckon.sources.catalog import Source, open_catalog
from wreckon.sources.change_log import ChangeLog
from wreckon.sources.sinks import is_complete, write_result
from wreckon.workspace import new_folder

FILING_ORDER = ["filed_at", "revision_id"]
_NON_KEY_COLUMNS = [column for column in COLUMNS["units"] if column not in UNIT_KEY]


def get_applicable_revisions(revisions: DataFrame) -> DataFrame:
    """Return the unit and filing-order columns of the revisions that have a unit key."""
    return revisions.filter(has_unit_key()).select(*COLUMNS["units"], *FILING_ORDER)


def new_unit_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct unit records in the revision feed that are not already in ``units``."""
    catalog = open_catalog(spark, source)
    records = catalog.raw("unit_revisions").select(*COLUMNS["units"])
    return find_new_rows(records, catalog.raw("units"))


def merge_unit_revisions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest revision of each unit, replacing all stored rows for that unit.

    The first run writes the source's ``units`` as an immutable ``base`` snapshot. After that, runs
    only append the latest revisions to ``changes``, and an interrupted run leaves the previous
    state intact. Revisions without a unit key are quarantined in ``set_aside``.
    """
    catalog = open_catalog(spark, source)
    folder = output_dir or new_folder(spark, "merged")
    revisions = catalog.raw("unit_revisions")
    quarantine = BatchTable(spark, join_path(folder, "set_aside"), revisions.schema)
    quarantine.add_new(revisions.filter(~has_unit_key()))

    base_path = join_path(folder, "base")
    if not is_complete(spark, base_path):
        write_result(catalog.rows("units"), base_path, "parquet")
    updates = get_applicable_revisions(revisions)
    changes = ChangeLog(
        spark, join_path(folder, "changes"), updates.schema, UNIT_KEY, FILING_ORDER
    )
    changes.add(updates)
    return upsert_revisions(spark.read.parquet(base_path), changes.read()).drop(
        "filed_at"
    )


def upsert_revisions(units: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest revisions in `updates` plus the rows of units that were not revised."""
    return union_by_name(anti_join(units, updates.select(*UNIT_KEY), UNIT_KEY), updates)


def unit_field_changes(
    spark: SparkSession, source: Source, fields: Sequence[str] = tuple(_NON_KEY_COLUMNS)
) -> DataFrame:
    """Return an audit trail with one row per field changed since the unit's previous revision."""
    revisions = get_applicable_revisions(
        open_catalog(spark, source).raw("unit_revisions")
    ).distinct()
    revisions = revisions.select(
        *UNIT_KEY, *FILING_ORDER, F.array(*fields).alias("values")
    )
    lagged = with_lag(
        revisions, UNIT_KEY, FILING_ORDER, F.struct("revision_id", "values")
    )
    old = F.col("previous.values")
    new = F.col("values")
    position = F.col("position")
    changed = F.filter(
        F.lit(list(range(len(fields)))), lambda i: ~old[i].eqNullSafe(new[i])
    )
    return (
        lagged.filter(F.col("previous").isNotNull())
        .withColumn("position", F.explode(changed))
        .select(
            "revision_id",
            F.lit(list(fields))[position].alias("column_name"),
            *UNIT_KEY,
            F.col("previous.revision_id").alias("previous_revision_id"),
            old[position].alias("old_value"),
            new[position].alias("new_value"),
        )
    )
