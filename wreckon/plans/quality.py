"""Data quality checks for bad files, dropped rows and conflicts that a permissive load hides."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.filesystem import join_path
from wreckon.functions import labels
from wreckon.functions.aggregates import concat_sorted_distinct, total
from wreckon.functions.numbers import as_integer
from wreckon.operators.frames import (
    unpivot_columns,
    create_literal_df,
    union_by_name,
    value_counts,
)
from wreckon.operators.joins import semi_join, skew_join
from wreckon.operators.ranking import ranking_order
from wreckon.operators.units import group_by_unit, select_unit_keys
from wreckon.schema import COLUMNS, TABLES, UNIT_KEY
from wreckon.sources import archives, csv_files
from wreckon.sources.catalog import Source, open_catalog
from wreckon.sources.files import locate_input
from wreckon.sources.records import count_fields, header_names, split_lines
from wreckon.sources.sinks import store, write_result
from wreckon.workspace import run_concurrently, materialize, new_folder

_INJURY_COUNT_COLUMNS = ["incap_injry_cnt", "nonincap_injry_cnt", "poss_injry_cnt"]
_LABELLED_TABLES = ["units", "persons", "endorsements", "restrictions"]


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's status, its invalid members, and any earlier delivery it duplicates."""
    inspected = materialize(
        archives.inspect_archives(archives.read_data_folder_archives(spark, data_dir))
    )
    originals = inspected.groupBy("sha256").agg(
        F.min_by("archive_path", F.struct("delivered_at", "archive_path")).alias(
            "original"
        )
    )
    copy_of = F.nullif("original", "archive_path").alias("copy_of")
    joined = skew_join(inspected, originals, ["sha256"])
    return joined.select("archive_path", "status", "bad_members", copy_of)


def validate_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each CSV header against its table schema and count malformed records.

    Records with too few or too many fields are quarantined in the output directory with their
    file path and line number.
    """
    chunks = csv_files.read_chunks(spark, locate_input(spark, data_dir, "csv_files"))
    validated_chunks = materialize(_find_malformed(csv_files.with_table_name(chunks)))
    quarantine_dir = output_dir or new_folder(spark, "malformed")
    write_result(
        _add_malformed_line_numbers(validated_chunks), quarantine_dir, "parquet"
    )

    short_count = F.size(
        F.filter("malformed", lambda record: record["fields"] < F.col("header_fields"))
    )
    file_stats = validated_chunks.groupBy("file_path", "table_name", "header").agg(
        F.sum("records").alias("records"),
        F.sum(short_count).alias("short_records"),
        F.sum(F.size("malformed") - short_count).alias("long_records"),
    )
    actual = F.array_compact(header_names())
    expected = F.coalesce(
        *(F.when(F.col("table_name") == t, F.lit(COLUMNS[t])) for t in TABLES)
    )

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return file_stats.withColumns(
        {
            "missing_columns": format_difference(expected, actual),
            "unknown_columns": format_difference(actual, expected),
        }
    ).drop("header")


def _find_malformed(chunks: DataFrame) -> DataFrame:
    """Replace each chunk's text with its line count and its records with the wrong field count."""

    def build_record(line: Column, offset: Column) -> Column:
        field_count = count_fields(line)
        return F.struct(
            offset.alias("offset"), field_count.alias("fields"), line.alias("line")
        )

    def is_malformed(record: Column) -> Column:
        return (record["line"] != "") & (record["fields"] != F.col("header_fields"))

    parsed_cols = {
        "lines": split_lines("text"),
        "header_fields": F.size(header_names()),
    }
    summary_cols = {
        "records": F.size(F.array_remove("lines", "")),
        "malformed": F.filter(F.transform("lines", build_record), is_malformed),
        "lines": F.size("lines") - 1,
    }
    return chunks.withColumns(parsed_cols).withColumns(summary_cols).drop("text")


def _add_malformed_line_numbers(chunks: DataFrame) -> DataFrame:
    """Return one row per malformed record, with its line number.

    Line numbers are 1-based and count the header and empty lines.
    """
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("piece")
    )
    chunk_key = ["file_path", "piece"]
    start_lines = chunks.select(
        *chunk_key, (cumulative_lines - F.col("lines") + 2).alias("start")
    )
    records = chunks.select(
        *chunk_key, "table_name", "header_fields", F.inline("malformed")
    )
    line_number = (F.col("start") + F.col("offset")).alias("line_number")
    return records.join(start_lines, chunk_key).select(
        "file_path", "table_name", line_number, "header_fields", "fields", "line"
    )


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the six tables: null, sentinel, integer and distinct value counts."""
    catalog = open_catalog(spark, source)
    tables = run_concurrently(spark, catalog.rows, TABLES)
    table_columns = [
        (name, column) for name, df in tables.items() for column in df.columns
    ]
    # Evaluate each distinct value once. The literal rows keep empty tables' columns in the result.
    frequencies = union_by_name(
        create_literal_df(
            spark, table_columns, "table_name string, column_name string"
        ),
        *(
            value_counts(tables[name]).withColumn("table_name", F.lit(name))
            for name in TABLES
        ),
    )

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    return frequencies.groupBy("table_name", "column_name").agg(
        total("count").alias("total_rows"),
        count_rows_where(F.col("value").isNull()).alias("null_rows"),
        count_rows_where(F.col("value").isin(*labels.SENTINELS)).alias("sentinel_rows"),
        count_rows_where(as_integer("value").isNotNull()).alias("integer_rows"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )


def orphan_rows_audit(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Count the orphan rows that joins with ``units`` would drop, and quarantine them by table."""
    catalog = open_catalog(spark, source)
    quarantine_dir = output_dir or new_folder(spark, "orphans")
    unit_keys = materialize(catalog.raw("units").select(*UNIT_KEY).distinct())
    crash_ids = materialize(unit_keys.select("crash_id").distinct())

    def audit_table(name: str) -> list[tuple]:
        df = catalog.raw(name)
        parent_keys = unit_keys if "unit_nbr" in df.columns else crash_ids
        unmatched = materialize(
            skew_join(df, parent_keys, parent_keys.columns, "left_anti").distinct()
        )
        orphans = store(
            with_orphan_status(unmatched, crash_ids), join_path(quarantine_dir, name)
        )
        counts = dict(orphans.groupBy("status").count().collect())
        counts["matched"] = catalog.rows(name, "crash_id").count() - sum(
            counts.values()
        )
        return [(name, status, count) for status, count in counts.items() if count]

    audits = run_concurrently(
        spark, audit_table, [name for name in TABLES if name != "units"]
    )
    rows = [row for table_rows in audits.values() for row in table_rows]
    return create_literal_df(
        spark, rows, "table_name string, status string, row_count long"
    )


def with_orphan_status(unmatched: DataFrame, crash_ids: DataFrame) -> DataFrame:
    """Add a ``status`` column with the reason each row has no matching unit."""
    status = F.when(F.col("crash_id").isNull(), "null_crash")
    status = status.when(F.col("crash_is_known").isNull(), "unknown_crash")
    if "unit_nbr" in unmatched.columns:
        status = status.when(F.col("unit_nbr").isNull(), "null_unit").otherwise(
            "unknown_unit"
        )
    known_crashes = crash_ids.withColumn("crash_is_known", F.lit(True))
    joined = skew_join(unmatched, known_crashes, ["crash_id"], "left")
    return joined.withColumn("status", status).drop("crash_is_known")


def conflicting_unit_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate unit keys with conflicting values, and the columns that differ.

    Duplicates are found from the key columns alone, so only their rows are compared in full.
    """
    units = open_catalog(spark, source).raw("units")
    duplicate_keys = materialize(
        group_by_unit(units).count().filter(F.col("count") > 1)
    )
    records = materialize(semi_join(units, duplicate_keys, UNIT_KEY).distinct())
    conflicts = (
        group_by_unit(records)
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )
    group_cols = [*UNIT_KEY, "versions"]
    return (
        unpivot_columns(skew_join(records, conflicts, UNIT_KEY), group_cols)
        .distinct()
        .groupBy(*group_cols, "column_name")
        .count()
        .filter(F.col("count") > 1)
        .groupBy(*group_cols)
        .agg(concat_sorted_distinct("column_name", ",").alias("differing_columns"))
    )


def reconcile_injury_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return unit records whose casualty counts are unparseable, negative or inconsistent.

    The injury total must equal the sum of its three components, and the death count must be
    nonzero if a person in that unit died.
    """
    catalog = open_catalog(spark, source)
    count_cols = [*_INJURY_COUNT_COLUMNS, "tot_injry_cnt", "death_cnt"]
    units = catalog.rows("units", *UNIT_KEY, *count_cols)
    fatal_unit_keys = select_unit_keys(
        catalog.raw("persons").filter(as_integer("death_cnt") > 0)
    )
    units = skew_join(
        units,
        fatal_unit_keys.withColumn("died", F.lit(True)),
        UNIT_KEY,
        "left",
        [catalog.raw("units")],
    )

    *injury_counts, injury_total, death_count = counts = [
        as_integer(column).cast("long") for column in count_cols
    ]
    reason = (
        F.when(sum(counts).isNull(), "unreadable")
        .when(F.least(*counts) < 0, "negative")
        .when(sum(injury_counts) != injury_total, "total_mismatch")
        .when(F.col("died") & (death_count == 0), "death_missing")
    )
    findings = units.select(
        *UNIT_KEY, "tot_injry_cnt", "death_cnt", reason.alias("reason")
    )
    return findings.filter(F.col("reason").isNotNull())


def label_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return labels that differ from a more frequent label only in case or surrounding spaces.

    The analyses match labels exactly, so they miss these rows or rank them separately.
    """
    catalog = open_catalog(spark, source)

    def count_labels(name: str) -> DataFrame:
        label_cols = [
            c
            for c in catalog.raw(name).columns
            if c.endswith("_id") and c != "crash_id"
        ]
        return value_counts(catalog.all_rows(name, *label_cols)).withColumn(
            "table_name", F.lit(name)
        )

    label_counts = union_by_name(
        *run_concurrently(spark, count_labels, _LABELLED_TABLES).values()
    )
    label_window = Window.partitionBy(
        "table_name", "column_name", F.upper(F.trim("value"))
    )
    canonical_label = F.first("value").over(
        label_window.orderBy(*ranking_order("count", "value"))
    )
    variants = label_counts.select(
        "table_name",
        "column_name",
        F.col("value").alias("variant"),
        canonical_label.alias("usual_label"),
        F.col("count").alias("variant_rows"),
    )
    return variants.filter(F.col("variant") != F.col("usual_label"))


def candidate_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the crash, unit or person key uniquely identifies the records of each table.

    Nulls are grouped like any other value, but a null in any key column disqualifies the key.
    """
    catalog = open_catalog(spark, source)

    def audit_table(name: str) -> DataFrame:
        key_cols = [
            column for column in (*UNIT_KEY, "prsn_nbr") if column in COLUMNS[name]
        ]
        # Roll up shorter keys from the finest grain so the table is deduplicated only once.
        key_counts = materialize(
            catalog.rows(name, *key_cols).groupBy(*key_cols).count()
        )
        return union_by_name(
            *(
                _audit_key(name, key_counts, key_cols[: n + 1])
                for n in range(len(key_cols))
            )
        )

    return union_by_name(*run_concurrently(spark, audit_table, TABLES).values())


def _audit_key(
    table_name: str, key_counts: DataFrame, key_cols: list[str]
) -> DataFrame:
    groups = key_counts.groupBy(*key_cols).agg(F.sum("count").alias("rows"))
    row_count = F.col("rows")
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key_cols)).alias("key_columns"),
        total(row_count).alias("total_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(row_count > 1).alias("repeated_keys"),
        F.zeroifnull(F.max(row_count)).alias("largest_group"),
        total(F.when(F.concat(*key_cols).isNull(), row_count)).alias("null_key_rows"),
    ).withColumn("is_key", F.expr("repeated_keys = 0 AND null_key_rows = 0"))


def reused_citation_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return citation numbers that appear in multiple crashes, which suggests a misfiled charge."""
    return (
        open_catalog(spark, source)
        .raw("charges")
        .filter(labels.is_known("citation_nbr", ("", *labels.SENTINELS)))
        .groupBy("citation_nbr")
        .agg(
            F.count_distinct("crash_id").alias("crashes"),
            F.min("crash_id").alias("first_crash_id"),
            F.max("crash_id").alias("last_crash_id"),
        )
        .filter(F.col("crashes") > 1)
    )
