"""Data quality jobs that publish cleaned tables and validate records against configured rules."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.filesystem import join_path
from wreckon.functions.aggregates import total
from wreckon.functions.conditions import lenient_condition
from wreckon.functions.digests import quoted, row_digest
from wreckon.operators.frames import unpivot_columns, create_literal_df, union_by_name
from wreckon.operators.joins import skew_join, split_by_bloom_filter
from wreckon.operators.units import has_unit_key, group_by_unit
from wreckon.plans.quality import label_variants, with_orphan_status
from wreckon.schema import TABLES, UNIT_KEY
from wreckon.sources.catalog import Source, open_catalog
from wreckon.sources.sinks import store
from wreckon.workspace import run_concurrently, materialize, new_folder

# Validation rules, keyed by table name and then rule name.
DEFAULT_RULES = {
    "persons": {
        "age": "PRSN_AGE >= 0 and PRSN_AGE <= 120",
        "killed": 'not (PRSN_INJRY_SEV_ID == "KILLED") or DEATH_CNT==1',
    },
    "units": {
        "counts": "TOT_INJRY_CNT >= 0 and DEATH_CNT >= 0",
        "model_year": "VEH_MOD_YEAR < 9999",
    },
}


def check_record_rules(
    spark: SparkSession,
    source: Source,
    rules: Mapping[str, Mapping[str, str]] = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the records for which each rule, a SQL condition, is true, false or unknown.

    Comparing a non-integer string with a number evaluates to unknown. Records that do not pass are
    quarantined in a directory per table, with one row per failed or unknown ``rule`` and its
    ``outcome``.
    """
    catalog = open_catalog(spark, source)
    base_dir = output_dir or new_folder(spark, "rules")

    def validate_table(name: str) -> list[tuple]:
        raw, outcomes = catalog.raw(name), []
        for rule, condition in rules[name].items():
            is_valid = lenient_condition(condition, raw.columns)
            outcome = F.when(is_valid.isNull(), "unknown").when(~is_valid, "failed")
            outcomes.append(
                F.struct(F.lit(rule).alias("rule"), outcome.alias("outcome"))
            )
        evaluated = raw.select("*", F.inline(F.array(*outcomes)))
        quarantined = store(
            evaluated.dropna(subset=["outcome"]).distinct(), join_path(base_dir, name)
        )
        outcome_counts = {
            row[:2]: row[2]
            for row in quarantined.groupBy("rule", "outcome").count().collect()
        }
        record_count = catalog.rows(name, raw.columns[0]).count()
        counts_by_rule = {
            rule: [
                outcome_counts.get((rule, outcome), 0)
                for outcome in ("failed", "unknown")
            ]
            for rule in rules[name]
        }
        return [
            (name, rule, record_count - sum(counts), *counts)
            for rule, counts in counts_by_rule.items()
        ]

    results = run_concurrently(
        spark, validate_table, [name for name in rules if rules[name]]
    )
    return create_literal_df(
        spark,
        [row for rows in results.values() for row in rows],
        "table_name string, rule string, passed_rows long, failed_rows long, unknown_rows long",
    )


def clean_crash_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the six tables with normalized labels, unique units and no duplicates or orphans.

    Labels that differ only in case or surrounding spaces are mapped to the most frequent form.
    For each unit, the record with the fewest nulls is kept. Child tables keep the rows that
    reference a retained unit. Rejected rows are quarantined in ``set_aside`` with a ``reason``,
    and the returned counts reconcile with the input. The output directory is a valid source for
    any job, and cleaning is idempotent.

    Rows that may need cleaning are identified by key alone, and only those rows are shuffled.
    """
    catalog = open_catalog(spark, source)
    base_dir = output_dir or new_folder(spark, "clean")
    variants = materialize(label_variants(spark, catalog))
    variant_columns = variants.select("table_name", "column_name").distinct().collect()

    def publish_table(
        name: str, parent_keys: DataFrame | None, add_reason: Callable
    ) -> tuple:
        raw = catalog.stored_raw(name)
        table_variants = variants.filter(F.col("table_name") == name)
        columns = [column for table, column in variant_columns if table == name]
        suspect_rows, clean_rows = _split_suspect_and_clean_rows(
            raw, table_variants, columns, parent_keys
        )
        records = materialize(
            _normalize_and_deduplicate(suspect_rows, table_variants, columns)
        )
        rows = add_reason(records).drop("_copies", "_mended")
        is_rejected = F.col("reason").isNotNull()
        valid_count = store(
            clean_rows.union(rows.filter(~is_rejected).drop("reason")),
            join_path(base_dir, name),
        ).count()
        rejected_count = store(
            rows.filter(is_rejected), join_path(base_dir, "set_aside", name)
        ).count()
        duplicate_count, normalized_count = records.agg(
            total(F.col("_copies") - 1), total("_mended")
        ).first()
        return (
            name,
            duplicate_count + rejected_count + valid_count,
            normalized_count,
            duplicate_count,
            rejected_count,
            valid_count,
        )

    def publish_child_table(name: str) -> tuple:
        parent_keys = units if "unit_nbr" in catalog.raw(name).columns else crashes
        return publish_table(
            name,
            parent_keys,
            lambda records: _with_orphan_reason(records, parent_keys, crashes),
        )

    unit_counts = publish_table("units", None, _with_unit_rejection_reason)
    units = spark.read.parquet(join_path(base_dir, "units")).select(*UNIT_KEY)
    crashes = materialize(units.select("crash_id").distinct())
    child_counts = run_concurrently(
        spark, publish_child_table, [name for name in TABLES if name != "units"]
    )
    return create_literal_df(
        spark,
        [unit_counts, *child_counts.values()],
        "table_name string, raw_rows long, mended_rows long, repeated_rows long,"
        " set_aside_rows long, kept_rows long",
    )


def _split_suspect_and_clean_rows(
    raw: DataFrame,
    variants: DataFrame,
    columns: list[str],
    parent_keys: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that cleaning may change or remove and those that are already clean.

    Clean rows have no label variant and a unique, non-null key that exists in `parent_keys`, if
    given. Normalization never changes keys, so any duplicates it creates are all suspect rows.
    """
    keys = UNIT_KEY if parent_keys is None else parent_keys.columns
    if parent_keys is None:
        key_counts = raw.groupBy(*keys).count()
        is_invalid_key = ~has_unit_key()
    else:
        grouped = union_by_name(
            raw.select(*keys, F.lit(True).alias("own")), parent_keys
        ).groupBy(*keys)
        key_counts = grouped.agg(
            F.count("own").alias("count"), F.every(F.isnotnull("own")).alias("lost")
        )
        is_invalid_key = F.col("lost")
    suspect_keys = key_counts.filter(is_invalid_key | (F.col("count") > 1))
    if columns:
        labels = unpivot_columns(raw.select(*keys, *map(quoted, columns)), keys)
        variant_hashes = variants.select(F.xxhash64("column_name", "variant"))
        variant_rows, _ = split_by_bloom_filter(
            labels, F.xxhash64("column_name", "value"), variant_hashes
        )
        suspect_keys = union_by_name(suspect_keys, variant_rows)
    key_hash = F.xxhash64(*keys)
    return split_by_bloom_filter(raw, key_hash, suspect_keys.select(key_hash))


def _normalize_and_deduplicate(
    raw: DataFrame, variants: DataFrame, columns: list[str]
) -> DataFrame:
    """Normalize and deduplicate, counting raw (``_copies``) and changed (``_mended``) rows."""
    df = raw.withColumn("_changed", F.lit(False))
    for column in columns:
        label_mapping = variants.filter(F.col("column_name") == column).select(
            "variant", "usual_label"
        )
        df = skew_join(
            df, label_mapping.toDF(column, "_usual"), [column], "left", sized_by=[raw]
        )
        is_changed = F.col("_changed") | F.col("_usual").isNotNull()
        df = df.withColumns(
            {column: F.coalesce("_usual", column), "_changed": is_changed}
        )
        df = df.drop("_usual")
    return df.groupBy(*map(quoted, raw.columns)).agg(
        F.count("*").alias("_copies"), F.count_if("_changed").alias("_mended")
    )


def _with_unit_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for null keys and all but the most complete record of each unit.

    Ties are broken by row digest, so the result is deterministic.
    """
    columns = records.drop("_copies", "_mended").columns
    non_null_count = F.size(F.array_compact(F.array(*map(quoted, columns))))
    ranked = records.withColumn("_rank", F.struct(non_null_count, row_digest(columns)))
    unit_stats = group_by_unit(ranked).agg(
        F.max("_rank").alias("_best"), F.count("*").alias("_rivals")
    )
    duplicate_units = materialize(unit_stats.filter("_rivals > 1").drop("_rivals"))
    reason = F.when(~has_unit_key(), "null_id").when(
        F.expr("_rank < _best"), "further_record"
    )
    joined = skew_join(ranked, duplicate_units, UNIT_KEY, "left", sized_by=[records])
    return materialize(
        joined.select(*map(quoted, records.columns), reason.alias("reason"))
    )


def _with_orphan_reason(
    records: DataFrame, parent_keys: DataFrame, crashes: DataFrame
) -> DataFrame:
    joined = skew_join(
        records,
        parent_keys.withColumn("_known", F.lit(True)),
        parent_keys.columns,
        "left",
    )
    reason = F.when(F.col("_known").isNull(), F.col("status")).alias("reason")
    classified = with_orphan_status(joined, crashes)
    return materialize(classified.select(*map(quoted, records.columns), reason))
