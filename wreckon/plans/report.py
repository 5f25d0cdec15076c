"""Write analysis results and report their answers, individually or as a single batch job."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wreckon.config import ReportConfig
from wreckon.filesystem import join_path, contains
from wreckon.functions import labels
from wreckon.functions.aggregates import concat_ordered, concat_sorted_distinct, total
from wreckon.operators.frames import (
    take_distinct_rows,
    create_literal_df,
    union_by_name,
)
from wreckon.operators.joins import count_join_combinations, split_by_bloom_filter
from wreckon.operators.ranking import latest_per_key
from wreckon.operators.units import has_unit_key
from wreckon.plans import analyses
from wreckon.plans.revisions import (
    FILING_ORDER,
    get_applicable_revisions,
    upsert_revisions,
)
from wreckon.schema import ANALYSIS_COLUMNS, TABLES, UNIT_KEY
from wreckon.sources import archives, csv_files
from wreckon.sources.catalog import Catalog, Source, open_catalog
from wreckon.sources.files import locate_input
from wreckon.sources.sinks import write_result
from wreckon.workspace import checkpoint, run_concurrently, materialize, new_folder

log = logging.getLogger(__name__)

ANSWER_SCHEMA = "analysis int, result_rows long, answer string"
REFRESH_SCHEMA = (
    "analysis int, old_rows long, old_answer string, new_rows long, new_answer string,"
    " changed boolean"
)
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Analysis:
    """An analysis query, its summary aggregate, and the columns to drop before writing.

    The result is read twice, so it is checkpointed unless `ends_in_checkpoint` indicates that
    `compute` already does so.
    """

    compute: Callable[[SparkSession, Source], DataFrame]
    answer: Callable[[], Column]
    unwritten: Sequence[str] = ("place",)
    ends_in_checkpoint: bool = False

    def store(
        self, spark: SparkSession, source: Source, output_dir: str, file_format: str
    ) -> DataFrame:
        result = self.compute(spark, source)
        if not self.ends_in_checkpoint:
            result = checkpoint(result)
        write_result(result.drop(*self.unwritten), output_dir, file_format)
        return result

    def summarize(self, result: DataFrame) -> Row:
        """Return the result's row count and answer."""
        return result.agg(
            F.count("*"), self.answer().cast("string").alias("answer")
        ).first()


def _row_count() -> Column:
    return F.count("*")


def _crash_count() -> Column:
    return F.count_distinct("crash_id")


def _ranked_string_agg(item_expr: str, separator: str) -> Callable[[], Column]:
    return lambda: concat_ordered(F.expr(item_expr), separator, F.col("place"))


_ranked_makes = _ranked_string_agg("veh_make_id", ", ")
_ranked_style_ethnicities = _ranked_string_agg(
    "veh_body_styl_id || '=' || prsn_ethnicity_id", "; "
)

ANALYSES = {
    1: Analysis(analyses.male_fatality_crashes, _row_count),
    2: Analysis(analyses.two_wheelers, _row_count),
    3: Analysis(analyses.fatal_no_airbag_makes, _ranked_makes, ("place", "count")),
    4: Analysis(analyses.licensed_hit_and_run, _row_count),
    5: Analysis(
        analyses.top_state_non_female,
        lambda: concat_sorted_distinct("drvr_lic_state_id", ", "),
        ("count",),
    ),
    6: Analysis(analyses.casualty_makes, _ranked_makes),
    7: Analysis(
        analyses.top_ethnicity_by_body_style,
        _ranked_style_ethnicities,
        ("place", "count"),
        ends_in_checkpoint=True,
    ),
    8: Analysis(analyses.alcohol_zip_codes, _ranked_string_agg("drvr_zip", ",")),
    9: Analysis(analyses.insured_severe_no_property, _crash_count),
    10: Analysis(analyses.speeding_makes, _ranked_makes),
    11: Analysis(analyses.body_style_breakdown, lambda: total("count")),
    12: Analysis(analyses.any_insurance_severe_no_property, _crash_count),
    13: Analysis(analyses.no_property_damage_units, _crash_count),
}


def store_analysis(
    spark: SparkSession,
    source: Source,
    analysis_id: int,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Run one analysis, overwrite the output directory with its result, and log its answer."""
    analysis = ANALYSES[analysis_id]
    target_dir = output_dir or new_folder(spark, f"analysis_{analysis_id:02}")
    result = analysis.store(spark, source, target_dir, file_format)
    if log.isEnabledFor(logging.INFO):
        answer = analysis.summarize(result).answer
        log.info("Analysis %d: %s (stored in %s)", analysis_id, answer, target_dir)
    return result


def store_male_fatality_crashes(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 1: write the crashes with more than two males killed and log the count."""
    return store_analysis(spark, source, 1, **output_options)


def store_two_wheelers(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 2: write the two-wheelers and log the count."""
    return store_analysis(spark, source, 2, **output_options)


def store_fatal_no_airbag_makes(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 3: write and log the top makes in crashes with a death where no airbag deployed."""
    return store_analysis(spark, source, 3, **output_options)


def store_licensed_hit_and_run(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 4: write the hit-and-run charges with licensed drivers and log the count."""
    return store_analysis(spark, source, 4, **output_options)


def store_top_state_non_female(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 5: write and log the state with the most people not recorded as female."""
    return store_analysis(spark, source, 5, **output_options)


def store_casualty_makes(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 6: write and log the makes ranked third to fifth by casualties."""
    return store_analysis(spark, source, 6, **output_options)


def store_top_ethnicity_by_body_style(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 7: write and log the top ethnic group for each body style."""
    return store_analysis(spark, source, 7, **output_options)


def store_alcohol_zip_codes(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 8: write and log the top driver ZIP codes for alcohol-related crashes."""
    return store_analysis(spark, source, 8, **output_options)


def store_insured_severe_no_property(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 9: write the severely damaged insured vehicles and log the distinct crash count."""
    return store_analysis(spark, source, 9, **output_options)


def store_speeding_makes(
    spark: SparkSession, source: Source, **output_options
) -> DataFrame:
    """Analysis 10: write and log the top makes in crashes with speeding charges."""
    return store_analysis(spark, source, 10, **output_options)


def run_report(spark: SparkSession, config: ReportConfig) -> DataFrame:
    """Load zipped or unpacked deliveries, write the ten analysis results, and return the answers.

    The deliveries are read and deduplicated once, then the analyses run concurrently. Each
    overwrites its own output directory, so rerunning the job recovers from an interrupted run.
    """
    _validate_no_path_overlap(spark, config)
    # Prune columns: only units and damages appear in a result with all of their columns.
    required_cols = {name: ANALYSIS_COLUMNS[name] for name in ("persons", "charges")}
    catalog = load_delivery_catalog(spark, config).deduplicate(
        spark, columns=required_cols
    )
    return _build_answer_table(spark, _store_and_summarize(spark, catalog, config))


def load_delivery_catalog(spark: SparkSession, config: ReportConfig) -> Catalog:
    """Load the deliveries into a catalog of six string-typed tables, usable as any job's source."""
    if config.unpacked:
        return Catalog.from_frames(
            csv_files.read_tables(spark, config.deliveries, config.members)
        )
    archive_files = archives.read_archives(spark, config.deliveries)
    tables = archives.read_tables(
        archive_files, config.rejects_dir, members=config.members
    )
    return Catalog.from_frames(tables)


def crash_report_from_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Run the full report on the archives in ``data_dir``, using the default member names."""
    input_path = locate_input(spark, data_dir, "archives")
    target_dir = output_dir or new_folder(spark, "report")
    return run_report(
        spark, ReportConfig.under(input_path, target_dir, file_format=file_format)
    )


def crash_report_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Run the full report on the unpacked deliveries in ``data_dir``, including incomplete ones."""
    input_path = locate_input(spark, data_dir, "csv_files")
    target_dir = output_dir or new_folder(spark, "report")
    config = ReportConfig.under(
        input_path, target_dir, file_format=file_format, unpacked=True
    )
    return run_report(spark, config)


def refresh_crash_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Merge all deliveries and revisions into the base tables and compare the old and new answers.

    The new ``tables`` and the ten results overwrite those of any previous run. They depend only on
    ``data_dir``, which is never modified, so the job is idempotent and safe to interrupt. Revisions
    are applied last, so a unit's latest applicable revision also replaces its delivered rows.
    """
    target_dir = output_dir or new_folder(spark, "refresh")
    input_path = locate_input(spark, data_dir, "archives")
    config = ReportConfig.under(input_path, target_dir, file_format=file_format)
    if contains(spark, target_dir, data_dir):
        raise ValueError(f"Writing to {target_dir} would overwrite {data_dir}.")
    base_catalog = open_catalog(spark, data_dir)
    archive_catalog = load_delivery_catalog(spark, config)
    csv_tables = csv_files.read_tables(
        spark, locate_input(spark, data_dir, "csv_files")
    )
    revisions = base_catalog.raw("unit_revisions")
    write_result(
        revisions.filter(~has_unit_key()).distinct(),
        join_path(target_dir, "set_aside"),
        "parquet",
    )

    def merge_table(name: str) -> DataFrame:
        # The delivered rows are read several times, so materialize them to parse the CSV only once.
        combined = union_by_name(
            base_catalog.raw(name),
            materialize(union_by_name(archive_catalog.raw(name), csv_tables[name])),
        )
        return _apply_revisions(combined, revisions) if name == "units" else combined

    def compute_summaries(is_new: bool) -> dict[int, Row]:
        if is_new:
            merged_catalog = Catalog.from_frames(
                run_concurrently(spark, merge_table, TABLES), stored=True
            )
            deduped_catalog = merged_catalog.deduplicate(
                spark, join_path(target_dir, "tables")
            )
            return _store_and_summarize(spark, deduped_catalog, config)
        return _summarize(
            spark,
            base_catalog.deduplicate(spark, columns=ANALYSIS_COLUMNS),
            config.outputs,
        )

    old, new = run_concurrently(spark, compute_summaries, (False, True)).values()
    rows = [(n, *old[n], *new[n], old[n][1] != new[n][1]) for n in sorted(new)]
    return create_literal_df(spark, rows, REFRESH_SCHEMA)


def crash_study_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Preview each table, then return the answers to all thirteen analyses without writing them."""
    source_catalog = open_catalog(spark, source)
    deduped_catalog = source_catalog.deduplicate(spark, columns=ANALYSIS_COLUMNS)

    def preview_table(name: str) -> DataFrame:
        # Wide tables are pruned to the analysis columns, so preview those from the source.
        has_all_columns = (
            deduped_catalog.raw(name).columns == source_catalog.raw(name).columns
        )
        return take_distinct_rows(
            (deduped_catalog if has_all_columns else source_catalog).raw(name),
            PREVIEW_ROWS,
        )

    for name, df in run_concurrently(spark, preview_table, TABLES).items():
        print(name)
        df.show(truncate=False)
    return _build_answer_table(spark, _summarize(spark, deduped_catalog, ANALYSES))


def _apply_revisions(units: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert each unit's latest applicable revision, joining only rows that pass a Bloom filter."""
    latest_revisions = materialize(
        latest_per_key(get_applicable_revisions(revisions), UNIT_KEY, FILING_ORDER)
    )
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in UNIT_KEY))
    candidates, unchanged = split_by_bloom_filter(
        units, key_hash, latest_revisions.select(key_hash)
    )
    return union_by_name(
        unchanged,
        materialize(upsert_revisions(candidates, latest_revisions).drop(*FILING_ORDER)),
    )


def _store_and_summarize(
    spark: SparkSession, catalog: Catalog, config: ReportConfig
) -> dict[int, Row]:
    def run_analysis(analysis_id: int) -> Row:
        analysis = ANALYSES[analysis_id]
        result = analysis.store(
            spark, catalog, config.outputs[analysis_id], config.file_format
        )
        return analysis.summarize(result)

    return run_concurrently(spark, run_analysis, sorted(config.outputs))


def _summarize(
    spark: SparkSession, catalog: Catalog, analysis_ids: Iterable[int]
) -> dict[int, Row]:
    unit_filters = {
        9: analyses.is_severe_and_insured(labels.PROVEN_INSURANCE),
        12: analyses.is_severe_and_insured(labels.ANY_INSURANCE),
        13: F.lit(True),
    }

    def summarize_analysis(analysis_id: int) -> Row:
        if analysis_id in unit_filters:
            return _count_unit_note_pairs(catalog, unit_filters[analysis_id])
        return ANALYSES[analysis_id].summarize(
            ANALYSES[analysis_id].compute(spark, catalog)
        )

    return run_concurrently(spark, summarize_analysis, analysis_ids)


def _count_unit_note_pairs(catalog: Catalog, condition: Column) -> Row:
    """Count the rows and crashes in the join of units and damage notes without materializing it."""
    units = catalog.rows("units").filter(condition).select("crash_id")
    notes = analyses.no_damage_notes(catalog).select(
        "crash_id", F.col("crash_id").alias("crash")
    )
    pairs_per_crash = count_join_combinations("crash_id", units, notes)
    return pairs_per_crash.agg(total("count"), F.count("*").cast("string")).first()


def _build_answer_table(spark: SparkSession, summaries: dict[int, Row]) -> DataFrame:
    for analysis_id, (_, answer) in summaries.items():
        log.info("Analysis %d: %s", analysis_id, answer)
    return create_literal_df(
        spark, [(n, *summary) for n, summary in summaries.items()], ANSWER_SCHEMA
    )


def _validate_no_path_overlap(spark: SparkSession, config: ReportConfig) -> None:
    """Raise if an output directory contains another output or the input, as writes overwrite it."""
    output_paths = {
        f"analysis {analysis_id}": path for analysis_id, path in config.outputs.items()
    }
    output_paths["the rejected archives"] = config.rejects_dir
    all_paths = {**output_paths, "the deliveries": config.deliveries}
    for outer, inner in permutations(all_paths, 2):
        if outer in output_paths and contains(
            spark, all_paths[outer], all_paths[inner]
        ):
            raise ValueError(
                f"Writing {outer} to {output_paths[outer]} would overwrite {inner}."
            )
