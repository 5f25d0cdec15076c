"""Catalog for looking up record tables by name, with full-row deduplication."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wreckon.filesystem import join_path
from wreckon.functions.digests import quoted
from wreckon.operators.repeats import distinct_records, deduplicate_stored
from wreckon.schema import ANALYSIS_COLUMNS, RECORD_KEYS, TABLES
from wreckon.sources import csv_files
from wreckon.sources.batches import BatchTable, is_batch_table
from wreckon.sources.files import has_suffix, locate_input
from wreckon.sources.sinks import store
from wreckon.workspace import run_concurrently, materialize, new_folder


class Catalog:
    """A set of tables, each lazily loaded and validated on first access.

    Jobs that count rows use `rows`. Jobs unaffected by duplicates use `raw` to avoid the shuffle.
    If the catalog is marked `deduplicated`, `rows` skips the shuffle too. `is_stored` reports
    whether a table is backed by Parquet and can be re-read without parsing CSV.
    """

    def __init__(
        self,
        load: Callable[[str], DataFrame],
        deduplicated: bool = False,
        is_stored: Callable[[str], bool] = lambda name: False,
    ):
        self._open = cache(lambda name: _validate_table(name, load(name)))
        self._deduplicated = deduplicated
        self.is_stored = is_stored

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, deduplicated: bool = False
    ) -> Catalog:
        """Create a catalog that resolves tables by name in a single directory."""
        return cls._located(
            spark, lambda name: locate_input(spark, data_dir, name), deduplicated
        )

    @classmethod
    def from_locations(
        cls, spark: SparkSession, locations: Mapping[str, str]
    ) -> Catalog:
        """Create a catalog from table paths: CSV if a path ends in ``.csv``, otherwise Parquet."""
        return cls._located(spark, lambda name: _get_entry(locations, name))

    @classmethod
    def _located(
        cls,
        spark: SparkSession,
        get_location: Callable[[str], str],
        deduplicated: bool = False,
    ) -> Catalog:
        return cls(
            lambda name: _read(spark, name, get_location(name)),
            deduplicated,
            lambda name: not has_suffix(get_location(name), ".csv"),
        )

    @classmethod
    def from_frames(
        cls,
        dfs: Mapping[str, DataFrame],
        deduplicated: bool = False,
        stored: bool = False,
    ) -> Catalog:
        return cls(
            lambda name: _get_entry(dfs, name), deduplicated, lambda name: stored
        )

    def raw(self, name: str) -> DataFrame:
        """Return a table as stored, including duplicates."""
        return self._open(name)

    def rows(self, name: str, *columns: str) -> DataFrame:
        """Return one row per distinct record, projected to `columns` (all columns by default)."""
        df = self.raw(name)
        if self._deduplicated:
            return df.select(*columns) if columns else df
        return distinct_records(df, columns)

    def all_rows(self, name: str, *columns: str) -> DataFrame:
        """Like `rows`, for unfiltered scans. Parquet tables shuffle only candidate duplicates."""
        if self._deduplicated or not self.is_stored(name):
            return self.rows(name, *columns)
        df = self.raw(name)
        keys = RECORD_KEYS.get(name, [])
        return deduplicate_stored(
            df, columns, keys if set(keys) <= set(df.columns) else []
        )

    def stored_raw(self, name: str) -> DataFrame:
        """Like `raw`, but materialized if needed so that repeated reads parse CSV only once."""
        return self.raw(name) if self.is_stored(name) else materialize(self.raw(name))

    def stored_rows(self, name: str, *columns: str) -> DataFrame:
        """Like `rows`, but materialized if needed so that repeated reads deduplicate only once."""
        df = self.rows(name, *columns)
        return df if self._deduplicated else materialize(df)

    def has(self, name: str) -> bool:
        try:
            self.raw(name)
        except FileNotFoundError:
            return False
        return True

    def deduplicate(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        columns: Mapping[str, Sequence[str]] | None = None,
    ) -> Catalog:
        """Deduplicate and materialize all six tables, for jobs that read them repeatedly.

        Overwrites tables of the same name in `output_dir`. `columns` prunes each table to the
        columns that the jobs need.
        """
        output_dir = output_dir or new_folder(spark, "catalog")

        def write_table(name: str) -> DataFrame:
            return store(
                self.all_rows(name, *(columns or {}).get(name, ())),
                join_path(output_dir, name),
            )

        return Catalog.from_frames(
            run_concurrently(spark, write_table, TABLES), deduplicated=True
        )


# Input accepted by every job: a data directory, a mapping of table names to paths, or a catalog.
Source = str | Mapping[str, str] | Catalog


def open_catalog(spark: SparkSession, source: Source) -> Catalog:
    if isinstance(source, Catalog):
        return source
    if isinstance(source, Mapping):
        return Catalog.from_locations(spark, source)
    return Catalog.from_folder(spark, source)


def _get_entry(entries: Mapping, name: str):
    if name not in entries:
        raise FileNotFoundError(f"Table {name} is absent from the configuration.")
    return entries[name]


def _read(spark: SparkSession, name: str, location: str) -> DataFrame:
    try:
        if has_suffix(location, ".csv"):
            return csv_files.read_table(spark, location)
        df = spark.read.parquet(location)
        if "batch" in df.columns and is_batch_table(spark, location):
            return BatchTable(spark, location, df.drop("batch").schema).read()
        return df
    except AnalysisException as error:
        raise FileNotFoundError(
            f"Table {name} cannot be read from {location}."
        ) from error


def _validate_table(name: str, df: DataFrame) -> DataFrame:
    """Validate a record table's required columns, lowercase its names and cast values to string."""
    if name not in TABLES:
        return df
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in ANALYSIS_COLUMNS[name] if column not in actual_columns
    ]:
        raise ValueError(f"Table {name} lacks the columns {', '.join(missing)}.")
    if all(
        column == column.lower() and dtype == "string" for column, dtype in df.dtypes
    ):
        return df
    return df.selectExpr(
        *(f"string({quoted(c)}) AS {quoted(c.lower())}" for c in df.columns)
    )
